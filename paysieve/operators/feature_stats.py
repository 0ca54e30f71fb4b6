"""Exact statistics for numeric features: class separation, drift and correlation.

Null and non-finite values are excluded per feature, regardless of the other features in the row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.numeric import finite, sum_or_zero
from paysieve.functions.payments import is_fraud, is_labelled
from paysieve.operators.frames import literal_array, with_placeholders
from paysieve.operators.joins import null_safe_join
from paysieve.operators.ordered import with_running_sums


def compute_class_separation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's ``auc`` and its count, mean and standard deviation for fraud and normal rows."""
    values_df = _unpivot_features(df.filter(is_labelled()), features, is_fraud())
    agg_exprs = []
    for name, condition in {
        "fraud": F.col("is_first"),
        "normal": ~F.col("is_first"),
    }.items():
        value = F.when(condition, F.col("value"))
        agg_exprs += [
            F.count(value).alias(f"{name}_count"),
            F.avg(value).alias(f"{name}_mean"),
            F.stddev_samp(value).alias(f"{name}_stddev"),
        ]
    return null_safe_join(
        _aggregate_by_feature(values_df, features, *agg_exprs),
        auc(df, features),
        ["feature"],
    )


def auc(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ROC AUC per feature: the fraction of (fraud, normal) pairs in which the fraud value is greater.

    Ties count as half. To avoid a cross join, the fraud count at each distinct value is weighted by the number of
    normal rows below it.
    """
    cumulative_df = _compute_cumulative_counts(
        _unpivot_features(df.filter(is_labelled()), features, is_fraud())
    )
    u_statistic = F.sum(F.col("first") * (F.col("second_before") + F.col("second") / 2))
    pair_count = F.max("first_total").cast("double") * F.max("second_total")
    return _aggregate_by_feature(
        cumulative_df, features, F.try_divide(u_statistic, pair_count).alias("auc")
    )


def compute_drift(
    df: DataFrame, features: Sequence[str], is_early: Column
) -> DataFrame:
    """Compute each feature's Kolmogorov-Smirnov distance between early and later rows, skipping null ``is_early``."""
    cumulative_df = _compute_cumulative_counts(
        _unpivot_features(df.filter(is_early.isNotNull()), features, is_early)
    )
    periods = {"early": "first", "later": "second"}
    early_cdf, later_cdf = (
        F.try_divide(F.col(f"{count}_before") + F.col(count), f"{count}_total")
        for count in periods.values()
    )
    return _aggregate_by_feature(
        cumulative_df,
        features,
        *(sum_or_zero(count).alias(f"{name}_count") for name, count in periods.items()),
        *(
            F.try_divide(F.sum(F.col("value") * F.col(count)), F.sum(count)).alias(
                f"{name}_mean"
            )
            for name, count in periods.items()
        ),
        F.max(F.abs(early_cdf - later_cdf)).alias("ks_distance"),
    )


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over rows where both features are finite; null if either is constant.

    Moments are computed per partition with a few matrix products, then merged around the global mean for numerical
    stability when a feature's values are far from 0.
    """
    window, n = Window.partitionBy("pair"), F.col("n")
    moments_df = _compute_partition_moments(
        df.select(*(finite(name).alias(name) for name in features))
    ).withColumns(
        {
            f"shift_{var}": F.col(f"mean_{var}")
            - F.sum(n * F.col(f"mean_{var}")).over(window) / F.sum(n).over(window)
            for var in "ab"
        }
    )

    def pooled_moment(left: str, right: str) -> Column:
        return F.sum(
            F.col(f"moment_{left}{right}")
            + n * F.col(f"shift_{left}") * F.col(f"shift_{right}")
        )

    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    pearson_r = F.try_divide(
        pooled_moment("a", "b"),
        F.sqrt(pooled_moment("a", "a")) * F.sqrt(pooled_moment("b", "b")),
    )
    features_a, features_b = (
        [features[index] for index in indices]
        for indices in np.triu_indices(len(features), 1)
    )
    return (
        with_placeholders(moments_df, "pair", range(len(features_a)))
        .groupBy("pair")
        .agg(
            sum_or_zero(n).cast("bigint").alias("pair_count"),
            F.when(both_vary, pearson_r).alias("correlation"),
        )
        .select(
            F.get(literal_array(features_a), F.col("pair")).alias("feature_a"),
            F.get(literal_array(features_b), F.col("pair")).alias("feature_b"),
            "pair_count",
            "correlation",
        )
    )


def _unpivot_features(
    df: DataFrame, features: Sequence[str], is_first: Column
) -> DataFrame:
    """Unpivot to one row per finite value with its feature ``index``; ``is_first`` flags the first of two samples."""
    exploded = F.posexplode(
        F.array(*(F.col(name).cast("double") for name in features))
    ).alias("index", "value")
    return df.select(is_first.alias("is_first"), exploded).filter(
        finite("value").isNotNull()
    )


def _compute_cumulative_counts(values_df: DataFrame) -> DataFrame:
    counts_df = values_df.groupBy("index", "value").agg(
        F.count_if("is_first").alias("first"),
        F.count_if(~F.col("is_first")).alias("second"),
    )
    return with_running_sums(
        counts_df, ["index"], ["value"], ["first", "second"], like=values_df
    )


def _aggregate_by_feature(
    values_df: DataFrame, features: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    stats_df = (
        with_placeholders(values_df, "index", range(len(features)))
        .groupBy("index")
        .agg(*agg_exprs)
    )
    return stats_df.select(
        F.get(literal_array(features), F.col("index")).alias("feature"), "*"
    ).drop("index")


def _compute_partition_moments(features_df: DataFrame) -> DataFrame:
    """Compute count, means, central moments and ranges per partition and column pair, where both are non-null."""
    num_cols = len(features_df.columns)
    stat_names = [
        "n",
        "moment_ab",
        "mean_a",
        "mean_b",
        "moment_aa",
        "moment_bb",
        "min_a",
        "min_b",
        "max_a",
        "max_b",
    ]

    # Nested so that it is pickled by value and executors don't need this package installed.
    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Entry [i, j] of each matrix aggregates column i over the rows where column j is non-null.
        n, sums, square_sums, product_sums = np.zeros((4, num_cols, num_cols))
        minima, maxima = np.full((2, num_cols, num_cols), np.nan)
        origin = np.full(num_cols, np.nan)
        for batch in batches:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            present = ~np.isnan(values)
            first_seen = np.isnan(origin) & present.any(axis=0)
            origin[first_seen] = np.nanmedian(values[:, first_seen], axis=0)
            centred = np.where(present, values - origin, 0.0)
            mask = present.astype(float)
            n += mask.T @ mask
            sums += centred.T @ mask
            square_sums += (centred * centred).T @ mask
            product_sums += centred.T @ centred

            is_complete = present.all(axis=1)
            partial_values = values[~is_complete]
            partial_present = present[~is_complete]
            for extrema, ufunc in ((minima, np.fmin), (maxima, np.fmax)):
                ufunc(
                    extrema,
                    ufunc.reduce(values[is_complete], initial=np.nan)[:, None],
                    out=extrema,
                )
                for j in range(num_cols):
                    partial_extrema = ufunc.reduce(
                        partial_values[partial_present[:, j]], initial=np.nan
                    )
                    extrema[:, j] = ufunc(extrema[:, j], partial_extrema)

        a, b = np.triu_indices(num_cols, 1)
        (pair_ids,) = np.nonzero(n[a, b])
        ab = (a[pair_ids], b[pair_ids])
        ba = (b[pair_ids], a[pair_ids])
        offsets = sums / np.maximum(n, 1)
        means = origin[:, None] + offsets
        second_moments = square_sums - sums * offsets
        comoments = product_sums - sums * offsets.T
        marginal_stats = [
            matrix[indices]
            for matrix in (means, second_moments, minima, maxima)
            for indices in (ab, ba)
        ]
        columns = [n[ab], comoments[ab], *marginal_stats]
        yield pa.record_batch(
            [pair_ids.astype(np.int32), *columns], names=["pair", *stat_names]
        )

    return features_df.mapInArrow(
        summarize_partition,
        ", ".join(["pair int", *(f"{c} double" for c in stat_names)]),
    )
