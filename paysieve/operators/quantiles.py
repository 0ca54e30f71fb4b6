"""Exact quantiles and box plot statistics that, unlike ``percentile``, don't buffer a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.numeric import finite, sum_or_zero
from paysieve.operators.joins import Lookup
from paysieve.operators.ordered import RangeSlices

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute ``value_count`` and linearly interpolated quantiles of the finite values of ``column`` per key.

    ``weight`` optionally names a column of frequency weights; by default each row counts once.

    Uses selection instead of a full sort. Per-slice counts identify which slices of the value range contain the
    target ranks, and only the distinct values in those slices are shuffled.
    """
    values_df = _filter_finite_values(df, keys, column, weight)
    sliced_df = RangeSlices(values_df, [*keys, "value"]).assign(values_df, "slice")

    key_window = Window.partitionBy(*keys)
    positions = [
        (F.col("value_count") - 1) * probability
        for probability in probabilities.values()
    ]
    target_ranks = F.array(
        *(
            round_fn(position)
            for position in positions
            for round_fn in (F.floor, F.ceil)
        )
    )
    target_slices_df = (
        sliced_df.groupBy(*keys, "slice")
        .agg(F.sum("weight").alias("count"))
        .withColumn("value_count", F.sum("count").over(key_window))
        .withColumn(
            "first_rank",
            F.sum("count").over(key_window.orderBy("slice")) - F.col("count"),
        )
        .filter(F.exists(target_ranks, _contains_rank))
        .drop("count")
    )

    cumulative_window = Window.partitionBy(*keys, "slice").orderBy("value")
    ranked_df = (
        Lookup(target_slices_df, [*keys, "slice"])
        .attach_to(sliced_df, "inner")
        .groupBy(*keys, "slice", "value_count", "first_rank", "value")
        .agg(F.sum("weight").alias("count"))
        .withColumn(
            "first_rank",
            F.col("first_rank")
            + F.sum("count").over(cumulative_window)
            - F.col("count"),
        )
    )
    quantiles = (
        _interpolate_quantile(position).alias(name)
        for name, position in zip(probabilities, positions)
    )
    return ranked_df.groupBy(*keys, "value_count").agg(*quantiles)


def compute_box_stats(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of the finite values of ``column`` per key.

    Each whisker extends to the most extreme value within 1.5 * IQR of the box and never ends inside the box.
    """
    quartiles = Lookup(
        compute_exact_quantiles(df, keys, column, QUARTILES, weight), keys
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    max_whisker_length = (q3 - q1) * WHISKER_IQR_MULTIPLIER
    is_low_outlier = value < q1 - max_whisker_length
    is_high_outlier = value > q3 + max_whisker_length
    return (
        quartiles.attach_to(_filter_finite_values(df, keys, column, weight))
        .groupBy(*keys, "value_count", *QUARTILES)
        .agg(
            F.least(F.min(F.when(~is_low_outlier, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(~is_high_outlier, value)), q3).alias(
                "whisker_high"
            ),
            sum_or_zero(
                F.when(is_low_outlier | is_high_outlier, F.col("weight"))
            ).alias("outliers"),
        )
    )


def _filter_finite_values(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None
) -> DataFrame:
    exprs = [
        F.col(column).cast("double").alias("value"),
        (F.col(weight) if weight else F.lit(1)).alias("weight"),
    ]
    return df.filter(finite(column).isNotNull()).select(*keys, *exprs)


def _contains_rank(rank: Column) -> Column:
    """Return whether ``rank`` is in the range ``[first_rank, first_rank + count)``."""
    return (rank >= F.col("first_rank")) & (rank < F.col("first_rank") + F.col("count"))


def _interpolate_quantile(position: Column) -> Column:
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("value")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("value")))
    weight = position - F.floor(position)
    return F.when(weight == 0.5, (lower + upper) / 2).otherwise(
        lower + (upper - lower) * weight
    )
