"""Compare the card, bank and combined datasets side by side, with one row per metric."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.feeds import FEEDS
from paysieve.functions.display import count_text, money_text, percent_text
from paysieve.functions.numeric import percent, sum_or_zero
from paysieve.operators.frames import explode_variants, union_all, with_placeholders
from paysieve.operators.quantiles import compute_exact_quantiles
from paysieve.operators.summaries import (
    COMBINED,
    DATASETS,
    overall_metric_aggregates,
    explode_datasets,
)

_COLUMN_NAMES = {**{feed.tag: feed.name for feed in FEEDS}, COMBINED: "combined"}


def compute_feed_fraud_rates(totals_df: DataFrame) -> DataFrame:
    """Compute each feed's fraud rate as a percentage of all its rows, so unlabelled rows lower the rate."""
    aggregates = overall_metric_aggregates()
    feeds_df = with_placeholders(totals_df, "data_source", [feed.tag for feed in FEEDS])
    return feeds_df.groupBy("data_source").agg(
        aggregates["transaction_count"].alias("row_count"),
        sum_or_zero(
            F.when(F.col("is_fraud").isNull(), F.col("transaction_count"))
        ).alias("unlabelled"),
        aggregates["fraud_count"].alias("fraud_count"),
        percent(aggregates["fraud_count"], aggregates["transaction_count"]).alias(
            "fraud_rate"
        ),
    )


def compare_as_numbers(totals_df: DataFrame) -> DataFrame:
    """Return each dataset's counts, fraud rate and mean, minimum and maximum amount as unrounded numbers."""
    # Keys are the row labels, in display order.
    metrics = {
        "Total Transactions": "transaction_count",
        "Fraud Transactions": "fraud_count",
        "Fraud Rate (%)": "fraud_rate",
        "Avg Amount": "avg_amount",
        "Min Amount": "min_amount",
        "Max Amount": "max_amount",
    }
    metrics_df = _aggregate_dataset_metrics(explode_datasets(totals_df))
    return _transpose_metrics(
        metrics_df,
        {label: F.col(name).cast("double") for label, name in metrics.items()},
    )


def compare_as_text(amount_counts_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Return each dataset's counts, fraud rate and mean, exact median and maximum amount as formatted strings.

    ``amount_counts_df`` is the output of ``count_by_amount``.
    """
    medians_df = compute_exact_quantiles(
        explode_datasets(amount_counts_df),
        ["dataset"],
        "transaction_amount",
        {"median": 0.5},
        "row_count",
    )
    metrics_df = _aggregate_dataset_metrics(
        union_all([explode_datasets(totals_df), medians_df]),
        F.max("median").alias("median"),
    )
    # Keys are the row labels, in display order.
    metrics = {
        "Total Transactions": count_text(F.col("transaction_count")),
        "Fraud Transactions": count_text(F.col("fraud_count")),
        "Fraud Rate (%)": percent_text(F.col("fraud_rate")),
        "Avg Amount ($)": money_text(F.col("avg_amount")),
        "Median Amount ($)": money_text(F.col("median")),
        "Max Amount ($)": money_text(F.col("max_amount")),
    }
    return _transpose_metrics(metrics_df, metrics)


def _aggregate_dataset_metrics(
    totals_df: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    aggregates = (
        expr.alias(name) for name, expr in overall_metric_aggregates().items()
    )
    return (
        with_placeholders(totals_df, "dataset", DATASETS)
        .groupBy("dataset")
        .agg(*aggregates, *extra_aggregates)
    )


def _transpose_metrics(
    metrics_df: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    """Transpose one row per dataset into one row per metric."""
    metric_rows = (
        {"position": F.lit(position), "metric": F.lit(label), "cell": value}
        for position, (label, value) in enumerate(metrics.items(), start=1)
    )
    dataset_cols = (
        F.max(F.when(F.col("dataset") == dataset, F.col("cell"))).alias(name)
        for dataset, name in _COLUMN_NAMES.items()
    )
    return (
        metrics_df.select("dataset", explode_variants(*metric_rows))
        .groupBy("position", "metric")
        .agg(*dataset_cols)
    )
