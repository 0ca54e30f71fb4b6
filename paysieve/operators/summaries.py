"""Build the report tables: counts, rates and amounts by label and source.

``aggregate_totals`` reduces the detail rows to one row per label and source in a single pass. Most tables are derived
from those totals, so their window functions never run over detail rows. Reports with medians start from
``count_by_amount``, from which the totals can be derived, so they also scan the detail table only once. Null labels
and null source tags form their own groups, so the counts add up to the table's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.feeds import FEEDS
from paysieve.functions.numeric import finite, percent, sum_or_zero
from paysieve.functions.payments import LABEL_NAMES, label_name
from paysieve.operators.frames import explode_variants, union_all, with_placeholders
from paysieve.operators.quantiles import compute_box_stats, compute_exact_quantiles
from paysieve.schemas import (
    LABEL_AND_SOURCE,
    TRANSACTIONS_SCHEMA,
    Schema,
    conform_to_schema,
)
from paysieve.workspace import checkpoint

COMBINED = "Combined"
DATASETS = (*(feed.tag for feed in FEEDS), COMBINED)

TOTALS_SCHEMA: Schema = {
    "is_fraud": "int",
    "data_source": "string",
    "transaction_count": "bigint",
    "amount_count": "bigint",
    "total_amount": "double",
    "min_amount": "double",
    "max_amount": "double",
}

# The aggregate function used for each metric when merging partial totals.
TOTALS_MERGE_FUNCTIONS = {
    "transaction_count": F.sum,
    "amount_count": F.sum,
    "total_amount": F.sum,
    "min_amount": F.min,
    "max_amount": F.max,
}


def aggregate_totals(
    transactions: DataFrame, also_by: Sequence[Column] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Compute mergeable totals (``TOTALS_SCHEMA``) per label and source.

    ``also_by`` adds grouping keys and ``also`` adds aggregate expressions.
    """
    amount = finite("transaction_amount")
    return transactions.groupBy(*LABEL_AND_SOURCE, *also_by).agg(
        F.count("*").alias("transaction_count"),
        F.count(amount).alias("amount_count"),
        F.sum(amount).alias("total_amount"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        *also,
    )


def count_by_amount(transactions: DataFrame) -> DataFrame:
    """Eagerly compute the ``row_count`` per label, source and amount. Non-finite amounts become null."""
    grouped = transactions.groupBy(
        *LABEL_AND_SOURCE, finite("transaction_amount").alias("transaction_amount")
    )
    return checkpoint(grouped.agg(F.count("*").alias("row_count")))


def aggregate_totals_from_counts(amount_counts: DataFrame) -> DataFrame:
    """Compute the same totals as ``aggregate_totals`` from the output of ``count_by_amount``."""
    amount = F.col("transaction_amount")
    row_count = F.col("row_count")
    metrics = [
        row_count,
        F.when(amount.isNull(), 0).otherwise(row_count),
        amount * row_count,
        amount,
        amount,
    ]
    return merge_totals(
        amount_counts.select(*LABEL_AND_SOURCE, *metrics).toDF(*TOTALS_SCHEMA)
    )


def merge_totals(*totals: DataFrame) -> DataFrame:
    """Merge partial ``totals`` into one row per label and source."""
    aggregates = (
        merge_fn(name).alias(name) for name, merge_fn in TOTALS_MERGE_FUNCTIONS.items()
    )
    return union_all(totals).groupBy(*LABEL_AND_SOURCE).agg(*aggregates)


def amount_metric_columns() -> list[Column]:
    """Return the transaction count and the total, mean, minimum and maximum amount columns for a totals row."""
    avg_amount = F.try_divide("total_amount", "amount_count").alias("avg_amount")
    return [
        F.col("transaction_count"),
        F.col("total_amount"),
        avg_amount,
        F.col("min_amount"),
        F.col("max_amount"),
    ]


def overall_metric_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that roll totals up into overall metrics.

    The fraud count is the sum of the labels, and the fraud rate is 100 times their mean.
    """
    row_count = F.col("transaction_count")
    fraud_count = sum_or_zero(F.col("is_fraud") * row_count)
    return {
        "transaction_count": sum_or_zero(row_count),
        "fraud_count": fraud_count,
        "fraud_rate": F.try_divide(
            fraud_count, F.sum(F.when(F.col("is_fraud").isNotNull(), row_count))
        )
        * 100,
        "total_amount": sum_or_zero("total_amount"),
        "avg_amount": F.try_divide(F.sum("total_amount"), F.sum("amount_count")),
        "min_amount": F.min("min_amount"),
        "max_amount": F.max("max_amount"),
    }


def explode_datasets(df: DataFrame) -> DataFrame:
    """Emit each row with ``dataset`` set to ``COMBINED``, and again with its source tag if that exactly matches a feed."""
    is_known_source = F.col("data_source").isin(*(feed.tag for feed in FEEDS))
    datasets = F.when(
        is_known_source, F.array(F.lit(COMBINED), "data_source")
    ).otherwise(F.array(F.lit(COMBINED)))
    return df.withColumn("dataset", F.explode(datasets))


def fraud_summary(totals: DataFrame) -> DataFrame:
    """Build the main report table: amount metrics per label and source, with label names, numbered in key order."""
    key_window = Window.orderBy(*map(F.asc_nulls_last, LABEL_AND_SOURCE))
    return totals.select(
        F.row_number().over(key_window).alias("position"),
        "is_fraud",
        label_name("is_fraud").alias("fraud_label"),
        "data_source",
        *amount_metric_columns(),
    )


def select_fraud_totals(totals: DataFrame) -> DataFrame:
    """Select the ``count`` and total amount per label and source."""
    return totals.select(
        *LABEL_AND_SOURCE, F.col("transaction_count").alias("count"), "total_amount"
    )


def compute_headline_metrics(totals: DataFrame) -> DataFrame:
    """Return a single row with the overall and per-feed transaction counts, the fraud count and the fraud rate."""
    metrics = overall_metric_aggregates()
    feed_counts = (
        sum_or_zero(
            F.when(F.col("data_source") == feed.tag, F.col("transaction_count"))
        ).alias(f"{feed.name}_count")
        for feed in FEEDS
    )
    return totals.agg(
        metrics["transaction_count"].alias("transaction_count"),
        *feed_counts,
        metrics["fraud_count"].alias("fraud_count"),
        metrics["fraud_rate"].alias("fraud_rate"),
    )


def class_counts(totals: DataFrame) -> DataFrame:
    """Count the transactions in each of the two classes, reporting 0 for a missing class."""
    class_totals = with_placeholders(
        totals.filter(F.col("is_fraud").isin(*LABEL_NAMES)),
        "is_fraud",
        list(LABEL_NAMES),
    )
    grouped = class_totals.groupBy(
        "is_fraud", label_name("is_fraud").alias("fraud_label")
    )
    return grouped.agg(sum_or_zero("transaction_count").alias("transaction_count"))


def count_by_source_and_class(totals: DataFrame) -> DataFrame:
    """Count each source's transactions per label, ranked by descending count. Both classes appear even if empty."""
    zero_filled_counts = explode_variants(
        {"is_fraud": "is_fraud", "rows": "transaction_count"},
        *({"is_fraud": F.lit(label), "rows": F.lit(0)} for label in LABEL_NAMES),
    )
    source_window = Window.partitionBy("data_source")
    rank_window = source_window.orderBy(
        F.desc("transaction_count"), F.asc_nulls_last("is_fraud")
    )
    return (
        totals.select("data_source", zero_filled_counts)
        .groupBy("data_source", "is_fraud")
        .agg(F.sum("rows").alias("transaction_count"))
        .withColumn(
            "pct",
            percent(
                "transaction_count", F.sum("transaction_count").over(source_window)
            ),
        )
        .withColumn("position", F.row_number().over(rank_window))
    )


def source_shares(totals: DataFrame) -> DataFrame:
    """Return each source's transaction count and percentage of the total, ranked by descending count."""
    rank_window = Window.orderBy(
        F.desc("transaction_count"), F.asc_nulls_last("data_source")
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_count = F.sum("transaction_count").over(unbounded_window)
    return (
        totals.groupBy("data_source")
        .agg(F.sum("transaction_count").alias("transaction_count"))
        .withColumns(
            {
                "pct": percent("transaction_count", total_count),
                "position": F.row_number().over(rank_window),
            }
        )
    )


def mean_amounts(totals: DataFrame) -> DataFrame:
    """Return the mean amount per source and label, with label names."""
    avg_amount = F.try_divide("total_amount", "amount_count")
    fraud_label = label_name("is_fraud").alias("fraud_label")
    return totals.select(
        "data_source", "is_fraud", fraud_label, avg_amount.alias("avg_amount")
    )


def compute_class_medians(amount_counts: DataFrame) -> DataFrame:
    """Compute the count and exact median of the finite amounts per label, from ``count_by_amount`` output."""
    return compute_exact_quantiles(
        amount_counts,
        ["is_fraud"],
        "transaction_amount",
        {"median_amount": 0.5},
        "row_count",
    )


def amount_boxes(amount_counts: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of amounts per label, overall and per feed, from ``count_by_amount`` output."""
    return compute_box_stats(
        explode_datasets(amount_counts),
        ["dataset", "is_fraud"],
        "transaction_amount",
        "row_count",
    )


def build_source_overview(transactions: DataFrame) -> DataFrame:
    """Summarize key metrics, source tags and the processing time range, overall and per feed, including empty feeds."""
    time_range = [
        F.min("processed_timestamp").alias("first"),
        F.max("processed_timestamp").alias("last"),
    ]
    totals = with_placeholders(
        explode_datasets(aggregate_totals(transactions, also=time_range)),
        "dataset",
        DATASETS,
    )
    overview = totals.groupBy("dataset").agg(
        *(metric.alias(name) for name, metric in overall_metric_aggregates().items()),
        F.array_join(F.sort_array(F.collect_set("data_source")), ", ").alias("sources"),
        F.min("first").alias("first_processed"),
        F.max("last").alias("last_processed"),
    )
    return overview.drop("min_amount", "max_amount")


def build_batch_summaries(
    transactions: DataFrame, batch_id: int | None = None
) -> DataFrame:
    """Build the summary table rows, one per processing timestamp, label and source.

    ``transaction_count`` counts only rows with a finite ``transaction_time``. A summary's id is the minimum id of its
    detail rows.
    """
    grouped = conform_to_schema(transactions, TRANSACTIONS_SCHEMA).groupBy(
        "processed_timestamp", *LABEL_AND_SOURCE
    )
    return grouped.agg(
        F.min("id").alias("id"),
        F.sum(finite("transaction_amount")).alias("total_amount"),
        F.count(finite("transaction_time")).alias("transaction_count"),
        F.avg(finite("fraud_score")).alias("avg_fraud_score"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    )
