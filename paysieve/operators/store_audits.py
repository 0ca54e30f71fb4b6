"""Audit a store for inconsistencies and duplicates left by interrupted or repeated runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numeric import finite, sum_or_zero
from paysieve.functions.times import utc_date
from paysieve.operators.frames import union_all
from paysieve.operators.joins import Lookup, salted_join
from paysieve.schemas import LABEL_AND_SOURCE, STANDARD_COLUMNS
from paysieve.workspace import checkpoint

# Totals may differ by half a cent, plus the floating-point error from summing doubles in a different order.
ABSOLUTE_TOLERANCE = 0.005
RELATIVE_TOLERANCE = 1e-9

_BATCH_COLUMN = "processed_timestamp"
_ORIGINAL_BATCH_COLUMN = "original_timestamp"
_FINGERPRINT_COLUMNS = ("row_count", "hash_sum")


def reconcile(transactions: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the processing dates, labels and sources for which the summary and detail tables disagree."""
    group_keys = [utc_date(_BATCH_COLUMN).alias("processed_date"), *LABEL_AND_SOURCE]
    detail_metrics = transactions.select(
        *group_keys,
        F.lit(True).alias("is_detail"),
        finite("transaction_time").isNotNull().cast("bigint").alias("detail_count"),
        finite("transaction_amount").alias("detail_total"),
    )
    summary_metrics = summaries.select(
        *group_keys,
        F.lit(False).alias("is_detail"),
        F.col("transaction_count").alias("summary_count"),
        finite("total_amount").alias("summary_total"),
    )
    metric_columns = ["detail_count", "detail_total", "summary_count", "summary_total"]
    tolerance = ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs("detail_total")
    totals_differ = F.abs(F.col("detail_total") - F.col("summary_total")) > tolerance
    status = (
        F.when(F.col("only_detail"), "detail_only")
        .when(~F.col("any_detail"), "summary_only")
        .when(
            (F.col("detail_count") != F.col("summary_count")) | totals_differ,
            "mismatch",
        )
    )
    return (
        union_all([detail_metrics, summary_metrics])
        .groupBy("processed_date", *LABEL_AND_SOURCE)
        .agg(
            F.bool_and("is_detail").alias("only_detail"),
            F.bool_or("is_detail").alias("any_detail"),
            *(sum_or_zero(name).alias(name) for name in metric_columns),
        )
        .select(
            "processed_date", *LABEL_AND_SOURCE, status.alias("status"), *metric_columns
        )
        .filter(F.col("status").isNotNull())
    )


def find_replayed_batches(
    transactions: DataFrame, row_hash: Column | None = None
) -> DataFrame:
    """Find micro-batches that exactly duplicate an earlier batch's payments, each paired with its earliest match.

    A batch is the set of rows with the same processing timestamp. Batches are first grouped by a fingerprint: the row
    count and the sum of ``row_hash``. Each is then compared row by row with only the earliest batch in its group, so a
    hash collision never causes a batch to be dropped. Batches that differ are compared with each other in the same way.
    """
    batch_rows = transactions.filter(F.col(_BATCH_COLUMN).isNotNull()).select(
        _BATCH_COLUMN, *STANDARD_COLUMNS
    )
    row_hash = (
        F.xxhash64(*STANDARD_COLUMNS, *map(F.isnull, STANDARD_COLUMNS))
        if row_hash is None
        else row_hash
    )
    fingerprint = [
        F.count("*").alias("row_count"),
        F.sum(row_hash.cast("decimal(20,0)")).alias("hash_sum"),
    ]
    pending = checkpoint(batch_rows.groupBy(_BATCH_COLUMN).agg(*fingerprint))

    replays = []
    while not replays or not pending.isEmpty():
        earliest = pending.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.min(_BATCH_COLUMN).alias(_ORIGINAL_BATCH_COLUMN),
            F.count("*").alias("alike"),
        )
        candidates = salted_join(
            pending, earliest.filter(F.col("alike") > 1), _FINGERPRINT_COLUMNS, "inner"
        )
        comparisons = checkpoint(
            _compare_with_originals(batch_rows, Lookup(candidates, [_BATCH_COLUMN]))
        )
        replays.append(
            comparisons.filter("is_equal").select(
                _BATCH_COLUMN, _ORIGINAL_BATCH_COLUMN, "row_count"
            )
        )
        pending = comparisons.filter(~F.col("is_equal")).select(
            _BATCH_COLUMN, *_FINGERPRINT_COLUMNS
        )
    return union_all(replays)


def exclude_batches(transactions: DataFrame, batches: DataFrame) -> DataFrame:
    """Return ``transactions`` without the rows whose processing timestamp appears in ``batches``."""
    batch_lookup = Lookup(
        batches.select(_BATCH_COLUMN, F.lit(True).alias("_listed")), [_BATCH_COLUMN]
    )
    return (
        batch_lookup.attach_to(transactions)
        .filter(F.col("_listed").isNull())
        .drop("_listed")
    )


def _compare_with_originals(batch_rows: DataFrame, candidates: Lookup) -> DataFrame:
    """Check whether each candidate batch equals its original.

    Batches of the same size are equal if every payment in one occurs the same number of times in the other.
    """
    payment_counts = checkpoint(
        candidates.attach_to(batch_rows, "inner")
        .groupBy(
            _BATCH_COLUMN,
            _ORIGINAL_BATCH_COLUMN,
            *_FINGERPRINT_COLUMNS,
            F.struct(*STANDARD_COLUMNS).alias("payment"),
        )
        .count()
    )
    is_original = F.col(_BATCH_COLUMN) == F.col(_ORIGINAL_BATCH_COLUMN)
    original_counts = payment_counts.filter(is_original).select(
        _ORIGINAL_BATCH_COLUMN, "payment", F.col("count").alias("original_count")
    )
    return (
        salted_join(
            payment_counts.filter(~is_original),
            original_counts,
            [_ORIGINAL_BATCH_COLUMN, "payment"],
        )
        .groupBy(_BATCH_COLUMN, _ORIGINAL_BATCH_COLUMN, *_FINGERPRINT_COLUMNS)
        .agg(
            F.bool_and(F.col("count").eqNullSafe(F.col("original_count"))).alias(
                "is_equal"
            )
        )
    )
