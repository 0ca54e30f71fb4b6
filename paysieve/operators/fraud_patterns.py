"""Fraud distribution by amount and payment type, and precision and recall of simple detection rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.numeric import decimal_exponent, finite, percent, sum_or_zero
from paysieve.functions.payments import is_fraud, is_labelled
from paysieve.functions.times import utc_date
from paysieve.operators.frames import explode_variants, with_placeholders
from paysieve.operators.joins import null_safe_join
from paysieve.operators.ordered import with_running_sums
from paysieve.operators.trends import fraud_count_aggregates


def compute_amount_log_histogram(df: DataFrame) -> DataFrame:
    """Compute row count and fraud rate per source and log10 amount bin, plus missing, negative and zero bins."""
    amount = finite("transaction_amount")
    band = (
        F.when(amount > 0, "positive")
        .when(amount < 0, "negative")
        .when(amount == 0, "zero")
        .otherwise("missing")
    )
    exponent = F.when(amount > 0, decimal_exponent(amount))
    source_row_count = F.sum("transaction_count").over(
        Window.partitionBy("data_source")
    )
    bins_df = df.groupBy(
        "data_source", band.alias("band"), exponent.alias("decade")
    ).agg(*fraud_count_aggregates())
    return bins_df.withColumn("pct", percent("transaction_count", source_row_count))


def largest_frauds(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` frauds by amount per source and processing date, with their percentage of the daily loss.

    The loss is aggregated separately from the ranking so Spark can keep only each partition's top rows before the shuffle.
    """
    group_keys = ["data_source", "processed_date"]
    frauds_df = df.filter(is_fraud() & (finite("transaction_amount") > 0)).select(
        "data_source",
        utc_date("processed_timestamp").alias("processed_date"),
        "id",
        "transaction_amount",
    )
    daily_loss_df = frauds_df.groupBy(*group_keys).agg(
        F.sum("transaction_amount").alias("loss")
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("transaction_amount"), "id")
    )
    top_frauds_df = frauds_df.withColumn("position", rank).filter(
        F.col("position") <= top_n
    )
    return null_safe_join(top_frauds_df, daily_loss_df, group_keys, "inner").select(
        *group_keys,
        "position",
        "id",
        "transaction_amount",
        percent("transaction_amount", "loss").alias("loss_pct"),
    )


def evaluate_fraud_flag(bank_df: DataFrame) -> DataFrame:
    """Compute fraud counts and the precision and recall of the bank's fraud flag, per payment type and overall."""
    is_flagged = F.col("is_flagged").eqNullSafe(1)
    metrics = {
        "transaction_count": F.count("*"),
        "fraud_count": F.count_if(is_fraud()),
        "flagged_count": F.count_if(is_flagged),
        "caught_count": F.count_if(is_fraud() & is_flagged),
        "missed_amount": F.sum(F.when(is_fraud() & ~is_flagged, finite("amount"))),
    }
    by_type_df = bank_df.groupBy("pay_type").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    rollup_levels = explode_variants(
        {"is_total": F.lit(False), "pay_type": "pay_type"},
        {"is_total": F.lit(True), "pay_type": F.lit(None)},
    )
    return (
        with_placeholders(
            by_type_df.select(rollup_levels, *metrics), "is_total", [True]
        )
        .groupBy("is_total", "pay_type")
        .agg(*(sum_or_zero(name).alias(name) for name in metrics))
        .select(
            "is_total",
            "pay_type",
            "transaction_count",
            "fraud_count",
            "flagged_count",
            "caught_count",
            percent("fraud_count", "transaction_count").alias("fraud_rate"),
            F.try_divide("caught_count", "flagged_count").alias("flag_precision"),
            F.try_divide("caught_count", "fraud_count").alias("flag_recall"),
            "missed_amount",
        )
    )


def amount_threshold_curve(feeds_df: DataFrame) -> DataFrame:
    """Compute the exact precision-recall curve per source, using each fraud amount as an inclusive alert threshold."""
    amounts_df = feeds_df.filter(is_labelled()).withColumn(
        "threshold", finite("transaction_amount")
    )
    amounts_df = amounts_df.filter(F.col("threshold").isNotNull())
    counts_df = amounts_df.groupBy("data_source", "threshold").agg(
        F.count("*").alias("rows"), F.count_if(is_fraud()).alias("frauds")
    )
    alert_count = F.col("rows_total") - F.col("rows_before")
    true_positives = F.col("frauds_total") - F.col("frauds_before")
    return (
        with_running_sums(
            counts_df,
            ["data_source"],
            ["threshold"],
            ["rows", "frauds"],
            like=amounts_df,
        )
        .filter(F.col("frauds") > 0)
        .select(
            "data_source",
            "threshold",
            alert_count.alias("alert_count"),
            true_positives.alias("caught_count"),
            (true_positives / alert_count).alias("alert_precision"),
            (true_positives / F.col("frauds_total")).alias("alert_recall"),
        )
    )
