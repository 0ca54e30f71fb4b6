"""Fraud trends: daily, weekly and hour-of-day aggregates, and cumulative report snapshots for past dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.numeric import finite, percent, sum_or_zero
from paysieve.functions.payments import is_fraud
from paysieve.functions.times import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    date_stamp,
    utc_date,
    utc_week_start,
)
from paysieve.operators.standardize import seconds_since_start
from paysieve.operators.summaries import (
    TOTALS_MERGE_FUNCTIONS,
    amount_metric_columns,
    aggregate_totals,
)
from paysieve.schemas import LABEL_AND_SOURCE
from paysieve.workspace import checkpoint


def fraud_count_aggregates() -> list[Column]:
    """Return aggregate expressions for the transaction count, fraud count and fraud rate (as a percentage)."""
    transaction_count = F.count("*")
    fraud_count = F.count_if(is_fraud())
    return [
        transaction_count.alias("transaction_count"),
        fraud_count.alias("fraud_count"),
        percent(fraud_count, transaction_count).alias("fraud_rate"),
    ]


def daily_fraud_trend(transactions_df: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute the fraud rate per source and processing date, and its ``lift`` over the preceding ``baseline_days``."""
    date_window = Window.partitionBy("data_source").orderBy(
        F.unix_date("processed_date")
    )
    baseline_window = date_window.rangeBetween(-baseline_days, -1)
    baseline_rate = percent(
        F.sum("fraud_count").over(baseline_window),
        F.sum("transaction_count").over(baseline_window),
    )
    return (
        transactions_df.filter(F.col("processed_timestamp").isNotNull())
        .groupBy("data_source", utc_date("processed_timestamp").alias("processed_date"))
        .agg(*fraud_count_aggregates())
        .withColumn("baseline_rate", baseline_rate)
        .withColumn("lift", F.try_divide("fraud_rate", "baseline_rate"))
    )


def compute_hourly_fraud_profile(feeds_df: DataFrame) -> DataFrame:
    """Aggregate standardized feeds by source and hour of day, assuming each feed starts at midnight."""
    elapsed_hours = seconds_since_start() / SECONDS_PER_HOUR
    hour_of_day = F.pmod(
        F.floor(elapsed_hours % HOURS_PER_DAY), F.lit(HOURS_PER_DAY)
    ).cast("int")
    return feeds_df.groupBy("data_source", hour_of_day.alias("hour_of_day")).agg(
        *fraud_count_aggregates(),
        sum_or_zero("transaction_amount").alias("total_amount"),
        sum_or_zero(F.when(is_fraud(), F.col("transaction_amount"))).alias(
            "fraud_amount"
        ),
    )


def compute_weekly_rollup(summaries_df: DataFrame) -> DataFrame:
    """Roll up the summary table by week and source, deduplicating rows that differ only in ``id``."""
    finite_columns = {
        name: finite(name) for name in ("total_amount", "avg_fraud_score")
    }
    deduplicated_df = summaries_df.drop("id").withColumns(finite_columns).distinct()
    weekly_df = deduplicated_df.groupBy(
        utc_week_start("processed_timestamp").alias("week_start"), "data_source"
    ).agg(
        sum_or_zero("transaction_count").alias("transaction_count"),
        sum_or_zero("total_amount").alias("total_amount"),
        sum_or_zero(F.when(is_fraud(), F.col("transaction_count"))).alias(
            "fraud_count"
        ),
        sum_or_zero(F.when(is_fraud(), F.col("total_amount"))).alias("fraud_amount"),
    )
    return weekly_df.withColumn(
        "fraud_rate", percent("fraud_count", "transaction_count")
    )


def compute_cumulative_summaries(transactions_df: DataFrame) -> DataFrame:
    """Compute an end-of-day summary snapshot for every date from the first processing date to the last.

    The detail table is scanned once: running totals are forward-filled until each group's next day with data.
    """
    timestamped_df = transactions_df.filter(F.col("processed_timestamp").isNotNull())
    daily_df = checkpoint(
        aggregate_totals(
            timestamped_df, also_by=[utc_date("processed_timestamp").alias("day")]
        )
    )
    cumulative_window = Window.partitionBy(*LABEL_AND_SOURCE).orderBy("day")
    cumulative_df = daily_df.withColumns(
        {
            **{
                name: merge_func(name).over(cumulative_window)
                for name, merge_func in TOTALS_MERGE_FUNCTIONS.items()
            },
            "next_day": F.lead("day").over(cumulative_window),
        }
    )
    last_day = F.coalesce(
        F.date_sub("next_day", 1), daily_df.agg(F.max("day")).scalar()
    )
    snapshots_df = cumulative_df.withColumn("last_day", last_day).withColumn(
        "day", F.explode(F.sequence("day", "last_day"))
    )
    return snapshots_df.select(
        date_stamp("day").alias("report_date"),
        *LABEL_AND_SOURCE,
        *amount_metric_columns(),
    )
