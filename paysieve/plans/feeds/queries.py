"""Sample, compare, profile and analyse the ``card_feed`` and ``bank_feed`` tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paysieve.feeds import CARD, CARD_FEATURES, FEEDS, Feed
from paysieve.functions.numeric import finite
from paysieve.functions.times import SECONDS_PER_DAY
from paysieve.jobs.reporting import write_comparison_report
from paysieve.operators import (
    comparison,
    feature_stats,
    feed_audits,
    fraud_patterns,
    messages,
    sampling,
    standardize,
    trends,
)
from paysieve.operators.frames import union_all, union_labelled
from paysieve.operators.summaries import aggregate_totals
from paysieve.sources.reports import ReportFolder, utc_today
from paysieve.sources.tables import read_table
from paysieve.workspace import new_working_folder

_CARD_NUMERIC_COLUMNS = (*CARD_FEATURES, "amount")
_SOURCE_FIRST_COLUMNS = (
    "data_source",
    "record_id",
    "transaction_time",
    "transaction_amount",
    "is_fraud",
)


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both feeds into one table with the standard schema."""
    return standardize.union_feeds(*_read_feeds(spark, data_dir)).select(
        *_SOURCE_FIRST_COLUMNS
    )


def capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of each feed, capped at 1,000 rows per feed."""
    sample_dfs = (
        sampling.capped_sample(
            standardize.standardize_feed(_feed(spark, data_dir, feed), feed)
        )
        for feed in FEEDS
    )
    return union_all(sample_dfs).select(*_SOURCE_FIRST_COLUMNS)


def capped_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card feed's first 50,000 rows in the standard schema."""
    return sampling.capped_prefix(
        standardize.standardize_feed(_feed(spark, data_dir, CARD), CARD)
    )


def feed_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's fraud rate over all rows, without sampling."""
    return comparison.compute_feed_fraud_rates(
        aggregate_totals(union_feeds(spark, data_dir))
    )


def compare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feeds' key metrics side by side as numeric values."""
    return comparison.compare_as_numbers(aggregate_totals(union_feeds(spark, data_dir)))


def feed_comparison_report(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Write the feed comparison report and return the key metrics side by side, formatted for display."""
    report_folder = ReportFolder(spark, new_working_folder(spark, "reports"))
    return write_comparison_report(
        *_read_feeds(spark, data_dir), report_folder, run_date or utc_today()
    )["feed_comparison"]


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, distinct values and range of every column in both feeds."""
    tables = {
        feed.table: _feed(spark, data_dir, feed).drop("record_id") for feed in FEEDS
    }
    profiles = {name: feed_audits.profile_columns(df) for name, df in tables.items()}
    return union_labelled("table_name", profiles)


def repeated_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments in each feed and the amount by which they inflate its total."""
    duplicates_by_source = {
        feed.tag: feed_audits.find_duplicate_rows(_feed(spark, data_dir, feed), feed)
        for feed in FEEDS
    }
    return union_labelled("data_source", duplicates_by_source)


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving payments, more than an hour behind the latest event time already seen in their feed."""
    return feed_audits.find_late_rows(union_feeds(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize both loaded feeds as source-tagged JSON message bodies for a topic."""
    return union_all(
        messages.encode_messages(_feed(spark, data_dir, feed), feed) for feed in FEEDS
    )


def hourly_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's fraud metrics by hour of day."""
    return trends.compute_hourly_fraud_profile(union_feeds(spark, data_dir))


def flag_quality_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down bank fraud by payment type and measure the recall of the bank's own fraud flag."""
    return fraud_patterns.evaluate_fraud_flag(read_table(spark, data_dir, "bank_feed"))


def amount_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every possible amount threshold, per feed."""
    return fraud_patterns.amount_threshold_curve(union_feeds(spark, data_dir))


def card_feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each individual card feature separates fraud from non-fraud payments."""
    return feature_stats.compute_class_separation(
        _feed(spark, data_dir, CARD), _CARD_NUMERIC_COLUMNS
    )


def card_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the card features, the amount and the label."""
    return feature_stats.compute_correlations(
        _feed(spark, data_dir, CARD), (*_CARD_NUMERIC_COLUMNS, "is_fraud")
    )


def card_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each card feature's distribution drift, using the feed's first day as the baseline."""
    return feature_stats.compute_drift(
        _feed(spark, data_dir, CARD),
        _CARD_NUMERIC_COLUMNS,
        finite("elapsed_s") < SECONDS_PER_DAY,
    )


def _feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_table(spark, data_dir, feed.table)


def _read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [_feed(spark, data_dir, feed) for feed in FEEDS]
