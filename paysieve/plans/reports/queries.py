"""Summaries, distributions, trends and dated reports for the ``stored_transactions`` table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs import reporting
from paysieve.operators import fraud_patterns, summaries, trends
from paysieve.sources.reports import ReportFolder
from paysieve.sources.tables import read_table
from paysieve.workspace import new_working_folder

# Reports include the run date, so a fixed default keeps these queries deterministic.
DEFAULT_RUN_DATE = date(2024, 3, 25)


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and the total, mean, minimum and maximum amount per label and source."""
    return summaries.fraud_summary(_compute_totals(spark, data_dir))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and per-feed row counts, the fraud count and the fraud rate."""
    return summaries.compute_headline_metrics(_compute_totals(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud and non-fraud payments."""
    return summaries.class_counts(_compute_totals(spark, data_dir))


def source_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by source and class to show each source's class imbalance."""
    return summaries.count_by_source_and_class(_compute_totals(spark, data_dir))


def source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's share of the rows, in descending order."""
    return summaries.source_shares(_compute_totals(spark, data_dir))


def avg_by_source_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount per source and label name."""
    return summaries.mean_amounts(_compute_totals(spark, data_dir))


def median_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median amount per label."""
    return summaries.compute_class_medians(
        summaries.count_by_amount(_read_transactions(spark, data_dir))
    )


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics (quartiles, whiskers, outliers) of amounts by label, overall and per feed."""
    return summaries.amount_boxes(
        summaries.count_by_amount(_read_transactions(spark, data_dir))
    )


def amount_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and fraud rate per source, with amounts binned by order of magnitude."""
    return fraud_patterns.compute_amount_log_histogram(
        _read_transactions(spark, data_dir)
    )


def largest_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest frauds per day and source, with their share of that day's losses."""
    return fraud_patterns.largest_frauds(_read_transactions(spark, data_dir))


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's daily fraud rate with its baseline over the previous seven days."""
    return trends.daily_fraud_trend(_read_transactions(spark, data_dir))


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly metrics per source using only the ``stored_summaries`` table."""
    return trends.compute_weekly_rollup(read_table(spark, data_dir, "stored_summaries"))


def daily_fraud_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the report for ``run_date`` and return its key metrics, one per row."""
    report = reporting.write_daily_report(
        _read_transactions(spark, data_dir), _create_report_folder(spark), run_date
    )
    return reporting.build_report_metrics(report, run_date)


def totals_export(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Export the totals to a date-stamped TSV file and return the rows read back from it."""
    return reporting.export_totals(
        _read_transactions(spark, data_dir), _create_report_folder(spark), run_date
    )


def source_overview_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write and return the overview of stored transactions, overall and per feed."""
    return reporting.write_overview_report(
        _read_transactions(spark, data_dir), _create_report_folder(spark), run_date
    )


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the end-of-day summary snapshot for every past date."""
    return reporting.backfill_summaries(
        _read_transactions(spark, data_dir), _create_report_folder(spark)
    )


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_transactions")


def _compute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.aggregate_totals(_read_transactions(spark, data_dir))


def _create_report_folder(spark: SparkSession) -> ReportFolder:
    return ReportFolder(spark, new_working_folder(spark, "reports"))
