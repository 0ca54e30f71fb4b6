"""Inspect, load and publish the CSV files in the ``feed_lines`` table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paysieve.feeds import BANK, CARD, Feed
from paysieve.jobs import ingest
from paysieve.jobs.daily_run import daily_run
from paysieve.operators import deliveries
from paysieve.operators.messages import decode_feed
from paysieve.sources.loaded_feeds import QUARANTINE_TABLE
from paysieve.sources.reports import ReportFolder, utc_today
from paysieve.sources.store import ParquetStore
from paysieve.sources.tables import read_table
from paysieve.sources.topics import FolderTopic
from paysieve.workspace import new_working_folder


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's rows and columns, and check that it contains all of its feed's fields."""
    return deliveries.profile_files(_read_feed_lines(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual cells of each file's first five rows."""
    return deliveries.preview_files(_read_feed_lines(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from the data."""
    return deliveries.infer_column_types(_read_feed_lines(spark, data_dir))


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the CSV lines to the standard schema, accepting either raw or standard header names."""
    return ingest.standardize_files(
        _read_feed_lines(spark, data_dir), new_working_folder(spark, "rejects")
    )


def load_csv_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into typed tables and return the quarantined lines with their rejection reasons."""
    work_dir = new_working_folder(spark, "feeds")
    ingest.load_feeds(_read_feed_lines(spark, data_dir), work_dir)
    return read_table(spark, work_dir, QUARANTINE_TABLE)


def publish_card_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the card files to a topic and return the messages read back from it."""
    return _publish_feed(spark, data_dir, CARD)


def publish_bank_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bank files to a topic and return the messages read back from it."""
    return _publish_feed(spark, data_dir, BANK)


def feeds_to_summary(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Run the daily pipeline end to end (files, topic, store, report) and return the report's summary table."""
    work_dir = new_working_folder(spark, "daily-run")
    report = daily_run(
        _read_feed_lines(spark, data_dir),
        FolderTopic(f"{work_dir}/topic"),
        ParquetStore(spark, f"{work_dir}/store"),
        ReportFolder(spark, f"{work_dir}/reports"),
        run_date or utc_today(),
    )
    return report["summary"].drop("position", "fraud_label")


def _read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def _publish_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    work_dir = new_working_folder(spark, f"{feed.name}-producer")
    topic = FolderTopic(f"{work_dir}/topic")
    ingest.publish_feeds(
        _read_feed_lines(spark, data_dir), topic, f"{work_dir}/rejects", [feed]
    )
    return decode_feed(topic.read(spark), feed)
