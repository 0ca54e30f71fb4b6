"""Consumers, live tables and alerts that read the ``topic_messages`` table as a stream."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.frames import union_all, union_labelled
from paysieve.operators.summaries import aggregate_totals
from paysieve.schemas import LABEL_AND_SOURCE, MESSAGE_KEY, STANDARD_COLUMNS
from paysieve.sources.pacing import CountLimitedTopic, DateBatchedTopic
from paysieve.sources.store import ParquetStore
from paysieve.sources.tables import read_table, table_path
from paysieve.sources.topics import FolderTopic
from paysieve.streaming import alerts, consumers, live_tables
from paysieve.streaming.recovery import consume_until_failure
from paysieve.workspace import new_working_folder

_COUNT_AND_TOTAL_COLUMNS = ("transaction_count", "total_amount")


def consume_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into an empty store and return the detail table's standard columns."""
    store = _create_store(spark)
    consumers.consume(_open_topic(data_dir), store)
    return store.transactions().select(*STANDARD_COLUMNS)


def consume_batch_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic with one micro-batch per send date and return the summary table."""
    store = _create_store(spark)
    consumers.consume(DateBatchedTopic(_open_topic(data_dir).path), store)
    return store.summaries().select(
        "batch_id", *LABEL_AND_SOURCE, *_COUNT_AND_TOTAL_COLUMNS
    )


def consume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure between the consumer's two writes, restart it twice and return both tables' totals."""
    topic = CountLimitedTopic(
        _open_topic(data_dir).path, _compute_batch_size(spark, data_dir, parts=3)
    )
    store_dir = new_working_folder(spark, "store")
    consume_until_failure(spark, topic, store_dir, complete_batches=1)
    consumers.consume(topic, ParquetStore(spark, store_dir))
    store = ParquetStore(spark, store_dir)
    consumers.consume(topic, store)

    tables = {
        "detail": aggregate_totals(store.transactions()),
        "summary": store.summaries(),
    }
    aliases = {table: [f"{table}_count", f"{table}_total"] for table in tables}
    renamed_dfs = (
        df.withColumnsRenamed(dict(zip(_COUNT_AND_TOTAL_COLUMNS, aliases[table])))
        for table, df in tables.items()
    )
    sum_exprs = (F.sum(name).alias(name) for table in tables for name in aliases[table])
    return union_all(renamed_dfs).groupBy(*LABEL_AND_SOURCE).agg(*sum_exprs)


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one stream to the store and a console monitor, and return the totals for each sink."""
    store = _create_store(spark)
    monitor_totals_df = consumers.consume_and_monitor(_open_topic(data_dir), store)
    totals_by_sink = {
        "store": aggregate_totals(store.transactions()),
        "monitor": monitor_totals_df,
    }
    return union_labelled("sink", totals_by_sink).select(
        "sink", *LABEL_AND_SOURCE, *_COUNT_AND_TOTAL_COLUMNS
    )


def stream_rate_limit(
    spark: SparkSession, data_dir: str, max_messages: int | None = None
) -> DataFrame:
    """Consume ``max_messages`` per batch (default: 1/8 of the topic) and return each message with its batch ID."""
    store = _create_store(spark)
    batch_size = max_messages or _compute_batch_size(spark, data_dir, parts=8)
    consumers.consume(CountLimitedTopic(_open_topic(data_dir).path, batch_size), store)
    return store.traced_transactions().select(
        *MESSAGE_KEY, "transaction_amount", "batch_id"
    )


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store only valid messages and return the quarantined ones with their rejection reason and body size."""
    quarantine_df = consumers.consume_strictly(
        _open_topic(data_dir), _create_store(spark)
    )
    return quarantine_df.select(
        *MESSAGE_KEY, "reason", F.octet_length("body").alias("body_bytes")
    )


def stream_drop_republished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the messages, then return the detail table's standard columns."""
    store = _create_store(spark)
    consumers.consume_first_copies(_open_topic(data_dir), store)
    return store.transactions().select(*STANDARD_COLUMNS)


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every message into the summary of the ``stored_transactions`` table and return the result."""
    transactions_df = read_table(spark, data_dir, "stored_transactions")
    return live_tables.running_totals(
        transactions_df, _open_topic(data_dir), new_working_folder(spark, "totals")
    )


def stream_window_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's volume and fraud rate over a one-hour window sliding every 15 minutes."""
    return live_tables.window_fraud_rates(
        spark, _open_topic(data_dir), new_working_folder(spark, "windows")
    )


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest balance for each customer account."""
    return live_tables.account_balances(
        spark, _open_topic(data_dir), new_working_folder(spark, "balances")
    )


def stream_publish_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each producer's messages by inactivity gap."""
    return live_tables.publish_sessions(
        spark, _open_topic(data_dir), new_working_folder(spark, "sessions")
    )


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for labelled frauds, flagged payments and amounts over ten times the source's stored mean."""
    transactions_df = read_table(spark, data_dir, "stored_transactions")
    return alerts.fraud_alerts(
        transactions_df, _open_topic(data_dir), new_working_folder(spark, "alerts")
    )


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for accounts that send five or more payments within an hour."""
    return alerts.velocity_alerts(
        spark, _open_topic(data_dir), new_working_folder(spark, "alerts")
    )


def stream_cash_out_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for transfers whose recipient withdraws the same amount within six hours."""
    return alerts.cash_out_alerts(
        spark, _open_topic(data_dir), new_working_folder(spark, "alerts")
    )


def _open_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "topic_messages"))


def _compute_batch_size(spark: SparkSession, data_dir: str, parts: int) -> int:
    return max(1, math.ceil(_open_topic(data_dir).read(spark).count() / parts))


def _create_store(spark: SparkSession) -> ParquetStore:
    return ParquetStore(spark, new_working_folder(spark, "store"))
