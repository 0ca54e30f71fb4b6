"""Consumers that standardize the topic's messages and store them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.standardize import (
    rejection_reason,
    add_processed_timestamp,
    standardize,
)
from paysieve.operators.summaries import TOTALS_SCHEMA, aggregate_totals, merge_totals
from paysieve.schemas import MESSAGE_KEY, MESSAGES_SCHEMA, STANDARD_COLUMNS, Schema
from paysieve.sources.batch_tables import AppendTable
from paysieve.sources.store import Store
from paysieve.sources.topics import BatchSource, Topic, Write, build_batch_sink
from paysieve.workspace import cached

QUARANTINE_SCHEMA: Schema = {**MESSAGES_SCHEMA, "reason": "string"}
STORED_COLUMNS = (*MESSAGE_KEY, *STANDARD_COLUMNS, "processed_timestamp")

_DEFAULT_CONSUMER = "consumer"


def consume(source: BatchSource, store: Store) -> None:
    """Store one detail row per message and one summary per micro-batch, resuming from the last checkpoint."""
    store.create()
    source.deliver(
        store.spark,
        _prepare_store_rows,
        _make_store_writer(store, _DEFAULT_CONSUMER),
        store.progress_folder(_DEFAULT_CONSUMER),
    )


def consume_and_monitor(
    topic: Topic, store: Store, num_preview_rows: int = 20
) -> DataFrame:
    """Run the consumer alongside an independent query that prints each micro-batch, and return that query's totals."""
    store.create()
    stream_df = _prepare_store_rows(topic.read_stream(store.spark))
    totals_table = AppendTable(
        store.spark, store.side_folder("monitor_totals"), TOTALS_SCHEMA
    )

    def monitor_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.withColumn("batch_id", F.lit(batch_id)).show(num_preview_rows)
        totals_table.append(aggregate_totals(batch_df), batch_id)

    topic.run(
        build_batch_sink(
            stream_df,
            _make_store_writer(store, _DEFAULT_CONSUMER),
            store.progress_folder(_DEFAULT_CONSUMER),
        ),
        build_batch_sink(
            stream_df.drop(*MESSAGE_KEY),
            monitor_batch,
            store.progress_folder("monitor"),
        ),
    )
    return merge_totals(totals_table.read())


def consume_strictly(source: BatchSource, store: Store) -> DataFrame:
    """Store the messages that need no default values and quarantine the rest.

    Returns the quarantine table, which holds each rejected message unchanged with its rejection reason.
    """
    consumer = "strict-consumer"
    store.create()
    quarantine_table = AppendTable(
        store.spark, store.side_folder("quarantine"), QUARANTINE_SCHEMA
    )
    is_valid = F.col("reason").isNull()

    def validate_messages(messages_df: DataFrame) -> DataFrame:
        validated_df = add_processed_timestamp(standardize(messages_df)).withColumn(
            "reason", rejection_reason()
        )
        return validated_df.select(
            *STORED_COLUMNS,
            "sent_at",
            "reason",
            F.when(~is_valid, F.col("body")).alias("body"),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine_table.append(batch_df.filter(~is_valid), batch_id)
            store.append_batch(
                batch_df.filter(is_valid).select(*STORED_COLUMNS), consumer, batch_id
            )

    source.deliver(
        store.spark, validate_messages, write_batch, store.progress_folder(consumer)
    )
    return quarantine_table.read()


def consume_first_copies(topic: Topic, store: Store) -> None:
    """Deduplicate messages by body, with no time limit, and store the first occurrence. Null bodies are dropped.

    The state holds a SHA-256 digest per body with its first and last batch timestamps; a body is new while the two
    are equal. Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated message doesn't cause skew.
    """
    consumer = "first-copy-consumer"
    store.create()
    deduplicated_df = (
        add_processed_timestamp(
            standardize(
                topic.read_stream(store.spark).filter(F.col("body").isNotNull())
            )
        )
        .groupBy(F.unhex(F.sha2("body", 256)).alias("digest"), *STANDARD_COLUMNS)
        .agg(
            F.min("processed_timestamp").alias("first_seen"),
            F.max("processed_timestamp").alias("last_seen"),
        )
        .filter(F.col("first_seen") == F.col("last_seen"))
        .select(*STANDARD_COLUMNS, F.col("last_seen").alias("processed_timestamp"))
    )
    topic.run(
        build_batch_sink(
            deduplicated_df,
            _make_store_writer(store, consumer),
            store.progress_folder(consumer),
            output_mode="update",
        )
    )


def _prepare_store_rows(messages_df: DataFrame) -> DataFrame:
    return add_processed_timestamp(standardize(messages_df)).select(*STORED_COLUMNS)


def _make_store_writer(store: Store, consumer: str) -> Write:
    return lambda batch_df, batch_id: store.append_batch(batch_df, consumer, batch_id)
