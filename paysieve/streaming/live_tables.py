"""Streaming aggregate tables. Each job stores its table and checkpoint under ``folder`` and returns the table.

Messages can arrive days late and must still be counted, so no watermark is set. Even so, state does not grow with
message volume: it has one row per time bucket and source, or one per account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.functions.numeric import floor_divide
from paysieve.functions.payments import is_customer, is_fraud
from paysieve.functions.times import MICROS_PER_MINUTE
from paysieve.operators.frames import explode_variants
from paysieve.operators.messages import decode_messages
from paysieve.operators.standardize import standardize
from paysieve.operators.summaries import (
    TOTALS_SCHEMA,
    amount_metric_columns,
    aggregate_totals,
    merge_totals,
)
from paysieve.operators.trends import fraud_count_aggregates
from paysieve.schemas import LABEL_AND_SOURCE, MESSAGE_KEY, Schema
from paysieve.sources.batch_tables import KeyedTable
from paysieve.sources.topics import BatchSource, Topic, build_batch_sink

SESSIONS_SCHEMA: Schema = {
    "data_source": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "message_count": "bigint",
    "fraud_count": "bigint",
    "total_amount": "double",
}


def running_totals(
    transactions_df: DataFrame, source: BatchSource, folder: str
) -> DataFrame:
    """Maintain the report's summary table, initialized from ``transactions_df`` and updated with each micro-batch."""
    spark = transactions_df.sparkSession
    table = KeyedTable(spark, f"{folder}/table", TOTALS_SCHEMA, LABEL_AND_SOURCE)
    if not table.exists():
        table.replace(aggregate_totals(transactions_df), version=0)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        table.replace(
            merge_totals(table.read(before=version), aggregate_totals(batch_df)),
            version,
        )

    def extract_amounts(messages_df: DataFrame) -> DataFrame:
        return standardize(messages_df).select(*LABEL_AND_SOURCE, "transaction_amount")

    source.deliver(spark, extract_amounts, merge_batch, f"{folder}/progress")
    return table.read().select(*LABEL_AND_SOURCE, *amount_metric_columns())


def window_fraud_rates(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    length: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Maintain volume and fraud rate per source in sliding ``sent_at`` windows. Late messages update past windows."""
    windowed_df = (
        standardize(topic.read_stream(spark))
        .groupBy(F.window("sent_at", length, slide_duration), "data_source")
        .agg(
            *fraud_count_aggregates(), F.sum("transaction_amount").alias("total_amount")
        )
        .select(F.col("window.start").alias("window_start"), "*")
        .drop("window")
    )
    return _upsert_streaming_aggregate(
        windowed_df, ["window_start", "data_source"], topic, folder
    )


def account_balances(spark: SparkSession, topic: Topic, folder: str) -> DataFrame:
    """Maintain each customer's latest reported balance, determined by payment ``step`` rather than arrival order."""
    exploded_parties = explode_variants(
        {
            "is_recipient": F.lit(False),
            "account": "name_orig",
            "balance": "new_balance_orig",
        },
        {
            "is_recipient": F.lit(True),
            "account": "name_dest",
            "balance": "new_balance_dest",
        },
    )
    fields = ["step", "name_orig", "new_balance_orig", "name_dest", "new_balance_dest"]
    balance_struct = F.struct(
        "step", "sent_at", *MESSAGE_KEY, "is_recipient", "balance"
    )
    balances_df = (
        decode_messages(topic.read_stream(spark), fields)
        .select("step", "sent_at", *MESSAGE_KEY, exploded_parties)
        .filter(
            F.col("step").isNotNull()
            & F.col("balance").isNotNull()
            & is_customer("account")
        )
        .groupBy("account")
        .agg(F.max(balance_struct).alias("latest"), F.count("*").alias("report_count"))
        .select("account", "latest.balance", "latest.step", "report_count")
    )
    return _upsert_streaming_aggregate(balances_df, ["account"], topic, folder)


def publish_sessions(
    spark: SparkSession, topic: Topic, folder: str, max_gap_minutes: int = 10
) -> DataFrame:
    """Sessionize each source's messages, splitting on inactivity gaps longer than ``max_gap_minutes``.

    ``session_window`` would sort all of a source's messages in one task. Instead, the stream pre-aggregates into time
    buckets of ``max_gap_minutes``, which are too short to contain a session boundary, and merges them into sessions.
    """
    max_gap_micros = max_gap_minutes * MICROS_PER_MINUTE
    buckets_df = (
        standardize(topic.read_stream(spark))
        .groupBy(
            "data_source",
            floor_divide(F.unix_micros("sent_at"), max_gap_micros).alias("slot"),
        )
        .agg(
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            F.count("*").alias("message_count"),
            F.count_if(is_fraud()).alias("fraud_count"),
            F.sum("transaction_amount").alias("total_amount"),
        )
    )
    buckets_table = KeyedTable(
        spark, f"{folder}/slots", dict(buckets_df.dtypes), ["data_source", "slot"]
    )
    sessions_table = KeyedTable(
        spark, f"{folder}/table", SESSIONS_SCHEMA, ["data_source", "session_start"]
    )

    def write_batch(updated_buckets_df: DataFrame, batch_id: int) -> None:
        buckets_table.upsert(updated_buckets_df, batch_id)
        sessions_table.replace(
            _sessionize(buckets_table.read(), max_gap_micros), batch_id
        )

    topic.run(
        build_batch_sink(
            buckets_df, write_batch, f"{folder}/progress", output_mode="update"
        )
    )
    return sessions_table.read()


def _sessionize(buckets_df: DataFrame, max_gap_micros: int) -> DataFrame:
    source_window = Window.partitionBy("data_source").orderBy("slot")
    gap = F.unix_micros("first_sent") - F.unix_micros(
        F.lag("last_sent").over(source_window)
    )
    return (
        buckets_df.withColumn("follows_silence", gap > max_gap_micros)
        .withColumn("session", F.count_if("follows_silence").over(source_window))
        .groupBy("data_source", "session")
        .agg(
            F.min("first_sent").alias("session_start"),
            F.max("last_sent").alias("session_end"),
            *(
                F.sum(name).alias(name)
                for name in ("message_count", "fraud_count", "total_amount")
            ),
        )
        .drop("session")
    )


def _upsert_streaming_aggregate(
    aggregated_df: DataFrame, keys: Sequence[str], topic: Topic, folder: str
) -> DataFrame:
    """Run a streaming aggregation and upsert the groups that each micro-batch changes."""
    table = KeyedTable(
        aggregated_df.sparkSession, f"{folder}/table", dict(aggregated_df.dtypes), keys
    )
    topic.run(
        build_batch_sink(
            aggregated_df, table.upsert, f"{folder}/progress", output_mode="update"
        )
    )
    return table.read()
