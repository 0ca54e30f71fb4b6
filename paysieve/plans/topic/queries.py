"""Decode and audit the ``topic_messages`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import messages, topic_audits
from paysieve.operators.standardize import standardize
from paysieve.schemas import MESSAGE_KEY, STANDARD_COLUMNS
from paysieve.sources.tables import read_table


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a wide record with the fields of both feeds."""
    decoded_df = messages.decode_messages(_read_messages(spark, data_dir))
    return decoded_df.select(*MESSAGE_KEY, "is_readable", *messages.MESSAGE_FIELDS)


def standardize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the consumer's standardization in batch mode, keeping each message's partition and offset."""
    return standardize(_read_messages(spark, data_dir)).select(
        *MESSAGE_KEY, *STANDARD_COLUMNS
    )


def default_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the origin of standardized values and the number filled with defaults, per day and source."""
    return topic_audits.audit_default_fills(_read_messages(spark, data_dir))


def message_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types sent by each source, including when they were first seen."""
    return topic_audits.profile_message_keys(_read_messages(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and late messages for each topic partition."""
    return topic_audits.audit_offsets(_read_messages(spark, data_dir))


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ``bank_feed`` table with the topic by hour."""
    return topic_audits.audit_delivery(
        read_table(spark, data_dir, "bank_feed"), _read_messages(spark, data_dir)
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")
