"""Map card and bank payments to a standard schema: time, amount, label and source.

``transaction_time`` keeps each feed's own unit, seconds for cards and hours for the bank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.feeds import BANK, CARD, FEEDS, Feed
from paysieve.functions.numeric import finite
from paysieve.functions.payments import LABEL_NAMES
from paysieve.functions.times import SECONDS_PER_HOUR
from paysieve.operators.messages import decode_messages

# Decoded source columns for each standard column, in order of precedence; the first non-null value is used.
COLUMN_PRECEDENCE = {
    "transaction_time": ("elapsed_s", "step"),
    "transaction_amount": ("card_amount", "bank_amount", "plain_amount"),
    "is_fraud": ("card_label", "bank_label"),
}


def coalesce_source_fields(standard_column: str) -> Column:
    """Return the first non-null decoded source field for a standard column, or null if there is none."""
    return F.coalesce(*COLUMN_PRECEDENCE[standard_column])


def standardize(messages: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Add the standard columns, their decoded source columns and any in ``also`` to batch or streaming messages.

    Missing values default to 0, so every message yields a row. The source tag does not affect which fields are read.
    """
    source_columns = [
        column for columns in COLUMN_PRECEDENCE.values() for column in columns
    ]
    decoded = decode_messages(messages, [*source_columns, "data_source", *also])
    return decoded.withColumns(
        {
            name: F.coalesce(coalesce_source_fields(name), F.lit(0))
            for name in COLUMN_PRECEDENCE
        }
    )


def rejection_reason() -> Column:
    """Return the reason a standardized message fails strict validation, or null if it is valid without defaults."""
    is_known_source = F.coalesce(
        F.col("data_source").isin(*(feed.tag for feed in FEEDS)), F.lit(False)
    )
    return (
        F.when(~F.col("is_readable"), "unreadable")
        .when(~is_known_source, "unknown_source")
        .when(coalesce_source_fields("transaction_amount").isNull(), "no_amount")
        .when(coalesce_source_fields("is_fraud").isNull(), "no_label")
        .when(~coalesce_source_fields("is_fraud").isin(*LABEL_NAMES), "bad_label")
        .when(coalesce_source_fields("transaction_time").isNull(), "no_time")
    )


def add_processed_timestamp(df: DataFrame) -> DataFrame:
    """Add ``processed_timestamp``. On a stream this is the micro-batch timestamp, which is preserved on retry."""
    return df.withColumn("processed_timestamp", F.current_timestamp())


def standardize_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Select ``record_id`` and the standard columns from a loaded feed. Nulls are not replaced with defaults."""
    return df.select(
        "record_id",
        finite(feed.time_column).alias("transaction_time"),
        finite("amount").alias("transaction_amount"),
        "is_fraud",
        F.lit(feed.tag).alias("data_source"),
    )


def union_feeds(card: DataFrame, bank: DataFrame) -> DataFrame:
    """Union the loaded card and bank feeds in the standard schema."""
    return standardize_feed(card, CARD).unionByName(standardize_feed(bank, BANK))


def seconds_since_start() -> Column:
    """Convert a standardized feed row's ``transaction_time`` to elapsed seconds. Bank hours are 1-based."""
    time = F.col("transaction_time")
    return F.when(F.col("data_source") == CARD.tag, time).otherwise(
        (time - 1) * SECONDS_PER_HOUR
    )


def filter_by_source(df: DataFrame, tag: str) -> DataFrame:
    """Return the rows whose ``data_source`` exactly matches ``tag``."""
    return df.filter(F.col("data_source") == tag)
