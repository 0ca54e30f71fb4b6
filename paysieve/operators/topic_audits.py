"""Data quality checks for the topic: silent defaults, schema drift, offset gaps, late messages and lost payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.feeds import BANK
from paysieve.functions.json_bodies import (
    json_type,
    deduplicate_members,
    get_member_text,
    parse_members,
)
from paysieve.functions.numeric import finite
from paysieve.functions.times import MICROS_PER_MINUTE, MICROS_PER_SECOND, utc_date
from paysieve.operators.frames import with_column_no_pushdown
from paysieve.operators.messages import decode_messages
from paysieve.operators.ordered import with_running_maxima
from paysieve.operators.standardize import (
    COLUMN_PRECEDENCE,
    coalesce_source_fields,
    filter_by_source,
    standardize,
)


def audit_default_fills(messages: DataFrame) -> DataFrame:
    """Count the amounts read from each field and the values silently defaulted to 0, per send date and source."""
    amount_field = F.coalesce(
        *(
            F.when(F.col(name).isNotNull(), name)
            for name in COLUMN_PRECEDENCE["transaction_amount"]
        )
    )
    return (
        standardize(messages)
        .groupBy(utc_date("sent_at").alias("sent_date"), "data_source")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(~F.col("is_readable")).alias("unreadable"),
            F.count_if(amount_field == "card_amount").alias("amount_from_card"),
            F.count_if(amount_field == "bank_amount").alias("amount_from_renamed"),
            F.count_if(amount_field == "plain_amount").alias("amount_from_bank"),
            F.count_if(amount_field.isNull()).alias("amount_defaulted"),
            F.count_if(coalesce_source_fields("is_fraud").isNull()).alias(
                "label_defaulted"
            ),
            F.count_if(coalesce_source_fields("transaction_time").isNull()).alias(
                "time_defaulted"
            ),
            F.count_if(F.col("card_label") != F.col("bank_label")).alias(
                "label_conflicts"
            ),
        )
    )


def profile_message_keys(messages: DataFrame) -> DataFrame:
    """Return the message count and the first and last send time per source, top-level JSON key and JSON type."""
    members = F.col("members")
    return (
        with_column_no_pushdown(messages, "members", parse_members(F.col("body")))
        .withColumns(
            {
                "data_source": get_member_text(members, "data_source"),
                "members": deduplicate_members(members),
            }
        )
        .select("sent_at", "data_source", F.inline("members"))
        .groupBy(
            "data_source",
            F.col("key").alias("field_name"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
    )


def audit_offsets(messages: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Report offset gaps and late messages per topic partition.

    Lateness is how far a message's send time lags the latest send time at any earlier offset.
    """
    offsets = messages.select(
        "msg_partition", "msg_offset", F.unix_micros("sent_at").alias("sent")
    )
    lateness = F.greatest(F.col("sent_before") - F.col("sent"), F.lit(0))
    return (
        with_running_maxima(
            offsets, ["msg_partition"], ["msg_offset"], ["msg_offset", "sent"]
        )
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("message_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            (F.max("msg_offset") - F.min("msg_offset") - (F.count("*") - 1)).alias(
                "missing_offsets"
            ),
            F.count_if(F.col("msg_offset") > F.col("msg_offset_before") + 1).alias(
                "gap_count"
            ),
            F.count_if(lateness > late_minutes * MICROS_PER_MINUTE).alias("late_count"),
            (F.max(lateness) / MICROS_PER_SECOND).alias("max_lateness_s"),
        )
    )


def audit_delivery(bank: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile the bank feed with the topic, counting undelivered rows, duplicates and unmatched messages per hour.

    Both sides are counted per distinct payment in one aggregation, which avoids join fan-out on duplicate payments.
    """
    key_columns = ["step", "pay_type", "name_orig", "name_dest"]
    bank_messages = filter_by_source(
        decode_messages(
            messages, [*key_columns, "bank_amount", "plain_amount", "data_source"]
        ),
        BANK.tag,
    )
    combined = bank.select(
        *key_columns, finite("amount").alias("amount"), F.lit(True).alias("in_feed")
    ).unionByName(
        bank_messages.select(
            *key_columns,
            F.coalesce("bank_amount", "plain_amount").alias("amount"),
            F.lit(False).alias("in_feed"),
        )
    )
    feed_count = F.col("rows")
    topic_count = F.col("copies")
    return (
        combined.groupBy(*key_columns, "amount")
        .agg(
            F.count_if("in_feed").alias("rows"),
            F.count_if(~F.col("in_feed")).alias("copies"),
        )
        .groupBy("step")
        .agg(
            F.sum(feed_count).alias("feed_rows"),
            F.sum(topic_count).alias("message_count"),
            F.sum(F.greatest(feed_count - topic_count, F.lit(0))).alias("undelivered"),
            F.sum(
                F.when(
                    (feed_count > 0) & (topic_count > feed_count),
                    topic_count - feed_count,
                ).otherwise(0)
            ).alias("surplus"),
            F.sum(F.when(feed_count == 0, topic_count).otherwise(0)).alias("unmatched"),
        )
    )
