"""Schemas for the topic, the store and the other input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.feeds import FEEDS

Schema = Mapping[str, str]

MESSAGES_SCHEMA: Schema = {
    "msg_offset": "bigint",
    "msg_partition": "bigint",
    "sent_at": "timestamp",
    "body": "binary",
}

# The detail table: one row per payment. The last five columns stay null until a job enriches or scores the table.
TRANSACTIONS_SCHEMA: Schema = {
    "id": "bigint",
    "transaction_time": "double",
    "transaction_amount": "double",
    "is_fraud": "int",
    "data_source": "string",
    "processed_timestamp": "timestamp",
    "processed_hour": "int",
    "processed_day": "int",
    "avg_amount_by_source": "double",
    "amount_to_avg_ratio": "double",
    "fraud_score": "double",
}

# The summary table: one row per micro-batch, label and source.
SUMMARIES_SCHEMA: Schema = {
    "id": "bigint",
    "is_fraud": "int",
    "data_source": "string",
    "total_amount": "double",
    "transaction_count": "bigint",
    "avg_fraud_score": "double",
    "batch_id": "bigint",
    "processed_timestamp": "timestamp",
}

INPUT_TABLE_SCHEMAS: dict[str, Schema] = {
    "feed_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    **{
        feed.table: {
            "record_id": "bigint",
            **{f.column: f.data_type for f in feed.fields},
        }
        for feed in FEEDS
    },
    "topic_messages": MESSAGES_SCHEMA,
    "card_messages": MESSAGES_SCHEMA,
    "stored_transactions": TRANSACTIONS_SCHEMA,
    "stored_summaries": SUMMARIES_SCHEMA,
}

MESSAGE_KEY = ("msg_partition", "msg_offset")
STANDARD_COLUMNS = ("transaction_time", "transaction_amount", "is_fraud", "data_source")
LABEL_AND_SOURCE = ("is_fraud", "data_source")


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string accepted by Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match ``schema``, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (F.col(name) if name in existing_columns else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in schema.items()
        )
    )
