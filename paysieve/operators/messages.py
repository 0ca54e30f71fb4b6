"""Serialize feed rows to JSON messages and parse messages into typed rows. Supports batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.feeds import BANK, CARD, Feed, Field
from paysieve.functions.json_bodies import parse_fields
from paysieve.functions.numeric import finite, whole_number
from paysieve.operators.frames import with_column_no_pushdown

# Both feeds have an amount and a label, and newer bank messages use bank_amount instead of amount. Each of these
# maps to a separate column in the unified message schema.
_SEPARATE_COLUMNS = {
    "Amount": {"Amount": "card_amount"},
    "Class": {"Class": "card_label"},
    "amount": {"bank_amount": "bank_amount", "amount": "plain_amount"},
    "isFraud": {"isFraud": "bank_label"},
}
MESSAGE_FIELDS: dict[str, Field] = {
    column: replace(field, name=name, column=column)
    for field in (
        *CARD.fields,
        *BANK.fields,
        Field("data_source", "data_source", "string"),
    )
    for name, column in _SEPARATE_COLUMNS.get(
        field.name, {field.name: field.column}
    ).items()
}


def encode_messages(
    df: DataFrame, feed: Feed, extra_fields: Column | None = None
) -> DataFrame:
    """Serialize each feed row to ``body``: a flat UTF-8 JSON object of its fields, nulls included, and the feed tag.

    JSON has no NaN or infinity, so they are encoded as null. Entries of the ``extra_fields`` map are added as fields.
    """
    values = {
        field.name: (finite if field.data_type == "double" else F.col)(field.column)
        for field in feed.fields
    }
    record = F.struct(
        *(value.alias(name) for name, value in values.items()),
        F.lit(feed.tag).alias("data_source"),
    )
    body = F.to_json(record, {"ignoreNullFields": "false"})
    if extra_fields is not None:
        prefix = F.when(
            F.size(extra_fields) > 0,
            F.regexp_replace(F.to_json(extra_fields), r"\}\z", ","),
        ).otherwise("{")
        body = F.concat(prefix, F.substr(body, F.lit(2)))
    return df.select(body.cast("binary").alias("body"))


def decode_messages(
    messages_df: DataFrame, columns: Sequence[str] = tuple(MESSAGE_FIELDS)
) -> DataFrame:
    """Add ``is_readable`` and the requested ``columns`` of ``MESSAGE_FIELDS``; fewer columns are cheaper to parse.

    Missing or invalid fields are null. Numbers must be unquoted, finite JSON numbers, and whole numbers for int fields.
    An invalid value nulls only its own field, while a malformed body nulls every field.
    """
    fields = [MESSAGE_FIELDS[column] for column in dict.fromkeys(columns)]
    record = F.col("_record")
    converters = {"double": finite, "int": whole_number, "string": lambda text: text}
    values = {
        field.column: converters[field.data_type](record[field.column])
        for field in fields
    }
    parsed_df = with_column_no_pushdown(
        messages_df, "_record", parse_fields(F.col("body"), fields)
    )
    return parsed_df.withColumns({"is_readable": record.isNotNull(), **values}).drop(
        "_record"
    )


def decode_feed(messages_df: DataFrame, feed: Feed) -> DataFrame:
    """Decode messages into the feed's own columns and its tag. The inverse of ``encode_messages``."""
    field_to_column = {field.name: column for column, field in MESSAGE_FIELDS.items()}
    column_mapping = {
        field_to_column[field.name]: field.column for field in feed.fields
    }
    decoded_df = decode_messages(messages_df, [*column_mapping, "data_source"])
    return decoded_df.select(
        *(F.col(source).alias(target) for source, target in column_mapping.items()),
        "data_source",
    )
