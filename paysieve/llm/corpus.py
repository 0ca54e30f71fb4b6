"""Shared corpus helpers for counting words, deduplicating ids and joining filter results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numeric import sum_or_zero
from paysieve.session import get_broadcast_threshold

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count words, defined as runs of characters other than ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division that stays exact for values beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` value for each id. All rows with a null id are kept.

    Duplicates are detected from the id column alone, and only duplicate rows are aggregated.
    """
    dup_ids = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(F.col("count") > 1)
        .select(key)
    )
    if dup_ids.isEmpty():
        return df
    deduped = (
        df.join(dup_ids, key, "semi")
        .groupBy(key)
        .agg(F.max_by(F.struct("*"), F.struct(order_by)).alias("row"))
    )
    return _exclude_ids(df, dup_ids, key).unionByName(deduped.select("row.*"))


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with one row per non-null id and null texts replaced by the empty string."""
    return deduplicate_by_id(
        docs.select("doc_id", text_or_empty().alias("text")).filter(
            F.col("doc_id").isNotNull()
        )
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate a materialized table's size and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    size_bytes = df.agg(sum_or_zero(F.octet_length(F.to_json(F.struct("*"))))).first()[
        0
    ]
    return (
        F.broadcast(df)
        if size_bytes <= get_broadcast_threshold(df.sparkSession)
        else df.hint("merge")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by id and drop the ids in the materialized table ``excluded``, preserving all columns."""
    return _exclude_ids(
        deduplicate_by_id(docs), broadcast_if_small(excluded.select("doc_id")), "doc_id"
    )


def _exclude_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Anti-join ``df`` with ``ids`` on ``key``, preserving column order."""
    return df.alias("rows").join(
        ids.alias("ids"), F.col(f"rows.{key}") == F.col(f"ids.{key}"), "anti"
    )
