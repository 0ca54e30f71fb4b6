"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972), using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer id (``name``). Adjacent
ids are then paired and each pair gets an id in the same way, level by level, until each document has a single id.
Comparisons use content rather than hashes, so two documents get the same content id only if their texts are equal.
Hashes only determine which partition sorts a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.corpus import SPACES, select_document_texts, exclude_documents
from paysieve.operators.frames import union_all, with_column_no_pushdown
from paysieve.operators.joins import salted_join
from paysieve.session import get_shuffle_partitions
from paysieve.workspace import CheckpointFn, checkpoint, scratch_tables

_BUCKETS_PER_TASK = 16
_SAMPLED_ROWS_PER_TASK = 100
_MAX_FREQUENT_VALUES = 10_000


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text`` and return the result as UTF-8 bytes."""
    for space in SPACES:
        text = F.replace(text, F.lit(space))
    return text.cast("binary")


def find_exact_duplicate_groups(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group identical texts, ignoring whitespace, and return ``keep_id``, ``group_size`` and ``kept`` per document.

    Each group keeps the document with the most characters in its original text, breaking ties by smallest id. Null,
    empty and blank texts form a single group. Rows with a null id are dropped, and the greatest text is used for
    duplicate ids. Other columns are ignored. ``block_bytes`` never affects the result.
    """
    with scratch_tables(docs.sparkSession) as checkpoint_fn:
        ids = _compute_content_ids(
            select_document_texts(docs), block_bytes, checkpoint_fn
        )
        groups = ids.groupBy("level", "name").agg(
            F.min_by("doc_id", F.struct(-F.col("characters"), "doc_id")).alias(
                "keep_id"
            ),
            F.count("*").alias("group_size"),
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return checkpoint(
            salted_join(ids, groups, ["level", "name"]).select(
                "doc_id", "keep_id", "group_size", is_kept
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document per group, as chosen by ``find_exact_duplicate_groups``. All rows with a null id are kept."""
    return exclude_documents(
        docs, find_exact_duplicate_groups(docs).filter(~F.col("kept"))
    )


def _compute_content_ids(
    texts: DataFrame, block_bytes: int, checkpoint_fn: CheckpointFn
) -> DataFrame:
    """Compute each document's content id: its final ``name`` and the ``level`` at which it was assigned."""
    sample_size = _SAMPLED_ROWS_PER_TASK * get_shuffle_partitions(texts.sparkSession)

    def sample(df: DataFrame, num_docs: int) -> DataFrame:
        """Sample documents to detect skewed values. This only affects load balancing; every row still gets an id."""
        return df.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(max(num_docs, 1))) < sample_size
        )

    blocks = checkpoint_fn(
        _assign_value_ids(
            _split_into_blocks(texts, block_bytes),
            _split_into_blocks(sample(texts, texts.count()), block_bytes),
        )
    )
    results = []
    while True:
        done = blocks.filter(F.col("width") == 1)
        pending = blocks.filter(F.col("width") > 1)
        results.append(
            done.select(
                "doc_id", "characters", F.lit(len(results)).alias("level"), "name"
            )
        )
        if not (num_docs := pending.filter(F.col("position") == 0).count()):
            return union_all(results)
        blocks = checkpoint_fn(
            _assign_value_ids(
                _pair_adjacent_blocks(pending),
                _pair_adjacent_blocks(sample(pending, num_docs)),
            )
        )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block with its ``position``, bytes (``value``) and the document's block count (``width``)."""
    texts = with_column_no_pushdown(texts, "bytes", remove_whitespace(F.col("text")))
    num_blocks = F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)).cast(
        "int"
    )
    return (
        texts.select(
            "doc_id",
            F.length("text").alias("characters"),
            num_blocks.alias("width"),
            "bytes",
        )
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .withColumn(
            "value",
            F.substring("bytes", F.col("position") * block_bytes + 1, block_bytes),
        )
        .drop("bytes")
    )


def _pair_adjacent_blocks(blocks: DataFrame) -> DataFrame:
    """Build the next level by pairing adjacent block ids into ``value``. A leftover last id is paired with null."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    parent_cols = [
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("position", 1).alias("position"),
    ]
    pair = F.struct(left.alias("left"), right.alias("right"))
    return blocks.groupBy("doc_id", "characters", *parent_cols).agg(pair.alias("value"))


def _assign_value_ids(df: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace ``value`` with an integer id (``name``) that two rows share if and only if their values are equal.

    The id encodes the value's bucket and its dense rank within that bucket. Values that are frequent in ``sample``
    would cause skew, so they get negative ids up front and their rows are distributed evenly with ``value`` nulled out.
    """
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    is_rare = F.col("name").isNull()
    bucket_hash = F.when(is_rare, F.xxhash64("value")).otherwise(
        F.xxhash64("doc_id", "position")
    )
    bucketed = df.join(
        F.broadcast(_find_frequent_values(sample)), "value", "left"
    ).withColumns(
        {
            "bucket": F.pmod(bucket_hash, F.lit(num_buckets)),
            "value": F.when(is_rare, F.col("value")),
        }
    )
    rank = (
        F.dense_rank()
        .over(Window.partitionBy("bucket").orderBy("value"))
        .cast("bigint")
    )
    return bucketed.withColumn(
        "name", F.coalesce("name", rank * num_buckets + F.col("bucket"))
    ).drop("value", "bucket")


def _find_frequent_values(sample: DataFrame) -> DataFrame:
    """Assign negative ids to up to ``_MAX_FREQUENT_VALUES`` values with counts above half the per-task sample size."""
    counts = (
        sample.groupBy("value")
        .count()
        .filter(F.col("count") > _SAMPLED_ROWS_PER_TASK // 2)
    )
    most_frequent = counts.orderBy(F.desc("count"), "value").limit(_MAX_FREQUENT_VALUES)
    ranked = most_frequent.select(
        F.posexplode(F.sort_array(F.collect_list("value"))).alias("rank", "value")
    )
    return ranked.select("value", (-1 - F.col("rank")).cast("bigint").alias("name"))
