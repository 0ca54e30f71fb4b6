"""Read incoming CSV files into a table of numbered lines or records."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paysieve.functions.csv_cells import has_unclosed_quote
from paysieve.operators.joins import Lookup
from paysieve.sources.csv_blocks import BLOCK_KEY, BLOCK_ROWS_SCHEMA, read_blocks
from paysieve.sources.files import FileSystemClient, literal_path, relative_path
from paysieve.sources.tables import write_table
from paysieve.workspace import CheckpointFn

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def stage_csv_lines(spark: SparkSession, csv_dir: str, tables_dir: str) -> DataFrame:
    """Write every line of every file under ``csv_dir`` to the ``feed_lines`` staging table and return it.

    The columns are ``file_name`` (relative), ``line_no`` (1-based) and ``line_text`` (without line ending or byte order
    mark). Jobs read the lines several times, and staging lets them fetch just the headers, or just one feed, without
    scanning all the text.
    """
    with _fixed_file_splits(spark):
        text_df = spark.read.text(csv_dir, recursiveFileLookup=True)
        return write_table(
            _number_lines(text_df, FileSystemClient(spark).qualified(csv_dir)),
            tables_dir,
            "feed_lines",
        )


def read_csv_records(
    spark: SparkSession,
    paths: Sequence[str],
    checkpoint: CheckpointFn,
    mark_headers: bool = False,
) -> DataFrame:
    """Read the CSV records in ``paths`` with the ``feed_lines`` schema, numbering each by its first line.

    Line breaks inside quotes are preserved and don't end a record. Unlike with Spark's ``multiLine`` option, files stay
    splittable: a single scan concatenates lines within each task and summarizes each block, and the summaries determine
    which blocks start inside quotes. Only headers and records that cross block or batch boundaries are shuffled.
    ``file_name`` is the absolute path without its leading slash.

    ``mark_headers`` adds an ``is_header`` column. Filtering on it reads only the few records that were shuffled.
    """
    text = F.col("line_text")
    is_edge = F.col("is_edge")
    starts_in_quotes = F.col("starts_within")
    with _fixed_file_splits(spark):
        lines_df = _scan_lines(
            spark.read.text(sorted(set(map(literal_path, paths))), lineSep="\n")
        )
        stays_in_quotes = ~text.contains('"') | has_unclosed_quote(
            F.concat(F.lit('"'), text)
        )
        lines_df = lines_df.withColumns(
            {
                "opens": has_unclosed_quote(text),
                "stays": stays_in_quotes,
                "line_text": text.cast("binary"),
            }
        )
        block_rows_df = lines_df.mapInArrow(
            read_blocks, from_arrow_schema(BLOCK_ROWS_SCHEMA)
        )
        checkpointed_df = checkpoint(
            block_rows_df.withColumn("line_text", text.cast("string"))
        )

    summaries_df = checkpointed_df.where(F.col("line_count").isNotNull())
    blocks_df = checkpoint(
        _with_quote_state(summaries_df).select(
            *_line_offset_columns("/"), "first_position", "starts_within"
        )
    )
    # Safe to broadcast: there is one row per block, the same scale as Spark's own scan plan.
    numbered_df = (
        checkpointed_df.where(text.isNotNull())
        .drop(*BLOCK_KEY)
        .join(F.broadcast(blocks_df), "first_position")
    )
    numbered_df = numbered_df.withColumn("line_no", _line_no())
    fragments_df = numbered_df.where(
        F.col("if_within").isNull() | (F.col("if_within") == starts_in_quotes)
    )
    quoted_lines_df = numbered_df.where(
        F.col("may_be_quoted") & starts_in_quotes
    ).withColumn("is_first", F.lit(False))

    merged_df = checkpoint(
        _merge_fragments(fragments_df.where(is_edge).union(quoted_lines_df))
    )
    if mark_headers:
        merged_df = merged_df.withColumn("is_header", F.col("line_no") == 1)
        fragments_df = fragments_df.withColumn("is_header", F.lit(False))
    records_df = (
        fragments_df.where(~is_edge).select(*merged_df.columns).union(merged_df)
    )
    is_clean = ~text.endswith("\r") & F.is_valid_utf8(text)
    return records_df.withColumn(
        "line_text",
        F.when(is_clean, text).otherwise(F.regexp_replace(text, r"\r\z", "")),
    )


def _with_quote_state(blocks_df: DataFrame) -> DataFrame:
    """Add a ``starts_within`` column indicating whether each block starts inside quotes.

    A block either resets the quote state to a fixed value, preserves it or toggles it. Its initial state therefore
    follows from the last reset and the number of toggles since.
    """
    preceding_window = (
        Window.partitionBy("uri")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opens = F.col("opens")
    stays = F.col("stays")
    toggle_count = F.col("swaps_before")
    last_reset = F.last(
        F.when(opens == stays, opens.cast("int") + toggle_count), ignorenulls=True
    ).over(preceding_window)
    toggle_counts_df = blocks_df.withColumn(
        "swaps_before", F.count_if(opens & ~stays).over(preceding_window)
    )
    return toggle_counts_df.withColumn(
        "starts_within", (F.coalesce(last_reset, F.lit(0)) + toggle_count) % 2 == 1
    )


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    running_window = Window.partitionBy("file_name").orderBy("line_no")
    first_line = F.max(F.when(F.col("is_first"), F.col("line_no"))).over(running_window)
    sorted_texts = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    grouped_by_record = fragments_df.withColumn("first_line", first_line).groupBy(
        "file_name", "first_line"
    )
    return grouped_by_record.agg(F.array_join(sorted_texts, "\n")).toDF(
        "file_name", "line_no", "line_text"
    )


def _number_lines(text_df: DataFrame, base_dir: str) -> DataFrame:
    """Number lines across file blocks read in parallel, using per-block line counts to avoid shuffling the lines."""
    lines_df = _scan_lines(text_df)
    blocks_df = lines_df.groupBy(*BLOCK_KEY).agg(
        F.count("*").alias("line_count"), F.min("scan_position").alias("first_position")
    )
    joined_df = Lookup(
        blocks_df.select(*_line_offset_columns(base_dir)), BLOCK_KEY
    ).attach_to(lines_df)
    return joined_df.select("file_name", _line_no().alias("line_no"), "line_text")


def _scan_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("scan_position"),
        F.col("value").alias("line_text"),
    )


def _line_offset_columns(base_dir: str) -> list[Column | str]:
    """Return a block's key columns, ``file_name`` and ``shift``, the offset from scan position to line number."""
    running_window = Window.partitionBy("uri").orderBy("block_start")
    preceding_line_count = F.sum("line_count").over(running_window) - F.col(
        "line_count"
    )
    file_name = relative_path(F.col("uri"), base_dir).alias("file_name")
    return [
        *BLOCK_KEY,
        file_name,
        (preceding_line_count + 1 - F.col("first_position")).alias("shift"),
    ]


def _line_no() -> Column:
    return F.col("scan_position") + F.col("shift")


@contextmanager
def _fixed_file_splits(spark: SparkSession) -> Iterator[None]:
    """Make all scans in this context use the same file splits. By default they depend on the active executor count."""
    was_unset = spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None
    if was_unset:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_MIN_PARTITIONS_SETTING)
