"""Ingest CSV files by publishing them to a topic or loading them into typed tables.

Each job parses and validates every line once, materializes the result, and derives all its outputs from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.feeds import FEEDS, Feed
from paysieve.operators import deliveries
from paysieve.operators.frames import union_all
from paysieve.operators.joins import Lookup
from paysieve.operators.messages import encode_messages
from paysieve.operators.ordered import with_running_sums
from paysieve.operators.sampling import capped_sample
from paysieve.session import map_concurrently
from paysieve.sources.csv_files import read_csv_records
from paysieve.sources.files import FileSystemClient
from paysieve.sources.loaded_feeds import QUARANTINE_TABLE, LoadedFeeds
from paysieve.sources.tables import write_table
from paysieve.sources.topics import Topic
from paysieve.workspace import checkpoint, scratch_tables

REJECTED_LINES = "rejected_lines"
REJECTED_FILES = "rejected_files"


def publish_feeds(
    lines: DataFrame,
    topic: Topic,
    rejects_folder: str,
    feeds: Sequence[Feed] = FEEDS,
    trial: bool = False,
) -> dict[str, DataFrame]:
    """Publish each valid line of ``feeds`` as a tagged JSON message, or only a sample if ``trial`` is set.

    The ``rejected_files`` and ``rejected_lines`` tables are written first, so nothing is published until the rejects
    are persisted. Rejects include files that don't belong to any feed. Returns both tables, keyed by name.
    """
    for excluded_feed in set(FEEDS) - set(feeds):
        lines = lines.filter(~deliveries.belongs_to_feed(excluded_feed))
    with scratch_tables(lines.sparkSession) as materialize:
        validated = materialize(deliveries.validate_lines(lines, feeds))
        rejects = {
            REJECTED_FILES: deliveries.rejected_files(lines),
            REJECTED_LINES: deliveries.rejected_lines(validated),
        }
        saved = map_concurrently(
            lines.sparkSession,
            lambda name: write_table(rejects[name], rejects_folder, name),
            rejects,
        )

        def build_messages(feed: Feed) -> DataFrame:
            valid_rows = deliveries.select_valid_rows(validated, feed)
            return encode_messages(
                (
                    capped_sample(valid_rows, ["file_name", "line_no"])
                    if trial
                    else valid_rows
                ),
                feed,
            )

        topic.publish(union_all(map(build_messages, feeds)))
    return dict(zip(rejects, saved))


def publish_files(
    spark: SparkSession,
    paths: Sequence[str],
    feed: Feed,
    topic: Topic,
    rejects_folder: str,
) -> DataFrame:
    """Publish the given CSV files as ``feed``, regardless of folder, with one message per record and all its columns.

    Quoted cells may span lines, and columns outside the feed's schema are sent as strings. Nothing is published if a
    file is missing or its header lacks a required field. Returns the ``rejected_lines`` table of invalid records.
    """
    fs = FileSystemClient(spark)
    prefix = f"{feed.name}/"
    if missing_paths := [path for path in paths if not fs.is_file(path)]:
        raise FileNotFoundError(f"no such file: {', '.join(missing_paths)}")
    with scratch_tables(spark) as materialize:
        records = read_csv_records(spark, paths, materialize, mark_headers=True)
        records = records.withColumn("file_name", F.concat(F.lit(prefix), "file_name"))
        headers = records.filter("is_header")
        valid_files = {
            name for (name,) in deliveries.find_complete_files(headers).collect()
        }
        if invalid_paths := [
            path
            for path in paths
            if prefix + fs.qualified(path).lstrip("/") not in valid_files
        ]:
            raise ValueError(
                f"the header lacks a field of the {feed.name} feed in: {', '.join(invalid_paths)}"
            )

        extra_cells = deliveries.other_cells().alias("others")
        validated = materialize(
            deliveries.validate_lines(
                records, [feed], also=[extra_cells], headers=headers
            )
        )
        rejected = write_table(
            deliveries.rejected_lines(validated), rejects_folder, REJECTED_LINES
        )
        topic.publish(
            encode_messages(
                deliveries.select_valid_rows(validated, feed, also=["others"]),
                feed,
                F.col("others"),
            )
        )
    return rejected


def load_feeds(lines: DataFrame, folder: str) -> DataFrame:
    """Incrementally load files into ``card_feed`` and ``bank_feed``, routing invalid lines to ``quarantine``.

    Returns the ``action`` for each input file: ``new`` for an unseen name, ``replaced`` if the content changed since
    it was loaded, and ``unchanged`` otherwise. A replaced file's old rows are removed from all three tables, and
    retries are idempotent. ``record_id`` increases by load, file name and line number. Use ``read_table`` to read
    the tables from ``folder``.
    """
    target = LoadedFeeds(lines.sparkSession, folder)
    catalog = target.catalog()
    action = (
        F.when(F.col("known_digest").isNull(), "new")
        .when(F.col("known_digest") != F.col("digest"), "replaced")
        .otherwise("unchanged")
    )
    known_digests = catalog.select("file_name", F.col("digest").alias("known_digest"))
    files = checkpoint(
        deliveries.compute_file_digests(lines)
        .join(known_digests, "file_name", "left")
        .withColumn("action", action)
    )
    changed = files.filter(F.col("action") != "unchanged")
    if not (target.exists() and changed.isEmpty()):
        id_offset = F.col("last_line_before") + (
            catalog.agg(F.max("last_record_id")).first()[0] or 0
        )
        file_offsets = with_running_sums(
            changed, [], ["file_name"], ["last_line"]
        ).withColumn("ids_before", id_offset)
        file_lookup = Lookup(
            file_offsets.select("file_name", "digest", "ids_before", "last_line"),
            ["file_name"],
        )
        record_id = (F.col("ids_before") + F.col("line_no")).alias("record_id")
        with scratch_tables(lines.sparkSession) as materialize:
            validated = materialize(
                deliveries.validate_lines(
                    file_lookup.attach_to(lines, "inner"), also=[record_id]
                )
            )
            tables = {
                feed.table: deliveries.select_valid_rows(
                    validated, feed, also=["record_id"]
                )
                for feed in FEEDS
            }
            tables[QUARANTINE_TABLE] = deliveries.rejected_lines(validated)
            target.commit(
                file_lookup.rows.withColumn(
                    "last_record_id", F.col("ids_before") + F.col("last_line")
                ),
                tables,
            )
    return files.select("file_name", "action")


def standardize_files(lines: DataFrame, rejects_folder: str) -> DataFrame:
    """Resolve the standard columns from either naming convention. Files missing one go to ``rejected_files``."""
    resolved, rejected = deliveries.resolve_columns(lines)
    write_table(rejected, rejects_folder, REJECTED_FILES)
    return resolved
