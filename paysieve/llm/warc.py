"""Write web pages as WARC 1.1 archives (ISO 28500), and index the records of potentially corrupt archives."""

from __future__ import annotations

import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.ordered import with_running_sums
from paysieve.sources.files import FileSystemClient, relative_path
from paysieve.workspace import CheckpointFn

_RECORD_START = "WARC/1."
_RECORD_END = "\r\n\r\n"
_HEADER_TEMPLATE = (
    "WARC/1.1\r\n"
    "WARC-Type: resource\r\n"
    "WARC-Record-ID: <urn:uuid:%s>\r\n"
    "WARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\n"
    "WARC-Block-Digest: sha256:%s\r\n"
    "Content-Type: text/html; charset=utf-8\r\n"
    "Content-Length: %d\r\n\r\n"
)


def build_warc_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Return ``page_id`` and a WARC ``record`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Duplicates are preserved. Null HTML becomes an empty block and a null URL becomes ``about:blank``. Line breaks in
    URLs are percent-encoded. The record id is derived from the row, so the output is deterministic. Other columns are
    ignored.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.coalesce("url", F.lit("about:blank"))
    url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    pages = pages.select(
        "page_id",
        url.alias("url"),
        html.alias("html"),
        F.sha2(html, 256).alias("digest"),
    )
    row_hash = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), "url", "digest"))
    uuid = F.regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    header = F.format_string(
        _HEADER_TEMPLATE, uuid, date, "url", "digest", F.octet_length("html")
    )
    return pages.select("page_id", F.concat(header, "html").alias("record"))


def write_archives(
    records: DataFrame, folder: str, records_per_archive: int = 100_000
) -> None:
    """Write the ``record`` column to ``<task>-<number>.warc`` files in the new ``folder``, in order with no shuffle."""
    records.select("record").write.option(
        "maxRecordsPerFile", records_per_archive
    ).text(folder, lineSep=_RECORD_END)
    fs = FileSystemClient(records.sparkSession)
    for name in fs.names(folder, "part-"):
        task_id, file_number = re.fullmatch(r"part-(\d+)-.*c(\d+)\.txt", name).groups()
        fs.move(f"{folder}/{name}", f"{folder}/{task_id}-{file_number}.warc")


def hash_records(
    spark: SparkSession, folder: str, materialize: CheckpointFn
) -> DataFrame:
    """Return the ``archive``, ``offset``, ``length``, ``url`` and SHA-256 ``digest`` of each record in ``folder``.

    Reads ``.warc`` and ``.warc.gz`` files recursively and identifies them by relative path. Offsets are in uncompressed
    bytes. Records are split on version lines, which avoids relying on potentially corrupt headers and lets multiple
    tasks read one uncompressed archive. Every byte belongs to exactly one record: a block containing a version line is
    split in two, and any data before the first version line becomes its own record.
    """
    reader = spark.read.options(
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
        lineSep=_RECORD_START,
    )
    content = F.col("value").cast("binary")
    url = F.regexp_extract(
        F.substring_index("value", _RECORD_END, 1), "\nWARC-Target-URI: (.*)", 1
    )
    records = reader.text(folder).select(
        relative_path(
            F.col("_metadata.file_path"), FileSystemClient(spark).qualified(folder)
        ).alias("archive"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("index"),
        (F.length(content).cast("bigint") + len(_RECORD_START)).alias("length"),
        F.nullif(url, F.lit("")).alias("url"),
        F.sha2(content, 256).alias("digest"),
    )
    indexed = with_running_sums(
        materialize(records), ["archive"], ["split", "index"], ["length"]
    )

    # The text reader strips a leading byte order mark and a trailing separator. Add those bytes to the last record.
    is_first = F.col("length_before") == 0
    end = F.col("length_before") + F.col("length") - len(_RECORD_START)
    is_last = (end + len(_RECORD_START) == F.col("length_total")) & ~F.col(
        "archive"
    ).endswith(".gz")
    offset = F.when(is_first, 0).otherwise(F.col("length_before") - len(_RECORD_START))
    length = F.when(is_last, F.col("file_size")).otherwise(end) - offset
    return indexed.filter(length > 0).select(
        "archive", offset.alias("offset"), length.alias("length"), "url", "digest"
    )
