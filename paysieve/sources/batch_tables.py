"""Parquet tables written by a streaming query, one micro-batch at a time.

Spark may replay a micro-batch after a failure. To keep writes idempotent, each batch has its own directory, which a
replay overwrites instead of appending duplicate rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.numeric import floor_divide
from paysieve.schemas import Schema, conform_to_schema, to_ddl
from paysieve.sources.files import FileSystemClient
from paysieve.workspace import cached

WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_DEFINITION_FILE = "_definition.json"
_RETAINED_SNAPSHOTS = 3


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0), schema)


class AppendTable:
    """An append-only table. Reads include the ``batch_id`` partition column."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch and return a DataFrame that reads it back."""
        batch_dir = f"{self._path}/batch_id={batch_id}"
        conform_to_schema(df, self._schema).write.mode("overwrite").parquet(batch_dir)
        return self._spark.read.schema(to_ddl(self._schema)).parquet(batch_dir)

    def read(self) -> DataFrame:
        """Read the rows of all micro-batches."""
        schema = {**self._schema, "batch_id": "bigint"}
        if not FileSystemClient(self._spark).exists(self._path):
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(to_ddl(schema)).parquet(self._path)


class HistoryTable:
    """An append-only table partitioned into time periods by ``sent``. Reads include ``batch_id``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, period_micros: int
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._period_micros = period_micros

    def append(self, df: DataFrame, batch_id: int, margin_micros: int) -> DataFrame:
        """Write one micro-batch and read back the partitions within ``margin_micros`` of its rows.

        No other partition is listed or read, so the cost of a batch doesn't depend on history size or row lateness.
        """
        batch_df = conform_to_schema(df, self._schema).withColumn(
            "period", floor_divide("sent", self._period_micros)
        )
        with cached(batch_df):
            time_ranges = (
                batch_df.groupBy("period")
                .agg(F.min("sent") - margin_micros, F.max("sent") + margin_micros)
                .collect()
            )
            writer = (
                batch_df.hint("rebalance", "period")
                .withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self._path, partitionBy=["period", "batch_id"]
            )

        fs = FileSystemClient(self._spark)
        period_micros = self._period_micros
        schema = {**self._schema, "batch_id": "bigint"}
        periods = {
            period
            for _, start, end in time_ranges
            for period in range(start // period_micros, end // period_micros + 1)
        }
        partition_dirs = list(
            filter(
                fs.exists,
                (f"{self._path}/period={period}" for period in sorted(periods)),
            )
        )
        if not partition_dirs:
            return create_empty_df(self._spark, schema)
        return (
            self._spark.read.schema(to_ddl(schema))
            .option("basePath", self._path)
            .parquet(*partition_dirs)
            .select(*schema)
        )


class KeyedTable:
    """A merge-on-read table with one current row per key.

    A micro-batch writes only changed rows, so its cost doesn't grow with the table. Every ``snapshot_every`` batches a
    full snapshot is written instead, and readers start from the latest one. Versions this instance wrote before the
    third most recent snapshot are deleted; the two older snapshots are retained for replayed batches and slow readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys
        self._written_schema = {**schema, "version": "bigint"}
        self._snapshot_every = snapshot_every
        self._files = FileSystemClient(spark)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table for reading. Safe to use while another job is writing to it."""
        return cls(
            spark,
            path,
            **json.loads(
                FileSystemClient(spark).read_text(f"{path}/{_DEFINITION_FILE}")
            ),
        )

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have unique keys. ``version`` must increase with each micro-batch."""
        previous_dirs = self._live_folders(before=version)
        if not previous_dirs:
            self.replace(df, version)
        elif len(previous_dirs) < self._snapshot_every:
            self._write(df, version, "changes")
        else:
            self.replace(
                self._latest(
                    self._scan(previous_dirs).unionByName(self._versioned(df, version))
                ),
                version,
            )

    def replace(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as a full snapshot of the table and expire old versions."""
        definition = json.dumps({"schema": self._schema, "keys": self._keys})
        self._files.publish_text(f"{self._path}/{_DEFINITION_FILE}", definition)
        self._write(df, version, "snapshot")

        names = self._files.names(self._path, prefix="v")
        oldest_retained = [name for name in names if name.endswith("snapshot")][
            -_RETAINED_SNAPSHOTS:
        ][0]
        for name in names[: names.index(oldest_retained)]:
            self._files.remove_if_own(f"{self._path}/{name}")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._live_folders())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows or, if ``before`` is given, the table state prior to that version."""
        version_dirs = self._live_folders(before)
        if not version_dirs:
            return create_empty_df(self._spark, self._schema)
        df = self._scan(version_dirs)
        return (df if len(version_dirs) == 1 else self._latest(df)).select(
            *self._schema
        )

    def _versioned(self, df: DataFrame, version: int) -> DataFrame:
        return conform_to_schema(
            df.withColumn("version", F.lit(version)), self._written_schema
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        version_dir = f"{self._path}/v{version:012d}-{kind}"
        self._files.claim(version_dir)
        self._versioned(df, version).write.option(WRITE_SUCCESS_MARKER, True).mode(
            "overwrite"
        ).parquet(version_dir)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(to_ddl(self._written_schema)).parquet(*paths)

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_values = (
            F.max_by(name, "version").alias(name)
            for name in self._schema
            if name not in self._keys
        )
        return df.groupBy(*self._keys).agg(*latest_values)

    def _live_folders(self, before: int | None = None) -> list[str]:
        active_dirs = []
        for name in reversed(self._files.names(self._path, prefix="v")):
            version, kind = name.removeprefix("v").split("-")
            if (before is None or int(version) < before) and self._files.exists(
                f"{self._path}/{name}/_SUCCESS"
            ):
                active_dirs.append(f"{self._path}/{name}")
                if kind == "snapshot":
                    break
        return active_dirs
