"""A Parquet table partitioned by load, with small-file compaction by processing date.

Compaction writes to a sibling directory, then publishes a manifest listing the compacted loads and the directory for
each date. Readers use the latest manifest, so they never see a partially compacted table.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.numeric import floor_divide
from paysieve.functions.times import utc_date
from paysieve.operators.ordered import with_running_sums
from paysieve.schemas import Schema, conform_to_schema, to_ddl
from paysieve.session import get_shuffle_partitions
from paysieve.sources.batch_tables import WRITE_SUCCESS_MARKER, create_empty_df
from paysieve.sources.files import FileSystemClient

_LOAD_PREFIX = "load="
_DATE_PREFIX = "date="
_MANIFEST_PREFIX = "manifest-"


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    max_rows_per_file: int = 0
    absorbed_loads: list[str] = field(default_factory=list)
    run_of_date: dict[str, str] = field(default_factory=dict)


class LoadPartitionedTable:
    """A table at ``path``, with compacted files under ``<path>-compacted``. Supports one writer at a time."""

    def __init__(
        self, spark: SparkSession, files: FileSystemClient, path: str, schema: Schema
    ):
        self._spark = spark
        self._files = files
        self._schema = schema
        self._path = path
        self._compacted = f"{path}-compacted"

    def write(
        self, df: DataFrame, load: str, partition_by: Column | None = None
    ) -> None:
        """Write ``df`` as ``load``, overwriting any load of that name, optionally subpartitioned by ``partition_by``."""
        if self.is_compacted(load):
            raise ValueError(
                f"the load {load} has been compacted and can no longer be replaced"
            )
        load_dir = self._load_folder(load)
        self._files.claim(load_dir)
        df = conform_to_schema(df, self._schema)
        if partition_by is None:
            writer = df.write
        else:
            partitioned_df = df.withColumn("part", partition_by).repartition(
                get_shuffle_partitions(self._spark), "part"
            )
            writer = partitioned_df.write.partitionBy("part")
        writer.option(WRITE_SUCCESS_MARKER, True).mode("overwrite").parquet(load_dir)

    def read(self) -> DataFrame:
        """Read the rows of all loads."""
        manifest = self._manifest()
        if not manifest.number:
            return self._scan([self._path] if self._files.exists(self._path) else [])
        load_dirs = map(self._load_folder, self._new_loads(manifest))
        return self._scan([*self._date_folders(manifest).values(), *load_dirs])

    def is_compacted(self, load: str) -> bool:
        """Return whether ``load`` has been compacted."""
        return load in self._manifest().absorbed_loads

    def compact(self, max_rows_per_file: int) -> list[str]:
        """Compact each UTC date of ``processed_timestamp``, including null, into the fewest files the limit allows.

        Only dates with new rows are rewritten, unless the limit has changed. Superseded directories written through the
        same ``FileSystemClient`` are deleted. Those from other runs are returned for their owner to expire.
        """
        if max_rows_per_file < 1:
            raise ValueError("a file must hold at least one row")
        manifest = self._manifest()
        loads = list(filter(self._is_written, self._new_loads(manifest)))
        superseded_dirs = list(map(self._load_folder, loads))
        date_col = F.coalesce(
            utc_date("processed_timestamp").cast("string"), F.lit("none")
        ).alias("date")
        dates = {
            day
            for (day,) in self._scan(superseded_dirs)
            .select(date_col)
            .distinct()
            .collect()
        }
        if max_rows_per_file != manifest.max_rows_per_file:
            dates |= manifest.run_of_date.keys()
        if not dates:
            return []
        superseded_dirs += [
            directory
            for day, directory in self._date_folders(manifest).items()
            if day in dates
        ]

        run_id = f"run-{uuid.uuid4().hex}"
        run_id_by_date = manifest.run_of_date | dict.fromkeys(dates, run_id)
        new_manifest = _Manifest(
            manifest.number + 1,
            max_rows_per_file,
            manifest.absorbed_loads + loads,
            run_id_by_date,
        )
        for directory in self._date_folders(new_manifest).values():
            self._files.claim(directory)
        source_df = self._scan(superseded_dirs).select(
            "*", date_col, F.lit(1).alias("rows")
        )
        file_index = floor_divide("rows_before", max_rows_per_file).alias("part")
        indexed_df = with_running_sums(source_df, ["date"], ["id"], ["rows"]).select(
            *self._schema, "date", file_index
        )
        sorted_df = indexed_df.repartition("date", "part").sortWithinPartitions(
            "date", "part", "id"
        )
        sorted_df.write.parquet(
            f"{self._compacted}/{run_id}", partitionBy=["date", "part"]
        )

        self._files.publish_text(
            f"{self._compacted}/{_MANIFEST_PREFIX}{new_manifest.number:08d}.json",
            json.dumps(asdict(new_manifest)),
        )
        return [
            directory
            for directory in superseded_dirs
            if not self._files.remove_if_own(directory)
        ]

    def _manifest(self) -> _Manifest:
        names = self._files.names(self._compacted, _MANIFEST_PREFIX)
        return _Manifest(
            **(
                json.loads(self._files.read_text(f"{self._compacted}/{names[-1]}"))
                if names
                else {}
            )
        )

    def _new_loads(self, manifest: _Manifest) -> list[str]:
        loads = {
            name.removeprefix(_LOAD_PREFIX)
            for name in self._files.names(self._path, _LOAD_PREFIX)
        }
        return sorted(loads.difference(manifest.absorbed_loads))

    def _is_written(self, load: str) -> bool:
        return self._files.exists(f"{self._load_folder(load)}/_SUCCESS")

    def _load_folder(self, load: str) -> str:
        return f"{self._path}/{_LOAD_PREFIX}{load}"

    def _date_folders(self, manifest: _Manifest) -> dict[str, str]:
        return {
            day: f"{self._compacted}/{run_id}/{_DATE_PREFIX}{day}"
            for day, run_id in manifest.run_of_date.items()
        }

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return (
            self._spark.read.schema(to_ddl(self._schema))
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
