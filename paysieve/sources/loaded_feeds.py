"""Typed feed tables and the quarantine table, reflecting the latest version of each source file.

Each load writes the rows of new and changed files to its own directory, along with a catalog mapping each file to the
load that holds its current rows. Committing the catalog updates all three tables atomically, so an interrupted load has
no effect. Data is never rewritten or deleted: rows from replaced files are filtered out on read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.feeds import FEEDS
from paysieve.operators.joins import Lookup
from paysieve.schemas import INPUT_TABLE_SCHEMAS, Schema, conform_to_schema, to_ddl
from paysieve.session import map_concurrently
from paysieve.sources.batch_tables import create_empty_df
from paysieve.sources.files import FileSystemClient

QUARANTINE_TABLE = "quarantine"
CATALOG_SCHEMA: Schema = {
    "file_name": "string",
    "digest": "string",
    "last_record_id": "bigint",
    "load": "string",
}

_LINEAGE_SCHEMA: Schema = {"file_name": "string", "line_no": "bigint"}
LOADED_TABLE_SCHEMAS: dict[str, Schema] = {
    **{
        feed.table: {**INPUT_TABLE_SCHEMAS[feed.table], **_LINEAGE_SCHEMA}
        for feed in FEEDS
    },
    QUARANTINE_TABLE: {
        **_LINEAGE_SCHEMA,
        "reason": "string",
        "bad_field": "string",
        "line_text": "string",
    },
}


class LoadedFeeds:
    """The tables under ``<base_dir>/loaded``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._root = f"{str(base_dir).rstrip('/')}/loaded"
        self._files = FileSystemClient(spark)

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self._commits())

    def catalog(self) -> DataFrame:
        """Return each file's content ``digest``, last assigned record ID, and the ``load`` that holds its rows."""
        state = self._state()
        if not state["loads"]:
            return create_empty_df(self._spark, CATALOG_SCHEMA)
        return self._spark.read.schema(to_ddl(CATALOG_SCHEMA)).parquet(
            f"{self._root}/catalog/{state['loads'][-1]}"
        )

    def read(self, table: str) -> DataFrame:
        """Read the current rows of a table listed in ``LOADED_TABLE_SCHEMAS``."""
        state = self._state()
        schema = LOADED_TABLE_SCHEMAS[table]
        if not state["loads"]:
            return create_empty_df(self._spark, schema)
        load_dirs = (f"{self._root}/{table}/{load_id}" for load_id in state["loads"])
        df = self._spark.read.schema(to_ddl({**schema, "load": "string"})).parquet(
            *load_dirs
        )
        if state["has_replaced_files"]:
            join_keys = ["file_name", "load"]
            df = Lookup(self.catalog().select(*join_keys), join_keys).attach_to(
                df, "inner"
            )
        return df.select(*schema)

    def commit(self, files_df: DataFrame, tables: Mapping[str, DataFrame]) -> None:
        """Commit ``tables`` as a new load, replacing all existing rows from the files in ``files_df``.

        ``files_df`` has every catalog column except ``load``.
        """
        state = self._state()
        catalog_df = self.catalog()
        load_id = f"load-{uuid.uuid4().hex}"

        def with_load_id(df: DataFrame, schema: Schema) -> DataFrame:
            return conform_to_schema(df, schema).withColumn("load", F.lit(load_id))

        outputs = {
            table: with_load_id(tables[table], schema)
            for table, schema in LOADED_TABLE_SCHEMAS.items()
        }
        outputs["catalog"] = catalog_df.join(files_df, "file_name", "anti").unionByName(
            with_load_id(files_df, CATALOG_SCHEMA)
        )
        map_concurrently(
            self._spark,
            lambda name: outputs[name].write.parquet(f"{self._root}/{name}/{load_id}"),
            outputs,
        )

        replaces_files = (
            bool(state["loads"])
            and not catalog_df.join(files_df, "file_name", "semi").isEmpty()
        )
        state = {
            "loads": [*state["loads"], load_id],
            "has_replaced_files": state["has_replaced_files"] or replaces_files,
        }
        self._files.publish_text(
            f"{self._root}/commit-{len(state['loads']):08d}.json", json.dumps(state)
        )

    def _commits(self) -> list[str]:
        return self._files.names(self._root, "commit-")

    def _state(self) -> dict:
        commits = self._commits()
        if not commits:
            return {"loads": [], "has_replaced_files": False}
        return json.loads(self._files.read_text(f"{self._root}/{commits[-1]}"))
