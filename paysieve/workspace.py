"""Helpers for materializing intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from paysieve.session import is_local
from paysieve.sources.files import FileSystemClient

# Takes a DataFrame and, optionally, the names of columns to partition its table by.
CheckpointFn = Callable[..., DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_folder().name)
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_working_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for output that the caller reads back later."""
    return f"{get_shared_folder(spark)}/paysieve/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function that writes a DataFrame to Parquet and reads it back. The files are deleted on exit.

    Loops use this rather than ``checkpoint`` because a written table gives the optimizer accurate size statistics,
    whereas size estimates compound across successive checkpointed joins.
    """
    table_ids = itertools.count()
    with FileSystemClient(spark).temporary_folder(
        f"{get_shared_folder(spark)}/paysieve"
    ) as folder:

        def materialize(df: DataFrame, *partition_cols: str) -> DataFrame:
            path = f"{folder}/table-{next(table_ids)}"
            df.write.parquet(path, partitionBy=partition_cols or None)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` and unpersist it on exit. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback shared directory for local mode. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="paysieve-", ignore_cleanup_errors=True)
