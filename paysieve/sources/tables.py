"""Read and write named Parquet tables under a common directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.schemas import INPUT_TABLE_SCHEMAS, to_ddl
from paysieve.sources.loaded_feeds import LOADED_TABLE_SCHEMAS, LoadedFeeds


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name``: a Parquet file or directory called ``<name>.parquet``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name``, with its declared schema if it is one of the input tables.

    If deliveries have been loaded into ``folder``, the feed and quarantine tables are read from those loads.
    """
    if (
        name in LOADED_TABLE_SCHEMAS
        and (loaded_feeds := LoadedFeeds(spark, folder)).exists()
    ):
        return loaded_feeds.read(name)
    reader = (
        spark.read.schema(to_ddl(INPUT_TABLE_SCHEMAS[name]))
        if name in INPUT_TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(folder, name))


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` with ``df`` and return a DataFrame that reads the written files."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
