"""The transaction detail table, partitioned by source and processing date to allow partition pruning on either."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import utc_date
from paysieve.schemas import TRANSACTIONS_SCHEMA, conform_to_schema, to_ddl
from paysieve.session import get_shuffle_partitions
from paysieve.sources.tables import table_path

_TABLE_NAME = "transactions_by_source"
_PARTITION_SCHEMA = {"source_folder": "string", "processed_date": "date"}


def write_by_source(transactions_df: DataFrame, base_dir: str) -> None:
    """Write ``transactions_df`` as a partitioned table under ``base_dir``, overwriting the entire table.

    Range partitioning keeps the file count per partition low, while splitting any partition too large for one task.
    """
    output_df = conform_to_schema(transactions_df, TRANSACTIONS_SCHEMA).withColumns(
        {
            "source_folder": _source_partition_value(F.col("data_source")),
            "processed_date": utc_date("processed_timestamp"),
        }
    )
    num_partitions = get_shuffle_partitions(transactions_df.sparkSession)
    writer = output_df.repartitionByRange(
        num_partitions, *_PARTITION_SCHEMA, "id"
    ).write.partitionBy(*_PARTITION_SCHEMA)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        table_path(base_dir, _TABLE_NAME)
    )


def read_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the full table, including both partition columns."""
    return spark.read.schema(
        to_ddl({**TRANSACTIONS_SCHEMA, **_PARTITION_SCHEMA})
    ).parquet(table_path(base_dir, _TABLE_NAME))


def read_source(
    spark: SparkSession, base_dir: str, source_tag: str | None
) -> DataFrame:
    """Read the rows whose ``data_source`` equals ``source_tag``, scanning only that source's partitions."""
    tag_literal = F.lit(source_tag).cast("string")
    partition_filter = F.col("source_folder") == _source_partition_value(tag_literal)
    return (
        read_all(spark, base_dir)
        .filter(partition_filter & F.col("data_source").eqNullSafe(tag_literal))
        .drop(*_PARTITION_SCHEMA)
    )


def read_date(spark: SparkSession, base_dir: str, processed_date: date) -> DataFrame:
    """Read the rows processed on a UTC date, scanning only that date's partitions."""
    return (
        read_all(spark, base_dir)
        .filter(F.col("processed_date") == processed_date)
        .drop(*_PARTITION_SCHEMA)
    )


def _source_partition_value(source_tag: Column) -> Column:
    """Build a partition value from a readable slug and a hash of the full tag.

    The raw tag can't be used: Spark writes nulls and empty strings to the same partition, and file systems restrict
    directory names.
    """
    slug = F.substring(F.regexp_replace(F.lower(source_tag), "[^a-z0-9]+", "_"), 1, 40)
    return F.coalesce(
        F.concat(slug, F.lit("-"), F.lower(F.hex(F.xxhash64(source_tag)))),
        F.lit("untagged"),
    )
