"""Maintain and audit working copies of the ``stored_transactions`` and ``stored_summaries`` tables."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.feeds import BANK, FEEDS
from paysieve.functions.numeric import finite
from paysieve.operators import store_audits
from paysieve.operators.enrichment import ScoringRule, amount_standing
from paysieve.operators.frames import explode_variants, union_all
from paysieve.operators.joins import salted_join
from paysieve.schemas import LABEL_AND_SOURCE, STANDARD_COLUMNS
from paysieve.sources import source_layout
from paysieve.sources.store import DETAIL_TABLE, SUMMARY_TABLE, ParquetStore
from paysieve.sources.tables import read_table
from paysieve.workspace import checkpoint, new_working_folder

_INPUT_TABLE_NAMES = {
    DETAIL_TABLE: "stored_transactions",
    SUMMARY_TABLE: "stored_summaries",
}


def split_store_by_source(
    spark: SparkSession, data_dir: str, source_tag: str = BANK.tag
) -> DataFrame:
    """Write the detail table partitioned by source and date, then read back only one source's partitions."""
    work_dir = new_working_folder(spark, "by-source")
    source_layout.write_by_source(_read_transactions(spark, data_dir), work_dir)
    return source_layout.read_source(spark, work_dir, source_tag).select(
        "id", *STANDARD_COLUMNS, "processed_timestamp"
    )


def reset_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate and reset a store, then return each table's resulting schema and its row counts before and after."""
    store = _create_store(spark)
    row_counts_before = {}
    for table, input_table in _INPUT_TABLE_NAMES.items():
        store.write(table, read_table(spark, data_dir, input_table))
        row_counts_before[table] = store.read(table).count()
    store.reset()

    def describe_table(table: str) -> DataFrame:
        df = store.read(table)
        column_metadata = (
            {
                "position": F.lit(position),
                "column_name": F.lit(name),
                "data_type": F.lit(data_type),
            }
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        return df.agg(F.count("*").alias("rows_after")).select(
            F.lit(_INPUT_TABLE_NAMES[table]).alias("table_name"),
            explode_variants(*column_metadata),
            F.lit(row_counts_before[table]).cast("bigint").alias("rows_before"),
            "rows_after",
        )

    return union_all(map(describe_table, _INPUT_TABLE_NAMES))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the summary table with the detail table and return the days with mismatches."""
    return store_audits.reconcile(*_read_store_tables(spark, data_dir))


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, _INPUT_TABLE_NAMES[DETAIL_TABLE])


def _read_store_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in _INPUT_TABLE_NAMES.values()]


def _create_store(spark: SparkSession) -> ParquetStore:
    return ParquetStore(spark, new_working_folder(spark, "store"))
