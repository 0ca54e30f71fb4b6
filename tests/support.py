"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from paysieve.plans.equivalent_sql import build_sql_statements
from paysieve.schemas import INPUT_TABLE_SCHEMAS, Schema

SQL_STATEMENTS = build_sql_statements()

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on Monday, 2024-03-25."""
    return datetime(2024, 3, 25, tzinfo=UTC) + timedelta(**offset)


def make_arrow_table(schema: Schema | str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with nulls.

    ``schema`` is either a schema or the name of an input table.
    """
    columns = INPUT_TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
        ),
    )


def make_df(
    spark: SparkSession, schema: Schema | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a Spark DataFrame from a schema and rows, as accepted by ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, tables: Mapping[str, list], files: int = 3) -> str:
    """Write each input table as a directory of Parquet part files. Tables not in ``tables`` are written empty."""
    for name in INPUT_TABLE_SCHEMAS:
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            rows = tables.get(name, [])[part::files]
            pq.write_table(
                make_arrow_table(name, rows),
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(data_dir)


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read an input table into pandas without using Spark."""
    return pd.read_parquet(Path(data_dir) / f"{table_name}.parquet")


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(SQL_STATEMENTS[query_name]).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples, comparing non-float columns first so rounding errors don't affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )

    def sort_key(value: object) -> tuple:
        return (2,) if value is None else (1,) if value != value else (0, value)

    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in column_order]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order, with a float tolerance to allow for differences in summation order."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_read_and_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return the total input and shuffle write record counts across its Spark jobs."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stages = list(
        map(
            jvm_sc.statusStore().lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
    )
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.shuffleWriteRecords() for stage in stages
    )


def pairwise_auc(df: pd.DataFrame, score_col: str) -> float:
    """Compute the AUC by comparing the scores of every pair of fraud and non-fraud rows."""
    fraud_scores, non_fraud_scores = (
        df.loc[df["is_fraud"] == label, score_col].to_numpy() for label in (1, 0)
    )
    return (
        float(np.mean(np.sign(fraud_scores[:, None] - non_fraud_scores[None, :])) + 1)
        / 2
    )


def transfer(
    record_id: int, sender: str, recipient: str, step: int = 1, **overrides: object
) -> dict:
    """Build a bank feed row, applying ``overrides`` on top of the default values."""
    accounts = {"name_orig": sender, "name_dest": recipient}
    defaults = {"pay_type": "TRANSFER", "amount": 100.0, "is_fraud": 0}
    return {"record_id": record_id, "step": step, **defaults, **accounts, **overrides}
