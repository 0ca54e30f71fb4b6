"""DataFrame reshaping helpers shared by several operators."""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numeric import as_column

_ITEM_TYPES = {bool: "boolean", int: "int", str: "string"}


def literal_array(values: Sequence, item_type: str | None = None) -> Column:
    """Build a constant array as a single literal in the query plan; ``lit`` would create one expression per item."""
    return F.from_json(
        F.lit(json.dumps(list(values))),
        f"array<{item_type or _ITEM_TYPES[type(values[0])]}>",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_all``, prepending ``label_col`` to identify each row's source DataFrame."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, blocking predicate pushdown through it.

    The optimizer inlines a projected expression into every downstream filter on it. A generator acts as an
    optimization barrier, so the expression is evaluated only once per row.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def with_placeholders(
    df: DataFrame, key: str, values: Sequence[str | int]
) -> DataFrame:
    """Add an otherwise null row for each of ``values``, so that grouping by ``key`` includes empty groups."""
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(literal_array(values)).alias(key)
    )
    return union_all([df, placeholders_df])


def explode_variants(*variants: Mapping[str, Column | str]) -> Column:
    """Build a generator column that explodes each input row into one row per variant in a single scan."""
    structs = (
        F.struct(*(as_column(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return F.inline(F.array(*structs))
