"""Running aggregates over groups that may be too large for a single task.

A window partitioned by key sorts all rows for a key in one task. This module instead range-partitions rows by key and
sort order into similarly sized slices. A window runs within each slice, and a key's aggregates from its other slices
are joined in from a table with at most two rows per slice. Slice boundaries affect only load balance, not the result.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.operators.frames import literal_array, with_column_no_pushdown
from paysieve.operators.joins import null_safe_join
from paysieve.schemas import to_ddl
from paysieve.session import get_shuffle_partitions

ROWS_PER_SLICE = 5_000_000
MIN_SLICES_PER_TASK = 4
MAX_SLICES = 20_000
_SAMPLED_ROWS_PER_SLICE = 16
_ROW_INDEX_BITS = 33


class RangeSlices:
    """A range partitioner that splits ``df`` into slices with similar row counts, ordered by ``columns``."""

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        sort_keys_df = df.select(*columns)
        self._types = dict(sort_keys_df.dtypes)
        row_count = sort_keys_df.count()
        target_slices = max(
            MIN_SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession),
            row_count // ROWS_PER_SLICE,
        )
        sample_size = min(target_slices, MAX_SLICES) * _SAMPLED_ROWS_PER_SLICE
        sample_df = sort_keys_df.sample(
            min(1.0, sample_size / max(row_count, 1)), seed=0
        )

        # Boundaries are passed back to Spark as JSON, so sort them by their round-tripped values.
        round_tripped = F.from_json(F.to_json(F.struct(*columns)), to_ddl(self._types))
        sorted_keys = F.sort_array(F.collect_list(round_tripped))
        bounds = F.filter(
            sorted_keys, lambda _, index: index % _SAMPLED_ROWS_PER_SLICE == 0
        )
        self._cuts = json.loads(sample_df.agg(F.to_json(bounds)).first()[0])

    def assign(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's slice id: the number of boundaries less than or equal to its sort key.

        The binary search resolves one bit of the id per projection, which keeps it in generated code.
        """
        sort_key = F.struct(*self._types).cast(f"struct<{to_ddl(self._types)}>")
        df = df.withColumn("_position", sort_key)
        higher_bits = F.lit(0)
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivots = self._literal(
                self._cuts[2**bit - 1 :: 2 ** (bit + 1)], list(self._types)
            )
            is_set = F.when(
                F.get(pivots, higher_bits) <= F.col("_position"), 1
            ).otherwise(0)
            df = df.withColumn(output_col, higher_bits * 2 + is_set)
            higher_bits = F.col(output_col)
        return with_column_no_pushdown(df.drop("_position"), output_col, higher_bits)

    def may_span(self, slice_id: Column, keys: Sequence[str]) -> Column:
        """Return whether a row's ``keys``, the leading sort columns, may also occur outside slice ``slice_id``."""
        if not keys:
            return F.lit(True)
        key_bounds = self._literal(self._cuts, keys)
        return (F.get(key_bounds, slice_id - 1) == F.struct(*keys)) | (
            F.get(key_bounds, slice_id) == F.struct(*keys)
        )

    def _literal(self, bounds: Sequence[dict], columns: Sequence[str]) -> Column:
        types = {c: self._types[c] for c in columns}
        return literal_array(
            [{c: bound.get(c) for c in columns} for bound in bounds],
            f"struct<{to_ddl(types)}>",
        )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``<column>_before``, the sum over a key's preceding rows, and ``<column>_total``, the sum over all its rows.

    ``order_by`` is ascending and should be unique within a key. Empty sums are 0. Slice boundaries are sampled from
    ``like`` if given: a DataFrame that is cheaper to scan and has the same ``keys`` and ``order_by`` columns.
    """

    def null_safe_add(local_sum: Column, offset: Column) -> Column:
        return F.coalesce(local_sum, F.lit(0)) + F.coalesce(offset, F.lit(0))

    return _scan(df, keys, order_by, columns, like, F.sum, null_safe_add)


def with_running_maxima(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the same columns as ``with_running_sums``, using max instead of sum. The maximum of no rows is null.

    The running maximum of a struct that starts with the ``order_by`` columns acts as a distributed ``lag``.
    """
    return _scan(df, keys, order_by, columns, like, F.max, F.greatest)


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global zero-based row index ordered by ``order_by``, which must be unique."""
    indexed_df = with_running_sums(
        df.withColumn("_row", F.lit(1)), [], order_by, ["_row"]
    )
    return indexed_df.select(*df.columns, F.col("_row_before").alias(output_col))


def index_in_partition() -> Column:
    """Return a row's zero-based index within its Spark partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)


def assign_sequential_ids(df: DataFrame, first: int) -> tuple[Column, int]:
    """Return consecutive ids starting at ``first`` for a cached ``df`` in its current row order, and its row count.

    Only partition sizes are collected; the input rows are not shuffled.
    """
    sizes = dict(df.groupBy(F.spark_partition_id()).count().collect())
    ordered_sizes = (
        sizes.get(partition, 0) for partition in range(max(sizes, default=0))
    )
    offsets = literal_array(
        list(itertools.accumulate(ordered_sizes, initial=first)), "bigint"
    )
    return F.get(offsets, F.spark_partition_id()) + index_in_partition(), sum(
        sizes.values()
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    like: DataFrame | None,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    slices = RangeSlices(df if like is None else like, [*keys, *order_by])
    sliced_df = slices.assign(df, "_slice")

    key_window = Window.partitionBy(*keys)
    preceding_slices = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_slice_df = (
        sliced_df.filter(slices.may_span(F.col("_slice"), keys))
        .groupBy(*keys, "_slice")
        .agg(*(aggregate(name).alias(name) for name in columns))
        .select(
            *keys,
            "_slice",
            F.struct(
                *(
                    aggregate(name).over(preceding_slices).alias(name)
                    for name in columns
                )
            ).alias("_earlier"),
            F.struct(
                *(aggregate(name).over(key_window).alias(name) for name in columns)
            ).alias("_overall"),
        )
    )

    slice_window = Window.partitionBy(*keys, "_slice")
    preceding_rows = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_aggs, global_aggs = {}, {}
    for name in columns:
        before_col = f"{name}_before"
        total_col = f"{name}_total"
        local_aggs[before_col] = aggregate(name).over(preceding_rows)
        local_aggs[total_col] = aggregate(name).over(slice_window)
        global_aggs[before_col] = combine(F.col(before_col), F.col("_earlier")[name])
        global_aggs[total_col] = combine(
            F.coalesce(F.col("_overall")[name], F.col(total_col)), F.lit(None)
        )

    # Only the keys at each slice's two boundaries are included, so MAX_SLICES bounds the broadcast size.
    joined_df = null_safe_join(
        sliced_df.withColumns(local_aggs),
        F.broadcast(cross_slice_df),
        [*keys, "_slice"],
    )
    return joined_df.withColumns(global_aggs).drop("_slice", "_earlier", "_overall")
