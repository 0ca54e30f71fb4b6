"""Balance shards by minimax contiguous partitioning, using only DataFrame operations.

Groups of identical texts are ordered by digest and never split. A binary search finds the minimum capacity at which
greedily filling the shards in order fits every group, which determines the shard boundaries. A group that exceeds the
capacity gets its own shard. This still minimises the largest shard, and stops one heavily duplicated text from
inflating all the others.

The search needs only the group end offsets near the boundaries. It starts from a coarse histogram of all end offsets,
narrows each boundary to an interval, and has Spark aggregate those intervals into finer bins until the boundaries are
exact. Driver memory usage depends on the number of shards, not on the number of groups.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.corpus import integer_divide, text_or_empty
from paysieve.operators.frames import literal_array
from paysieve.operators.joins import null_safe_join
from paysieve.operators.ordered import with_running_sums
from paysieve.workspace import checkpoint, scratch_tables

ROW_OVERHEAD_BYTES = 8

Interval = tuple[int, int]


def assign_shards(docs: DataFrame, num_shards: int, num_bins: int = 2**14) -> DataFrame:
    """Assign rows to shards, returning ``doc_id``, text ``digest`` and ``crc32``, ``size``, ``shard`` and ``slot``.

    A row's size is its text's UTF-8 byte length plus ``ROW_OVERHEAD_BYTES``; null text is treated as empty. Every row
    gets a slot, including duplicates and rows with a null id. Other columns are ignored. The largest shard is minimised
    subject to the digest order. With very few groups, trailing shards stay empty. ``num_bins`` sets the histogram
    resolution of each search iteration and never affects the result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    content = text_or_empty().cast("binary")
    size = (F.length(content).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size")
    with scratch_tables(docs.sparkSession) as materialize:
        rows = materialize(
            docs.select(
                "doc_id",
                _digest().alias("digest"),
                F.crc32(content).alias("crc32"),
                size,
            )
        )
        offsets = materialize(
            with_running_sums(
                rows.withColumn("rows", F.lit(1)),
                [],
                ["digest", "doc_id"],
                ["size", "rows"],
            )
        )
        groups = materialize(
            offsets.groupBy("digest")
            .agg(
                F.min("size_before").alias("start"),
                F.max(F.col("size_before") + F.col("size")).alias("end"),
                F.max(F.col("rows_before") + 1).alias("rows"),
            )
            .drop("digest")
        )
        boundaries = find_minimax_boundaries(groups, num_shards, num_bins)

        cumulative_rows = dict(
            groups.filter(F.col("end").isin(boundaries)).select("end", "rows").collect()
        )
        shard_start_rows = literal_array(
            [cumulative_rows.get(boundary, 0) for boundary in [0, *boundaries]],
            "bigint",
        )
        sharded = offsets.withColumn(
            "shard", _bisect_right(boundaries, F.col("size_before"))
        )
        slot = F.col("rows_before") - shard_start_rows[F.col("shard")]
        return checkpoint(sharded.select(*rows.columns, "shard", slot.alias("slot")))


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write each row of ``docs`` as a ``document`` struct with its ``slot`` to ``shard=<n>`` under the new ``path``.

    Multiple tasks write each shard, each producing a file with a sorted range of slots. Rows with the same id and
    text are assigned their slots using the remaining columns as a tiebreaker.
    """
    join_keys = ["digest", "doc_id"]
    rows = docs.select(
        _digest().alias("digest"), "doc_id", F.struct("*").alias("document")
    )
    duplicate_index = (
        F.row_number().over(
            Window.partitionBy(*join_keys).orderBy(F.to_json("document"))
        )
        - 1
    )
    first_slots = assignment.groupBy(*join_keys, "shard").agg(
        F.min("slot").alias("slot")
    )
    joined = null_safe_join(
        rows.withColumn("repeat", duplicate_index), first_slots, join_keys
    )
    sharded = joined.select(
        "shard", (F.col("slot") + F.col("repeat")).alias("slot"), "document"
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def find_minimax_boundaries(
    groups: DataFrame, num_shards: int, num_bins: int
) -> list[int]:
    """Return each shard's end offset at the minimum feasible capacity, given every group's ``start`` and ``end``."""
    total_size = groups.agg(F.max("end")).first()[0] or 0
    capacities = range(total_size + 1)
    intervals = [(0, total_size)] * num_shards
    bin_width = 2 * total_size
    while any(first < last for first, last in intervals):
        search_ranges = _merge_intervals(intervals)
        bin_width = max(
            1,
            min(
                bin_width // 2,
                sum(last - first for first, last in search_ranges) // num_bins,
            ),
        )
        partitioner = _GreedyPartitioner(
            _summarize_groups(groups, search_ranges, bin_width), intervals
        )
        low, high = (
            partitioner.smallest_capacity(capacities, total_size, hopeful)
            for hopeful in (True, False)
        )
        capacities = range(low, high + 1)
        intervals = list(
            zip(
                partitioner.cuts(low, hopeful=False),
                partitioner.cuts(high, hopeful=True),
            )
        )
    return [first for first, _ in intervals]


class _Cell(NamedTuple):
    """A histogram bin of consecutive groups: the first group's start and end offsets, and the last group's end."""

    start: int
    first: int
    last: int


class _GreedyPartitioner:
    """Fills shards greedily, given only histogram bins of groups and a candidate interval for each boundary.

    An optimistic pass (``hopeful=True``) assumes that the groups in a bin end at the offsets that fill each shard the
    most, and a pessimistic pass assumes the opposite. The true boundaries lie between the two estimates.
    """

    def __init__(self, bins: Sequence[_Cell], intervals: Sequence[Interval]):
        self._cells = [_Cell(0, 0, 0), *bins]
        self._stretches = intervals

    def cuts(self, capacity: int, hopeful: bool) -> list[int]:
        boundaries = [0]
        for lower_bound, upper_bound in self._stretches:
            limit = boundaries[-1] + capacity
            start_bin = self._cells[
                bisect_right(self._cells, boundaries[-1], key=lambda cell: cell.start)
                - 1
            ]
            end_bin = self._cells[
                bisect_right(self._cells, limit, key=lambda cell: cell.first) - 1
            ]
            next_group_end = (
                start_bin.last
                if hopeful and start_bin.start < boundaries[-1]
                else start_bin.first
            )
            greedy_end = (
                min(end_bin.last, limit)
                if hopeful or end_bin.last <= limit
                else end_bin.first
            )
            boundaries.append(
                min(upper_bound, max(lower_bound, next_group_end, greedy_end))
            )
        return boundaries[1:]

    def smallest_capacity(self, capacities: range, total: int, hopeful: bool) -> int:
        """Return the smallest of ``capacities`` that fits every group. The last one is assumed to be feasible."""
        return capacities[
            bisect_left(
                capacities[:-1],
                True,
                key=lambda size: self.cuts(size, hopeful)[-1] == total,
            )
        ]


def _summarize_groups(
    groups: DataFrame, intervals: Sequence[Interval], bin_width: int
) -> list[_Cell]:
    """Aggregate the groups that end within the disjoint ``intervals`` into histogram bins."""
    edges = [edge for first, last in intervals for edge in (first, last + 1)]
    in_range = groups.filter(_bisect_right(edges, F.col("end")) % 2 == 1)
    bins = in_range.groupBy(integer_divide(F.col("end"), bin_width)).agg(
        F.min("start"), F.min("end"), F.max("end")
    )
    return sorted(_Cell(*row[1:]) for row in bins.collect())


def _merge_intervals(intervals: Sequence[Interval]) -> list[Interval]:
    """Merge overlapping intervals. The input must be in ascending order."""
    merged = [intervals[0]]
    for first, last in intervals[1:]:
        if first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], last)
        else:
            merged.append((first, last))
    return merged


def _bisect_right(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` that are at most ``value``, using binary search."""
    sorted_array = literal_array(sorted_values, "bigint")
    steps = literal_array(
        [2**bit for bit in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(count: Column, step: Column) -> Column:
        return count + F.when(
            F.get(sorted_array, count + step - 1) <= value, step
        ).otherwise(0)

    return F.aggregate(steps, F.lit(0), advance)


def _digest() -> Column:
    """Return the first 128 bits of the text's SHA-256. A collision would only put two texts in the same shard."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))
