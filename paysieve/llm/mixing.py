"""Weighted source mixing with a low-discrepancy schedule, using only the DataFrame API.

Each source's documents are shuffled, concatenated once per allowed epoch, and split into blocks with equal word
counts. The mix is a sequence of slots holding one block each. Slot ``i`` is assigned to the source whose interval of
the cumulative targets contains the ``i``-th van der Corput point, and a source's ``k``-th slot gets its ``k``-th block.
Any contiguous range of the mix, not just the whole, therefore matches each source's share to within a few blocks.

All tables are distributed, including the sources table, and no source is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numeric import finite, sum_or_zero
from paysieve.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    integer_divide,
    text_or_empty,
    word_count,
)
from paysieve.operators.frames import literal_array
from paysieve.operators.joins import Lookup, null_safe_join
from paysieve.operators.ordered import with_running_sums, with_row_index
from paysieve.session import get_shuffle_partitions
from paysieve.workspace import CheckpointFn, checkpoint, scratch_tables

_MIN_SLOTS = 100_000
_GRID_CELLS = 2**16
_MAX_PARTITION_WORDS = 2**27


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix of sources.

    ``sizes`` holds each document's ``source`` and ``size`` in words, and ``targets`` holds each source's
    ``source_size`` and ``target``. ``pieces`` is the schedule: each row places ``length`` words of ``doc_id``,
    beginning at word ``start``, at ``position`` in the mix for a given ``epoch``.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def words_taken(self) -> DataFrame:
        """Return each document's size, its source's size and target, and its words sampled in all epochs, ``taken``."""
        sampled_words = self.pieces.groupBy("doc_id").agg(
            F.sum("length").alias("taken")
        )
        documents = (
            Lookup(self.targets, ["source"])
            .attach_to(self.sizes)
            .join(sampled_words, "doc_id", "left")
        )
        return documents.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` unchanged and in mix order, once for each epoch they are sampled in.

        A source's last epoch ends mid-document; that document is included if at least half of it is sampled. Partitions
        cover equal ranges of the mix. Their boundaries are computed rather than sampled as in a global sort, so that a
        rerun writes the same files.
        """
        doc_epochs = (
            self.pieces.groupBy("doc_id", "epoch", "size")
            .agg(F.min("position").alias("position"), F.sum("length").alias("taken"))
            .filter(2 * F.col("taken") >= F.col("size"))
        )
        rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
        positions = checkpoint(doc_epochs.select("doc_id", "position"))
        max_position = positions.agg(F.max("position")).first()[0] or 0
        partition_words = min(
            max_position // get_shuffle_partitions(docs.sparkSession) + 1,
            _MAX_PARTITION_WORDS,
        )
        return (
            rows.join(broadcast_if_small(positions), "doc_id")
            .repartitionById(
                max_position // partition_words + 1,
                integer_divide(F.col("position"), partition_words).cast("int"),
            )
            .sortWithinPartitions("position")
            .select("row.*")
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` by cycling ``weights`` over sources in code point order, nulls last."""
    sources = checkpoint(
        docs.select(F.col("source").isNull().alias("is_null"), "source").distinct()
    )
    weight = literal_array(weights, "double")[F.col("index") % len(weights)]
    return with_row_index(sources, ["is_null", "source"], "index").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: int,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the total word count, allocated by ``weights`` (``source``, ``weight``).

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the others by weight.
    A source without a positive weight contributes nothing, and null is treated as a regular source. Null and empty
    texts contribute no words. Rows with a null id are dropped, duplicate ids resolve to the greatest text, and other
    columns are ignored. Blocks shrink below ``block_words`` words if the mix would otherwise have fewer than 100,000
    slots. The plan is deterministic for the same rows and ``seed``.
    """
    unique_docs = deduplicate_by_id(
        docs.select("doc_id", "text", "source").filter(F.col("doc_id").isNotNull())
    )
    sizes = checkpoint(
        unique_docs.select(
            "doc_id", "source", word_count(text_or_empty()).alias("size")
        )
    )
    with scratch_tables(docs.sparkSession) as materialize:
        targets = checkpoint(
            _compute_capped_targets(sizes, weights, volume, max_epochs, materialize)
        )
        quotas = targets.select(
            "source", F.round("target").cast("bigint").alias("quota")
        ).filter(F.col("quota") > 0)
        total_words = quotas.agg(sum_or_zero("quota")).first()[0]
        block_words = max(1, min(block_words, total_words // _MIN_SLOTS))
        slots = _schedule_slots(quotas, total_words, block_words, materialize)
        segments = null_safe_join(
            _split_into_blocks(sizes, max_epochs, block_words, seed),
            slots,
            ["source", "block"],
            "inner",
        )
        position = (F.col("slot") * block_words + F.col("offset")).alias("position")
        columns = [position, "source", "doc_id", "size", "epoch", "start", "length"]
        return MixPlan(sizes, targets, checkpoint(segments.select(*columns)))


def _compute_capped_targets(
    sizes: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: int,
    materialize: CheckpointFn,
) -> DataFrame:
    """Compute targets by water-filling: each is ``min(cap, weight * level)``, with one level shared by all sources.

    Sources reach their caps in order of ``cap / weight``. Treating any prefix of that order as capped and allocating
    the remainder by weight gives a lower bound on the true level, and the correct prefix gives it exactly.
    """
    weights = weights.filter(finite(F.col("weight").cast("double")) > 0).groupBy(
        "source"
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = null_safe_join(
        source_sizes,
        weights.agg(F.max("weight").cast("double").alias("weight")),
        ["source"],
    )
    sources = materialize(sources.withColumn("cap", F.col("source_size") * max_epochs))
    word_budget = volume * sources.agg(sum_or_zero("source_size")).first()[0]

    weighted_sources = sources.filter(F.col("weight").isNotNull()).withColumn(
        "full_at", F.col("cap") / F.col("weight")
    )
    running_totals = with_running_sums(
        weighted_sources, [], ["full_at", "source"], ["cap", "weight"]
    )
    candidate_levels = F.try_divide(
        word_budget - F.col("cap_before"),
        F.col("weight_total") - F.col("weight_before"),
    )
    level = running_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.least(
        F.col("cap").cast("double"), F.coalesce("weight", F.lit(0.0)) * level
    )
    return sources.select("source", "source_size", target.alias("target"))


def _schedule_slots(
    quotas: DataFrame, total_words: int, block_words: int, materialize: CheckpointFn
) -> DataFrame:
    """Assign each ``slot`` a ``source`` and a ``block``, the slot's rank within that source.

    Points and source intervals are binned into grid cells, which turns the range join into an equi-join without skew.
    """
    slot_count = -(-total_words // block_words)
    cell_words = total_words // _GRID_CELLS + 1
    low = F.col("quota_before")
    high = F.col("quota_before") + F.col("quota") - 1
    intervals = with_running_sums(quotas, [], ["source"], ["quota"]).withColumn(
        "cell",
        F.explode(
            F.sequence(
                integer_divide(low, cell_words), integer_divide(high, cell_words)
            )
        ),
    )
    points = (
        quotas.sparkSession.range(slot_count)
        .select(
            F.col("id").alias("slot"),
            F.floor(_van_der_corput(F.col("id"), slot_count) * total_words).alias(
                "point"
            ),
        )
        .withColumn("cell", integer_divide(F.col("point"), cell_words))
    )
    slots = materialize(
        points.join(intervals, "cell")
        .filter(F.col("point").between(low, high))
        .select("slot", "source")
    )
    ranked_slots = with_running_sums(
        slots.withColumn("slots", F.lit(1)), ["source"], ["slot"], ["slots"]
    )
    return ranked_slots.select("slot", "source", F.col("slots_before").alias("block"))


def _van_der_corput(index: Column, count: int) -> Column:
    """Return the base-2 radical inverse (bit-reversed fraction) of ``index``, which must be less than ``count``."""
    return sum(
        (
            F.bit_get(index, F.lit(bit)) * 0.5 ** (bit + 1)
            for bit in range(count.bit_length())
        ),
        F.lit(0.0),
    )


def _split_into_blocks(
    sizes: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Return the document segments in each ``block`` of a source, with their ``offset`` within the block."""
    shuffled = sizes.filter(F.col("size") > 0).withColumn(
        "lot", F.xxhash64("doc_id", F.lit(seed))
    )
    doc_start = F.col("epoch") * F.col("size_total") + F.col("size_before")
    doc_end = doc_start + F.col("size")
    block_start = F.col("block") * block_words
    segment_start = F.greatest(doc_start, block_start)
    return (
        with_running_sums(shuffled, ["source"], ["lot", "doc_id"], ["size"])
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1), F.lit(1)))
        )
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    integer_divide(doc_start, block_words),
                    integer_divide(doc_end - 1, block_words),
                )
            ),
        )
        .withColumns(
            {
                "offset": segment_start - block_start,
                "start": segment_start - doc_start,
                "length": F.least(doc_end, block_start + block_words) - segment_start,
            }
        )
    )
