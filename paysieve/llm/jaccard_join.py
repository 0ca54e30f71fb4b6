"""Exact n-gram Jaccard self-join using a token-group matrix (based on Li, Yu and Koudas, "LES3", 2021).

Tokens are a document's hashed word shingles. Similar documents are partitioned into groups, and the matrix stores
each group's token union. A query's overlap with that union is an upper bound on its overlap with any member, so only
groups with a high enough bound need exact verification.

Three optimizations keep the cost near linear without introducing false negatives:

* Identical sets are deduplicated, and sets verified to match a common pivot form a cluster (the ``family`` column).
  Only links between clusters are then searched for, so a million near duplicates are never compared pairwise.
* A token unique to one cluster can't contribute to such a link. It is excluded from the matrix, as is any set with
  too many such tokens. Most sets are pruned early by a prefix filter on their lowest tokens.
* A query probes only its rarest tokens and assumes the rest match, so frequent shingles generate no candidate pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    Batches,
    WordBatch,
    by_text_size,
    iter_groups,
    flatten_lists,
    limit_batch_bytes,
    concat_ranges,
)
from paysieve.llm.components import assign_component_ids
from paysieve.llm.corpus import (
    broadcast_if_small,
    select_document_texts,
    integer_divide,
    exclude_documents,
)
from paysieve.operators.joins import HotKeys, doubly_salted_join, salted_join
from paysieve.workspace import CheckpointFn, checkpoint, scratch_tables

_MARGIN_DIVISOR = 10
_NUM_MINHASHES = 3
_EXTRA_PROBES = 3
_TOKEN_LIST_TYPE = pa.list_(pa.int64())

Numbers = Column | np.ndarray


@dataclass(frozen=True)
class JaccardConfig:
    """Documents are linked if their ``shingle_words``-word shingle sets reach a Jaccard similarity of ``percent`` %."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the percentage must lie in 1 to 100"
            )

    def links(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        """Return whether two sets with the given sizes and overlap meet the threshold, using integer arithmetic."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def near_duplicate_classes(
    docs: DataFrame, config: JaccardConfig = JaccardConfig(), block_tokens: int = 2**17
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Only ASCII letters are lowercased. A text shorter than one shingle yields a single shingle; a null or wordless text
    yields none and matches nothing. Rows with a null id are dropped, and duplicate ids resolve to the greatest text.
    Other columns are ignored. Shingles are compared by 64-bit hashes.

    ``block_tokens`` is the approximate number of tokens a group holds and a task compares at once. It never affects
    the result.
    """
    limit_batch_bytes(docs.sparkSession)
    texts = select_document_texts(docs).withColumn(
        "doc_id", F.col("doc_id").cast("bigint")
    )
    with scratch_tables(docs.sparkSession) as materialize:
        schema = "doc_id bigint, size bigint, digest binary, lowest array<bigint>"
        summaries = materialize(
            texts.mapInArrow(partial(_summarize_shingle_sets, config), schema)
        )
        non_empty = summaries.filter(F.col("size") > 0)
        canonical_ids = non_empty.groupBy("digest").agg(F.min("doc_id").alias("node"))
        duplicates = salted_join(
            non_empty.select("doc_id", "digest"), canonical_ids, ["digest"], "inner"
        )
        duplicates = materialize(
            duplicates.filter(F.col("doc_id") != F.col("node")).select("doc_id", "node")
        )

        candidates = materialize(
            _apply_prefix_filter(
                non_empty.join(broadcast_if_small(duplicates), "doc_id", "anti"), config
            )
        )
        schema = "doc_id bigint, oddity double, size bigint, tokens array<bigint>"
        shingle_sets = texts.join(broadcast_if_small(candidates), "doc_id").mapInArrow(
            partial(_build_shingle_sets, config), schema
        )
        shingle_sets = materialize(
            shingle_sets.withColumn("min_hashes", F.slice("tokens", 1, _NUM_MINHASHES))
        )

        clusters = assign_component_ids(
            _link_to_pivots(shingle_sets, config, materialize), materialize
        )
        doc_clusters = shingle_sets.select("doc_id").join(
            clusters.toDF("doc_id", "family"), "doc_id", "left"
        )
        doc_clusters = materialize(
            doc_clusters.withColumn("family", F.coalesce("family", "doc_id"))
        )
        cross_cluster_candidates = materialize(
            _find_cross_cluster_candidates(
                shingle_sets, doc_clusters, config, materialize
            )
        )
        members = materialize(
            salted_join(
                cross_cluster_candidates,
                _assign_groups(cross_cluster_candidates, block_tokens),
                ["family"],
            )
        )
        candidate_groups = materialize(
            _find_candidate_groups(
                members, materialize(_build_token_group_matrix(members)), config
            )
        )
        cross_cluster_links = _verify_candidate_groups(
            members, candidate_groups, config, block_tokens
        )

        merged_clusters = assign_component_ids(
            cross_cluster_links, materialize
        ).withColumnRenamed("node", "family")
        components = salted_join(doc_clusters, merged_clusters, ["family"]).select(
            F.col("doc_id").alias("node"),
            F.coalesce("component_id", "family").alias("component_id"),
        )
        nodes = summaries.select("doc_id", "size").join(duplicates, "doc_id", "left")
        nodes = materialize(nodes.withColumn("node", F.coalesce("node", "doc_id")))
        return checkpoint(
            salted_join(nodes, components, ["node"]).select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("component_id", "node").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each component. Rows with no id or no words are always kept."""
    components = near_duplicate_classes(docs, config)
    return exclude_documents(
        docs, components.filter(F.col("doc_id") != F.col("component_id"))
    )


def _apply_prefix_filter(summaries: DataFrame, config: JaccardConfig) -> DataFrame:
    """Return the sets that may have a match, with ``oddity``: the fraction of their prefix found in no other prefix.

    A set's prefix holds as many of its lowest tokens as a matching set may lack, plus a margin. The prefixes of two
    matching sets then overlap by at least the smaller margin (the extended prefix principle; Wang, Li and Feng, 2012).
    """
    token_counts = (
        summaries.select("doc_id", F.explode("lowest").alias("token"))
        .groupBy("token")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
    )
    unique_token_counts = (
        token_counts.filter(F.col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    prefix_stats = summaries.select(
        "doc_id", "size", F.size("lowest").alias("listed")
    ).join(unique_token_counts, "doc_id", "left")
    min_match_size = F.ceil(F.col("size") * config.percent / 100)
    return (
        prefix_stats.fillna(0, ["private"])
        .filter(
            F.col("listed") - F.col("private")
            >= F.floor(min_match_size / _MARGIN_DIVISOR) + 1
        )
        .select("doc_id", (F.col("private") / F.col("listed")).alias("oddity"))
    )


def _link_to_pivots(
    shingle_sets: DataFrame, config: JaccardConfig, materialize: CheckpointFn
) -> DataFrame:
    """Return verified links from each set to the pivot (lowest ``oddity``) of each of its MinHash buckets.

    Ties are broken differently in each bucket, so one poor pivot can't leave many near duplicates unlinked.
    """
    bucketed = shingle_sets.select(
        "doc_id", "size", "oddity", F.explode("min_hashes").alias("token")
    )
    tiebreaker = F.xxhash64("doc_id", "token")
    best_pivot = F.min(
        F.struct(
            "oddity",
            tiebreaker,
            F.col("doc_id").alias("pivot"),
            F.col("size").alias("pivot_size"),
        )
    )
    pivots = (
        bucketed.groupBy("token")
        .agg(best_pivot.alias("typical"))
        .select("token", "typical.pivot", "typical.pivot_size")
    )
    sizes = F.col("size"), F.col("pivot_size")
    candidate_pairs = materialize(
        salted_join(bucketed, pivots, ["token"], "inner")
        .filter(
            (F.col("doc_id") != F.col("pivot")) & config.links(F.least(*sizes), *sizes)
        )
        .select("doc_id", "pivot")
        .distinct()
    )
    pair_lookup = broadcast_if_small(candidate_pairs)
    pivot_sets = shingle_sets.select("doc_id", "size", "tokens").toDF(
        "pivot", "pivot_size", "pivot_tokens"
    )
    paired_sets = HotKeys.sampled(candidate_pairs, ["pivot"]).join(
        shingle_sets.join(pair_lookup, "doc_id"),
        pivot_sets.join(pair_lookup, "pivot", "semi"),
        "inner",
    )
    overlap = F.size(F.array_intersect("tokens", "pivot_tokens")).cast("bigint")
    verified_pairs = paired_sets.filter(config.links(overlap, *sizes))
    return verified_pairs.select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))


def _find_cross_cluster_candidates(
    shingle_sets: DataFrame,
    doc_clusters: DataFrame,
    config: JaccardConfig,
    materialize: CheckpointFn,
) -> DataFrame:
    """Return the sets that may match another cluster, keeping only ``tokens`` shared across clusters, rarest first.

    A set larger than ``partner_limit`` can't meet the threshold even if it contains all of those tokens. ``min_hash``
    is computed over the more frequent half of the tokens, so that rare edits don't separate similar sets.
    """
    frequent_half = F.slice(
        "tokens", F.shiftright(F.size("tokens"), 1) + 1, F.size("tokens")
    )
    max_combined_size = integer_divide(
        F.size("tokens").cast("bigint") * (100 + config.percent), config.percent
    )
    exploded_token = F.explode("tokens").alias("token")
    cluster_lookup = broadcast_if_small(doc_clusters)
    shared_tokens = (
        shingle_sets.join(cluster_lookup, "doc_id")
        .select("family", exploded_token)
        .groupBy("token")
        .agg(
            F.count("*").alias("holders"),
            (F.min("family") != F.max("family")).alias("is_contested"),
        )
        .filter("is_contested")
    )
    return (
        salted_join(
            shingle_sets.select("doc_id", "size", exploded_token),
            materialize(shared_tokens),
            ["token"],
            "inner",
        )
        .groupBy("doc_id", "size")
        .agg(F.collect_list(F.struct("holders", "token")).alias("contested"))
        .filter(100.0 * F.size("contested") >= config.percent * F.col("size"))
        .join(cluster_lookup, "doc_id")
        .select(
            "doc_id",
            "size",
            "family",
            F.sort_array("contested")["token"].alias("tokens"),
        )
        .withColumns(
            {
                "min_hash": F.array_min(frequent_half),
                "partner_limit": max_combined_size - F.col("size"),
            }
        )
    )


def _assign_groups(shingle_sets: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each cluster a ``group`` and the number of ``blocks`` to split it into for verification.

    Small clusters with the same MinHash share groups of about one block. A large cluster gets its own group.
    """
    clusters = shingle_sets.groupBy("family").agg(
        F.sum("size").alias("size"), F.min("min_hash").alias("min_hash")
    )
    is_small = F.col("size") <= block_tokens
    group_counts = (
        clusters.filter(is_small)
        .groupBy("min_hash")
        .agg(F.ceil(F.sum("size") / block_tokens).alias("groups"))
    )
    shared_group = F.xxhash64("min_hash", F.pmod(F.xxhash64("family"), F.col("groups")))
    return salted_join(clusters, group_counts, ["min_hash"]).select(
        "family",
        F.when(is_small, shared_group).otherwise(F.xxhash64("family")).alias("group"),
        F.ceil(F.col("size") / block_tokens).alias("blocks"),
    )


def _build_token_group_matrix(members: DataFrame) -> DataFrame:
    """Return one row per token and group, with the id range of clusters containing it and the sizes they can match."""
    entries = members.select(
        "group", "family", "size", "partner_limit", F.explode("tokens").alias("token")
    )
    return entries.groupBy("token", "group").agg(
        F.min("family").alias("first_family"),
        F.max("family").alias("last_family"),
        F.min("size").alias("smallest"),
        F.max(F.least("size", "partner_limit")).alias("largest_query"),
    )


def _find_candidate_groups(
    members: DataFrame, matrix: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Return the (``doc_id``, ``group``) pairs whose overlap bound allows a match with a set in another cluster.

    The smaller set of each pair acts as the query and must share ``2t / (1 + t)`` of its tokens, for threshold ``t``.
    """
    size, cluster_id = F.col("size"), F.col("family")
    min_overlap = F.ceil(size * 2 * config.percent / (100 + config.percent))
    unprobed_count = F.greatest(min_overlap - 1 - _EXTRA_PROBES, F.lit(0))
    rarest_tokens = F.slice(
        "tokens", 1, (F.size("tokens") - unprobed_count).cast("int")
    )
    queries = members.filter(F.size("tokens") >= min_overlap)
    probes = queries.select(
        "doc_id",
        size,
        cluster_id,
        "partner_limit",
        F.explode(rarest_tokens).alias("token"),
    )
    in_other_cluster = (F.col("first_family") != cluster_id) | (
        F.col("last_family") != cluster_id
    )
    within_size_bounds = (size <= F.col("largest_query")) & (
        F.col("smallest") <= F.col("partner_limit")
    )
    return (
        doubly_salted_join(probes, matrix, ["token"])
        .filter(in_other_cluster & within_size_bounds)
        .groupBy("doc_id", "size", "group")
        .agg((F.count("*") + unprobed_count).alias("overlap_bound"))
        .filter(F.col("overlap_bound") >= min_overlap)
    )


def _verify_candidate_groups(
    members: DataFrame,
    candidate_groups: DataFrame,
    config: JaccardConfig,
    block_tokens: int,
) -> DataFrame:
    """Return verified links between clusters. Each tile compares one block of a group with about a block of queries."""
    members = members.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    query_block_counts = candidate_groups.groupBy("group").agg(
        F.ceil(F.sum("size") / block_tokens).alias("turns")
    )
    blocks = (
        members.select("group", "block").distinct().join(query_block_counts, "group")
    )
    build_side = members.join(blocks, ["group", "block"]).withColumn(
        "turn", F.explode(F.sequence(F.lit(1), "turns"))
    )
    probe_side = (
        salted_join(
            candidate_groups.select("doc_id", "group"), blocks, ["group"], "inner"
        )
        .join(members.select("doc_id", "size", "family", "tokens"), "doc_id")
        .withColumn("turn", F.pmod(F.xxhash64("doc_id", "group"), F.col("turns")) + 1)
    )
    columns = [
        F.xxhash64("group", "block", "turn").alias("tile"),
        "size",
        "family",
        "tokens",
    ]
    tiles = build_side.select(*columns, F.lit(False).alias("asks")).union(
        probe_side.select(*columns, F.lit(True))
    )
    tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(
        partial(_compare_tiles, config), "a bigint, b bigint"
    ).distinct()


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = WordBatch(pc.ascii_lower(texts))
    ngram_hashes = words.gram_hashes(shingle_words)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(ngram_hashes[start : start + count])
        for start, count in zip(words.offsets, counts)
    )
    return [
        np.delete(tokens, np.flatnonzero(tokens[1:] == tokens[:-1]))
        for tokens in sorted_hashes
    ]


def _summarize_shingle_sets(
    config: JaccardConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, digest and prefix: as many of its lowest tokens as a match may lack, plus a margin."""
    for batch in by_text_size(batches):
        shingle_sets = _hash_shingles(batch["text"], config.shingle_words)
        sizes = np.array([len(tokens) for tokens in shingle_sets])
        prefix_lengths = (
            sizes * (100 - config.percent) // 100 + sizes // _MARGIN_DIVISOR + 1
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": sizes,
                "digest": [
                    hashlib.blake2b(tokens, digest_size=16).digest()
                    for tokens in shingle_sets
                ],
                "lowest": pa.array(
                    [
                        tokens[:count]
                        for tokens, count in zip(shingle_sets, prefix_lengths)
                    ],
                    _TOKEN_LIST_TYPE,
                ),
            }
        )


def _build_shingle_sets(
    config: JaccardConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in by_text_size(batches):
        shingle_sets = _hash_shingles(batch["text"], config.shingle_words)
        batch_with_sizes = batch.select(["doc_id", "oddity"]).append_column(
            "size", pa.array(map(len, shingle_sets), pa.int64())
        )
        yield batch_with_sizes.append_column(
            "tokens", pa.array(shingle_sets, _TOKEN_LIST_TYPE)
        )


def _compare_tiles(config: JaccardConfig, batches: Batches) -> Iterator[pa.RecordBatch]:
    for tile in iter_groups(batches, "tile"):
        if links := list(
            _find_tile_links(
                tile.filter(pc.invert(tile["asks"])), tile.filter(tile["asks"]), config
            )
        ):
            yield pa.record_batch(list(np.array(links).T), ["a", "b"])


def _find_tile_links(
    build_side: pa.RecordBatch, probe_side: pa.RecordBatch, config: JaccardConfig
) -> Iterator[tuple[int, int]]:
    """Yield links by counting exact overlaps with an inverted index. Linked clusters are merged for later queries."""
    tokens, offsets = flatten_lists(build_side["tokens"])
    sizes = build_side["size"].to_numpy()
    order = np.argsort(tokens)
    posting_tokens = tokens[order]
    posting_rows = np.repeat(np.arange(len(build_side)), np.diff(offsets))[order]
    cluster_ids = build_side["family"].to_numpy().copy()
    for cluster_id, size, query in zip(
        *(probe_side[name].to_numpy(False) for name in ("family", "size", "tokens"))
    ):
        starts = np.searchsorted(posting_tokens, query, "left")
        ends = np.searchsorted(posting_tokens, query, "right")
        overlaps = np.bincount(
            posting_rows[concat_ranges(starts, ends - starts)],
            minlength=len(build_side),
        )
        matched_ids = np.setdiff1d(
            cluster_ids[config.links(overlaps, size, sizes)], cluster_id
        )
        cluster_ids[np.isin(cluster_ids, matched_ids)] = cluster_id
        yield from ((cluster_id, matched_id) for matched_id in matched_ids)
