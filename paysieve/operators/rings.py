"""Detect suspected fraud rings: groups of accounts connected by triangles of transfers.

An undirected edge joins two accounts that have a transfer in either direction. An edge is *similar* if its endpoints
share enough neighbours (structural similarity; Xu et al., "SCAN", 2007), which excludes edges to hubs. Rings are the
connected components formed by triangles of similar edges, so stars, chains and other trees never qualify, and a hub or
a single bridge edge never merges two rings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numeric import sum_or_zero
from paysieve.operators.frames import explode_variants, union_all
from paysieve.operators.joins import HotKeys, doubly_salted_join, salted_join
from paysieve.operators.networks import aggregate_account_pairs, connected_components
from paysieve.operators.ordered import with_row_index
from paysieve.workspace import CheckpointFn, checkpoint, scratch_tables

_METRIC_COLUMNS = ("transfer_count", "fraud_count", "amount")
_TRIANGLE_EDGES = (("a", "b"), ("a", "c"), ("b", "c"))


def find_fraud_rings(bank: DataFrame, min_similarity: float = 0.2) -> DataFrame:
    """Return one row per ring member, ranked by descending suspicion. ``ring`` is the ring's minimum account name.

    ``link_count``, ``transfer_count``, ``fraud_count`` and ``amount`` cover the transfers between members.
    ``density`` is the fraction of member pairs with an edge, and ``cohesion`` is the ratio of internal transfers to all
    transfers involving a member. ``suspicion``, from 0 to 1, is the product of density, the square root of cohesion,
    the fraction of edges in excess of a spanning tree, and a weight that rises from 0.5 to 1 with the fraud rate.
    """
    is_internal = F.col("a_group") == F.col("b_group")
    account_count = F.col("account_count")
    link_count = F.col("link_count")
    structure_score = (
        F.col("density") * F.sqrt("cohesion") * (1 - (account_count - 1) / link_count)
    )
    fraud_weight = (1 + F.col("fraud_count") / (F.col("transfer_count") + 2)) / 2
    with scratch_tables(bank.sparkSession) as checkpoint_fn:
        nodes, edges = _build_oriented_graph(bank, checkpoint_fn)
        components = checkpoint_fn(
            connected_components(
                checkpoint_fn(_find_ring_edges(edges, min_similarity, checkpoint_fn)),
                checkpoint_fn,
            ).toDF("node", "group")
        )
        labelled_edges = edges
        for endpoint in "ab":
            labelled_edges = HotKeys.sampled(edges, [endpoint]).join(
                labelled_edges, components.toDF(endpoint, f"{endpoint}_group")
            )
        edge_metrics = labelled_edges.select(
            F.explode(
                F.array_distinct(F.array_compact(F.array("a_group", "b_group")))
            ).alias("group"),
            F.col("transfer_count").alias("touching"),
            *(F.when(is_internal, F.col(name)).alias(name) for name in _METRIC_COLUMNS),
        )
        members = checkpoint_fn(
            components.join(nodes, "node").select("account", "group")
        )
        rings = checkpoint_fn(
            union_all([members, edge_metrics])
            .groupBy("group")
            .agg(
                F.min("account").alias("ring"),
                F.count("account").alias("account_count"),
                F.count("transfer_count").alias("link_count"),
                *(sum_or_zero(name).alias(name) for name in _METRIC_COLUMNS),
                (sum_or_zero("transfer_count") / F.sum("touching")).alias("cohesion"),
            )
            .withColumn("density", 2 * link_count / account_count / (account_count - 1))
            .withColumn("suspicion", structure_score * fraud_weight)
            .withColumn("by_suspicion", -F.col("suspicion"))
        )
        ranked_rings = with_row_index(
            rings, ["by_suspicion", "ring"], "index"
        ).withColumn("ring_rank", F.col("index") + 1)
        metric_columns = [
            "account_count",
            "link_count",
            *_METRIC_COLUMNS,
            "density",
            "cohesion",
            "suspicion",
        ]
        ranked_members = salted_join(members, ranked_rings, ["group"], "inner")
        return checkpoint(
            ranked_members.select("ring_rank", "ring", "account", *metric_columns)
        )


def _build_oriented_graph(
    bank: DataFrame, checkpoint_fn: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    """Return a ``node`` id per account and the distinct edges, oriented from lower degree (``a``) to higher (``b``)."""
    endpoints = [
        F.least("sender", "recipient").alias("one"),
        F.greatest("sender", "recipient").alias("other"),
    ]
    edges = checkpoint_fn(
        aggregate_account_pairs(bank)
        .groupBy(*endpoints)
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    )
    degrees = (
        edges.select(F.explode(F.array("one", "other")).alias("account"))
        .groupBy("account")
        .count()
    )
    nodes = checkpoint_fn(degrees.withColumn("node", F.monotonically_increasing_id()))

    ranked_edges = edges
    for endpoint in ("one", "other"):
        degree_ranks = nodes.select(
            F.col("account").alias(endpoint),
            F.struct("count", "node").alias(f"{endpoint}_standing"),
        )
        ranked_edges = HotKeys.sampled(edges, [endpoint]).join(
            ranked_edges, degree_ranks, "inner"
        )
    endpoints = {
        "a": F.least("one_standing", "other_standing"),
        "b": F.greatest("one_standing", "other_standing"),
    }
    degree_norm = F.sqrt(
        (endpoints["a"]["count"] + 1.0) * (endpoints["b"]["count"] + 1.0)
    ).alias("reach")
    return nodes, checkpoint_fn(
        ranked_edges.select(
            *(endpoint["node"].alias(name) for name, endpoint in endpoints.items()),
            degree_norm,
            *_METRIC_COLUMNS,
        )
    )


def _find_ring_edges(
    edges: DataFrame, min_similarity: float, checkpoint_fn: CheckpointFn
) -> DataFrame:
    """Return the edges (``a``, ``b``) of the triangles whose three edges all meet ``min_similarity``.

    Each triangle is enumerated from its lowest-degree node, which has few higher-degree neighbours. This avoids a
    quadratic self-join of a hub's edges.
    """
    pairs = edges.select("a", "b")
    wedges = checkpoint_fn(
        doubly_salted_join(pairs, pairs.toDF("a", "c"), ["a"]).filter(
            F.col("b") != F.col("c")
        )
    )
    triangles = checkpoint_fn(
        salted_join(wedges, pairs.toDF("b", "c"), ["b", "c"], "inner")
    )
    exploded_edges = explode_variants(
        *({"a": src, "b": dst} for src, dst in _TRIANGLE_EDGES)
    )
    triangle_edges = triangles.select(
        F.struct("a", "b", "c").alias("triangle"), exploded_edges
    )
    triangle_counts = triangle_edges.groupBy("a", "b").count().join(edges, ["a", "b"])
    similar_edges = triangle_counts.filter(
        F.col("count") + 2 >= min_similarity * F.col("reach")
    ).select("a", "b")
    ring_triangles = (
        salted_join(triangle_edges, similar_edges, ["a", "b"], "inner")
        .groupBy("triangle")
        .count()
        .filter(F.col("count") == 3)
    )
    return ring_triangles.select("triangle.*").select(exploded_edges).distinct()
