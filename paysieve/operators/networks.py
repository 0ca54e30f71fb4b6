"""Graph algorithms on transfers between accounts: connected components and risk propagation.

Each algorithm iterates joins and aggregations over the distinct account pairs without collecting adjacency lists.
Intermediate state is checkpointed to shared storage to tolerate executor loss.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numeric import finite, sum_or_zero
from paysieve.functions.payments import is_fraud
from paysieve.operators.frames import explode_variants, union_all
from paysieve.operators.joins import HotKeys, salted_join
from paysieve.operators.transfers import filter_transfers
from paysieve.session import get_shuffle_partitions
from paysieve.workspace import CheckpointFn, checkpoint, scratch_tables

_CHECKPOINT_INTERVAL = 5
# Safe as a sentinel because account names are never empty.
_TELEPORT_NODE = ""


def aggregate_account_pairs(bank_df: DataFrame) -> DataFrame:
    """Aggregate transfer count, fraud count and the sum of finite amounts per ``sender`` and ``recipient``."""
    return (
        filter_transfers(bank_df)
        .groupBy(
            F.col("name_orig").alias("sender"), F.col("name_dest").alias("recipient")
        )
        .agg(
            F.count("*").alias("transfer_count"),
            F.count_if(is_fraud()).alias("fraud_count"),
            sum_or_zero(finite("amount")).alias("amount"),
        )
    )


def find_transfer_components(bank_df: DataFrame) -> DataFrame:
    """Return each account's connected component, identified by its minimum account, with its size and fraud count."""
    count_cols = ["transfer_count", "fraud_count"]
    with scratch_tables(bank_df.sparkSession) as materialize:
        pairs = materialize(aggregate_account_pairs(bank_df))
        endpoints = [
            pairs.withColumnRenamed("sender", "account"),
            pairs.select(F.col("recipient").alias("account")),
        ]
        outgoing_counts = (
            union_all(endpoints)
            .groupBy("account")
            .agg(*(F.sum(name).alias(name) for name in count_cols))
        )
        accounts = materialize(
            outgoing_counts.withColumn("node", F.monotonically_increasing_id())
        )

        raw_edges = pairs.select("sender", "recipient").toDF("a", "b")
        edges = _relabel_edges(
            raw_edges,
            accounts.select("account", "node"),
            lambda c: HotKeys.sampled(raw_edges, [c]),
        )
        members = materialize(
            accounts.join(connected_components(materialize(edges), materialize), "node")
        )
        components = members.groupBy("label").agg(
            F.min("account").alias("component"),
            F.count("*").alias("account_count"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        return checkpoint(
            salted_join(members.select("account", "label"), components, ["label"]).drop(
                "label"
            )
        )


def connected_components(edges: DataFrame, materialize: CheckpointFn) -> DataFrame:
    """Assign a component ``label`` to each ``node`` of the undirected ``edges`` (``a``, ``b``: bigint).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled with the minimum hash among
    itself and its neighbours, and self-loops are dropped. The graph shrinks by a constant factor per iteration, so
    even a long chain converges in O(log n) iterations. Hashing a single bigint is injective, so separate components
    never merge. On alternate iterations, a degree-1 node always takes its neighbour's hash, which contracts a star of
    any size in one step.
    """
    spark, levels = edges.sparkSession, []
    while not levels or not edges.isEmpty():
        adjacency = edges.select(
            explode_variants(
                {"node": "a", "neighbour": "b"}, {"node": "b", "neighbour": "a"}
            )
        )
        min_neighbour_hash = F.min(F.xxhash64("neighbour"))
        degree = F.count("*")
        contract_leaf = (degree == 1) & F.lit(len(levels) % 2 == 0)
        leader = F.when(contract_leaf, min_neighbour_hash).otherwise(
            F.least(min_neighbour_hash, F.xxhash64("node"))
        )
        leaders = materialize(
            adjacency.groupBy("node").agg(
                leader.alias("leader"), degree.alias("degree")
            )
        )
        nodes_by_degree = leaders.orderBy(F.desc("degree")).select(
            F.xxhash64("node"), "degree"
        )
        hub_degrees, leaders = dict(
            nodes_by_degree.take(get_shuffle_partitions(spark))
        ), leaders.drop("degree")
        levels.append(
            (
                len(levels),
                leaders,
                HotKeys(spark, ["leader"], F.col("leader"), hub_degrees),
            )
        )
        edges = materialize(
            _relabel_edges(
                edges,
                leaders,
                lambda c: HotKeys(spark, [c], F.xxhash64(c), hub_degrees),
            )
        )

    # Propagate labels in reverse: a node inherits its leader's label, or uses (depth, leader) if fully contracted.
    labels = None
    for depth, leaders, hot_leaders in reversed(levels):
        label = F.struct(F.lit(depth).alias("depth"), "leader")
        if labels is not None:
            leaders = hot_leaders.join(leaders, labels.toDF("leader", "label"))
            label = F.coalesce("label", label)
        labels = leaders.select("node", label.alias("label"))
    return labels


def compute_risk_pagerank(
    bank_df: DataFrame, passes: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute amount-weighted personalized PageRank, seeded by fraud recipients, or all accounts if there are none.

    A virtual teleport node holds the risk to be redistributed to the seeds and propagates it using their average
    transition probabilities. Each iteration is then one join and one sum, with no total to collect to the driver.
    """
    with scratch_tables(bank_df.sparkSession) as materialize:
        pairs = materialize(
            aggregate_account_pairs(bank_df.filter(finite("amount") > 0))
        )
        endpoints = explode_variants(
            {"account": "sender", "sent": "amount", "frauds": F.lit(0).cast("bigint")},
            {"account": "recipient", "sent": F.lit(0.0), "frauds": "fraud_count"},
        )
        agg_exprs = [
            F.sum("sent").alias("sent"),
            (F.max("frauds") > 0).alias("is_seed"),
        ]
        accounts = materialize(
            pairs.select(endpoints).groupBy("account").agg(*agg_exprs)
        )
        seed_count, account_count = accounts.agg(
            F.count_if("is_seed"), F.count("*")
        ).first()
        if not seed_count:
            accounts, seed_count = accounts.withColumn("is_seed", F.lit(True)), max(
                account_count, 1
            )

        transitions = materialize(
            _build_transition_matrix(pairs, accounts, seed_count, damping)
        )
        hot_keys = HotKeys.sampled(transitions, ["account"])
        ranks = bank_df.sparkSession.range(1).select(
            F.lit(_TELEPORT_NODE).alias("account"), F.lit(1.0).alias("risk")
        )
        for iteration in range(1, passes + 1):
            contributions = hot_keys.join(transitions, ranks, "inner").groupBy(
                F.col("recipient").alias("account")
            )
            ranks = contributions.agg(
                F.sum(F.col("risk") * F.col("share")).alias("risk")
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == passes:
                ranks = materialize(ranks)

        teleport_mass = (
            ranks.filter(F.col("account") == _TELEPORT_NODE)
            .agg(sum_or_zero("risk"))
            .scalar()
        )
        risk = F.coalesce("risk", F.lit(0.0)) + F.when(
            F.col("is_seed"), teleport_mass / seed_count
        ).otherwise(0.0)
        return checkpoint(
            accounts.join(ranks, "account", "left").select(
                "account", "is_seed", risk.alias("risk")
            )
        )


def _relabel_edges(
    edges: DataFrame, id_mapping: DataFrame, get_hot_keys: Callable[[str], HotKeys]
) -> DataFrame:
    """Relabel ``a`` and ``b`` using ``id_mapping`` (old, new), drop self-loops and deduplicate the undirected edges."""
    relabelled = edges
    for endpoint in edges.columns:
        relabelled = get_hot_keys(endpoint).join(
            relabelled, id_mapping.toDF(endpoint, f"new_{endpoint}"), "inner"
        )
    sorted_endpoints = [
        F.least("new_a", "new_b").alias("a"),
        F.greatest("new_a", "new_b").alias("b"),
    ]
    return (
        relabelled.filter(F.col("new_a") != F.col("new_b"))
        .select(*sorted_endpoints)
        .distinct()
    )


def _build_transition_matrix(
    pairs: DataFrame, accounts: DataFrame, seed_count: int, damping: float
) -> DataFrame:
    """Compute the transition probability (``share``) from each ``account``, or the teleport node, to ``recipient``."""
    transfer_edges = salted_join(
        pairs.withColumnRenamed("sender", "account"), accounts, ["account"]
    ).withColumn("share", F.col("amount") / F.col("sent") * damping)
    teleport_edges = accounts.withColumns(
        {
            "recipient": F.lit(_TELEPORT_NODE),
            "share": F.when(F.col("sent") > 0, 1 - damping).otherwise(1.0),
        }
    )
    account_edges = union_all([transfer_edges, teleport_edges])
    seed_edges = account_edges.filter("is_seed").groupBy(
        F.lit(_TELEPORT_NODE).alias("account"), "recipient"
    )
    return account_edges.select("account", "recipient", "share").union(
        seed_edges.agg(F.sum("share") / seed_count)
    )
