"""Tests for transfer patterns and graph algorithms on topologies random data lacks: long chains, hubs and injected rings."""

from __future__ import annotations

import itertools
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.operators import networks, transfers
from paysieve.operators.rings import find_fraud_rings
from paysieve.plans.accounts.queries import (
    fraud_ring_discovery,
    fraud_rule_backtest,
    pseudonymize_bank_feed,
)
from paysieve.sources.tables import read_table
from paysieve.workspace import scratch_tables
from tests.support import make_df, read_pandas, sorted_rows, run_reference_sql, transfer


def test_long_chain_is_one_connected_component(spark):
    accounts = [f"C{number:04d}" for number in Random(5).sample(range(400), 400)]
    rows = [
        transfer(index, *edge)
        for index, edge in enumerate(itertools.pairwise(accounts))
    ]
    components_df = networks.find_transfer_components(
        make_df(spark, "bank_feed", [*rows, transfer(-1, "X", "W", is_fraud=1)])
    )
    assert sorted_rows(components_df.drop("account").distinct()) == [
        ("C0000", 400, 399, 0),
        ("W", 2, 1, 1),
    ]


def test_fraud_trace_fully_traverses_long_cycle(spark):
    hops = 19
    cycle = [
        transfer(hop, f"C{hop}", f"C{(hop + 1) % hops}", is_fraud=int(hop == 0))
        for hop in range(hops)
    ]
    back_edge = transfer(50, "C12", "C2")
    late_transfer = transfer(51, "C3", "X", step=26)
    traced_df = transfers.trace_fraud_money(
        make_df(spark, "bank_feed", [*cycle, back_edge, late_transfer])
    )
    expected = [*((hop, hop, 0) for hop in range(hops)), (50, 12, 0)]
    assert sorted_rows(traced_df.select("record_id", "hops", "origin_id")) == expected


def test_pagerank_seeds_all_accounts_when_there_is_no_fraud(spark):
    ranks_df = networks.compute_risk_pagerank(
        make_df(spark, "bank_feed", [transfer(1, "A", "B")]), passes=1
    )
    teleport_share = (1 - 0.5 * 0.85) / 2
    assert sorted_rows(ranks_df) == [
        ("A", True, pytest.approx(teleport_share)),
        ("B", True, pytest.approx(0.425 + teleport_share)),
    ]


def make_hub_payments(spark, count, outgoing_type):
    """Build ``count`` incoming transfers and ``count`` outgoing payments for one hub account, all in the same hour."""
    is_incoming = F.col("id") < count
    counterparty = F.concat(F.lit("C"), F.col("id").cast("string"))
    return spark.range(2 * count).select(
        F.col("id").alias("record_id"),
        F.lit(1).alias("step"),
        F.when(is_incoming, "TRANSFER").otherwise(outgoing_type).alias("pay_type"),
        (2_000_000 - F.col("id") % count).cast("double").alias("amount"),
        F.when(is_incoming, counterparty).otherwise("hub").alias("name_orig"),
        F.when(is_incoming, "hub").otherwise(counterparty).alias("name_dest"),
        is_incoming.cast("int").alias("is_fraud"),
    )


def test_hub_payments_are_matched_without_cartesian_product(spark):
    """A Cartesian product of the hub's incoming and outgoing payments would take ten billion comparisons."""
    count = 100_000
    pairs_df = transfers.find_cash_out_pairs(
        make_hub_payments(spark, count, "CASH_OUT")
    )
    assert (
        pairs_df.where(F.col("cash_out_id") == F.col("transfer_id") + count).count()
        == count
    )

    hub_df = make_hub_payments(spark, count, "TRANSFER")
    closing_edge_df = make_df(
        spark, "bank_feed", [transfer(2 * count, f"C{count}", "C0")]
    ).select(hub_df.columns)
    (round_trip,) = transfers.find_round_trips(hub_df.union(closing_edge_df)).collect()
    assert round_trip[:3] == (0, count, 2 * count)
    assert (
        transfers.trace_fraud_money(hub_df).where("hops = 1 and origin_id = 0").count()
        == count
    )


def test_cycle_search_prunes_high_volume_edges_outside_time_window(spark):
    steps = {
        ("A", "B"): range(1, 301),
        ("B", "C"): range(1, 301),
        ("C", "A"): range(400, 745),
    }
    schema = {"name_orig": "string", "name_dest": "string", "step": "bigint"}
    edges_df = make_df(
        spark, schema, [(*edge, step) for edge in steps for step in steps[edge]]
    )
    row_counts = []
    with scratch_tables(spark) as materialize:

        def materialize_and_count(df):
            row_counts.append((materialized_df := materialize(df)).count())
            return materialized_df

        assert transfers.find_temporal_cycles(
            edges_df, 72, materialize_and_count
        ).isEmpty()
    assert max(row_counts) < 20


def test_injected_rings_are_separated_and_ranked_by_fraud(spark):
    rings = {name: [f"{name}{member}" for member in range(6)] for name in "ABCD"}
    internal_edges = [
        edge
        for members in rings.values()
        for edge in itertools.combinations(members, 2)
    ]
    bridge_edges = [("A0", "B0"), ("B1", "C1"), ("C2", "D2")]
    hub_edges = [
        ("hub", name)
        for name in ["A3", "B3", "C3", "D3", *(f"P{number}" for number in range(40))]
    ]
    fraud_edges = {edge for edge in internal_edges if edge[0][0] == "C"} | {
        ("A1", "A2")
    }
    edges = (
        internal_edges
        + bridge_edges
        + hub_edges
        + list(itertools.pairwise(["D4", "T1", "T2", "T3"]))
    )
    rows = [
        transfer(index, *edge, is_fraud=int(edge in fraud_edges))
        for index, edge in enumerate(edges)
    ]

    members = find_fraud_rings(make_df(spark, "bank_feed", rows)).toPandas()
    ranked_rings = [
        sorted(accounts) for _, accounts in members.groupby("ring_rank")["account"]
    ]
    assert ranked_rings[:2] == [rings["C"], rings["A"]]
    assert sorted(ranked_rings[2:]) == [rings["B"], rings["D"]]


def test_dense_subgraphs_injected_into_large_graph_rank_in_top_ten(
    spark, large_sample_dir
):
    rng = Random(7)
    bank_pdf = read_pandas(large_sample_dir, "bank_feed").query(
        "pay_type == 'TRANSFER'"
    )
    external_accounts = sorted(set(bank_pdf["name_dest"]) - {None, ""})
    groups = [
        [f"{name}{member}" for member in range(size)]
        for name, size in zip("XYZ", (6, 8, 12))
    ]
    internal_edges = [
        edge
        for members in groups
        for edge in itertools.combinations(members, 2)
        if rng.random() < 0.85
    ]
    external_edges = [
        (member, rng.choice(external_accounts))
        for members in groups
        for member in members
    ]
    injected_df = make_df(
        spark,
        "bank_feed",
        [
            transfer(-i, *edge)
            for i, edge in enumerate(internal_edges + external_edges, start=1)
        ],
    )

    members = find_fraud_rings(
        read_table(spark, large_sample_dir, "bank_feed").union(injected_df)
    ).toPandas()
    assert (members["link_count"] >= members["account_count"]).all()
    top_rings = [
        set(accounts)
        for _, accounts in members.query("ring_rank <= 10").groupby("ring_rank")[
            "account"
        ]
    ]
    assert all(set(group) in top_rings for group in groups)


def test_suspect_rings_have_elevated_holdout_fraud_rate(spark, large_sample_dir):
    bank_df = read_table(spark, large_sample_dir, "bank_feed").withColumn(
        "is_hidden", F.xxhash64("record_id") < 0
    )
    rings_df = find_fraud_rings(
        bank_df.withColumn("is_fraud", F.when(~F.col("is_hidden"), F.col("is_fraud")))
    )
    ring_by_account = (
        rings_df.where("fraud_count > 0").toPandas().set_index("account")["ring"]
    )

    holdout = transfers.filter_transfers(bank_df).where("is_hidden").toPandas()
    is_fraud = holdout["is_fraud"] == 1
    in_suspect_ring = holdout["name_orig"].map(ring_by_account) == holdout[
        "name_dest"
    ].map(ring_by_account)
    assert is_fraud[in_suspect_ring].mean() > 2 * is_fraud.mean()


def test_ring_metrics_match_pandas(spark, sample_dir):
    members = (
        fraud_ring_discovery(spark, sample_dir)
        .toPandas()
        .set_index("account", verify_integrity=True)
    )
    bank_pdf = read_pandas(sample_dir, "bank_feed").query(
        "pay_type == 'TRANSFER' and name_orig != name_dest"
    )
    sender_ring = bank_pdf["name_orig"].map(members["ring"])
    internal_transfers = bank_pdf[
        sender_ring == bank_pdf["name_dest"].map(members["ring"])
    ].groupby(sender_ring)

    rings = members.groupby("ring").first()
    assert rings["account_count"].to_dict() == members.groupby("ring").size().to_dict()
    assert rings["transfer_count"].to_dict() == internal_transfers.size().to_dict()
    assert (
        rings["fraud_count"].to_dict()
        == internal_transfers["is_fraud"]
        .agg(lambda labels: (labels == 1).sum())
        .to_dict()
    )
    assert sorted(rings["ring_rank"]) == list(range(1, len(rings) + 1))
    assert rings.sort_values("ring_rank")["suspicion"].is_monotonic_decreasing


def test_backtest_matches_set_based_reference(spark, awkward_dir):
    def get_record_ids(query, *columns):
        return {
            record_id
            for row in sorted_rows(
                run_reference_sql(awkward_dir, query).select(columns)
            )
            for record_id in row
        }

    bank_pdf = (
        read_pandas(awkward_dir, "bank_feed")
        .set_index("record_id")
        .replace([np.inf, -np.inf], np.nan)
    )
    ids_by_rule = {
        "bank_flag": set(bank_pdf.query("is_flagged == 1").index),
        "empties_sender": set(
            bank_pdf.query(
                "amount > 0 and abs(amount - old_balance_orig) <= 0.005"
            ).index
        ),
        "balance_mismatch": get_record_ids("balance_mismatches", "record_id"),
        "cash_out_pair": get_record_ids(
            "transfer_cash_out_pairs", "transfer_id", "cash_out_id"
        ),
        "round_trip": get_record_ids(
            "transfer_round_trips", "first_id", "second_id", "third_id"
        ),
    }
    fraud_ids, labelled_ids = (
        set(bank_pdf.index[bank_pdf["is_fraud"].isin(labels)])
        for labels in ([1], [0, 1])
    )

    def compute_metrics(rule):
        alerts = ids_by_rule[rule] & labelled_ids
        detected = ids_by_rule[rule] & fraud_ids
        unique_to_rule = detected.difference(
            *(ids for name, ids in ids_by_rule.items() if name != rule)
        )
        amount = bank_pdf.loc[list(detected), "amount"].sum()
        return (
            len(alerts),
            len(detected),
            len(unique_to_rule),
            amount,
            len(detected) / len(alerts),
            len(detected) / len(fraud_ids),
        )

    actual = {
        row[0]: row[1:] for row in fraud_rule_backtest(spark, awkward_dir).collect()
    }
    assert actual == {
        rule: pytest.approx(compute_metrics(rule)) for rule in ids_by_rule
    }


def test_pseudonymization_maps_names_to_tokens_one_to_one(spark, awkward_dir):
    # Dummy keys, for testing only.
    first_pdf, second_pdf = (
        pseudonymize_bank_feed(spark, awkward_dir, key).toPandas()
        for key in ("one", "two")
    )
    joined_pdf = read_pandas(awkward_dir, "bank_feed").merge(
        first_pdf, on="record_id", validate="one_to_one"
    )
    pairs = {
        *zip(joined_pdf["name_orig"], joined_pdf["orig_token"]),
        *zip(joined_pdf["name_dest"], joined_pdf["dest_token"]),
    }
    names, tokens = map(set, zip(*pairs))
    assert len(pairs) == len(names) == len(tokens)
    assert names & tokens == tokens & set(second_pdf["orig_token"]) == {None}
    assert list(joined_pdf["dest_is_merchant"]) == [
        (name or "").startswith("M") for name in joined_pdf["name_dest"]
    ]


def test_pseudonymization_without_key_generates_new_tokens_each_run(spark, awkward_dir):
    first_tokens, second_tokens = (
        set(pseudonymize_bank_feed(spark, awkward_dir).toPandas()["orig_token"])
        for _ in range(2)
    )
    assert first_tokens & second_tokens == {None}
