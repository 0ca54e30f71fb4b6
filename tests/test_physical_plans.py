"""Tests for physical plan properties that determine query cost on large tables."""

from __future__ import annotations

import re

import pytest

from paysieve.operators.standardize import standardize
from paysieve.plans.catalog import discover_queries
from paysieve.sources.tables import read_table
from tests.support import physical_plan

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def plan_of(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return lambda name: physical_plan(QUERIES[name](session, sample_dir))


@pytest.mark.parametrize(
    "name, columns",
    [
        ("fraud_summary", {"transaction_amount", "is_fraud", "data_source"}),
        ("topic_offset_audit", {"msg_offset", "msg_partition", "sent_at"}),
        ("feed_fraud_rate", {"is_fraud"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert {
        column for schema in schemas for column in re.findall(r"(\w+):", schema)
    } == columns


@pytest.mark.parametrize(
    "name, condition",
    [
        ("largest_frauds", "EqualNullSafe(is_fraud,1)"),
        ("preview_rows", "EqualTo(line_no,1)"),
    ],
)
def test_top_n_queries_push_down_filters_and_limit_before_shuffle(
    plan_of, name, condition
):
    plan = plan_of(name)
    assert condition in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name", ["union_feeds", "decode_messages", "balance_mismatches"]
)
def test_row_wise_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["card_feature_separation", "card_feature_drift", "amount_threshold_curve"]
)
def test_running_sum_branches_reuse_exchange(spark, sample_dir, name):
    result_df = QUERIES[name](spark, sample_dir)
    result_df.collect()
    assert "ReusedExchange" in physical_plan(result_df)


def test_filters_do_not_reparse_messages(spark, sample_dir):
    df = standardize(read_table(spark, sample_dir, "topic_messages"))
    filtered_df = df.filter("transaction_amount > 5 and data_source = 'bank_sim'")
    assert (
        physical_plan(filtered_df).count("from_json")
        == physical_plan(df).count("from_json")
        == 2
    )
