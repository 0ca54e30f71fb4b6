"""Test that account history features are correct with and without hot keys.

Each payment should be shuffled only once by sender and once by recipient.
"""

from __future__ import annotations

import math
from random import Random

import pytest
from pyspark.sql import functions as F

from paysieve.plans.accounts.queries import account_history_features
from tests.support import (
    assert_same_rows,
    measure_read_and_shuffle_rows,
    sorted_rows,
    run_reference_sql,
    transfer,
    write_tables,
)

ROW_COUNT = 6000


def session_with_hot_key_threshold(spark, threshold):
    session = spark.newSession()
    session.conf.set("spark.paysieve.hotKeyRows", threshold)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write a skewed bank feed where one sender and one recipient each account for about half of the payments."""
    rng = Random(7)

    def random_account(hot_key):
        return rng.choice([hot_key, f"C{rng.randrange(600)}"])

    bank_rows = [
        transfer(
            record_id,
            random_account("payroll"),
            random_account("shop"),
            step=rng.randrange(40),
        )
        for record_id in range(ROW_COUNT)
    ]
    return write_tables(tmp_path_factory.mktemp("skewed"), {"bank_feed": bank_rows})


@pytest.mark.parametrize("busy_from", [200, ROW_COUNT])
def test_payments_are_shuffled_once_by_sender_and_once_by_recipient(
    spark, skewed_dir, busy_from
):
    session = session_with_hot_key_threshold(spark, busy_from)
    rows_read, rows_shuffled = measure_read_and_shuffle_rows(
        session, lambda: account_history_features(session, skewed_dir).collect()
    )
    assert 2 * ROW_COUNT <= rows_shuffled < 2.5 * ROW_COUNT
    assert rows_read <= 5 * ROW_COUNT


def test_hot_recipient_is_spread_across_partitions(spark, skewed_dir):
    result = account_history_features(
        session_with_hot_key_threshold(spark, 200), skewed_dir
    )
    table = result.withColumn("task", F.spark_partition_id()).toArrow()
    assert table["task"].to_pandas().value_counts().max() < 0.35 * ROW_COUNT
    assert_same_rows(
        table.drop_columns("task"),
        run_reference_sql(skewed_dir, "account_history_features"),
    )


@pytest.mark.parametrize("busy_from", [3, 50, ROW_COUNT])
def test_edge_case_rows_match_reference_across_hot_key_thresholds(
    spark, tmp_path, busy_from
):
    # Synthetic data: null and duplicate IDs, duplicate rows, and invalid values in every column.
    rng = Random(8)
    accounts = ["A", "A", "A", None, None, None, "", "a", "A ", *"BCDEFGH"]
    steps = [None, -(2**31), -1, 0, 1, 1, 2, 24, 25, 26, 50, 2**31 - 1]
    amounts = [None, math.nan, math.inf, -math.inf, -2.5, 0.0, 7.25, 100.0]
    bank_rows = [
        transfer(
            rng.choice([None, 1, record_id, record_id]),
            *rng.choices(accounts, k=2),
            step=rng.choice(steps),
            amount=rng.choice(amounts),
            is_fraud=rng.choice([None, 0, 1, 2]),
        )
        for record_id in range(400)
    ]
    data_dir = write_tables(tmp_path, {"bank_feed": [*bank_rows, *bank_rows[:50], {}]})
    result = account_history_features(
        session_with_hot_key_threshold(spark, busy_from), data_dir
    )
    assert_same_rows(result, run_reference_sql(data_dir, "account_history_features"))


@pytest.mark.parametrize("busy_from", [3, ROW_COUNT])
def test_sender_amount_rounding_is_consistent_across_hot_key_thresholds(
    spark, tmp_path, busy_from
):
    payments = [(1, 0.1), (2, 0.2), (2, 0.3), (3, 1.0)]
    bank_rows = [
        transfer(record_id, "A", "B", step=step, amount=amount)
        for record_id, (step, amount) in enumerate(payments)
    ]
    result = account_history_features(
        session_with_hot_key_threshold(spark, busy_from),
        write_tables(tmp_path, {"bank_feed": bank_rows}),
    )
    assert sorted_rows(result.select("sender_recent_amount")) == [
        (0,),
        (0.1,),
        (0.1,),
        (0.1 + (0.2 + 0.3),),
    ]
