"""Test queries on small edge-case inputs against hand-calculated results."""

from __future__ import annotations

import json
import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from paysieve.plans.catalog import discover_queries
from tests.support import make_arrow_table, timestamp_at, sorted_rows, transfer

QUERIES = discover_queries()


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, where="true", **tables):
        for name, rows in {"card_feed": [], "bank_feed": [], **tables}.items():
            pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
        actual = sorted_rows(QUERIES[query_name](spark, str(tmp_path)).filter(where))
        assert actual == [pytest.approx(row) for row in expected]

    return assert_query_result


def balances(sender=(None, None), recipient=(None, None)):
    columns = [
        "old_balance_orig",
        "new_balance_orig",
        "old_balance_dest",
        "new_balance_dest",
    ]
    return dict(zip(columns, (*sender, *recipient)))


def test_balance_mismatches(check):
    bank_rows = [
        transfer(1, "A", "B", **balances((100, 0.004), (0, 100.006))),
        transfer(2, "A", "B", pay_type="CASH_IN", **balances((0, 100), (50, 150))),
        transfer(3, None, "M1", is_fraud=1, **balances((0, 0), (0, 0))),
        transfer(4, "A", "m1", **balances((math.nan, 0), (0, 0))),
    ]
    expected = [
        (1, "recipient", "B", 100, 100.006, 0),
        (2, "recipient", "B", -50, 150, 0),
        (3, "sender", None, -100, 0, 1),
        (4, "recipient", "m1", 100, 0, 0),
    ]
    check("balance_mismatches", expected, bank_feed=bank_rows)


def test_balance_breaks(check):
    bank_rows = [
        transfer(9, "A", "M1", step=1, **balances((77, 10), (1, 2))),
        transfer(1, "A", "M1", step=2, **balances((10.004, 20), (3, 4))),
        transfer(2, "A", "", step=2, **balances((5, None), (5, 6))),
        transfer(3, "A", "A", step=2, **balances((20.006, 30), (31, 40))),
        transfer(4, "A", "a", step=None, **balances((0, 0), (0, 0))),
    ]
    check(
        "balance_breaks",
        [(3, "recipient", "A", 3, 30, 31), (3, "sender", "A", 1, 20, 20.006)],
        bank_feed=bank_rows,
    )


def test_account_profiles(check):
    bank_rows = [
        transfer(1, "A", "B", step=5, is_fraud=1),
        transfer(2, "B", "A", step=2, amount=math.nan, is_fraud=2),
        transfer(3, "A", "A", step=9, amount=1.0),
        transfer(4, "", "C", step=None),
    ]
    expected = [
        ("A", 2, 101, 1, 2, 1, 0, 1, 2, 9),
        ("B", 1, 0, 0, 1, 100, 1, 1, 2, 5),
        ("C", 0, 0, 0, 1, 100, 0, 0, None, None),
    ]
    check("account_profiles", expected, bank_feed=bank_rows)


def test_account_history_features(check):
    bank_rows = [
        transfer(1, "A", "B", step=1, is_fraud=1, amount=7.0),
        transfer(2, "A", "B", step=25, amount=math.inf),
        transfer(3, "A", "", step=25),
        transfer(4, "A", "B", step=26),
        transfer(5, "A", "B", step=None),
    ]
    expected = [
        (1, 0, 0, None, 0, 0),
        (2, 1, 7, 24, 1, 1),
        (3, 1, 7, 24, None, None),
        (4, 2, 100, 1, 1, 1),
    ]
    check(
        "account_history_features", [*expected, (5, *[None] * 5)], bank_feed=bank_rows
    )


def test_feed_delivery_audit(check):
    def make_body(step, **fields):
        payment = {
            "step": step,
            "type": "TRANSFER",
            "nameOrig": "A",
            "nameDest": "B",
            "amount": 100,
        }
        return json.dumps({"data_source": "bank_sim", **payment, **fields}).encode()

    bank_rows = [
        transfer(n, "A", "B", step=step) for n, step in enumerate([1, 1, 2, None])
    ]
    bodies = [
        make_body(1),
        make_body(1, data_source="BANK_SIM"),
        make_body(2, amount=5, bank_amount=100),
        make_body(2),
    ]
    bodies += [make_body(2, amount=5), make_body(None)]
    messages = [(offset, 0, timestamp_at(), body) for offset, body in enumerate(bodies)]
    expected = [(1, 2, 1, 1, 0, 0), (2, 1, 3, 0, 1, 1), (None, 1, 1, 0, 0, 0)]
    check("feed_delivery_audit", expected, bank_feed=bank_rows, topic_messages=messages)


def test_topic_offset_audit(check):
    seconds_by_offset = {3: 1000, 4: 400, 7: 399.5, 9: 2000}
    messages = [
        *(
            (offset, 0, timestamp_at(seconds=seconds), None)
            for offset, seconds in seconds_by_offset.items()
        ),
        (8, 1, timestamp_at(), None),
    ]
    check(
        "topic_offset_audit",
        [(0, 4, 3, 9, 3, 2, 1, 600.5), (1, 1, 8, 8, 0, 0, 0, 0)],
        topic_messages=messages,
    )


def test_daily_fraud_trend(check):
    labels_by_time = {
        timestamp_at(days=1, seconds=-1): [1, None],
        timestamp_at(days=7): [0, 2],
        timestamp_at(days=8): [1],
        None: [1],
    }
    stored_rows = [
        {"processed_timestamp": time, "is_fraud": label}
        for time in labels_by_time
        for label in labels_by_time[time]
    ]
    expected = [
        (None, date(2024, 3, 25), 2, 1, 50, None, None),
        (None, date(2024, 4, 1), 2, 0, 0, 50, 0),
        (None, date(2024, 4, 2), 1, 1, 100, 0, None),
    ]
    check("daily_fraud_trend", expected, stored_transactions=stored_rows)


def test_summary_rollup(check):
    sunday_night = timestamp_at(days=7, seconds=-1)
    summary_rows = [
        (1, 1, "x", 10.0, 1, None, 0, timestamp_at()),
        (2, 1, "x", 10.0, 1, None, 0, timestamp_at()),
        (3, 0, "x", math.nan, 3, None, 0, sunday_night),
        (4, 1, "x", 5.0, None, None, 0, timestamp_at(days=7)),
    ]
    expected = [
        (date(2024, 3, 25), "x", 4, 10, 1, 10, 25),
        (date(2024, 4, 1), "x", 0, 5, 0, 5, None),
    ]
    check("summary_rollup", expected, stored_summaries=summary_rows)


def test_card_feature_drift(check):
    values = [
        (0, 1),
        (1, 2),
        (1, 2),
        (86_399.5, 3),
        (86_400, 2),
        (86_400, 4),
        (math.nan, 9),
        (5, math.inf),
    ]
    card_rows = [
        {"record_id": n, "elapsed_s": time, "v1": value}
        for n, (time, value) in enumerate(values)
    ]
    expected = [("v1", 4, 2, 2, 3, 0.5), ("v2", 0, 0, None, None, None)]
    check(
        "card_feature_drift",
        expected,
        where="feature in ('v1', 'v2')",
        card_feed=card_rows,
    )


def test_amount_threshold_curve(check):
    payments = [(-1, 0), (5, 1), (5, 0), (7, 0), (9, 1), (9, 1), (10, 2), (math.inf, 1)]
    bank_rows = [
        transfer(n, "A", "B", amount=amount, is_fraud=label)
        for n, (amount, label) in enumerate(payments)
    ]
    expected = [("bank_sim", 9, 2, 2, 1, 2 / 3), ("bank_sim", 5, 5, 3, 0.6, 1)]
    check(
        "amount_threshold_curve",
        expected,
        bank_feed=bank_rows,
        card_feed=[{"record_id": 1, "amount": 3, "is_fraud": 0}],
    )


def test_repeated_feed_rows(check):
    amounts = {1: 5.0, 4: 5.0, 9: 5.0, 2: 5.01, 3: math.nan, 5: math.nan, 6: None}
    bank_rows = [
        transfer(record_id, "A", None, amount=amount)
        for record_id, amount in amounts.items()
    ]
    check(
        "repeated_feed_rows",
        [("bank_sim", 1, 9, 2, 10, 0), ("bank_sim", 3, 5, 1, None, 0)],
        bank_feed=bank_rows,
    )


def test_late_feed_rows(check):
    bank_rows = [
        transfer(n, "A", "B", step=step) for n, step in enumerate([5, 4, None, 3])
    ]
    card_rows = [
        {"record_id": n, "elapsed_s": time} for n, time in enumerate([4000, 400, 399.5])
    ]
    expected = [("bank_sim", 3, 7200, 0), ("kaggle_fraud", 2, 3600.5, None)]
    check("late_feed_rows", expected, bank_feed=bank_rows, card_feed=card_rows)
