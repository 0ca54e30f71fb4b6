"""Tests for message decoding against Python's JSON parser, and for the standardization rules."""

from __future__ import annotations

import json
import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from paysieve.feeds import FEEDS
from paysieve.functions.numeric import finite
from paysieve.operators.messages import (
    MESSAGE_FIELDS,
    decode_feed,
    decode_messages,
    encode_messages,
)
from paysieve.operators.standardize import rejection_reason, standardize
from paysieve.operators.topic_audits import profile_message_keys
from paysieve.schemas import STANDARD_COLUMNS
from paysieve.sources.tables import read_table
from tests.support import assert_same_rows, timestamp_at, make_df

# Synthetic message bodies covering edge cases and deliberately malformed JSON.
EDGE_CASE_BODIES = [
    b"{}",
    b" {\n} \r\n\t",
    b'{"Amount": 1,}',
    b"{,}",
    b'{"Amount": 1} {"Amount": 2}',
    b'{"Amount": 1}}',
    b'{"Amount": 1}, "x": {"Amount": 2}',
    b'null {"Amount": 1}',
    b'[{"Amount": 1}',
    b'"text" }',
    b'{"x": {"Amount": 1}',
    b'{"type": "a}',
    b"{'Amount': 1}",
    b"{Amount: 1}",
    b'{"Amount": 01}',
    b'{"Amount": .5}',
    b'{"Amount": +5}',
    b'{"Amount": nan}',
    b'{"Amount": 1 /* note */}',
    b'{"type": "line\nbreak"}',
    b'{"type": "cut\n}',
    b'{"memo": "bad \\x escape"}',
    b'\xef\xbb\xbf{"Amount": 1}',
    b'{"type": "\xc3\x28"}',
    b'{"Amount": 1, "Amount": "2"}',
    b'{"Amount": "2", "Amount": 1}',
    b'{"Amount": 1, "Amount": null, "amount": 2, "AMOUNT": 3}',
    b'{"\\u0041mount": 1e2, "type": "\\u00e9\\ud83d\\ude00\\"\\\\"}',
    b'{"Amount": 1e999, "Time": -Infinity, "V1": "NaN", "V2": 123456789012345678901234567890}',
    b'{"Class": 1.0, "isFraud": 1.5, "step": 2147483648, "isFlaggedFraud": -2147483648}',
    b'{"type": NaN, "nameOrig": "\\"NaN\\"", "nameDest": "\'", "data_source": -Infinity}',
    b'{"type": {"a": ["b", {"c": "\'d"}]}, "nameOrig": [1, "x"], "nameDest": true, "Amount": "1"}',
    b'{":": 1, "a:": ":", "type": "x\\": \\"y", "Amount": "", "": null}',
    b'{"type": 1.50, "nameOrig": 1e2, "nameDest": 1e999, "data_source": -0}',
    b'{"type": {"#1": [1.0E+1 , "#2", "2.50"]}, "nameOrig": "1.50", "nameDest": "#1", "Amount": "#1"}',
    b'{"Amount": +INF}',
    b'{"Amount": -INF}',
    b'{"other": [+Infinity]}',
    b'{"type": "-INF \\" +I", "Amount": 1e+2, "Time": Infinity}',
]


def generate_corrupted_bodies(count):
    """Yield copies of a valid synthetic message, each with one or two random character edits."""
    rng = Random(1)
    valid_message = '{"step": 3, "type": "a\\"b", "amount": -7.5e1, "fee": {"Amount": [1]}, "Class": "1", "data_source": "é"}'
    for _ in range(count):
        text = valid_message
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text))
            text = (
                text[:index]
                + rng.choice(["", *'"\\{}[]:, 1.\n'])
                + text[index + rng.randint(0, 1) :]
            )
        yield text.encode()


class RawJsonNumber(float):
    """A JSON number that retains its original literal text."""

    def __init__(self, literal):
        self.spelling = literal


def json_text(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json_text(key)}:{json_text(member)}" for key, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return (
        value.spelling
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def python_members(body):
    try:
        parsed = json.loads(
            body.decode(),
            parse_float=RawJsonNumber,
            parse_int=RawJsonNumber,
            parse_constant=RawJsonNumber,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def to_python_value(value, data_type):
    if data_type == "string":
        is_string_or_null = value is None or isinstance(value, str)
        return value if is_string_or_null else json_text(value)
    if (
        isinstance(value, bool)
        or not isinstance(value, int | float)
        or not math.isfinite(value)
    ):
        return None
    if data_type == "int":
        return int(value) if value == int(value) and -(2**31) <= value < 2**31 else None
    return float(value)


def make_messages_df(spark, bodies):
    return make_df(
        spark,
        "topic_messages",
        [(offset, 0, timestamp_at(), body) for offset, body in enumerate(bodies)],
    )


def test_decoding_matches_python_json_parser(spark):
    for row in decode_messages(
        make_messages_df(spark, [*EDGE_CASE_BODIES, *generate_corrupted_bodies(3000)])
    ).collect():
        parsed = python_members(row["body"])
        assert row["is_readable"] == (parsed is not None), row["body"]
        for column, field in MESSAGE_FIELDS.items():
            assert row[column] == to_python_value(
                (parsed or {}).get(field.name), field.data_type
            ), row["body"]


def test_key_profile_matches_python_json_parser(spark):
    bodies = [*EDGE_CASE_BODIES, *generate_corrupted_bodies(3000)]
    type_names = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    expected = Counter(
        (
            to_python_value(parsed.get("data_source"), "string"),
            key,
            type_names.get(type(value), "null"),
        )
        for parsed in filter(None, map(python_members, bodies))
        for key, value in parsed.items()
    )
    key_profile = profile_message_keys(make_messages_df(spark, bodies)).collect()
    assert {tuple(row[:3]): row["message_count"] for row in key_profile} == expected


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_encode_decode_round_trip(spark, awkward_dir, feed):
    df = read_table(spark, awkward_dir, feed.table).drop("record_id")
    finite_columns = {
        field.column: finite(field.column)
        for field in feed.fields
        if field.data_type == "double"
    }
    expected_df = df.withColumns({**finite_columns, "data_source": F.lit(feed.tag)})
    assert_same_rows(decode_feed(encode_messages(df, feed), feed), expected_df)


def test_missing_and_non_finite_values_are_encoded_as_null(spark):
    bank_feed = FEEDS[1]
    df = make_df(
        spark,
        bank_feed.table,
        [{"step": 3, "amount": math.nan, "old_balance_orig": -math.inf}],
    )
    body = encode_messages(df, bank_feed).first()["body"]
    assert json.loads(body) == {field.name: None for field in bank_feed.fields} | {
        "step": 3,
        "data_source": "bank_sim",
    }


def test_standard_columns_and_rejection_reasons(spark):
    # Synthetic messages, some of them deliberately malformed.
    cases = {
        b'{"Time":10,"Amount":5.5,"Class":1.0,"data_source":"kaggle_fraud"}': (
            10,
            5.5,
            1,
            "kaggle_fraud",
            None,
        ),
        b'{"step":3,"amount":7.5,"isFraud":1,"data_source":"bank_sim"}': (
            3,
            7.5,
            1,
            "bank_sim",
            None,
        ),
        b'{"amount":1,"bank_amount":2,"isFraud":2,"data_source":"bank_sim"}': (
            0,
            2,
            2,
            "bank_sim",
            "bad_label",
        ),
        b'{"Time":1,"step":2,"Amount":0,"amount":9,"Class":0,"isFraud":1}': (
            1,
            0,
            0,
            None,
            "unknown_source",
        ),
        b'{"Time":1,"Amount":"12.5","Class":0,"data_source":"bank_sim"}': (
            1,
            0,
            0,
            "bank_sim",
            "no_amount",
        ),
        b'{"amount":4,"isFlaggedFraud":1,"data_source":"bank_sim"}': (
            0,
            4,
            0,
            "bank_sim",
            "no_label",
        ),
        b'{"amount":4,"isFraud":0,"step":1.5,"data_source":"bank_sim"}': (
            0,
            4,
            0,
            "bank_sim",
            "no_time",
        ),
        b"{oops": (0, 0, 0, None, "unreadable"),
        None: (0, 0, 0, None, "unreadable"),
    }
    result_df = (
        standardize(make_messages_df(spark, cases))
        .orderBy("msg_offset")
        .select(*STANDARD_COLUMNS, rejection_reason())
    )
    assert [tuple(row) for row in result_df.collect()] == list(cases.values())
