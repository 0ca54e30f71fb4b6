"""Test column functions against Python's standard library."""

from __future__ import annotations

import hmac
import math
from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from paysieve.functions.display import count_text, money_text, percent_text
from paysieve.functions.numeric import decimal_exponent, floor_divide
from paysieve.functions.times import utc_date, utc_hour, utc_week_start
from paysieve.functions.tokens import hmac_sha256
from tests.support import timestamp_at, make_df


def evaluate(spark, data_type, values, *functions):
    df = make_df(spark, {"x": data_type}, [(value,) for value in values])
    return [
        tuple(row)
        for row in df.select(
            *(function(F.col("x")) for function in functions)
        ).collect()
    ]


def test_number_formatting_matches_python(spark):
    rng = Random(4)
    ties = [
        (2 * n + 1) / scale for n in range(-300, 300) for scale in (8, 32, 200, 20_000)
    ]
    values = [
        0.0,
        -0.001,
        1234.5,
        1e15 + 0.125,
        *ties,
        *(rng.uniform(-1e9, 1e9) for _ in range(500)),
    ]
    assert evaluate(spark, "double", values, money_text, percent_text) == [
        (f"${x:.2f}", f"{x:.4f}%") for x in values
    ]
    counts = [0, 999, 12_345, -1_000, 2**62 + 1]
    assert evaluate(spark, "bigint", counts, count_text) == [
        (f"{count:,}",) for count in counts
    ]


def test_decimal_exponent_at_every_power_of_ten(spark):
    powers = [float(f"1e{exponent}") for exponent in range(-323, 309)]
    values = [
        x
        for power in powers
        for x in (math.nextafter(power, 0), power, math.nextafter(power, math.inf))
    ]
    assert evaluate(spark, "double", values, decimal_exponent) == [
        (Decimal(repr(x)).adjusted(),) for x in values
    ]


def test_floor_divide_is_exact(spark):
    values = [-8, -7, -1, 0, 6, 7, 2**62 + 1, -(2**62) - 1]
    assert evaluate(spark, "bigint", values, lambda x: floor_divide(x, 7)) == [
        (value // 7,) for value in values
    ]


def test_date_parts_ignore_session_time_zone(strained_spark):
    timestamps = [
        timestamp_at(days=days, microseconds=micros)
        for days in (-20_000, -25, 0, 6, 7)
        for micros in (-1, 0, 1)
    ]
    expected = [
        (x.date(), x.hour, x.date() - timedelta(days=x.weekday())) for x in timestamps
    ]
    assert (
        evaluate(
            strained_spark, "timestamp", timestamps, utc_date, utc_hour, utc_week_start
        )
        == expected
    )


# Dummy keys for testing only.
@pytest.mark.parametrize("key", [b"k", b"6" * 64, b"a key longer than one block " * 4])
def test_tokens_are_standard_hmacs(spark, key):
    names = ["C1", "c1", "C1 ", "", "é😀"]
    expected = [(hmac.new(key, name.encode(), "sha256").hexdigest(),) for name in names]
    assert evaluate(spark, "string", [*names, None], hmac_sha256(spark, key)) == [
        *expected,
        (None,),
    ]


def test_hmac_rejects_empty_key(spark):
    with pytest.raises(ValueError):
        hmac_sha256(spark, b"")
