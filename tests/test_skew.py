"""Tests that skew-handling operators match their standard equivalents and spread hot keys across partitions."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paysieve.operators.joins import HotKeys, Lookup, doubly_salted_join, null_safe_join
from paysieve.operators.ordered import (
    RangeSlices,
    with_running_maxima,
    with_running_sums,
    assign_sequential_ids,
    with_row_index,
)
from paysieve.operators.quantiles import compute_box_stats, compute_exact_quantiles
from tests.support import assert_same_rows, make_df, physical_plan, sorted_rows

ROW_COUNT = 6000


def skewed(spark):
    """Build a skewed DataFrame: about half the rows share one key, a sixth have a null key, and values often repeat."""
    rng = Random(3)
    keys = (
        rng.choice(["hot", "hot", "hot", None, "", f"k{rng.randrange(300)}"])
        for _ in range(ROW_COUNT)
    )
    rows = [
        (key, index, rng.choice([None, 0, 0, rng.randrange(-500, 500)]))
        for index, key in enumerate(keys)
    ]
    return make_df(
        spark, {"key": "string", "position": "bigint", "value": "bigint"}, rows
    ).repartition(8, "position")


def max_group_fraction(df, column):
    return df.groupBy(column).count().agg(F.max("count")).first()[0] / ROW_COUNT


def test_range_slices_split_hot_key(spark):
    df = skewed(spark)
    assert (
        max_group_fraction(
            RangeSlices(df, ["key", "position"]).assign(df, "slice"), "slice"
        )
        < 0.08
    )


@pytest.mark.parametrize("sample", ["all", "unrepresentative", "none"])
def test_running_aggregates_match_window_functions_for_any_range_boundaries(
    spark, sample
):
    df = skewed(spark)
    constant_position_df = df.withColumn("position", F.lit(7).cast("bigint"))
    boundary_samples = {
        "all": df,
        "unrepresentative": constant_position_df,
        "none": df.limit(0),
    }
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )

    sums_df = df.select(
        "*",
        *(
            F.coalesce(F.sum("value").over(window), F.lit(0))
            for window in (preceding_window, key_window)
        ),
    )
    maxima_df = df.select(
        "*", *(F.max("value").over(window) for window in (preceding_window, key_window))
    )
    assert_same_rows(
        with_running_sums(
            df, ["key"], ["position"], ["value"], boundary_samples[sample]
        ),
        sums_df,
    )
    assert_same_rows(
        with_running_maxima(
            df, ["key"], ["position"], ["value"], boundary_samples[sample]
        ),
        maxima_df,
    )


def test_row_index_follows_sort_order(spark):
    assert (
        with_row_index(skewed(spark), ["position"], "index")
        .where("index <> position")
        .isEmpty()
    )


def test_sequential_ids_are_contiguous_across_empty_partitions(spark):
    df = spark.range(100, numPartitions=10).where("id between 15 and 34 or id > 94")
    id_column, count = assign_sequential_ids(df, first=2**40)
    assert count == 25
    assert sorted_rows(df.select(id_column)) == [
        (2**40 + index,) for index in range(25)
    ]


def test_exact_quantiles_match_numpy(spark):
    probabilities = {
        "least": 0.0,
        "low": 0.1,
        "middle": 0.5,
        "high": 0.999,
        "greatest": 1.0,
    }
    df = skewed(spark).fillna("none")
    actual = {
        row["key"]: row[2:]
        for row in compute_exact_quantiles(
            df, ["key"], "value", probabilities
        ).collect()
    }
    groups = df.toPandas().dropna().groupby("key")["value"]
    assert actual == {
        key: pytest.approx(np.quantile(values, list(probabilities.values())))
        for key, values in groups
    }


def test_box_stats_match_known_values(spark):
    amounts = {0: [0, 10, 20, 30, 1000], 1: [250, 500, 750], 2: [0, 0, 0, 100]}
    df = make_df(
        spark,
        {"label": "int", "x": "double"},
        [(key, x) for key, values in amounts.items() for x in values],
    )
    assert sorted_rows(compute_box_stats(df, ["label"], "x")) == [
        (0, 5, 10, 20, 30, 0, 30, 1),
        (1, 3, 375, 500, 625, 250, 750, 0),
        (2, 4, 0, 0, 25, 0, 25, 1),
    ]


def test_salted_join_spreads_hot_key_and_matches_unsalted_join(strained_spark):
    session = strained_spark.newSession()
    for key in ("spark.paysieve.hotKeyRows", "spark.sql.autoBroadcastJoinThreshold"):
        session.conf.set(key, strained_spark.conf.get(key))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    fact_df = skewed(session)
    dim_df = make_df(
        session,
        {"key": "string", "note": "int"},
        [("hot", 1), (None, 2), ("k1", 3), ("k1", 4), ("x", 5)],
    )

    salted_df = HotKeys.sampled(fact_df, ["key"]).join(fact_df, dim_df)
    unsalted_df = null_safe_join(fact_df, dim_df, ["key"])
    assert_same_rows(salted_df, unsalted_df)
    assert (
        max_group_fraction(salted_df, F.spark_partition_id())
        < 0.35
        < 0.48
        < max_group_fraction(unsalted_df, F.spark_partition_id())
    )


def test_doubly_salted_join_emits_each_pair_once(strained_spark):
    left_df = skewed(strained_spark).where("position < 200")
    right_df = (
        skewed(strained_spark)
        .where("position >= 5850")
        .toDF("key", "other_position", "other_value")
    )
    assert_same_rows(
        doubly_salted_join(left_df, right_df, ["key"]),
        null_safe_join(left_df, right_df, ["key"], "inner"),
    )


def test_lookup_is_broadcast_only_within_threshold(spark, strained_spark):
    for session, is_broadcast in ((spark, True), (strained_spark, False)):
        fact_df = skewed(session)
        joined_df = Lookup(fact_df.groupBy("key").count(), ["key"]).attach_to(fact_df)
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
        assert_same_rows(
            joined_df,
            fact_df.withColumn("count", F.count("*").over(Window.partitionBy("key"))),
        )
