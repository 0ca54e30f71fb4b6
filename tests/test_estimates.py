"""Test that samples and sketches stay within their error bounds relative to brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.feeds import FEEDS
from paysieve.operators import sampling
from paysieve.plans.feeds.queries import capped_sample
from tests.support import assert_same_rows, read_pandas, sorted_rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "rows, size",
    [(0, 0), (1000, 1000), (1001, 100), (9999, 999), (10_000, 1000), (10**9, 1000)],
)
def test_sample_size(rows, size):
    assert sampling.compute_sample_size(rows) == size


def test_samples_have_exact_size_and_are_uniform(spark, folder):
    sample = capped_sample(spark, folder).toPandas()
    for feed in FEEDS:
        ids = np.sort(read_pandas(folder, feed.table)["record_id"])
        sampled_ids = sample.loc[sample["data_source"] == feed.tag, "record_id"]
        size = sampling.compute_sample_size(len(ids))
        assert len(sampled_ids) == sampled_ids.nunique() == size
        for quartile in np.array_split(ids, 4):
            assert abs(sampled_ids.isin(quartile).sum() - size / 4) <= 2 * math.sqrt(
                size
            )


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(30_000).toDF("record_id")
    sample = sampling.capped_sample(df)
    assert_same_rows(
        sampling.capped_sample(df.orderBy(F.desc("record_id")).repartition(5)), sample
    )
    assert sorted_rows(sampling.capped_sample(df, seed=1)) != sorted_rows(sample)


@pytest.mark.parametrize("cap", [0, 1, 150, 5_000, 50_000])
def test_capped_prefix_returns_lowest_ids(spark, cap):
    df = spark.range(60_000, 0, -3).toDF("record_id").repartition(7)
    assert (
        sorted_rows(sampling.capped_prefix(df, cap=cap))
        == [(n,) for n in range(3, 60_001, 3)][:cap]
    )


def assert_heavy_recipients(actual_rows, recipients):
    counts = recipients.value_counts()
    total = len(recipients)
    estimates = {row["name_dest"]: row["estimated_count"] for row in actual_rows}
    assert (
        set(counts.index[counts >= 0.005 * total])
        <= estimates.keys()
        <= set(counts.index[counts >= 0.004 * total])
    )
    assert all(
        abs(estimate - counts[name]) <= 0.001 * total
        for name, estimate in estimates.items()
    )
    assert all(row["total_rows"] == total for row in actual_rows)
