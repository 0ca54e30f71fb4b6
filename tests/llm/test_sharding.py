"""Test shard boundaries against a brute-force capacity search and written shards against their input."""

from __future__ import annotations

import itertools
import zlib
from bisect import bisect_right
from random import Random

import pytest

from paysieve.llm import queries
from paysieve.llm.sharding import assign_shards, find_minimax_boundaries, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import make_df, read_pandas, sorted_rows


def reference_shard_boundaries(end_offsets, num_shards):
    for capacity in itertools.count():
        boundaries = [0]
        for _ in range(num_shards):
            last_fitting_group = (
                bisect_right(end_offsets, boundaries[-1] + capacity) - 1
            )
            next_group = bisect_right(end_offsets, boundaries[-1])
            boundaries.append(
                end_offsets[
                    min(max(last_fitting_group, next_group), len(end_offsets) - 1)
                ]
            )
        if boundaries[-1] == end_offsets[-1]:
            return boundaries[1:]


def optimal_max_shard_size(end_offsets, num_shards):
    best_sizes = end_offsets
    for _ in range(num_shards - 1):
        best_sizes = [
            min(
                max(best_sizes[split], end - end_offsets[split])
                for split in range(index + 1)
            )
            for index, end in enumerate(end_offsets)
        ]
    return best_sizes[-1]


@pytest.mark.parametrize(
    "groups, shards, cells",
    [(400, 7, 16), (300, 24, 64), (50, 1, 8), (3, 5, 8), (0, 3, 8)],
)
def test_boundaries_minimise_max_shard_size(spark, groups, shards, cells):
    rng = Random(groups)
    end_offsets = [
        0,
        *itertools.accumulate(int(8 * rng.paretovariate(1.3)) for _ in range(groups)),
    ]
    boundaries = find_minimax_boundaries(
        make_df(
            spark, {"start": "bigint", "end": "bigint"}, itertools.pairwise(end_offsets)
        ),
        shards,
        cells,
    )
    assert boundaries == reference_shard_boundaries(end_offsets, shards)
    max_shard_size = max(
        end - start for start, end in itertools.pairwise([0, *boundaries])
    )
    assert max_shard_size == optimal_max_shard_size(end_offsets, shards)


def test_written_shards_preserve_all_rows_and_colocate_duplicate_texts(
    strained_spark, tmp_path
):
    rng = Random(8)
    texts = (
        ["x" * rng.randrange(100) for _ in range(300)]
        + ["a flood"] * 200
        + ["é" * 2000]
    )
    docs = documents(strained_spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    write_shards(docs, assign_shards(docs, 4), f"{tmp_path}/shards")

    written_df = strained_spark.read.parquet(f"{tmp_path}/shards")
    assert sorted_rows(written_df.select("document.*")) == sorted_rows(docs)
    assignments = (
        written_df.select("shard", "slot", "document.text").toPandas().fillna("")
    )
    assert assignments.groupby("text")["shard"].nunique().max() == 1
    assert [
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard")["slot"]
    ] == [True] * 4


def test_empty_input_returns_no_assignments(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_query_balances_shards_by_byte_size(spark, large_sample_dir):
    docs = read_pandas(large_sample_dir, "documents")
    assignments = (
        queries.balanced_shards(spark, large_sample_dir)
        .toPandas()
        .merge(docs, validate="one_to_one")
    )
    encoded_texts = [text.encode() for text in assignments["text"]]
    assert len(assignments) == len(docs)
    assert list(zip(assignments["size"], assignments["text_crc32"])) == [
        (len(data) + 8, zlib.crc32(data)) for data in encoded_texts
    ]
    sizes = assignments.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(24)) and sizes.max() < 1.02 * sizes.mean()
