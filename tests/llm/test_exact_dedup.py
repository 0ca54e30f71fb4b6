"""Test block-based exact deduplication against grouping by the full text."""

from __future__ import annotations

from random import Random

import pytest

from paysieve.llm import queries
from paysieve.llm.equivalent_sql import EXACT_DUPLICATES
from paysieve.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    reference_exact_duplicates,
    documents,
    run_documents_sql,
)
from tests.support import assert_same_rows, sorted_rows


def test_groups_match_reference_with_shared_blocks_prefixes_and_hot_keys(
    strained_spark,
):
    rng = Random(2)
    texts = [
        "".join(rng.choices("aé \n", [6, 1, 1, 1], k=rng.randrange(14)))
        for _ in range(600)
    ]
    texts += ["a" * length for length in range(30)] + ["a flood of copies"] * 300
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert sorted_rows(
        find_exact_duplicate_groups(documents(strained_spark, rows), block_bytes=3)
    ) == reference_exact_duplicates(rows)


def test_long_texts_are_compared_in_full(spark):
    long_text = "word " * 200_000
    rows = list(
        enumerate(
            [
                long_text + "a",
                long_text + "b",
                long_text + " a",
                "x" + long_text[1:] + "a",
            ]
        )
    )
    actual = find_exact_duplicate_groups(documents(spark, rows), block_bytes=2**17)
    assert sorted_rows(actual) == [
        (0, 2, 2, False),
        (1, 1, 1, True),
        (2, 2, 2, True),
        (3, 3, 1, True),
    ]


@pytest.mark.parametrize(
    "rows, kept",
    [(EDGE_CASE_ROWS, [EDGE_CASE_ROWS[index] for index in (8, 2, 3, 6, 7)]), ([], [])],
)
def test_dropping_duplicates_preserves_full_rows(spark, rows, kept):
    docs = (
        documents(spark, rows)
        .select("text", "*")
        .toDF("first", *documents(spark, []).columns)
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted_rows(deduplicated.select("doc_id", "text", "source")) == kept


def test_query_matches_equivalent_sql(spark, sample_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, sample_dir),
        run_documents_sql(EXACT_DUPLICATES, sample_dir),
    )
