"""Test the Jaccard similarity join against an all-pairs comparison."""

from __future__ import annotations

from random import Random

import pytest

from paysieve.llm import queries
from paysieve.llm.equivalent_sql import JACCARD_CLASSES
from paysieve.llm.jaccard_join import JaccardConfig, near_duplicate_classes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    reference_near_duplicates,
    documents,
    run_documents_sql,
    generate_words,
)
from tests.support import assert_same_rows, sorted_rows


def generate_near_duplicates(rng, num_originals, num_copies, vocabulary):
    """Generate texts through successive small edits, so that many pairs fall near any similarity threshold."""
    texts = [
        generate_words(rng, rng.randrange(1, 90), vocabulary)
        for _ in range(num_originals)
    ]
    for _ in range(num_copies):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            edit_index = rng.randrange(len(words) + 1)
            words[edit_index : edit_index + rng.randrange(3)] = generate_words(
                rng, rng.randrange(3), vocabulary
            )
        texts.append(words)
    return list(zip(rng.sample(range(-500, 5000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "session, similarity, vocabulary, block_tokens",
    [
        ("spark", JaccardConfig(5, 80), 5000, 2**17),
        ("strained_spark", JaccardConfig(2, 85), 12, 150),
    ],
)
def test_clusters_match_all_pairs_reference(
    request, session, similarity, vocabulary, block_tokens
):
    rng = Random(1)
    long_doc = generate_words(rng, 60_000)
    ten_shingle_doc = [f"w{index}" for index in range(9 + similarity.shingle_words)]
    edge_cases = [
        long_doc,
        long_doc[7:],
        ten_shingle_doc,
        ten_shingle_doc[:-1],
        ten_shingle_doc[:-2],
        ten_shingle_doc[3:],
        ["Ab", "É"],
        ["aB", "É"],
        ["ab", "é"],
        ["x"] * 3000,
    ]
    rows = [
        *generate_near_duplicates(rng, 12, 330, vocabulary),
        *enumerate(map(" ".join, edge_cases), 6000),
        *EDGE_CASE_ROWS,
    ]
    actual = near_duplicate_classes(
        documents(request.getfixturevalue(session), rows), similarity, block_tokens
    )
    assert sorted_rows(actual) == reference_near_duplicates(rows, similarity)


def test_clusters_match_reference_for_many_variants_without_original(spark):
    rng = Random(2)
    original = generate_words(rng, 60)

    def generate_variant():
        replaced_indices = rng.sample(range(60), rng.randint(1, 3))
        words = [
            rng.choice("xyz") if index in replaced_indices else word
            for index, word in enumerate(original)
        ]
        return " ".join(words[rng.randrange(4) :])

    rows = [(doc_id, generate_variant()) for doc_id in range(500)]
    similarity = JaccardConfig(3, 90)
    expected = reference_near_duplicates(rows, similarity)
    assert 50 < len({component for *_, component in expected}) < 450
    assert (
        sorted_rows(
            near_duplicate_classes(
                documents(spark, rows), similarity, block_tokens=1000
            )
        )
        == expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError):
        JaccardConfig(percent=0)


def test_query_matches_equivalent_sql(spark, sample_dir):
    assert_same_rows(
        queries.jaccard_classes(spark, sample_dir),
        run_documents_sql(JACCARD_CLASSES, sample_dir),
    )
