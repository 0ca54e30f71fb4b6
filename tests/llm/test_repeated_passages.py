"""Test the sparse suffix array against a brute-force n-gram index."""

from __future__ import annotations

import itertools
from collections import defaultdict
from random import Random

import pytest

from paysieve.llm import queries
from paysieve.llm.repeated_passages import SparseSuffixArray, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    texts_by_id,
    words_of,
)
from tests.support import read_pandas, sorted_rows


def reference_repeated_passages(rows, ngram_size):
    words_by_doc = {
        doc_id: words_of(text) for doc_id, text in texts_by_id(rows).items()
    }
    doc_ids_by_ngram = defaultdict(set)
    ngrams_by_doc = {
        doc_id: list(zip(*(words[offset:] for offset in range(ngram_size))))
        for doc_id, words in words_by_doc.items()
    }
    for doc_id, ngrams in ngrams_by_doc.items():
        for ngram in ngrams:
            doc_ids_by_ngram[ngram].add(doc_id)

    def covered_positions(doc_id, predicate):
        starts = (
            start
            for start, ngram in enumerate(ngrams_by_doc[doc_id])
            if predicate(doc_ids_by_ngram[ngram])
        )
        return sorted(
            {
                position
                for start in starts
                for position in range(start, start + ngram_size)
            }
        )

    def expected_outcome(doc_id):
        removed = covered_positions(doc_id, lambda ids: min(ids) < doc_id)
        remaining = sorted(set(range(len(words_by_doc[doc_id]))) - set(removed))
        return (
            covered_positions(doc_id, lambda ids: len(ids) > 1),
            removed,
            [words_by_doc[doc_id][position] for position in remaining],
        )

    return {doc_id: expected_outcome(doc_id) for doc_id in words_by_doc}


def collect_outcomes(result):
    def expand_spans(row, column):
        assert all(
            previous["end"] < current["start"]
            for previous, current in itertools.pairwise(row[column])
        )
        positions = [
            position for start, end in row[column] for position in range(start, end)
        ]
        assert len(positions) == row[f"{column}_words"]
        return positions

    return {
        row["doc_id"]: (
            expand_spans(row, "repeated"),
            expand_spans(row, "removed"),
            words_of(row["text"]),
        )
        for row in result.where("doc_id is not null").collect()
    }


@pytest.mark.parametrize(
    "session, bucket_documents", [("spark", 1000), ("strained_spark", 4)]
)
def test_spans_match_brute_force_reference(request, session, bucket_documents):
    rng = Random(3)
    word_lists = [
        generate_words(rng, rng.randrange(60), vocabulary=3) for _ in range(120)
    ]
    long_doc = generate_words(rng, 30_000)
    word_lists += [
        long_doc,
        long_doc[-9:],
        long_doc[100:107],
        ["x"] * 500,
        ["x"] * 20,
        ["y"] * 500,
    ]
    rows = [
        *zip(rng.sample(range(1000), len(word_lists)), map(" ".join, word_lists)),
        *EDGE_CASE_ROWS,
    ]
    index = SparseSuffixArray(
        min_words=8, seed_words=3, bucket_documents=bucket_documents
    )
    result = remove_repeated_passages(
        documents(request.getfixturevalue(session), rows), index
    )
    assert collect_outcomes(result) == reference_repeated_passages(rows, 8)


def test_remaining_text_preserves_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, "\n x\t\ta\nb  c \r\nY\n"),
        (3, "A b c"),
        (4, None),
        (5, "a b c"),
        (None, "a b c"),
    ]
    result = remove_repeated_passages(
        documents(spark, rows), SparseSuffixArray(min_words=3, seed_words=2)
    )
    assert sorted_rows(result.select("doc_id", "text")) == [
        rows[0],
        (2, "\n x\t\tY\n"),
        *rows[2:4],
        (5, ""),
        rows[5],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_query_finds_all_repeated_fifty_word_passages(spark, sample_dir):
    rows = list(read_pandas(sample_dir, "documents").itertuples(index=False))
    assert collect_outcomes(
        queries.passages_cut(spark, sample_dir)
    ) == reference_repeated_passages(rows, 50)
