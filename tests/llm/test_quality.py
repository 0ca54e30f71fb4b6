"""Test the factorisation machine against its mathematical definition and the classifier on held-out labels."""

from __future__ import annotations

import itertools
import math
import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.llm import queries
from paysieve.llm.factorisation import FactorisationMachine, CsrMatrix
from paysieve.llm.quality import QualityFeatures, fit_quality_model
from paysieve.sources.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_words
from tests.support import make_df, read_pandas

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    machine = FactorisationMachine(2, 5, factors=3)
    machine.bias, machine.weights, machine.factors = (
        0.3,
        rng.normal(size=7),
        rng.normal(size=(3, 7)),
    )
    sparse = CsrMatrix(np.array([0, 0, 2, 2]), np.array([1, 4]), np.array([0.5, -1.0]))
    rows = np.array(
        [[1, 2, 0, 0, 0, 0, 0], [0.2, -1, 0, 0.5, 0, 0, -1], [0, 1, 0, 0, 0, 0, 0]]
    )

    def reference_probability(x):
        pairs = itertools.combinations(range(7), 2)
        interactions = sum(
            machine.factors[:, i] @ machine.factors[:, j] * x[i] * x[j]
            for i, j in pairs
        )
        return 1 / (1 + math.exp(-machine.bias - machine.weights @ x - interactions))

    assert machine.predict(rows[:, :2], sparse) == pytest.approx(
        list(map(reference_probability, rows))
    )


def test_factorisation_machine_learns_xor_interaction():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(6000, 1))
    word_ids = rng.integers(2, size=6000)
    sparse = CsrMatrix(np.arange(6001), word_ids, np.ones(6000))
    labels = (dense[:, 0] > 0) ^ word_ids
    machine = FactorisationMachine(1, 2)
    held_out = np.arange(5000, 6000)
    machine.fit(dense[:5000], sparse.take(np.arange(5000)), labels[:5000])
    assert (
        np.mean(
            (machine.predict(dense[held_out], sparse.take(held_out)) > 0.5)
            == labels[held_out]
        )
        > 0.95
    )


def test_missing_values_are_imputed_with_mean():
    def empty_sparse_matrix(num_rows):
        return CsrMatrix(np.zeros(num_rows + 1, int), np.zeros(0, int), np.zeros(0))

    machine = FactorisationMachine(2, 1)
    machine.fit(
        np.array([[10, math.nan], [30, math.nan], [math.nan, math.inf]]),
        empty_sparse_matrix(3),
        np.array([0, 1, 1]),
    )
    scores = machine.predict(
        np.array([[20, 5], [math.nan, math.nan], [-math.inf, 0], [10, 0]]),
        empty_sparse_matrix(4),
    )
    assert scores[0] == scores[1] == scores[2] > scores[3]


def test_classifies_held_out_documents_of_both_classes(spark, large_sample_dir):
    scores = queries.quality_scores(spark, large_sample_dir).toPandas()
    assert len(scores) == len(read_pandas(large_sample_dir, "documents"))
    assert list(scores["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores["doc_id"]
    ]
    held_out = scores[scores["held_out"]].merge(
        read_pandas(large_sample_dir, "labels"), on="doc_id"
    )
    positive_rates = held_out.groupby("quality")["predicted"].mean()
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.99


def test_training_ignores_held_out_labels_partitioning_language_and_source(
    spark, sample_dir
):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "quality", F.col("quality").bitwiseXOR(queries.is_held_out().cast("int"))
    )
    altered_docs = docs.withColumns(
        {"lang": F.lit("xx"), "source": F.lit(None)}
    ).repartition(5)
    baseline, retrained = (
        queries.fit_production_quality_model(*pair).machine
        for pair in [(docs, labels), (altered_docs, flipped_labels)]
    )
    assert np.array_equal(baseline.weights, retrained.weights) and np.array_equal(
        baseline.factors, retrained.factors
    )


def test_scoring_and_filtering_handle_edge_case_rows(spark):
    rng = Random(4)
    texts = [
        " ".join(generate_words(rng, 40)) if doc_id % 2 else "BUY!! " * (20 + doc_id)
        for doc_id in range(200)
    ]
    rows = [
        *enumerate(texts),
        (500, " ".join(generate_words(rng, 500_000))),
        *EDGE_CASE_ROWS,
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (3, 7),
        (2, 1),
        (777, 0),
        (9001, 0),
        (9005, 1),
    ]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [*((doc_id, doc_id % 2) for doc_id in range(150)), *edge_case_labels],
    )
    docs = documents(spark, rows).withColumn(
        "n_chars", F.when(F.col("doc_id") > 9000, math.nan)
    )

    model = fit_quality_model(
        docs, labels, QualityFeatures(metadata=["n_chars"]), max_training_rows=120
    )
    scores = docs.select("doc_id", model.score()).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    filtered_docs = model.keep_good(docs, 0.5)
    assert filtered_docs.columns == docs.columns
    assert {
        row["doc_id"]
        for row in filtered_docs.where("doc_id between 0 and 199").collect()
    } == set(range(1, 200, 2))


def test_scores_default_to_half_without_training_data(spark):
    model = fit_quality_model(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert {
        score
        for (score,) in documents(spark, EDGE_CASE_ROWS).select(model.score()).collect()
    } == {0.5}
