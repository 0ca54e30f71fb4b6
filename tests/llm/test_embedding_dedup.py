"""Test binary code estimates against exact inner products, and clustering against an all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from paysieve.llm.binary_codes import BinaryCoder
from paysieve.llm.embedding_dedup import cluster_duplicate_embeddings
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import sorted_rows


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").coalesce(
            3
        )
    )


@pytest.mark.parametrize(
    "dimension, cosine", [(64, 0.95), (64, 0.0), (300, 0.95), (3, 0.95)]
)
def test_estimates_are_unbiased_and_match_standard_error(dimension, cosine):
    rng, z_scores = np.random.default_rng(0), []
    for seed in range(20):
        coder = BinaryCoder(dimension, seed)
        vectors = l2_normalize(rng.normal(size=(500, dimension)))
        left_codes = coder.encode(vectors)
        right_codes = coder.encode(make_vectors_at_cosine(rng, vectors, cosine))
        estimates = (coder.decode(*left_codes, 0) * coder.decode(*right_codes, 1)).sum(
            axis=1
        )
        z_scores += list(
            (estimates - cosine)
            / coder.standard_error(cosine, left_codes[1][:, 0], right_codes[1][:, 1])
        )
    assert (
        abs(np.mean(z_scores)) < 0.05
        and 0.9 < np.std(z_scores) < 1.1
        and np.abs(z_scores).max() < 5
    )


def test_clusters_match_all_pairs_reference(strained_spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(150, 24)))
    near_duplicates = make_vectors_at_cosine(rng, base, 0.950001)
    dense_cluster = make_vectors_at_cosine(rng, base[[0] * 200], 0.975)
    matrix = np.vstack(
        [
            base,
            near_duplicates,
            make_vectors_at_cosine(rng, near_duplicates, 0.949999),
            dense_cluster,
            base[[1] * 60],
            base[:5] * 7,
        ]
    )
    ids = rng.permutation(len(matrix))

    adjacency = (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    components = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    expected = sorted(
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )
    vectors = embeddings(strained_spark, list(zip(ids.tolist(), matrix.tolist())))
    assert sorted_rows(cluster_duplicate_embeddings(vectors, tile_rows=80)) == expected


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_vectors = {
        20: [1e300, 1e300],
        21: [1e-300, 1e-300],
        22: [1.0, 1.0, 0.0],
        23: [-1.0, -1.0],
    }
    rows = [
        *enumerate(invalid_vectors),
        *valid_vectors.items(),
        (21, [-1.0, 5.0]),
        (20, valid_vectors[20]),
        (None, [1.0, 1.0]),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23]]
    actual = cluster_duplicate_embeddings(embeddings(spark, rows))
    assert sorted_rows(actual) == sorted(
        [*singletons, (20, 1, 20, True), (21, 1, 20, False)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_duplicate_embeddings(embeddings(spark, [])).isEmpty()
