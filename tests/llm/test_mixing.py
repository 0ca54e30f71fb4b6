"""Test mix targets against iterative redistribution of the excess, and check that sources are interleaved evenly."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from paysieve.llm.mixing import assign_cyclic_weights, plan_mix
from paysieve.llm.queries import plan_production_mix
from tests.llm.support import EDGE_CASE_ROWS, documents, texts_by_id, words_of
from tests.support import make_df, sorted_rows

SOURCES = ["", "B", "a", "b", "hot", "￿", "\U0001f600", None]


def reference_capped_targets(sizes, weights, total):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        words_per_weight = (total - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if weights[source] * words_per_weight > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weights[source] * words_per_weight for source in uncapped
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    sources = rng.choices(SOURCES, [1, 9, 9, 2, 30, 9, 9, 5], k=900)
    generated = [
        (doc_id, "w " * rng.randrange(400), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *generated,
        (1000, "w\n" * 80_000, "hot"),
        (1001, "", "wordless"),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_production_mix(documents(spark, rows))


def test_source_word_counts_approximate_capped_targets(mix, rows):
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    sizes = {doc_id: len(words_of(text)) for doc_id, text in texts_by_id(rows).items()}
    sorted_sources = [*sorted(set(source_by_id.values()) - {None}), None]
    source_sizes = {
        source: sum(sizes[key] for key in sizes if source_by_id[key] == source)
        for source in sorted_sources
    }
    targets = reference_capped_targets(
        source_sizes,
        dict(zip(sorted_sources, [5, 2, 1] * 3)),
        1.5 * sum(sizes.values()),
    )

    actual = mix.words_taken().collect()
    words_by_source = dict.fromkeys(sorted_sources, 0)
    assert sorted(row["doc_id"] for row in actual) == sorted(sizes)
    for doc_id, size, source_size, target, sampled_words in actual:
        source = source_by_id[doc_id]
        assert (size, source_size, target) == (
            sizes[doc_id],
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= sampled_words <= 2 * size
        words_by_source[source] += sampled_words
    assert words_by_source == pytest.approx(targets, abs=20)


def test_each_schedule_window_matches_target_proportions(mix):
    pieces = mix.pieces.toPandas().fillna({"source": "null"}).sort_values("position")
    assert (
        (pieces["position"] + pieces["length"])
        .iloc[:-1]
        .le(pieces["position"].iloc[1:].to_numpy())
        .all()
    )
    proportions = pieces.groupby("source")["length"].sum() / pieces["length"].sum()
    window_totals = (
        pieces.groupby([pieces["position"] // 3000, "source"])["length"]
        .sum()
        .unstack(fill_value=0)
    )
    assert (window_totals.iloc[:-1] - 3000 * proportions).abs().max().max() < 25


def test_plan_is_independent_of_partitioning_and_session_config(
    strained_spark, mix, rows
):
    repartitioned_mix = plan_production_mix(
        documents(strained_spark, reversed(rows)).repartition(5)
    )
    assert sorted_rows(repartitioned_mix.pieces) == sorted_rows(mix.pieces)


def test_whole_document_counts_match_planned_epochs(spark, mix, rows):
    docs = documents(spark, rows)
    mixed = mix.whole_documents(docs).toPandas()
    planned = mix.words_taken().where("size > 0").collect()
    assert list(mixed.columns) == docs.columns
    assert (
        dict(zip(mixed["doc_id"], mixed["text"])).items() <= texts_by_id(rows).items()
    )
    epochs = {
        row["doc_id"]: (2 * row["taken"] + row["size"]) // (2 * row["size"])
        for row in planned
    }
    assert mixed["doc_id"].value_counts().to_dict() == {
        doc_id: count for doc_id, count in epochs.items() if count
    }


def test_whole_document_partitions_are_deterministic_and_balanced(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.range(20_000).selectExpr(
        "id as doc_id", "'one two' as text", "string(id % 3) as source"
    )
    mix = plan_production_mix(docs)
    first_run, second_run = (
        mix.whole_documents(input_df)
        .select(F.spark_partition_id().alias("part"), "doc_id")
        .toPandas()
        for input_df in (docs, docs.repartition(5))
    )
    assert first_run.equals(second_run)
    assert first_run["part"].value_counts().to_list() == pytest.approx(
        [30_000 / 8] * 8, rel=0.01
    )
    assert first_run["doc_id"].equals(
        mix.pieces.where("start = 0").orderBy("position").toPandas()["doc_id"]
    )


def test_skips_unweighted_sources_and_caps_weighted_sources(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c d e", "y"), (3, "f", "z")])
    weights = make_df(
        spark,
        {"source": "string", "weight": "double"},
        [("x", 1.0), ("y", 0.0), ("absent", 9.0)],
    )
    actual = plan_mix(docs, weights, volume=10, max_epochs=3).words_taken()
    assert sorted_rows(actual) == [
        (1, 2, 2, 6.0, 6),
        (2, 3, 3, 0.0, 0),
        (3, 1, 1, 0.0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert (
        plan_mix(docs, assign_cyclic_weights(docs, [1]), volume=1, max_epochs=1)
        .words_taken()
        .isEmpty()
    )
