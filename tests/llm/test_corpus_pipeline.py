"""Test each corpus pipeline stage on the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paysieve.llm.jaccard_join import JaccardConfig
from paysieve.sources.tables import read_table, write_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    reference_near_duplicates,
    reference_exact_duplicates,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df, read_pandas


@pytest.fixture(scope="module")
def outputs(spark, sample_dir, tmp_path_factory):
    """Collect each stage's input and output rows, appending the edge-case rows before every stage."""
    output_dir = str(tmp_path_factory.mktemp("stages"))
    rows_by_stage = {}
    docs = with_conflicting_columns(read_table(spark, sample_dir, "documents"))
    for name, stage in corpus_pipeline.STAGES:
        docs = docs.unionByName(
            make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS), allowMissingColumns=True
        )
        result = write_table(stage(spark, docs, sample_dir), output_dir, name)
        assert name == "packing" or result.dtypes == docs.dtypes
        rows_by_stage[name], docs = (docs.collect(), result.collect()), result
    return rows_by_stage


def ids(rows):
    return sorted(row["doc_id"] for row in rows if row["doc_id"] is not None)


def test_stages_before_packing_do_not_modify_rows(outputs):
    for input_rows, output_rows in list(outputs.values())[:-1]:
        assert set(output_rows) <= set(input_rows)


def test_quality_filter_drops_low_quality_and_keeps_clean_documents(
    outputs, sample_dir
):
    labels = read_pandas(sample_dir, "labels")
    retention_rates = (
        labels["doc_id"]
        .isin(ids(outputs["quality"][1]))
        .groupby(labels["quality"])
        .mean()
    )
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.99


def test_exact_dedup_keeps_one_document_per_group(outputs):
    input_rows, output_rows = outputs["exact_dedup"]
    assert ids(output_rows) == [
        doc_id
        for doc_id, *_, is_kept in reference_exact_duplicates(input_rows)
        if is_kept
    ]


def test_near_dedup_keeps_one_document_per_cluster(outputs):
    input_rows, output_rows = outputs["near_dedup"]
    assert ids(output_rows) == [
        doc_id
        for doc_id, _, component_id in reference_near_duplicates(
            input_rows, JaccardConfig(5, 80)
        )
        if doc_id == component_id
    ]


def test_mixing_increases_word_count_by_50_percent(outputs):
    input_words, output_words = (
        sum(len(words_of(row["text"])) for row in rows) for rows in outputs["mixing"]
    )
    assert output_words == pytest.approx(1.5 * input_words, rel=0.02)
    assert max(Counter(ids(outputs["mixing"][1])).values()) == 2


def test_packing_includes_every_input_row(outputs):
    input_rows, pieces = outputs["packing"]
    first_pieces = [piece for piece in pieces if piece["start"] == 0]
    assert Counter(piece["doc_id"] for piece in first_pieces) == Counter(
        row["doc_id"] for row in input_rows
    )
    assert sum(piece["length"] for piece in pieces) == sum(
        piece["doc_tokens"] for piece in first_pieces
    )


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        write_table(
            read_table(spark, sample_dir, name).where(F.lit(False)), str(tmp_path), name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
