"""Queries that run the corpus operators with production settings on full tables from a Parquet directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.corpus import select_document_texts
from paysieve.llm.embedding_dedup import cluster_duplicate_embeddings
from paysieve.llm.exact_dedup import find_exact_duplicate_groups, remove_whitespace
from paysieve.llm.jaccard_join import JaccardConfig, near_duplicate_classes
from paysieve.llm.line_templates import drop_recurring_lines
from paysieve.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from paysieve.llm.packing import pack_documents
from paysieve.llm.quality import QualityFeatures, QualityModel, fit_quality_model
from paysieve.llm.repeated_passages import remove_repeated_passages
from paysieve.llm.sharding import assign_shards
from paysieve.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
SHARDS = 24


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_production_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier on the text and its declared length, excluding held-out labels."""
    features = QualityFeatures(
        metadata=[name for name in ("n_chars",) if name in docs.columns]
    )
    return fit_quality_model(docs, labels.filter(~is_held_out()), features)


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, with source weights cycling through 5, 2 and 1 and at most two epochs each."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, [5, 2, 1]), volume=1.5, max_epochs=2
    )


def production_packing(docs: DataFrame) -> DataFrame:
    """Pack 2,048-token sequences using the byte-level BPE in ``TOKENIZER_DIR`` and return segments with checksums."""
    segments = pack_documents(
        docs, str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"), end_id=1
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def jaccard_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity between their sets of three-word shingles."""
    return near_duplicate_classes(
        read_table(spark, sf_dir, "documents"),
        JaccardConfig(shingle_words=3, percent=90),
    )


def embedding_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's matches at 0.95 cosine similarity, its cluster, and whether it is the representative."""
    return cluster_duplicate_embeddings(
        read_table(spark, sf_dir, "embeddings"), threshold=0.95
    )


def passages_cut(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report their spans."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_production_quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in the production mix, with its source's size and target."""
    return plan_production_mix(read_table(spark, sf_dir, "documents")).words_taken()


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document segment's position in the packed sequences, with a checksum instead of its token ids."""
    return production_packing(read_table(spark, sf_dir, "documents")).drop("ids")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact duplicate group, ignoring whitespace, and the SHA-256 of its normalised text."""
    docs = read_table(spark, sf_dir, "documents")
    digests = select_document_texts(docs).select(
        "doc_id", F.sha2(remove_whitespace(F.col("text")), 256).alias("text_sha256")
    )
    return find_exact_duplicate_groups(docs).join(digests, "doc_id")


def boilerplate_dropped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template occurs in ten or more distinct documents."""
    return drop_recurring_lines(read_table(spark, sf_dir, "documents"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of similar byte size, co-locating identical texts."""
    return assign_shards(read_table(spark, sf_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        F.col("crc32").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
