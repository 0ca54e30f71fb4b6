"""Build packed training sequences from raw documents: quality filtering, exact and near dedup, mixing and packing."""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from paysieve.llm.exact_dedup import drop_exact_duplicates
from paysieve.llm.jaccard_join import JaccardConfig, drop_near_duplicates
from paysieve.llm.queries import (
    QUALITY_THRESHOLD,
    plan_production_mix,
    production_packing,
    fit_production_quality_model,
)
from paysieve.session import build_session
from paysieve.sources.tables import read_table, write_table
from paysieve.workspace import new_working_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fitted on the ``labels`` table. Rows are scored independently."""
    return fit_production_quality_model(
        docs, read_table(spark, sf_dir, "labels")
    ).keep_good(docs, QUALITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by id or whitespace-normalized text. Null text counts as empty; rows without an id are kept."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Documents are linked at 80% Jaccard similarity of five-word shingles. Rows without words or an id are kept.
    """
    return drop_near_duplicates(docs, JaccardConfig(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return whole documents in mix order, each at most twice. Rows without words or an id are excluded."""
    return plan_production_mix(docs).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including repeats, into training sequences and return the segments with their ids."""
    return production_packing(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each stage's output in the shared working folder.

    Every stage except the last preserves its input columns and returns an empty result for empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = new_working_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), folder, name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables).write.parquet(options.output)
