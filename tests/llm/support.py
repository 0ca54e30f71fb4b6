"""Small corpora and brute-force reference implementations shared by the corpus operator tests."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.jaccard_join import JaccardConfig
from tests.support import make_df

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "size count name row value position score digest component_id kept lines words slot _salt".split()

# Covers null, empty and blank texts, a duplicate row, two texts with the same ID, and a null ID.
EDGE_CASE_ROWS = [
    (9001, None, None),
    (9002, "", "a"),
    (9003, " \t\r\n\x0b\x0c", None),
    (9004, "Été à\x00 \U0001f600", "b"),
    (9004, "Été à\x00 \U0001f600", "b"),
    (9005, "an early draft", "a"),
    (9005, "the final draft", "a"),
    (None, "nameless words", "a"),
    (-(2**63), "the lowest id", "b"),
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words containing only letters."""
    digits_to_letters = str.maketrans("0123456789", "aeioustrnl")
    return [
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(count)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, source]) rows, adding columns with conflicting names."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    )


def texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null document ID to its lexicographically greatest text, treating null text as empty."""
    sorted_docs = sorted(
        (doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None
    )
    return dict(sorted_docs)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Mapping[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def reference_exact_duplicates(rows: Iterable[tuple]) -> list[tuple]:
    """Find exact duplicates by grouping on the full text, ignoring whitespace."""
    texts = texts_by_id(rows)
    groups = defaultdict(list)
    for doc_id in sorted(texts, key=lambda doc_id: (-len(texts[doc_id]), doc_id)):
        groups["".join(words_of(texts[doc_id]))].append(doc_id)
    return sorted(
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    )


def reference_near_duplicates(
    rows: Iterable[tuple], config: JaccardConfig
) -> list[tuple]:
    """Cluster near duplicates by comparing all pairs of shingle sets."""

    def build_shingles(text: str) -> set[tuple]:
        words = words_of(text.encode().lower().decode())
        width = config.shingle_words
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return 100 * overlap >= config.percent * (len(left) + len(right) - overlap) > 0

    shingles = {
        doc_id: build_shingles(text) for doc_id, text in texts_by_id(rows).items()
    }
    components = reference_connected_components(
        shingles,
        (
            (a, b)
            for a, b in itertools.combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ),
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    )


def run_documents_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()
