"""A quality classifier: a factorisation machine over hashed words, structure statistics and numeric metadata."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    Batches,
    WordBatch,
    by_text_size,
    flatten_lists,
    limit_batch_bytes,
    to_list_array,
    lengths_to_offsets,
    flatten_texts,
)
from paysieve.llm.corpus import SPACES, text_or_empty
from paysieve.llm.factorisation import FactorisationMachine, CsrMatrix

# Byte classes whose relative frequencies are used as features. All remaining bytes form one extra class.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,",
    b"\n",
    SPACES.replace("\n", "").encode(),
)
_NUM_STRUCTURE_FEATURES = len(_BYTE_CLASSES) + 1 + 5


@dataclass(frozen=True)
class QualityFeatures:
    """Feature extractor for the full text and the numeric ``metadata`` columns. Null metadata values are neutral."""

    metadata: Sequence[str] = ()
    word_buckets: int = 2**15

    def inputs(self) -> list[Column]:
        """Return the text column (empty if null) and the metadata as a single array column."""
        values = (F.col(name).try_cast("double") for name in self.metadata)
        return [
            text_or_empty().alias("text"),
            F.array(*values).cast("array<double>").alias("metadata"),
        ]

    def extract(self, batch: pa.RecordBatch) -> tuple[np.ndarray, CsrMatrix]:
        """Return dense features (statistics, metadata) and sparse ones (square roots of hashed term frequencies)."""
        words = WordBatch(pc.ascii_lower(batch["text"]))
        buckets = (words.hashes() % np.uint64(self.word_buckets)).astype(np.int64)
        rows, columns, counts = _count_per_text(words, buckets, self.word_buckets)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        sparse = CsrMatrix(
            offsets,
            columns.astype(np.int32),
            np.sqrt(counts / words.counts[rows]).astype(np.float32),
        )
        metadata = flatten_lists(batch["metadata"])[0].reshape(
            len(batch), len(self.metadata)
        )
        return (
            np.hstack(
                [
                    _extract_structure_features(batch["text"], words),
                    np.arcsinh(metadata),
                ]
            ),
            sparse,
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends only on the number of word buckets and factors."""

    features: QualityFeatures
    machine: FactorisationMachine

    def score(self) -> Column:
        """Return the probability of high quality, independently per row. Null and empty texts are also scored."""

        @F.arrow_udf("double")
        def probability(text: pa.Array, metadata: pa.Array) -> pa.Array:
            chunks = by_text_size(
                [pa.record_batch({"text": text, "metadata": metadata})]
            )
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            self.machine.predict(*self.features.extract(c))
                            for c in chunks
                        ),
                    ]
                )
            )

        return probability(*self.features.inputs())

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter ``docs`` to the rows that score at least ``threshold``, leaving them unchanged."""
        limit_batch_bytes(docs.sparkSession)
        return docs.filter(self.score() >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: QualityFeatures = QualityFeatures(),
    max_training_rows: int = 10_000,
) -> QualityModel:
    """Fit a classifier for ``labels.quality`` on up to ``max_training_rows`` labelled documents, sampled by id hash.

    Labels other than 0 and 1, and labels with an unmatched or null id, are ignored. Conflicting labels resolve to the
    minimum, and duplicate ids to the maximum text. With no training examples, every score is 0.5. Columns other than
    ``doc_id``, ``text`` and the metadata are ignored. The model is independent of the input partitioning.
    """
    limit_batch_bytes(docs.sparkSession)
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    examples = (
        docs.select("doc_id", F.struct(*features.inputs()).alias("inputs"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"), "quality")
        .agg(F.max("inputs").alias("inputs"))
        .select("doc_id", "quality", "inputs.*")
    )

    def extract_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            dense, sparse = features.extract(batch)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "quality": batch["quality"],
                    "dense": to_list_array(
                        dense.ravel(), np.arange(len(batch) + 1) * dense.shape[1]
                    ),
                    "columns": to_list_array(sparse.columns, sparse.offsets),
                    "values": to_list_array(sparse.values, sparse.offsets),
                }
            )

    schema = "doc_id bigint, quality int, dense array<double>, columns array<int>, values array<float>"
    sample = examples.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    (dense, _), (columns, offsets), (values, _) = (
        flatten_lists(sample[name].combine_chunks())
        for name in ("dense", "columns", "values")
    )
    dense = dense.reshape(len(sample), _NUM_STRUCTURE_FEATURES + len(features.metadata))
    machine = FactorisationMachine(dense.shape[1], features.word_buckets)
    machine.fit(
        dense, CsrMatrix(offsets, columns, values), sample["quality"].to_numpy()
    )
    return QualityModel(features, machine)


def _count_per_text(
    words: WordBatch, keys: np.ndarray, num_keys: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, key and word count of each distinct (text, key) pair."""
    flat_indices, counts = np.unique(
        words.text_of * num_keys + keys, return_counts=True
    )
    return flat_indices // num_keys, flat_indices % num_keys, counts


def _extract_structure_features(texts: pa.Array, words: WordBatch) -> np.ndarray:
    """Compute each text's byte class ratios, word count, mean word length, lexical diversity and repetition."""
    data, offsets = flatten_texts(texts)
    byte_to_class = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    width = len(_BYTE_CLASSES) + 1
    sizes = np.diff(offsets)
    bin_ids = np.repeat(np.arange(len(texts)) * width, sizes) + byte_to_class[data]
    ratios = (
        np.bincount(bin_ids, minlength=len(texts) * width).reshape(-1, width)
        / np.maximum(sizes, 1)[:, None]
    )

    num_words = np.maximum(words.counts, 1)
    rows, _, counts = _count_per_text(words, words.ids, max(len(words.vocabulary), 1))
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, rows, counts)
    trigram_rows, _, _ = _count_per_text(words, words.gram_hashes(3) % 2**40, 2**40)
    diversity = [
        np.bincount(indices, minlength=len(texts)) / num_words
        for indices in (rows, trigram_rows)
    ]
    lengths = [np.log1p(words.counts), np.log1p(sizes / num_words)]
    return np.column_stack(
        [np.sqrt(ratios), *lengths, *diversity, top_word_counts / num_words]
    )
