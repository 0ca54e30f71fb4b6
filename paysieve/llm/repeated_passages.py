"""Find and remove passages repeated across documents, using a word-level sparse suffix array.

In each window of ``min_words`` words, the *anchor* is the position whose ``seed_words``-gram, the *seed*, has the
lowest hash (a minimiser; Roberts et al., 2004). Identical windows have identical anchors, so only suffixes starting at
anchors are indexed (Grabowski and Raniszewski, 2017). Spark sorts the suffixes, then tasks compare adjacent ones and
extend matches in both directions. Each suffix is truncated at the end of its anchor's last window; longer matches are
unions of overlapping windows. Words are compared as exact strings, and no repeated window is missed.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    Batches,
    WordBatch,
    by_text_size,
    flatten_lists,
    find_run_boundaries,
    flatten_texts,
    rebatch_by_key,
)
from paysieve.llm.corpus import (
    SPACES,
    WORD,
    broadcast_if_small,
    select_document_texts,
    deduplicate_by_id,
)
from paysieve.operators.frames import with_column_no_pushdown
from paysieve.operators.joins import salted_join
from paysieve.workspace import checkpoint, scratch_tables

_SPAN_KINDS = ("repeated", "removed")
_SPAN_ARRAY_TYPE = "array<struct<start: bigint, end: bigint>>"
_POSITION_MASK = 2**32 - 1


@dataclass(frozen=True)
class SparseSuffixArray:
    """An index for finding repeated passages of at least ``min_words`` words. Other settings never affect the result.

    If a seed occurs in more than ``bucket_documents`` documents, its suffixes are salted across several sort buckets.
    """

    min_words: int = 50
    seed_words: int = 12
    bucket_documents: int = 1000

    def __post_init__(self):
        if not 0 < self.seed_words < self.min_words:
            raise ValueError(
                "a seed must have at least one word, and fewer than a passage"
            )

    @property
    def reaches(self) -> int:
        """The number of possible seed offsets within a window."""
        return self.min_words - self.seed_words + 1

    def anchors(
        self, words: WordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's position, its seed, the start of its first window and the end of its last window."""
        seeds = words.gram_hashes(self.seed_words)
        positions = np.arange(len(words.ids))
        rolling_min = seeds & ~_POSITION_MASK | positions
        width = 1
        while width < self.reaches:
            step = min(width, self.reaches - width)
            rolling_min = np.minimum(rolling_min, np.roll(rolling_min, -step))
            width = width + step
        window_starts = np.flatnonzero(
            words.offsets[1:][words.text_of] - positions >= self.min_words
        )
        window_anchors = rolling_min[window_starts] & _POSITION_MASK
        runs = find_run_boundaries(window_anchors)
        anchors = window_anchors[runs[:-1]]
        return (
            anchors,
            seeds[anchors],
            window_starts[runs[:-1]],
            window_starts[runs[1:] - 1] + self.min_words,
        )

    def list_seeds(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the distinct seeds of each document."""
        for batch in by_text_size(batches):
            words = WordBatch(batch["text"])
            anchors, seeds, _, _ = self.anchors(words)
            doc_seeds = pa.table(
                {"doc_id": batch["doc_id"].take(words.text_of[anchors]), "seed": seeds}
            )
            yield from doc_seeds.group_by(
                ["doc_id", "seed"], use_threads=False
            ).aggregate([]).to_batches()

    def list_suffixes(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the left context (``before``) and suffix of each shared seed's anchors, deduplicated per document."""
        for batch in by_text_size(batches):
            words = WordBatch(batch["text"])
            data, byte_offsets = flatten_texts(
                pc.binary_join_element_wise(words.strings.cast(pa.string()), "", " ")
            )
            bucket_counts = dict(
                zip(
                    *(
                        flatten_lists(batch[name])[0].tolist()
                        for name in ("seeds", "buckets")
                    )
                )
            )
            anchors, seeds, starts, ends = self.anchors(words)
            rows = words.text_of[anchors]
            columns = [
                batch["doc_id"].to_numpy()[rows],
                seeds,
                anchors - words.offsets[rows],
            ]
            columns += [byte_offsets[starts], byte_offsets[anchors], byte_offsets[ends]]
            is_shared = np.isin(seeds, list(bucket_counts))
            text = data.tobytes()
            occurrences = defaultdict(list)
            for doc_id, seed, position, start, anchor, end in np.column_stack(columns)[
                is_shared
            ].tolist():
                occurrences[
                    doc_id,
                    seed,
                    bucket_counts[seed],
                    text[start:anchor],
                    text[anchor:end],
                ].append(position)
            names = ["doc_id", "seed", "buckets", "before", "suffix", "positions"]
            yield pa.record_batch(
                [*map(pa.array, zip(*occurrences)), pa.array(occurrences.values())],
                names,
            )

    def compare_neighbours(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Compare sorted suffixes and yield the repeated spans, with offsets relative to the anchor.

        If a seed has several buckets, each window that is the earliest in its bucket is also emitted with its
        ``digest`` so that it can be matched across buckets.
        """
        for batch in rebatch_by_key(batches, "bucket"):
            anchors = batch.select(["doc_id", "positions"])
            exists, is_shared, is_later = self._match_windows(batch)
            for mask, later in ((is_shared & ~is_later, False), (is_later, True)):
                rows, edges = np.nonzero(
                    np.diff(mask, axis=1, prepend=False, append=False)
                )
                yield _build_span_batch(
                    anchors.take(rows[::2]),
                    1 - edges[1::2],
                    self.min_words - edges[::2],
                    later,
                )
            rows, offsets = np.nonzero(
                exists & ~is_later & (batch["buckets"].to_numpy() > 1)[:, None]
            )
            digests = [
                self._digest(batch, row, offset)
                for row, offset in zip(rows.tolist(), offsets.tolist())
            ]
            yield _build_span_batch(
                anchors.take(rows), -offsets, self.min_words - offsets, False, digests
            )

    def _match_windows(self, batch: pa.RecordBatch) -> np.ndarray:
        """Flag whether each (suffix, seed offset) window exists, occurs in another document, and in an earlier one.

        Two suffixes share a window if enough words match on both sides of the anchor. Right matches form contiguous
        runs when sorted by suffix, and left matches do when sorted by reversed left context.
        """
        num_rows = len(batch)
        doc_ids = batch["doc_id"].to_numpy()
        before, suffixes = (
            WordBatch(batch[name].cast(pa.binary()).view(pa.string()))
            for name in ("before", "suffix")
        )
        right_words = _build_word_matrix(suffixes, self.min_words, backwards=False)
        left_words = _build_word_matrix(before, self.reaches - 1, backwards=True)
        left_order = np.argsort(left_words.view(f"V{left_words[0].nbytes}").ravel())
        right_lcp = _compute_lcp_array(right_words)
        left_lcp = _compute_lcp_array(left_words[left_order])
        right_lcp[find_run_boundaries(batch["bucket"].to_numpy())[:-1]] = 0
        left_rank = np.argsort(left_order)

        flags = np.zeros((3, num_rows, self.reaches), bool)
        for offset in range(self.reaches):
            rows = np.flatnonzero(
                (before.counts >= offset) & (suffixes.counts >= self.min_words - offset)
            )
            right_runs = np.cumsum(right_lcp < self.min_words - offset)
            left_runs = np.cumsum(left_lcp < offset)
            _, indices, window = np.unique(
                right_runs[rows] * (num_rows + 1) + left_runs[left_rank[rows]],
                True,
                True,
            )
            row_doc_ids = doc_ids[rows]
            min_id = row_doc_ids[indices]
            max_id = row_doc_ids[indices]
            np.minimum.at(min_id, window, row_doc_ids)
            np.maximum.at(max_id, window, row_doc_ids)
            flags[:, rows, offset] = (
                np.ones(len(rows), bool),
                (min_id != max_id)[window],
                row_doc_ids != min_id[window],
            )
        return flags

    def _digest(self, batch: pa.RecordBatch, row: int, offset: int) -> bytes:
        before, suffix = (
            batch[name][row].as_py().split() for name in ("before", "suffix")
        )
        window = before[len(before) - offset :] + suffix[: self.min_words - offset]
        return hashlib.blake2b(b" ".join(window), digest_size=16).digest()


def find_repeated_spans(
    docs: DataFrame, index: SparseSuffixArray = SparseSuffixArray()
) -> DataFrame:
    """Return the maximal zero-based ``[start, end)`` word spans for each document that shares a passage with another.

    ``repeated`` covers windows that occur in any other document, and ``removed`` covers those that occur in a document
    with a smaller id. Matching is case-sensitive and ignores whitespace differences and repeats within one document.
    Null and short texts have no windows. Rows with a null id are dropped, and duplicate ids resolve to the maximum
    text. Other columns are ignored.
    """
    texts = select_document_texts(docs).withColumn(
        "doc_id", F.col("doc_id").cast("bigint")
    )
    with scratch_tables(docs.sparkSession) as materialize:
        seeds = materialize(
            texts.mapInArrow(index.list_seeds, "doc_id bigint, seed bigint")
        )
        shared_seeds = seeds.groupBy("seed").count().filter(F.col("count") > 1)
        shared_seeds = shared_seeds.select(
            "seed", F.ceil(F.col("count") / index.bucket_documents).alias("buckets")
        )
        seeds_by_doc = materialize(
            salted_join(seeds, shared_seeds, ["seed"], "inner")
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("seed", "buckets")).alias("shared"))
            .select("doc_id", F.col("shared.seed").alias("seeds"), "shared.buckets")
        )

        suffix_schema = "doc_id bigint, seed bigint, buckets bigint, before binary, suffix binary, positions array<bigint>"
        match_schema = "doc_id bigint, positions array<bigint>, start bigint, end bigint, is_later boolean, digest binary"
        matches = materialize(
            texts.join(broadcast_if_small(seeds_by_doc), "doc_id")
            .mapInArrow(index.list_suffixes, suffix_schema)
            .withColumn(
                "bucket",
                F.xxhash64("seed", F.pmod(F.xxhash64("doc_id"), F.col("buckets"))),
            )
            .drop("seed")
            .repartition("bucket")
            .sortWithinPartitions("bucket", "suffix")
            .mapInArrow(index.compare_neighbours, match_schema)
        )
        return checkpoint(_merge_spans(_resolve_cross_bucket_matches(matches)))


def remove_repeated_passages(
    docs: DataFrame, index: SparseSuffixArray = SparseSuffixArray()
) -> DataFrame:
    """Delete the ``removed`` spans found by ``find_repeated_spans`` from each document's ``text``.

    The result also includes both kinds of span and their word counts. Each word is removed with its trailing
    whitespace. Null texts stay null, and rows with a null id pass through unchanged.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    joined = texts.join(
        broadcast_if_small(find_repeated_spans(texts, index)), "doc_id", "left"
    ).withColumns(
        {
            kind: F.coalesce(kind, F.array().cast(_SPAN_ARRAY_TYPE))
            for kind in _SPAN_KINDS
        }
    )
    has_removals = F.size("removed") > 0
    words_with_whitespace = F.regexp_extract_all("text", F.lit(f"{WORD}[{SPACES}]*"), 0)
    joined = with_column_no_pushdown(
        joined, "words", F.when(has_removals, words_with_whitespace)
    )
    retained_segments = F.zip_with(
        F.array_prepend("removed.end", F.lit(0).cast("bigint")),
        F.array_append("removed.start", F.size("words").cast("bigint")),
        lambda start, end: F.array_join(
            F.slice("words", (start + 1).cast("int"), (end - start).cast("int")), ""
        ),
    )
    cleaned_text = F.concat(
        F.regexp_extract("text", f"^[{SPACES}]*", 0),
        F.array_join(retained_segments, ""),
    )
    return joined.select(
        "doc_id",
        F.when(has_removals, cleaned_text).otherwise(F.col("text")).alias("text"),
        *(_count_span_words(kind).alias(f"{kind}_words") for kind in _SPAN_KINDS),
        "repeated",
        "removed",
    )


def _resolve_cross_bucket_matches(matches: DataFrame) -> DataFrame:
    """Match the earliest windows across a seed's buckets by digest, and union them with the within-bucket matches."""
    earliest = matches.filter(F.col("digest").isNotNull())
    id_ranges = earliest.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    cross_bucket = salted_join(
        earliest, id_ranges.filter(F.col("first") != F.col("last")), ["digest"], "inner"
    )
    cross_bucket = cross_bucket.withColumn(
        "is_later", F.col("doc_id") != F.col("first")
    ).select(*matches.columns)
    return matches.filter(F.col("digest").isNull()).union(cross_bucket)


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans of the same kind within each document."""
    kinds = F.when(F.col("is_later"), F.lit(["repeated", "removed"])).otherwise(
        F.lit(["repeated"])
    )
    spans = (
        matches.withColumn("anchor", F.explode("positions"))
        .select(
            "doc_id",
            "is_later",
            *(
                (F.col("anchor") + F.col(bound)).alias(bound)
                for bound in ("start", "end")
            ),
        )
        .repartition("doc_id")
        .withColumn("kind", F.explode(kinds))
    )
    span_window = Window.partitionBy("doc_id", "kind").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.withColumn(
            "opening",
            F.when(
                F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
            ),
        )
        .withColumn("start", F.max("opening").over(span_window))
        .groupBy("doc_id", "kind", "start")
        .agg(F.max("end").alias("end"))
    )
    span_by_kind = {
        kind: F.when(F.col("kind") == kind, F.struct("start", "end"))
        for kind in _SPAN_KINDS
    }
    span_arrays = (
        F.sort_array(F.collect_list(span)).alias(kind)
        for kind, span in span_by_kind.items()
    )
    return merged.groupBy("doc_id").agg(*span_arrays)


def _count_span_words(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _build_word_matrix(words: WordBatch, width: int, backwards: bool) -> np.ndarray:
    """Build a matrix with one row of word ids per text, padded with -1."""
    positions = np.arange(len(words.ids)) - words.offsets[words.text_of]
    matrix = np.full((len(words.counts), width), -1, np.int32)
    matrix[
        words.text_of,
        words.counts[words.text_of] - 1 - positions if backwards else positions,
    ] = words.ids
    return matrix


def _compute_lcp_array(matrix: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix (LCP) with the previous row."""
    return np.r_[
        0, np.logical_and.accumulate(matrix[1:] == matrix[:-1], axis=1).sum(axis=1)
    ]


def _build_span_batch(
    suffixes: pa.RecordBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    is_later: bool,
    digests: list[bytes] | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": suffixes["doc_id"],
            "positions": suffixes["positions"],
            "start": starts,
            "end": ends,
            "is_later": np.full(len(starts), is_later),
            "digest": pa.array(digests or [None] * len(starts), pa.binary()),
        }
    )
