"""Array helpers for processing Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Batches = Iterable[pa.RecordBatch]

_TEXT_BYTES_PER_CHUNK = 2 * 2**20
_BYTES_PER_BATCH = 2**20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to about 1 MiB, unless a limit is already configured.

    Spark's default batches hold tens of megabytes of text. A task keeps several off-heap copies of a batch, and
    allocators retain that memory. The setting is not restored, because Spark only reads it when an action runs.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, _BYTES_PER_BATCH)


def by_text_size(
    batches: Batches, limit: int = _TEXT_BYTES_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``limit`` bytes of ``text``, exceeding the limit by at most one row."""
    for batch in batches:
        chunk_ids = (
            lengths_to_offsets(pc.binary_length(batch["text"]).fill_null(0).to_numpy())[
                :-1
            ]
            // limit
        )
        for start, end in pairwise(find_run_boundaries(chunk_ids)):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer ``key`` so that no key spans two batches. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = find_run_boundaries(keys)[-2]
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def iter_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key. The input requirements of ``rebatch_by_key`` apply."""
    for batch in rebatch_by_key(batches, key):
        for start, end in pairwise(find_run_boundaries(batch[key].to_numpy())):
            yield batch.slice(start, end - start)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    return np.flatnonzero(
        np.r_[True, values[1:] != values[:-1], True][: len(values) + 1]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets, treating null lists as empty. Inverse of ``to_list_array``."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offset of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_texts``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class WordBatch:
    """The flattened words of a batch of non-null texts, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.not_equal(word_lists.flatten(), "")
        self.strings = word_lists.flatten().filter(is_non_empty)
        self.text_of = (
            pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
        )
        self.counts = np.bincount(self.text_of, minlength=len(texts))
        self.offsets = lengths_to_offsets(self.counts)
        encoded = self.strings.dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Unlike ``ids``, the hashes are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return pd.util.hash_array(vocab_bytes, categorize=False)[self.ids]

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Return a signed 64-bit hash of the n-gram starting at each word, truncated at the end of its text."""
        hashes = self.hashes()
        words_remaining = self.offsets[1:][self.text_of] - np.arange(len(hashes))
        ngram_hashes = np.zeros_like(hashes)
        for shift in range(ngram_size):
            ngram_hashes += np.roll(hashes, -shift) * (words_remaining > shift)
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes ^= ngram_hashes >> np.uint64(32)
        return ngram_hashes.view(np.int64)
