"""Sequence packing: concatenate all documents' token ids and split the stream into fixed-length sequences.

The first pass tokenizes each partition and stores it with partition-local document offsets. Prefix sums over the
partition totals convert those to global offsets, and the second pass splits the stream. No tokens are shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    Batches,
    to_binary_array,
    by_text_size,
    limit_batch_bytes,
    lengths_to_offsets,
)
from paysieve.llm.corpus import integer_divide, text_or_empty
from paysieve.llm.encoding import ID_TYPE, Encoder
from paysieve.operators.frames import literal_array
from paysieve.workspace import new_working_folder


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per document segment, with its offsets in the sequence and the document, and its token ``ids``.

    Every row is treated as a document, including duplicates and rows with a null id, and rows are packed in input
    order. Each document ends with ``end_id``; a null or empty text yields only that token. Only the last sequence can
    be short. ``ids`` holds little-endian unsigned 32-bit integers. Columns other than ``doc_id`` and ``text`` are
    ignored. The result is backed by the token table that the first pass writes to the shared directory.
    """
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    tokenize = partial(
        _tokenize_partition, Path(tokenizer_file).read_text(encoding="utf-8"), end_id
    )
    schema = "doc_id bigint, part int, before bigint, doc_tokens bigint, ids binary"
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    path = new_working_folder(spark, "tokens")
    texts.mapInArrow(tokenize, schema).write.parquet(path, compression="zstd")
    tokens = spark.read.schema(schema).parquet(path)

    partition_totals = dict(tokens.groupBy("part").sum("doc_tokens").collect())
    partition_offsets = itertools.accumulate(
        (
            partition_totals.get(partition_id, 0)
            for partition_id in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    docs_with_offsets = tokens.withColumn(
        "first",
        literal_array(list(partition_offsets), "bigint")[F.col("part")]
        + F.col("before"),
    )

    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("doc_tokens")
    sequence_ids = F.sequence(
        integer_divide(doc_start, sequence_length),
        integer_divide(doc_end - 1, sequence_length),
    )
    sequence_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - segment_start
    byte_slice = [
        (start * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    ]
    return docs_with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        F.substring("ids", *byte_slice).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence, with its padded ``ids``, non-padding ``tokens`` count and segment ``boundaries``."""
    boundary = F.struct("offset", "doc_id", "start", "length").alias("boundary")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.sort_array(F.collect_list(F.struct(boundary, "ids"))).alias("pieces"),
    )
    pad_length = (sequence_length - F.col("tokens")).cast("int")
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    )
    ids = F.concat(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)), padding
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "tokens",
        F.col("pieces.boundary").alias("boundaries"),
    )


def _tokenize_partition(
    tokenizer_definition: str, end_id: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer_definition)
    partition_id = TaskContext.get().partitionId()
    batch_offset = 0
    for batch in by_text_size(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = lengths_to_offsets(np.diff(offsets) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), partition_id, np.int32),
                "before": batch_offset + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets * ID_TYPE.itemsize),
            }
        )
        batch_offset += len(ids)
