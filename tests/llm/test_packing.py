"""Test sequence packing against tokenizing each document separately."""

from __future__ import annotations

import os
import sys
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from paysieve.llm import queries
from paysieve.llm.encoding import ID_TYPE, Encoder
from paysieve.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_words
from tests.support import physical_plan, read_pandas

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name=BYTE_LEVEL_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_token_ids(texts, name=BYTE_LEVEL_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(name):
    rng = Random(6)
    fragments = [
        *"ab1.'é   \n\t  \u0085\x1c\x7f\U0001f600",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)]
    encoder = Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    unicode_texts = [
        f"x{chr(code_point)} {chr(code_point)}y\n\n{chr(code_point)}"
        for code_point in range(0x3001)
    ]
    for batch in (texts[:2000], texts[2000:], unicode_texts, [""], [" "]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(batch, name)


def test_word_cache_avoids_per_word_python_objects():
    encoder = Encoder(Path(tokenizer_file()).read_text(encoding="utf-8"))
    texts = pa.array([f"word{index}" for index in range(20_000)])
    encoder.encode(texts[:10])
    blocks_before = sys.getallocatedblocks()
    encoder.encode(texts)
    assert sys.getallocatedblocks() - blocks_before < len(texts) / 10


def test_cache_collisions_and_eviction_preserve_token_ids(monkeypatch):
    monkeypatch.setattr("paysieve.llm.encoding._WORD_SLOTS", 16)
    monkeypatch.setattr("paysieve.llm.encoding._REMEMBERED_BYTES", 2000)
    rng = Random(8)
    encoder = Encoder(Path(tokenizer_file()).read_text(encoding="utf-8"))
    texts = [" ".join(f"é{rng.randrange(60)}" for _ in range(30)) for _ in range(50)]
    assert [
        encoder.encode(pa.array([text]))[0].tolist() for text in texts
    ] == reference_token_ids(texts)


def test_sequences_concatenate_rows_in_order_with_trailing_padding(spark):
    rng = Random(7)
    texts = [" ".join(generate_words(rng, count)) for count in [*range(60), 20_000]]
    docs = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    rows = docs.select("doc_id", "text").collect()
    expected = [[*ids, 9] for ids in reference_token_ids(text for _, text in rows)]

    pieces = pack_documents(docs, tokenizer_file(), end_id=9, sequence_length=64)
    assert "Exchange" not in physical_plan(pieces)
    sequences = (
        assemble_sequences(pieces, pad_id=70_000, sequence_length=64)
        .orderBy("sequence_id")
        .collect()
    )
    token_stream = [token_id for ids in expected for token_id in ids]
    assert np.frombuffer(
        b"".join(row["ids"] for row in sequences), ID_TYPE
    ).tolist() == [
        *token_stream,
        *[70_000] * (-len(token_stream) % 64),
    ]
    token_origins = [
        (doc_id, index)
        for (doc_id, _), ids in zip(rows, expected)
        for index in range(len(ids))
    ]
    boundaries = [
        (row["sequence_id"], *boundary)
        for row in sequences
        for boundary in row["boundaries"]
    ]
    assert [
        (doc_id, start + index)
        for *_, doc_id, start, length in boundaries
        for index in range(length)
    ] == token_origins
    assert all(
        token_origins[64 * sequence_id + offset] == (doc_id, start)
        for sequence_id, offset, doc_id, start, _ in boundaries
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), tokenizer_file(), end_id=1).isEmpty()


def test_query_returns_checksum_for_each_piece(spark, sample_dir):
    docs = read_pandas(sample_dir, "documents")
    tokens_by_doc = {
        doc_id: np.array([*token_ids, 1], ID_TYPE)
        for doc_id, token_ids in zip(docs["doc_id"], reference_token_ids(docs["text"]))
    }
    pieces = (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    position = 0
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset in pieces:
        assert (checksum, doc_tokens) == (
            zlib.crc32(tokens_by_doc[doc_id][start : start + length]),
            len(tokens_by_doc[doc_id]),
        )
        assert (sequence_id, offset) == divmod(
            position, 2048
        ) and offset + length <= 2048
        position += length
    assert position == sum(map(len, tokens_by_doc.values()))
