"""Keyed hashing for pseudonymizing names."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Block size and pad bytes of HMAC-SHA-256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256(spark: SparkSession, key: bytes) -> Callable[[Column], Column]:
    """Return a function that computes the hex-encoded HMAC-SHA-256 of a string column using ``key``.

    The key is passed to the query as data rather than as a literal, which keeps it out of query plans and event logs.
    """
    if not key:
        raise ValueError("the secret key must not be empty")
    key_block = (
        hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    ).ljust(_BLOCK_BYTES, b"\0")

    def build_padded_key(pad: int) -> Column:
        return spark.createDataFrame(
            pa.table({"key": [bytes(byte ^ pad for byte in key_block)]})
        ).scalar()

    inner_key = build_padded_key(_INNER_PAD)
    outer_key = build_padded_key(_OUTER_PAD)

    def compute_hmac(text: Column) -> Column:
        inner_digest = F.unhex(F.sha2(F.concat(inner_key, text.cast("binary")), 256))
        return F.sha2(F.concat(outer_key, inner_digest), 256)

    return compute_hmac
