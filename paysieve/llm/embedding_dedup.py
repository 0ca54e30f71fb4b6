"""Near-duplicate embedding detection, with candidates filtered by binary codes and verified by exact cosine similarity.

The first stage shuffles only the codes. Bit-sampling locality-sensitive hashing (LSH) assigns them to buckets in
several hash tables, and each bucket is compared in tiles of bounded size. A pair is a candidate if the upper confidence
bound of its estimated similarity reaches the threshold. Only rows in a candidate pair are joined to their vectors.
Instead of every matching pair, a tile emits each row's degree and enough edges to preserve connectivity.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    Batches,
    to_binary_array,
    iter_groups,
    flatten_lists,
    to_list_array,
    flatten_texts,
)
from paysieve.llm.binary_codes import MIN_CODE_BITS, BinaryCoder
from paysieve.llm.components import find_local_components, assign_component_ids
from paysieve.llm.corpus import deduplicate_by_id
from paysieve.operators.joins import salted_join
from paysieve.workspace import checkpoint, scratch_tables

_CONFIDENCE_DEVIATIONS = 6.0
_ROUNDING_MARGIN = 1e-4


def cluster_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-5,
    tile_rows: int = 1500,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest id in the cluster) and ``kept`` for each ``vec_id``.

    Pairs whose double-precision cosine similarity is below ``threshold`` never match. A pair at the threshold is missed
    with a probability of about ``miss_rate`` regardless of table size, and more similar pairs far less often. Vectors
    never match if they are null, empty or zero, contain a null or non-finite value, or differ in dimension. Rows with
    a null id are dropped, and the greatest ``embedding`` is used for duplicate ids. Other columns are ignored.
    """
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        F.col("vec_id").isNotNull()
    )
    vectors = deduplicate_by_id(vectors, "vec_id", "embedding")
    search = _LshSearch(threshold, miss_rate, vectors.count() * 2 // tile_rows, seed)
    with scratch_tables(embeddings.sparkSession) as checkpoint_fn:
        schema = "vec_id bigint, digest binary, dimension int, code binary, corrections array<float>, keys array<bigint>"
        codes = checkpoint_fn(vectors.mapInArrow(search.encode, schema))
        groups = checkpoint_fn(
            codes.groupBy("digest").agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )
        nodes = groups.select(F.col("node").alias("vec_id"), "copies")

        tiles = _assign_tiles(
            checkpoint_fn(codes.drop("digest").join(nodes, "vec_id")), tile_rows
        )
        candidates = (
            _partition_by_tile(tiles)
            .mapInArrow(search.screen, tiles.schema)
            .join(vectors, "vec_id")
        )
        edges = _partition_by_tile(candidates).mapInArrow(
            search.confirm, "a bigint, b bigint, links bigint"
        )
        edges = checkpoint_fn(
            edges.groupBy("a", "b").agg(F.sum("links").alias("links"))
        )

        components = assign_component_ids(
            edges.filter(F.col("a") != F.col("b")), checkpoint_fn
        )
        degrees = edges.groupBy(F.col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        joined = groups.join(degrees, "node", "left").join(components, "node", "left")
        group_results = joined.select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
        assignments = salted_join(
            codes.select("vec_id", "digest"), group_results, ["digest"], "inner"
        )
        result = vectors.join(assignments, "vec_id", "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        return checkpoint(
            result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
        )


def _assign_tiles(codes: DataFrame, tile_rows: int) -> DataFrame:
    """Assign codes to tiles. Large buckets are sliced; a tile holds one slice, or two distinguished by ``side``."""
    entries = codes.select("*", F.posexplode("keys").alias("table", "key"))
    entries = entries.withColumn(
        "bucket", F.xxhash64("dimension", "table", "key")
    ).drop("keys", "key")
    slice_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("slices")
    )
    sliced = salted_join(
        entries, slice_counts.filter(F.col("slices") > 1), ["bucket"]
    ).fillna(1, ["slices"])
    own_slice = F.pmod(F.xxhash64("vec_id"), F.col("slices"))
    other_slice = F.col("other")
    return sliced.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    ).select(
        F.xxhash64(
            "bucket",
            F.least(own_slice, other_slice),
            F.greatest(own_slice, other_slice),
        ).alias("tile"),
        F.signum(own_slice - other_slice).cast("int").alias("side"),
        *entries.drop("bucket").columns,
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "vec_id")


class _LshSearch:
    """Executor-side LSH stages, with about ``num_buckets`` buckets per table and enough tables for ``miss_rate``."""

    def __init__(self, threshold: float, miss_rate: float, num_buckets: int, seed: int):
        if not (0 < threshold <= 1 and 0 < miss_rate < 1):
            raise ValueError("the threshold and the miss rate must lie between 0 and 1")
        self._threshold, self._seed = threshold, seed
        self._key_bits = num_buckets.bit_length()
        self._tables = _count_required_tables(threshold, miss_rate, self._key_bits)
        self._coders: dict[int, tuple[BinaryCoder, np.ndarray]] = {}

    def encode(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the binary codes, correction factors and bucket keys of the valid vectors."""
        for batch in batches:
            values, offsets = flatten_lists(batch["embedding"])
            for dimension in np.setdiff1d(np.diff(offsets), 0).tolist():
                rows = np.flatnonzero(np.diff(offsets) == dimension)
                matrix = values[offsets[rows, None] + np.arange(dimension)].astype(
                    np.float64
                )
                is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
                rows, matrix, row_offsets = (
                    rows[is_valid],
                    matrix[is_valid],
                    np.arange(is_valid.sum() + 1),
                )
                scaled = _rescale_rows(matrix)
                bits, corrections = self._coder(dimension)[0].encode(
                    scaled / np.linalg.norm(scaled, axis=1)[:, None]
                )
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"].take(rows),
                        "digest": pa.array(
                            [
                                hashlib.blake2b(row, digest_size=16).digest()
                                for row in matrix
                            ],
                            "binary",
                        ),
                        "dimension": np.full(len(rows), dimension, np.int32),
                        "code": to_binary_array(
                            np.packbits(bits), row_offsets * (bits.shape[1] // 8)
                        ),
                        "corrections": to_list_array(
                            corrections.ravel(), row_offsets * 2
                        ),
                        "keys": to_list_array(
                            self._keys(bits, dimension).ravel(),
                            row_offsets * self._tables,
                        ),
                    }
                )

    def screen(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Filter each tile to the rows that belong to a candidate pair."""
        for tile in iter_groups(batches, "tile"):
            yield tile.take(np.union1d(*self._candidates(tile)))

    def confirm(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Verify candidates per tile. Yield each matched row ``a``, its root ``b`` and ``links``, counting copies."""
        for tile in iter_groups(batches, "tile"):
            left, right = self._candidates(tile)
            matrix = _rescale_rows(
                flatten_lists(tile["embedding"])[0]
                .reshape(len(tile), -1)
                .astype(np.float64)
            )
            dot_products = matrix @ matrix.T
            norms = np.sqrt(dot_products.diagonal())
            matched = (
                dot_products[left, right] / (norms[left] * norms[right])
                >= self._threshold
            )
            left = left[matched]
            right = right[matched]
            ids = tile["vec_id"].to_numpy()
            copies = tile["copies"].to_numpy()
            degrees = np.bincount(
                np.r_[left, right], copies[np.r_[right, left]], len(tile)
            ).astype(np.int64)
            root_ids = ids[find_local_components(left, right, len(tile))]
            yield pa.record_batch({"a": ids, "b": root_ids, "links": degrees}).filter(
                degrees > 0
            )

    def _candidates(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that may reach the threshold and did not collide in an earlier hash table."""
        dimension = tile["dimension"][0].as_py()
        sides = tile["side"].to_numpy()
        coder, _ = self._coder(dimension)
        bits = np.unpackbits(flatten_texts(tile["code"])[0]).reshape(len(tile), -1)
        corrections = flatten_lists(tile["corrections"])[0].reshape(-1, 2)
        rows = np.flatnonzero(sides <= 0)
        columns = np.flatnonzero(sides >= 0)
        estimates = (
            coder.decode(bits, corrections, 0)[rows]
            @ coder.decode(bits, corrections, 1)[columns].T
        )
        std_errors = coder.standard_error(
            self._threshold, corrections[rows, :1], corrections[:, 1].min()
        )
        left, right = np.nonzero(
            estimates
            >= self._threshold - _CONFIDENCE_DEVIATIONS * std_errors - _ROUNDING_MARGIN
        )
        left, right = rows[left], columns[right]
        is_new = (left < right) | (sides[left] != 0)
        for keys in self._keys(bits, dimension).T[: tile["table"][0].as_py()]:
            left, right = left[is_new], right[is_new]
            is_new = keys[left] != keys[right]
        return left[is_new], right[is_new]

    def _keys(self, bits: np.ndarray, dimension: int) -> np.ndarray:
        return bits[:, self._coder(dimension)[1]] @ (
            1 << np.arange(self._key_bits, dtype=np.int64)
        )

    def _coder(self, dimension: int) -> tuple[BinaryCoder, np.ndarray]:
        """Return the cached coder for a dimension and the bit indices sampled for each hash table's key."""
        if dimension not in self._coders:
            coder = BinaryCoder(dimension, self._seed)
            indices = np.random.default_rng(self._seed + 1).integers(
                2 * coder.bits, size=(self._tables, self._key_bits)
            )
            self._coders[dimension] = coder, indices
        return self._coders[dimension]


def _count_required_tables(threshold: float, miss_rate: float, key_bits: int) -> int:
    """Return the fewest hash tables that miss a pair at the threshold with probability at most ``miss_rate``.

    Each bit of the pair's codes differs with probability ``angle / pi``. The shortest codes are the worst case.
    """
    bits = 2 * MIN_CODE_BITS
    flip_prob = math.acos(threshold) / math.pi
    hamming_pmf = np.array(
        [
            math.comb(bits, k) * flip_prob**k * (1 - flip_prob) ** (bits - k)
            for k in range(bits)
        ]
    )
    miss_probs = 1 - (1 - np.arange(bits) / bits) ** key_bits
    return next(
        num_tables
        for num_tables in count(1)
        if hamming_pmf @ miss_probs**num_tables <= miss_rate
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
