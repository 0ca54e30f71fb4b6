"""Null-safe joins that handle data skew by salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.numeric import sum_or_zero
from paysieve.operators.frames import literal_array
from paysieve.session import (
    get_broadcast_threshold,
    get_hot_key_threshold,
    get_shuffle_partitions,
)
from paysieve.workspace import checkpoint

_SAMPLED_ROWS_PER_SHARE = 50
_EXACT_TYPES = ("int", "bigint", "string")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Inner or left join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


class HotKeys:
    """The skewed values of ``keys``, identified by a bigint ``key_hash``, and the number of salt buckets for each.

    The number of keys is capped at the shuffle partition count: any less frequent key has fewer rows than an average
    partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        keys: Sequence[str],
        key_hash: Column,
        rows: Mapping[int, float],
    ):
        num_partitions = get_shuffle_partitions(spark)
        rows_per_salt = get_hot_key_threshold(spark)
        salt_counts = {
            value: min(num_partitions, math.ceil(count / rows_per_salt))
            for value, count in rows.items()
        }
        self._keys = keys
        self._key_hash = key_hash
        self._shares = {
            value: count for value, count in salt_counts.items() if count > 1
        }

    @classmethod
    def sampled(cls, fact_df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys from a sample of ``fact_df``."""
        spark = fact_df.sparkSession
        key_hash = F.xxhash64(
            *(F.col(key).cast(fact_df.schema[key].dataType) for key in keys)
        )
        sample_threshold = min(get_hot_key_threshold(spark), _SAMPLED_ROWS_PER_SHARE)
        fraction = sample_threshold / get_hot_key_threshold(spark)
        counts_df = (
            fact_df.sample(fraction, seed=0)
            .groupBy(key_hash)
            .count()
            .filter(F.col("count") > sample_threshold)
        )
        top_keys = counts_df.orderBy(F.desc("count")).take(
            get_shuffle_partitions(spark)
        )
        return cls(
            spark,
            keys,
            key_hash,
            {value: count / fraction for value, count in top_keys},
        )

    def is_hot(self) -> Column:
        """Return whether a row has a hot key; never null."""
        return self._key_hash.isin(*self._shares).eqNullSafe(True)

    def join(
        self, fact_df: DataFrame, other_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join with the hot keys salted."""
        if not self._shares:
            return null_safe_join(fact_df, other_df, self._keys, how)
        return null_safe_join(
            *self.salt(fact_df, other_df, "_salt"), [*self._keys, "_salt"], how
        ).drop("_salt")

    def salt(
        self, fact_df: DataFrame, other_df: DataFrame, salt_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Add a salt column to both sides. Only hot-key rows of ``other_df`` are replicated, once per salt value.

        The salt must be deterministic across task retries, so it hashes the row's exact-typed (int, bigint and string)
        columns and its input partition id. Including the partition id also distributes duplicate rows.
        """
        if not self._shares:
            return fact_df.withColumn(salt_col, F.lit(0)), other_df.withColumn(
                salt_col, F.lit(0)
            )
        hashes, salt_counts = zip(*self._shares.items())
        is_hot = self._key_hash.isin(*hashes)
        num_salts = F.map_from_arrays(
            literal_array(hashes, "bigint"), literal_array(salt_counts)
        )[self._key_hash]
        row_hash = F.hash(
            F.spark_partition_id(),
            *(name for name, dtype in fact_df.dtypes if dtype in _EXACT_TYPES),
        )
        row_salt = F.when(is_hot, F.pmod(row_hash, num_salts)).otherwise(0)
        all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
        return fact_df.withColumn(salt_col, row_salt), other_df.withColumn(
            salt_col, F.explode(all_salts)
        )


def salted_join(
    fact_df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with the hot keys of ``fact_df`` salted. ``fact_df`` is read twice and should be cheap to compute."""
    return HotKeys.sampled(fact_df, keys).join(fact_df, other_df, how)


def doubly_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, salting the hot keys of both sides."""
    left_hot_keys = HotKeys.sampled(left, keys)
    right_hot_keys = HotKeys.sampled(right, keys)
    salt_cols = ["_salt", "_second_salt"]
    left, right = left_hot_keys.salt(left, right, salt_cols[0])
    right, left = right_hot_keys.salt(right, left, salt_cols[1])
    return null_safe_join(left, right, [*keys, *salt_cols], "inner").drop(*salt_cols)


class Lookup:
    """A lookup table with one row per key, checkpointed and sized once for joins to much larger tables.

    Uses a broadcast join if it fits the broadcast threshold, and a salted sort-merge join otherwise.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows = checkpoint(rows)
        self._keys = keys
        size_bytes = self.rows.agg(
            sum_or_zero(F.octet_length(F.to_json(F.struct("*"))))
        ).first()[0]
        self._fits_broadcast = size_bytes <= get_broadcast_threshold(rows.sparkSession)

    def attach_to(self, fact_df: DataFrame, how: str = "left") -> DataFrame:
        """Enrich ``fact_df`` with the columns of the matching lookup row."""
        if self._fits_broadcast:
            return null_safe_join(fact_df, F.broadcast(self.rows), self._keys, how)
        return salted_join(fact_df, self.rows.hint("merge"), self._keys, how)
