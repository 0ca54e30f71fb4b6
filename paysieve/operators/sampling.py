"""Small, deterministic samples of a feed for trial runs and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A trial run publishes 10% of a feed, up to SAMPLE_CAP rows, sampled with a fixed seed.
SAMPLE_CAP = 1_000
SAMPLE_DIVISOR = 10
SAMPLE_SEED = 42

PREFIX_ROWS = 50_000

_PILOT_ROWS = 200


def compute_sample_size(row_count: int, cap: int = SAMPLE_CAP) -> int:
    """Return ``row_count`` if it is within ``cap``; otherwise a tenth of it, limited to ``cap``."""
    return row_count if row_count <= cap else min(cap, row_count // SAMPLE_DIVISOR)


def capped_sample(
    df: DataFrame,
    key_columns: Sequence[str] = ("record_id",),
    cap: int = SAMPLE_CAP,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample exactly ``compute_sample_size`` rows without replacement.

    Selects the rows with the lowest hash of ``key_columns``, which must form a unique key. The same seed therefore
    returns the same rows regardless of input order or partitioning.
    """
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), *key_columns))
    return _take_ordered(
        hashed, ["_draw", *key_columns], compute_sample_size(df.count(), cap)
    ).drop("_draw")


def capped_prefix(
    df: DataFrame, key_column: str = "record_id", cap: int = PREFIX_ROWS
) -> DataFrame:
    """Return the first ``cap`` rows ordered by the unique ``key_column``, or all rows if there are fewer."""
    return _take_ordered(df, [key_column], cap)


def _take_ordered(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``.

    A plain top-k sends ``limit`` rows from every task to a single task. To reduce that, a small pilot sample estimates
    a threshold that keeps about twice ``limit`` rows in total. The filter is applied only after a count confirms that
    enough rows pass it.
    """
    leading_key = F.col(order_by[0])
    fraction = min(1.0, _PILOT_ROWS / (2 * max(limit, 1)))
    pilot_sample = (
        df.select(leading_key)
        .sample(fraction, seed=0)
        .orderBy(leading_key)
        .limit(_PILOT_ROWS)
    )
    threshold, pilot_count = pilot_sample.agg(F.max(leading_key), F.count("*")).first()
    if (
        pilot_count == _PILOT_ROWS
        and df.filter(leading_key <= threshold).count() >= limit
    ):
        df = df.filter(leading_key <= threshold)
    return df.orderBy(*order_by).limit(limit)
