"""Unsupervised anomaly scoring."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numeric import finite

_DEGREES_OF_FREEDOM = 4


def with_anomaly_score(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``anomaly_score``, which is 0 when every feature is at its mean and increases as values become less likely.

    Each feature is modelled by a heavy-tailed Student's t-distribution centred on its mean, so moderate deviations in
    many features outweigh a large deviation in one. The score is the mean surprisal of the row's non-missing features.
    """
    stats = df.agg(
        *(F.array(F.avg(finite(name)), F.stddev_pop(finite(name))) for name in features)
    ).first()
    surprisals = [
        F.log1p(((finite(name) - mean) / stddev) ** 2 / _DEGREES_OF_FREEDOM)
        for name, (mean, stddev) in zip(features, stats)
        if stddev and math.isfinite(mean + stddev)
    ]
    total = sum(
        (F.coalesce(surprisal, F.lit(0.0)) for surprisal in surprisals), F.lit(0.0)
    )
    non_null_count = sum(
        (surprisal.isNotNull().cast("int") for surprisal in surprisals), F.lit(0)
    )
    return df.withColumn("anomaly_score", total / F.greatest(non_null_count, F.lit(1)))
