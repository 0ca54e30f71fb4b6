"""Populate the detail table's derived columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numeric import finite
from paysieve.functions.times import utc_date, utc_hour
from paysieve.operators.joins import Lookup, salted_join
from paysieve.operators.ordered import with_running_sums

# A column expression evaluated per detail row, or a transformation that adds a fraud_score column.
ScoringRule = Column | Callable[[DataFrame], DataFrame]


def enrich(transactions: DataFrame) -> DataFrame:
    """Populate the UTC processing hour and day of month, the mean amount per source, and each amount's ratio to it."""
    amount = finite("transaction_amount")
    means_df = transactions.groupBy("data_source").agg(
        F.avg(amount).alias("source_mean")
    )
    derived_cols = {
        "processed_hour": utc_hour("processed_timestamp"),
        "processed_day": F.dayofmonth(utc_date("processed_timestamp")),
        "avg_amount_by_source": F.col("source_mean"),
        "amount_to_avg_ratio": F.try_divide(amount, "source_mean"),
    }
    return (
        Lookup(means_df, ["data_source"])
        .attach_to(transactions)
        .withColumns(derived_cols)
        .drop("source_mean")
    )


def score(transactions: DataFrame, rule: ScoringRule | None) -> DataFrame:
    """Set ``fraud_score`` using ``rule``, or to null if no rule is given."""
    if rule is None or isinstance(rule, Column):
        return transactions.withColumn("fraud_score", F.lit(rule).cast("double"))
    return rule(transactions.drop("fraud_score"))


def amount_standing(transactions: DataFrame) -> DataFrame:
    """Score each row by the exact fraction of its source's amounts at or below its own, as in ``cume_dist``."""
    keyed_df = transactions.withColumn("_amount", finite("transaction_amount"))
    amounts_df = keyed_df.filter(F.col("_amount").isNotNull())
    counts_df = amounts_df.groupBy("data_source", "_amount").count()
    cume_dist = (F.col("count_before") + F.col("count")) / F.col("count_total")
    scores_df = with_running_sums(
        counts_df, ["data_source"], ["_amount"], ["count"], like=amounts_df
    ).select("data_source", "_amount", cume_dist.alias("fraud_score"))
    return salted_join(keyed_df, scores_df, ["data_source", "_amount"]).drop("_amount")
