"""Real-time alert rules, implemented as transformations of standardized messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.numeric import finite, floor_divide
from paysieve.functions.payments import is_fraud
from paysieve.functions.times import MICROS_PER_SECOND
from paysieve.operators.frames import explode_variants
from paysieve.operators.joins import Lookup, doubly_salted_join, salted_join
from paysieve.operators.ordered import with_running_sums


def compute_source_baselines(transactions_df: DataFrame) -> Lookup:
    """Build a lookup of the mean amount (``baseline``) per non-null data source, keeping only positive means."""
    tagged_df = transactions_df.filter(F.col("data_source").isNotNull())
    means_df = tagged_df.groupBy("data_source").agg(
        F.avg(finite("transaction_amount")).alias("baseline")
    )
    return Lookup(means_df.filter(F.col("baseline") > 0), ["data_source"])


def find_suspicious_payments(
    payments_df: DataFrame, baselines: Lookup, ratio_threshold: float
) -> DataFrame:
    """Find payments labelled as fraud, flagged, or over ``ratio_threshold`` times their baseline.

    ``reason`` holds the first condition that matches.
    """
    reason = (
        F.when(is_fraud(), "labelled")
        .when(F.col("is_flagged") == 1, "flagged")
        .when(F.col("amount_to_avg_ratio") > ratio_threshold, "large")
    )
    ratio = F.try_divide("transaction_amount", "baseline")
    with_ratio_df = baselines.attach_to(payments_df).withColumn(
        "amount_to_avg_ratio", ratio
    )
    return with_ratio_df.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )


def filter_velocity_candidates(
    payments_df: DataFrame, is_new: Column, window_micros: int, min_payments: int
) -> DataFrame:
    """Filter to the payments needed to re-evaluate velocity alerts after new payments arrive, and add ``may_alert``.

    A sliding window spans its own period and the previous one. Its alert can only appear or change if those two
    periods contain a new payment and at least ``min_payments`` in total, which rules out most senders.
    """
    bucketed_df = payments_df.withColumn(
        "own_period", floor_divide("sent", window_micros)
    )
    period_window = Window.partitionBy("name_orig").orderBy("own_period")
    lookback_window = period_window.rangeBetween(-1, 0)
    lookahead_window = period_window.rangeBetween(0, 1)
    may_alert = F.max("has_new").over(lookback_window) & (
        F.sum("count").over(lookback_window) >= min_payments
    )
    periods_df = (
        bucketed_df.groupBy("name_orig", "own_period")
        .agg(F.count("*").alias("count"), F.max(is_new).alias("has_new"))
        .select("name_orig", "own_period", may_alert.alias("may_alert"))
        .withColumn("is_needed", F.max("may_alert").over(lookahead_window))
        .filter("is_needed")
    )
    return salted_join(
        bucketed_df, periods_df, ["name_orig", "own_period"], "inner"
    ).drop("own_period", "is_needed")


def with_recent_activity(payments_df: DataFrame, window_micros: int) -> DataFrame:
    """Add the sender's ``recent_count`` and ``recent_amount`` over the sliding window ending at each ``sent``.

    Time is bucketed into window-length periods, so each window is a prefix of one period plus a suffix of the previous
    one. Both are running sums, which take linear time, can be split across tasks for hot keys, and need no subtraction.
    """
    sent = F.col("sent")
    period = floor_divide(sent, window_micros)
    period_offset = F.pmod(sent, F.lit(window_micros))

    def build_variant(
        period: Column, is_suffix: bool, adds_to_sum: bool, emits_result: bool
    ) -> dict[str, Column]:
        flags = {
            "is_tail": F.lit(is_suffix),
            "adds": F.lit(adds_to_sum),
            "asks": F.lit(emits_result),
        }
        return {
            "period": period,
            "phase": -period_offset if is_suffix else period_offset,
            **flags,
        }

    variants = explode_variants(
        build_variant(period, is_suffix=False, adds_to_sum=True, emits_result=True),
        build_variant(period, is_suffix=True, adds_to_sum=True, emits_result=False),
        build_variant(period - 1, is_suffix=True, adds_to_sum=False, emits_result=True),
    )
    aggregates = {"count": F.count("*"), "amount": F.sum("transaction_amount")}
    timestamp_totals_df = payments_df.groupBy("name_orig", "sent").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    exploded_df = timestamp_totals_df.select("*", variants).withColumns(
        {name: F.when(F.col("adds"), F.col(name)).otherwise(0) for name in aggregates}
    )
    ungrouped_df = payments_df.select("*", variants)
    recent_df = (
        with_running_sums(
            exploded_df,
            ["name_orig", "period", "is_tail"],
            ["phase", "adds"],
            list(aggregates),
            like=ungrouped_df,
        )
        .filter("asks")
        .groupBy("name_orig", "sent")
        .agg(
            *(
                F.sum(F.col(f"{name}_before") + F.col(name)).alias(f"recent_{name}")
                for name in aggregates
            )
        )
    )
    return salted_join(payments_df, recent_df, ["name_orig", "sent"], "inner")


def match_cash_outs(
    transfers_df: DataFrame, cash_outs_df: DataFrame, max_delay_micros: int
) -> DataFrame:
    """Join transfers to cash-outs with the same ``account`` and ``amount`` that follow within ``max_delay_micros``.

    The period is part of the join key, so a transfer is only compared with cash-outs in the same or the next period.
    """
    period = floor_divide("sent", max_delay_micros)

    def prepare_join_side(df: DataFrame, prefix: str, periods: Column) -> DataFrame:
        position_cols = (
            F.col(f"msg_{field}").alias(f"{prefix}_{field}")
            for field in ("partition", "offset")
        )
        return df.select(
            "account",
            "amount",
            periods.alias("period"),
            F.col("sent").alias(f"{prefix}_sent"),
            *position_cols,
        )

    bucketed_transfers_df = prepare_join_side(
        transfers_df, "transfer", F.explode(F.array(period, period + 1))
    )
    delay = F.col("cash_out_sent") - F.col("transfer_sent")
    pairs_df = doubly_salted_join(
        bucketed_transfers_df,
        prepare_join_side(cash_outs_df, "cash_out", period),
        ["account", "amount", "period"],
    )
    return pairs_df.filter(delay.between(0, max_delay_micros)).withColumn(
        "delay_s", delay / MICROS_PER_SECOND
    )
