"""Backtest detection rules against labelled bank payments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numeric import finite, sum_or_zero
from paysieve.functions.payments import is_fraud, is_labelled
from paysieve.operators.accounts import HALF_CENT, balance_mismatches
from paysieve.operators.frames import union_labelled, with_placeholders
from paysieve.operators.transfers import find_cash_out_pairs, find_round_trips


def apply_standard_rules(bank_df: DataFrame) -> dict[str, DataFrame]:
    """Return the payments matched by each built-in rule, keyed by rule name. The rules do not use labels."""

    def explode_record_ids(matches_df: DataFrame, *id_columns: str) -> DataFrame:
        return matches_df.select(F.explode(F.array(*id_columns)).alias("record_id"))

    amount = finite("amount")
    return {
        "bank_flag": bank_df.filter(F.col("is_flagged") == 1),
        "empties_sender": bank_df.filter(
            (amount > 0) & (F.abs(amount - F.col("old_balance_orig")) <= HALF_CENT)
        ),
        "balance_mismatch": balance_mismatches(bank_df),
        "cash_out_pair": explode_record_ids(
            find_cash_out_pairs(bank_df), "transfer_id", "cash_out_id"
        ),
        "round_trip": explode_record_ids(
            find_round_trips(bank_df), "first_id", "second_id", "third_id"
        ),
    }


def backtest(bank_df: DataFrame, alerts_by_rule: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each rule's precision and recall on labelled payments, given the ``record_id`` values it alerts on.

    ``caught_alone`` counts the frauds that no other rule detects, which would be missed if the rule were removed.
    """
    hits_df = union_labelled(
        "rule",
        {
            name: alerts_df.select("record_id")
            for name, alerts_df in alerts_by_rule.items()
        },
    )
    labelled_alerts_df = (
        hits_df.groupBy("record_id")
        .agg(F.collect_set("rule").alias("rules"))
        .join(bank_df.filter(is_labelled()), "record_id")
        .select(
            "record_id", "is_fraud", "amount", "rules", F.explode("rules").alias("rule")
        )
    )
    total_fraud_count = bank_df.agg(F.count_if(is_fraud())).scalar()
    return (
        with_placeholders(labelled_alerts_df, "rule", list(alerts_by_rule))
        .groupBy("rule")
        .agg(
            F.count("record_id").alias("alert_count"),
            F.count_if(is_fraud()).alias("caught_count"),
            F.count_if(is_fraud() & (F.size("rules") == 1)).alias("caught_alone"),
            sum_or_zero(F.when(is_fraud(), finite("amount"))).alias("caught_amount"),
        )
        .withColumn("alert_precision", F.try_divide("caught_count", "alert_count"))
        .withColumn("alert_recall", F.try_divide("caught_count", total_fraud_count))
    )
