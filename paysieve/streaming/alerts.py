"""Streaming alert jobs. Each job stores its tables and checkpoint under ``folder`` and returns all its alerts.

Alerts that correlate several messages must handle arbitrarily late data. To avoid unbounded per-account state, these
jobs append to a history table. Each micro-batch reads back only the time partitions around its own messages, filtered
to the accounts in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.payments import account
from paysieve.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE
from paysieve.operators.alert_rules import (
    filter_velocity_candidates,
    match_cash_outs,
    compute_source_baselines,
    find_suspicious_payments,
    with_recent_activity,
)
from paysieve.operators.joins import Lookup
from paysieve.operators.standardize import standardize
from paysieve.schemas import MESSAGE_KEY, Schema
from paysieve.sources.batch_tables import AppendTable, HistoryTable, KeyedTable
from paysieve.sources.topics import BatchSource
from paysieve.workspace import scratch_tables

HISTORY_PERIOD_MICROS = 12 * MICROS_PER_HOUR

FRAUD_ALERTS_SCHEMA: Schema = {
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "data_source": "string",
    "reason": "string",
    "transaction_amount": "double",
    "amount_to_avg_ratio": "double",
}
VELOCITY_ALERTS_SCHEMA: Schema = {
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "name_orig": "string",
    "recent_count": "bigint",
    "recent_amount": "double",
}
CASH_OUT_ALERTS_SCHEMA: Schema = {
    "transfer_partition": "bigint",
    "transfer_offset": "bigint",
    "cash_out_partition": "bigint",
    "cash_out_offset": "bigint",
    "account": "string",
    "amount": "double",
    "delay_s": "double",
}


def fraud_alerts(
    transactions_df: DataFrame,
    source: BatchSource,
    folder: str,
    ratio_threshold: float = 10,
) -> DataFrame:
    """Alert on labelled frauds, flagged payments, and amounts far above the source's mean in ``transactions_df``."""
    spark = transactions_df.sparkSession
    baselines = compute_source_baselines(transactions_df)
    alerts_table = AppendTable(spark, f"{folder}/alerts", FRAUD_ALERTS_SCHEMA)

    def extract_payments(messages_df: DataFrame) -> DataFrame:
        columns = [
            *MESSAGE_KEY,
            "data_source",
            "transaction_amount",
            "is_fraud",
            "is_flagged",
        ]
        return standardize(messages_df, also=["is_flagged"]).select(*columns)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table.append(
            find_suspicious_payments(batch_df, baselines, ratio_threshold), batch_id
        )

    source.deliver(spark, extract_payments, write_batch, f"{folder}/progress")
    return alerts_table.read().drop("batch_id")


def velocity_alerts(
    spark: SparkSession,
    source: BatchSource,
    folder: str,
    min_payments: int = 5,
    window_minutes: int = 60,
) -> DataFrame:
    """Alert on each message whose sender made at least ``min_payments`` payments in the trailing window.

    A late-arriving message can add alerts for subsequent messages or update their counts and amounts.
    """
    window_micros = window_minutes * MICROS_PER_MINUTE
    alerts_table = KeyedTable(
        spark, f"{folder}/alerts", VELOCITY_ALERTS_SCHEMA, MESSAGE_KEY
    )

    def extract_payments(messages_df: DataFrame) -> DataFrame:
        return (
            standardize(messages_df, also=["name_orig"])
            .filter(account("name_orig").isNotNull())
            .select(
                *MESSAGE_KEY,
                "name_orig",
                F.unix_micros("sent_at").alias("sent"),
                "transaction_amount",
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(spark) as materialize:
            history_df = materialize(
                _append_and_read_history(
                    spark, folder, batch_df, batch_id, "name_orig", 2 * window_micros
                )
            )
            candidates_df = materialize(
                filter_velocity_candidates(
                    history_df,
                    F.col("batch_id") == batch_id,
                    window_micros,
                    min_payments,
                )
            )
            activity_df = with_recent_activity(candidates_df, window_micros)
            alerts_table.upsert(
                activity_df.filter(
                    F.col("may_alert") & (F.col("recent_count") >= min_payments)
                ),
                batch_id,
            )

    source.deliver(spark, extract_payments, write_batch, f"{folder}/progress")
    return alerts_table.read()


def cash_out_alerts(
    spark: SparkSession, source: BatchSource, folder: str, max_delay_hours: int = 6
) -> DataFrame:
    """Alert when a transfer's recipient cashes out the same amount within ``max_delay_hours``, in any arrival order."""
    max_delay_micros = max_delay_hours * MICROS_PER_HOUR
    is_transfer = F.col("pay_type") == "TRANSFER"
    account_col = F.when(is_transfer, F.col("name_dest")).when(
        F.col("pay_type") == "CASH_OUT", F.col("name_orig")
    )
    alerts_table = AppendTable(spark, f"{folder}/alerts", CASH_OUT_ALERTS_SCHEMA)

    def extract_transfers_and_cash_outs(messages_df: DataFrame) -> DataFrame:
        columns = {
            "account": account_col,
            "amount": F.col("transaction_amount"),
            "sent": F.unix_micros("sent_at"),
        }
        return (
            standardize(messages_df, also=["pay_type", "name_orig", "name_dest"])
            .filter(
                account(account_col).isNotNull() & (F.col("transaction_amount") > 0)
            )
            .select(
                *MESSAGE_KEY,
                "pay_type",
                *(expr.alias(name) for name, expr in columns.items()),
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(spark) as materialize:
            history_df = materialize(
                _append_and_read_history(
                    spark, folder, batch_df, batch_id, "account", max_delay_micros
                )
            )
            new_df = history_df.filter(F.col("batch_id") == batch_id)
            prior_df = history_df.filter(F.col("batch_id") < batch_id)
            new_transfer_matches_df = match_cash_outs(
                new_df.filter(is_transfer),
                history_df.filter(~is_transfer),
                max_delay_micros,
            )
            prior_transfer_matches_df = match_cash_outs(
                prior_df.filter(is_transfer),
                new_df.filter(~is_transfer),
                max_delay_micros,
            )
            alerts_table.append(
                new_transfer_matches_df.unionByName(prior_transfer_matches_df), batch_id
            )

    source.deliver(
        spark, extract_transfers_and_cash_outs, write_batch, f"{folder}/progress"
    )
    return alerts_table.read().drop("batch_id")


def _append_and_read_history(
    spark: SparkSession,
    folder: str,
    batch_df: DataFrame,
    batch_id: int,
    join_key: str,
    margin_micros: int,
) -> DataFrame:
    """Append the batch to the history and return it with the rows that match on ``join_key`` and are close in time."""
    history_table = HistoryTable(
        spark, f"{folder}/history", dict(batch_df.dtypes), HISTORY_PERIOD_MICROS
    )
    history_df = history_table.append(batch_df, batch_id, margin_micros)
    batch_keys_df = (
        history_df.filter(F.col("batch_id") == batch_id).select(join_key).distinct()
    )
    return Lookup(batch_keys_df, [join_key]).attach_to(history_df, "inner")
