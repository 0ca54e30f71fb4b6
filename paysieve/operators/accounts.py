"""Balance checks, profiles and history features for bank accounts. Account names are matched exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paysieve.functions.numeric import finite, sum_or_zero
from paysieve.functions.payments import account, is_customer, is_fraud, is_merchant
from paysieve.functions.tokens import hmac_sha256
from paysieve.operators.frames import explode_variants, union_all
from paysieve.operators.joins import HotKeys, salted_join
from paysieve.operators.ordered import with_running_maxima
from paysieve.workspace import checkpoint

HALF_CENT = 0.005

_HOURLY_METRICS = ("rows", "amount", "frauds")


def explode_payment_sides(bank_df: DataFrame) -> DataFrame:
    """Explode each payment into a sender row and a recipient row, each with that side's account and balances."""

    def build_side_columns(
        is_recipient: bool, account_suffix: str, counterparty_suffix: str
    ) -> dict[str, Column | str]:
        return {
            "is_recipient": F.lit(is_recipient),
            "account": f"name_{account_suffix}",
            "counterparty": f"name_{counterparty_suffix}",
            "old_balance": finite(f"old_balance_{account_suffix}"),
            "new_balance": finite(f"new_balance_{account_suffix}"),
        }

    sides = explode_variants(
        build_side_columns(False, "orig", "dest"),
        build_side_columns(True, "dest", "orig"),
    )
    return bank_df.select(
        "record_id",
        "step",
        "pay_type",
        finite("amount").alias("amount"),
        "is_fraud",
        sides,
    )


def balance_mismatches(bank_df: DataFrame) -> DataFrame:
    """Find payment sides whose balance change doesn't match the amount. Cash-ins swap the debit and credit sides."""
    is_credit = F.col("is_recipient") != F.col("pay_type").eqNullSafe("CASH_IN")
    expected_balance = F.col("old_balance") + F.when(
        is_credit, F.col("amount")
    ).otherwise(-F.col("amount"))
    reports_balance = ~(F.col("is_recipient") & is_merchant("account"))
    return (
        explode_payment_sides(bank_df)
        .filter(
            reports_balance
            & (F.abs(expected_balance - F.col("new_balance")) > HALF_CENT)
        )
        .select(
            "record_id",
            _side_name(),
            "account",
            F.round(expected_balance, 2).alias("expected_balance"),
            F.col("new_balance").alias("reported_balance"),
            "is_fraud",
        )
    )


def balance_breaks(bank_df: DataFrame) -> DataFrame:
    """Find customer ledger entries whose opening balance differs from the previous entry's closing balance."""
    ledger_order = ["step", "record_id", "is_recipient"]
    entries_df = (
        explode_payment_sides(bank_df)
        .filter(is_customer("account"))
        .dropna(subset=["step", "old_balance", "new_balance"])
        .withColumn("entry", F.struct(*ledger_order, "new_balance"))
    )
    previous_entry = F.col("entry_before")
    return (
        with_running_maxima(entries_df, ["account"], ledger_order, ["entry"])
        .filter(F.abs(F.col("old_balance") - previous_entry["new_balance"]) > HALF_CENT)
        .select(
            "record_id",
            _side_name(),
            "account",
            previous_entry["record_id"].alias("previous_record_id"),
            previous_entry["new_balance"].alias("previous_balance"),
            F.col("old_balance").alias("opening_balance"),
        )
    )


def account_profiles(bank_df: DataFrame) -> DataFrame:
    """Summarize each account's sent and received payments, amounts and frauds, counterparty count and active period.

    Metrics are pre-aggregated by account and counterparty, which spreads a hot account across tasks to reduce skew.
    """
    aggregates = {}
    for direction, condition in {
        "sent": ~F.col("is_recipient"),
        "received": F.col("is_recipient"),
    }.items():
        aggregates[f"{direction}_count"] = F.count_if(condition)
        aggregates[f"{direction}_amount"] = F.sum(F.when(condition, F.col("amount")))
        aggregates[f"{direction}_frauds"] = F.count_if(condition & is_fraud())
    return (
        explode_payment_sides(bank_df)
        .filter(account("account").isNotNull())
        .groupBy("account", "counterparty")
        .agg(
            *(expr.alias(name) for name, expr in aggregates.items()),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
        )
        .groupBy("account")
        .agg(
            *(sum_or_zero(name).alias(name) for name in aggregates),
            F.count_if(account("counterparty") != F.col("account")).alias(
                "counterparties"
            ),
            F.min("first_step").alias("first_step"),
            F.max("last_step").alias("last_step"),
        )
    )


def build_history_features(bank_df: DataFrame, lookback_steps: int = 24) -> DataFrame:
    """Build point-in-time sender and recipient features for each payment, using only earlier hours.

    A side's features are null if its account or the step is missing. Payments are shuffled once by sender and once by
    recipient for the window functions. To avoid skew, hot accounts are salted and their history uses hourly totals.
    """
    payments_df = bank_df.select(
        "record_id",
        "name_orig",
        "name_dest",
        F.col("step").cast("bigint"),
        F.lit(1).alias("rows"),
        finite("amount").alias("amount"),
        (is_fraud() & F.col("step").isNotNull()).cast("int").alias("frauds"),
    )

    is_hot_sender = HotKeys.sampled(payments_df, ["name_orig"]).is_hot()
    non_hot_df = payments_df.filter(~is_hot_sender)
    hot_df = checkpoint(payments_df.filter(is_hot_sender))
    hot_history_df = _with_sender_history(
        _aggregate_hourly(hot_df, "name_orig"), lookback_steps
    ).drop(*_HOURLY_METRICS)
    joined_df = salted_join(hot_df, hot_history_df, ["name_orig", "step"])
    sender_features_df = _with_sender_history(non_hot_df, lookback_steps).unionByName(
        joined_df
    )

    # Splitting by recipient as well would compute the sender features twice. Instead, replicate a hot recipient's
    # hourly totals to each of its salt buckets and aggregate those in place of the individual payments.
    hot_recipients = HotKeys.sampled(payments_df, ["name_dest"])
    is_hot_recipient = hot_recipients.is_hot()
    totals_df = _aggregate_hourly(
        payments_df.filter(is_hot_recipient), "name_dest"
    ).withColumn("is_total", F.lit(True))
    detail_df = sender_features_df.withColumns(
        {metric: F.when(~is_hot_recipient, F.col(metric)) for metric in _HOURLY_METRICS}
    )
    salted_df = union_all(hot_recipients.salt(detail_df, totals_df, "share"))
    features_df = _with_recipient_history(salted_df, lookback_steps).filter(
        F.col("is_total").isNull()
    )
    return features_df.drop(
        "name_orig", "name_dest", "step", "share", "is_total", *_HOURLY_METRICS
    )


def pseudonymize(bank_df: DataFrame, key: bytes) -> DataFrame:
    """Replace account names in the bank feed with HMAC tokens and drop the balances."""
    tokenize = hmac_sha256(bank_df.sparkSession, key)
    return bank_df.select(
        "record_id",
        "step",
        "pay_type",
        "amount",
        tokenize(F.col("name_orig")).alias("orig_token"),
        tokenize(F.col("name_dest")).alias("dest_token"),
        is_merchant("name_dest").alias("dest_is_merchant"),
        "is_fraud",
    )


def _side_name() -> Column:
    return F.when(F.col("is_recipient"), "recipient").otherwise("sender").alias("side")


def _has_account_and_step(account_col: str) -> Column:
    return account(account_col).isNotNull() & F.col("step").isNotNull()


def _aggregate_hourly(payments_df: DataFrame, account_col: str) -> DataFrame:
    aggregates = (F.sum(metric).alias(metric) for metric in _HOURLY_METRICS)
    return (
        payments_df.filter(_has_account_and_step(account_col))
        .groupBy(account_col, "step")
        .agg(*aggregates)
    )


def _earlier(metric: str, window: WindowSpec, frame_start: int) -> Column:
    return F.coalesce(
        F.sum(metric).over(window.rangeBetween(frame_start, -1)), F.lit(0)
    )


def _with_sender_history(df: DataFrame, lookback_steps: int) -> DataFrame:
    """Add sender features to payments or hourly totals. Amounts are summed by hour first for consistent rounding."""
    step = F.col("step")
    window = Window.partitionBy("name_orig").orderBy("step")
    is_first_in_hour = ~step.eqNullSafe(F.lag(step).over(window))
    df = df.withColumn(
        "amount",
        F.when(is_first_in_hour, F.sum("amount").over(window.rangeBetween(0, 0))),
    )
    features = {
        "sender_recent_count": _earlier("rows", window, -lookback_steps),
        "sender_recent_amount": _earlier("amount", window, -lookback_steps),
        "sender_idle_steps": step
        - F.max(step).over(window.rangeBetween(Window.unboundedPreceding, -1)),
    }
    return df.withColumns(
        {
            name: F.when(_has_account_and_step("name_orig"), expr)
            for name, expr in features.items()
        }
    )


def _with_recipient_history(df: DataFrame, lookback_steps: int) -> DataFrame:
    window = Window.partitionBy("name_dest", "share").orderBy("step")
    features = {
        "recipient_recent_count": _earlier("rows", window, -lookback_steps),
        "recipient_prior_frauds": _earlier("frauds", window, Window.unboundedPreceding),
    }
    return df.withColumns(
        {
            name: F.when(_has_account_and_step("name_dest"), expr)
            for name, expr in features.items()
        }
    )
