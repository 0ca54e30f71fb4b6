"""Balance, profile, money laundering and network queries on the ``bank_feed`` table."""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs.release import release_bank_feed
from paysieve.operators import accounts, backtest, networks, rings, transfers
from paysieve.sources.tables import read_table
from paysieve.workspace import new_working_folder

TOKEN_KEY_SETTING = "spark.paysieve.tokenSecret"

logger = logging.getLogger(__name__)


def balance_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose reported balance change does not match the amount."""
    return accounts.balance_mismatches(_read_bank_feed(spark, data_dir))


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance discontinuities between a customer's consecutive payments."""
    return accounts.balance_breaks(_read_bank_feed(spark, data_dir))


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's inflows, outflows, counterparties, fraud count and active period."""
    return accounts.account_profiles(_read_bank_feed(spark, data_dir))


def account_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time account features for each payment, using only data from earlier hours."""
    return accounts.build_history_features(_read_bank_feed(spark, data_dir))


def pseudonymize_bank_feed(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Write and return the feed with names tokenized using ``key``, which defaults to ``spark.paysieve.tokenSecret``.

    If neither is set, an ephemeral random key is used: the release is safe but cannot be joined to other releases.
    """
    key = key or spark.conf.get(TOKEN_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set: these tokens will match those of no other release",
            TOKEN_KEY_SETTING,
        )
    return release_bank_feed(
        _read_bank_feed(spark, data_dir),
        key or secrets.token_hex(32),
        new_working_folder(spark, "release"),
    )


def transfer_cash_out_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose recipient cashes out nearly the full amount within a day."""
    return transfers.find_cash_out_pairs(_read_bank_feed(spark, data_dir))


def transfer_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-account transfer cycles that complete within three days."""
    return transfers.find_round_trips(_read_bank_feed(spark, data_dir))


def fraud_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detection rule's precision, recall and number of frauds that no other rule detects."""
    bank_df = _read_bank_feed(spark, data_dir)
    return backtest.backtest(bank_df, backtest.apply_standard_rules(bank_df))


def fraud_money_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transfer that may carry stolen funds, along with the originating fraud."""
    return transfers.trace_fraud_money(_read_bank_feed(spark, data_dir))


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the account transfer graph."""
    return networks.find_transfer_components(_read_bank_feed(spark, data_dir))


def account_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score account risk with personalized PageRank over money flows, seeded from recipients of known fraud."""
    return networks.compute_risk_pagerank(_read_bank_feed(spark, data_dir))


def fraud_ring_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of densely connected account groups, ranked as suspected fraud rings."""
    return rings.find_fraud_rings(_read_bank_feed(spark, data_dir))


def _read_bank_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_feed")
