"""Export pseudonymized data for analysts who aren't authorized to see account names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paysieve.operators.accounts import pseudonymize
from paysieve.sources.tables import write_table

RELEASED_TABLE = "released_bank_feed"


def release_bank_feed(bank_feed: DataFrame, key: str, folder: str) -> DataFrame:
    """Write and return the bank feed with tokenized names. Releases that share a secret ``key`` can be joined."""
    return write_table(pseudonymize(bank_feed, key.encode()), folder, RELEASED_TABLE)
