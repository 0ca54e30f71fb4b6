"""Shared column expressions for fraud labels and account names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.numeric import as_column

# Class labels and their display names in reports.
LABEL_NAMES = {0: "Non-Fraud", 1: "Fraud"}
MERCHANT_PREFIX = "M"


def is_fraud() -> Column:
    """Return true for rows labelled 1 and false, never null, for all others."""
    return F.col("is_fraud").eqNullSafe(1)


def is_labelled() -> Column:
    """Check whether a row's label is 0 or 1. Return null if the label is null."""
    return F.col("is_fraud").isin(*LABEL_NAMES)


def label_name(label: Column | str) -> Column:
    """Return the display name of a label, or null for an unknown label."""
    return F.coalesce(
        *(
            F.when(as_column(label) == value, name)
            for value, name in LABEL_NAMES.items()
        )
    )


def account(name: Column | str) -> Column:
    """Return the account name, treating an empty string as null."""
    return F.when(as_column(name) != "", as_column(name))


def is_merchant(name: Column | str) -> Column:
    """Check whether ``name`` is a merchant account. Merchants don't report balances."""
    return F.coalesce(as_column(name).startswith(MERCHANT_PREFIX), F.lit(False))


def is_customer(name: Column | str) -> Column:
    """Check whether ``name`` is a customer (non-merchant) account. Customers report balances."""
    return account(name).isNotNull() & ~is_merchant(name)
