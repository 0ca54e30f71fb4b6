"""Schema definitions for the card and bank feeds, shared by the loaders, producers and decoders."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A payment field: its ``name`` in CSV headers and messages, its table ``column`` and its Spark type."""

    name: str
    column: str
    data_type: str = "double"


@dataclass(frozen=True)
class Feed:
    """A source of payments. ``name`` is its input folder and ``tag`` is the data source value on its rows."""

    name: str
    tag: str
    time_column: str
    fields: tuple[Field, ...]

    @property
    def table(self) -> str:
        """The name of the table that holds the loaded feed."""
        return f"{self.name}_feed"

    @property
    def standard_fields(self) -> dict[str, Field]:
        """The mapping from the standard time, amount and label columns to this feed's source fields."""
        by_column = {field.column: field for field in self.fields}
        return {
            "transaction_time": by_column[self.time_column],
            "transaction_amount": by_column["amount"],
            "is_fraud": by_column["is_fraud"],
        }


CARD_FEATURES = tuple(f"v{number}" for number in range(1, 29))

# Tags and field names match the upstream providers' spelling.
CARD = Feed(
    name="card",
    tag="kaggle_fraud",
    time_column="elapsed_s",
    fields=(
        Field("Time", "elapsed_s"),
        *(Field(feature.upper(), feature) for feature in CARD_FEATURES),
        Field("Amount", "amount"),
        Field("Class", "is_fraud", "int"),
    ),
)
BANK = Feed(
    name="bank",
    tag="bank_sim",
    time_column="step",
    fields=(
        Field("step", "step", "int"),
        Field("type", "pay_type", "string"),
        Field("amount", "amount"),
        Field("nameOrig", "name_orig", "string"),
        Field("oldbalanceOrg", "old_balance_orig"),
        Field("newbalanceOrig", "new_balance_orig"),
        Field("nameDest", "name_dest", "string"),
        Field("oldbalanceDest", "old_balance_dest"),
        Field("newbalanceDest", "new_balance_dest"),
        Field("isFraud", "is_fraud", "int"),
        Field("isFlaggedFraud", "is_flagged", "int"),
    ),
)
FEEDS = (CARD, BANK)

# The payment types of the bank feed.
PAY_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")
