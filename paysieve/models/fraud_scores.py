"""Fraud models for the card and bank feeds: inputs, training periods, evaluation and explanations."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.feeds import BANK, CARD, CARD_FEATURES, PAY_TYPES, Feed
from paysieve.functions.numeric import finite, signed_log
from paysieve.functions.payments import is_fraud, is_labelled
from paysieve.functions.times import HOURS_PER_DAY, SECONDS_PER_DAY
from paysieve.models.logistic import FraudModel, Inputs, fit
from paysieve.operators.accounts import HALF_CENT
from paysieve.operators.feature_stats import auc
from paysieve.operators.frames import explode_variants, with_column_no_pushdown

# Minimum score at which a payment is flagged for review: about ten times the base fraud rate.
ALERT_THRESHOLD = 0.2


def card_inputs() -> Inputs:
    """Return the card features and amount, log-scaled so that outliers don't dominate. Missing values become 0."""
    return {
        name: _null_to_zero(signed_log(finite(name)))
        for name in (*CARD_FEATURES, "amount")
    }


def bank_inputs() -> Inputs:
    """Return features for payment type, amount, hour of day and both accounts' balances. Missing values become 0."""
    monetary_cols = [
        "amount",
        "old_balance_orig",
        "new_balance_orig",
        "old_balance_dest",
        "new_balance_dest",
    ]
    amount, sender_before, _, recipient_before, recipient_after = map(
        finite, monetary_cols
    )
    hour_angle = (F.col("step").cast("double") - 1) * (2 * math.pi / HOURS_PER_DAY)
    balance_ratio = F.abs(F.try_divide(amount, sender_before))
    inputs = {
        **{
            f"is_{pay_type.lower()}": F.col("pay_type") == pay_type
            for pay_type in PAY_TYPES
        },
        **{name: signed_log(finite(name)) for name in monetary_cols},
        "empties_sender": F.abs(amount - sender_before) <= HALF_CENT,
        "share_of_sender_balance": F.when(balance_ratio > 1, 1.0).otherwise(
            balance_ratio
        ),
        "recipient_was_empty": recipient_before == 0,
        "recipient_not_credited": (F.col("pay_type") != "PAYMENT")
        & (recipient_after == recipient_before),
        "amount_in_hundreds": amount % 100 == 0,
        "hour_sine": F.sin(hour_angle),
        "hour_cosine": F.cos(hour_angle),
    }
    return {name: _null_to_zero(value) for name, value in inputs.items()}


@dataclass(frozen=True)
class ModelSpec:
    """Training configuration for a feed's model: inputs, initial training period and regularisation penalty."""

    feed: Feed
    inputs: Callable[[], Inputs]
    in_training_period: Callable[[], Column]
    penalty: float

    def train(self, df: DataFrame) -> FraudModel:
        """Fit the model on the labelled rows in the training period."""
        return fit(df.filter(self.in_training_period()), self.inputs(), self.penalty)

    def held_out(self, df: DataFrame) -> DataFrame:
        """Return all rows not used by ``train``, including those with a missing label or time."""
        return df.filter(~(self.in_training_period() & is_labelled()).eqNullSafe(True))


CARD_MODEL_SPEC = ModelSpec(
    CARD, card_inputs, lambda: finite("elapsed_s") < SECONDS_PER_DAY, penalty=0.01
)
BANK_MODEL_SPEC = ModelSpec(
    BANK, bank_inputs, lambda: F.col("step") <= 24 * HOURS_PER_DAY, penalty=0.001
)
MODEL_SPECS = (CARD_MODEL_SPEC, BANK_MODEL_SPEC)


def evaluate_detectors(
    df: DataFrame, detectors: Mapping[str, Column], threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute each detector's AUC, alert precision and alert recall on the labelled rows. Scores range from 0 to 1."""
    scores = df.filter(is_labelled()).select(
        "is_fraud", *(score.alias(name) for name, score in detectors.items())
    )
    is_alert = F.col("score") >= threshold
    frauds = F.count_if(is_fraud())
    alerts = F.count_if(is_alert)
    true_positives = F.count_if(is_alert & is_fraud())
    return (
        scores.select(
            "is_fraud",
            explode_variants(
                *({"detector": F.lit(name), "score": name} for name in detectors)
            ),
        )
        .groupBy("detector")
        .agg(
            F.count("*").alias("row_count"),
            frauds.alias("fraud_count"),
            alerts.alias("alert_count"),
            F.try_divide(true_positives, alerts).alias("alert_precision"),
            F.try_divide(true_positives, frauds).alias("alert_recall"),
        )
        .join(
            auc(scores, list(detectors)).withColumnRenamed("feature", "detector"),
            "detector",
        )
    )


def compute_calibration(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Compute predicted and observed fraud rates per score band, and alert precision and recall at its lower bound.

    Returns one row for each equal-width band that contains labelled rows. ``score_from`` is the band's lower bound.
    """
    band = F.least(F.floor(F.col("fraud_score") * bands), F.lit(bands - 1))
    cumulative_window = Window.orderBy(F.desc("score_from"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("fraud_count").over(cumulative_window)
    return (
        scored.filter(is_labelled())
        .groupBy((band / bands).alias("score_from"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_fraud()).alias("fraud_count"),
            F.avg("fraud_score").alias("predicted_rate"),
        )
        .withColumns(
            {
                "observed_rate": F.col("fraud_count") / F.col("row_count"),
                "alert_precision": true_positives
                / F.sum("row_count").over(cumulative_window),
                "alert_recall": F.try_divide(
                    true_positives, F.sum("fraud_count").over(total_window)
                ),
            }
        )
    )


def explain_scores(
    df: DataFrame,
    model: FraudModel,
    inputs: Inputs,
    min_score: float = ALERT_THRESHOLD,
    max_reasons: int = 3,
) -> DataFrame:
    """Return the top positive log-odds contributions, largest first, for each row scoring at least ``min_score``."""
    structs = (
        F.struct(contribution, F.lit(name))
        for name, contribution in model.contributions(inputs).items()
    )
    contributions = F.array(*structs).cast(
        "array<struct<contribution: double, input_name: string>>"
    )
    top_contributions = F.slice(F.sort_array(contributions, asc=False), 1, max_reasons)
    return (
        with_column_no_pushdown(df, "fraud_score", model.score(inputs))
        .filter(F.col("fraud_score") >= min_score)
        .select(
            "record_id",
            "is_fraud",
            "fraud_score",
            F.posexplode(top_contributions).alias("index", "reason"),
        )
        .filter(F.col("reason.contribution") > 0)
        .select(
            "record_id",
            "is_fraud",
            "fraud_score",
            (F.col("index") + 1).alias("position"),
            "reason.input_name",
            "reason.contribution",
        )
    )


def _null_to_zero(value: Column) -> Column:
    return F.coalesce(value.cast("double"), F.lit(0.0))
