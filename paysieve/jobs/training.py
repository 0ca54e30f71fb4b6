"""Jobs that train, save and evaluate the fraud models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.models.fraud_scores import ModelSpec, evaluate_detectors
from paysieve.models.logistic import FraudModel, fit
from paysieve.models.selection import cross_validate, unscaled_card_inputs
from paysieve.sources.tables import write_table


def get_model_path(output_dir: str) -> str:
    """Return the path of the saved model under ``output_dir``."""
    return f"{output_dir}/model.json"


def train_and_score(df: DataFrame, spec: ModelSpec, output_dir: str) -> DataFrame:
    """Train on a feed's early period, save the model, then reload it and score the held-out rows.

    Writes the ``scores`` and ``quality`` tables and returns the scores. If the feed includes the bank's own fraud
    flag, the flag is evaluated alongside the model.
    """
    spark = df.sparkSession
    spec.train(df).save(spark, get_model_path(output_dir))
    score = FraudModel.load(spark, get_model_path(output_dir)).score(spec.inputs())

    detectors = {"model": F.col("fraud_score")}
    flag_cols = []
    if "is_flagged" in df.columns:
        detectors["bank_flag"], flag_cols = F.col("is_flagged").eqNullSafe(1).cast(
            "double"
        ), ["is_flagged"]
    held_out = spec.held_out(df).select(
        "record_id", "is_fraud", score.alias("fraud_score"), *flag_cols
    )
    scores = write_table(held_out, output_dir, "scores")
    write_table(evaluate_detectors(scores, detectors), output_dir, "quality")
    return scores.drop(*flag_cols)


def select_card_model(card: DataFrame, output_dir: str) -> DataFrame:
    """Cross-validate the penalties, refit and save the best model on all labelled rows, and return the losses."""
    inputs = unscaled_card_inputs()
    losses = cross_validate(card, inputs)
    best = losses.filter("is_best").first()
    if best is not None:
        fit(card, inputs, best["penalty"], standardize=False).save(
            card.sparkSession, get_model_path(output_dir)
        )
    return losses
