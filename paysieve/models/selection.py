"""Tune the card model's L2 penalty with k-fold cross-validation."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.feeds import CARD_FEATURES
from paysieve.functions.numeric import finite
from paysieve.models.logistic import (
    Inputs,
    assemble_features,
    fit_weights,
    log_loss,
    select_training_inputs,
)
from paysieve.operators.frames import literal_array, with_placeholders
from paysieve.session import map_concurrently
from paysieve.workspace import checkpoint

PENALTIES = (0.001, 0.01, 0.1, 1.0)
_MAX_PARALLEL_FITS = 4


def unscaled_card_inputs() -> Inputs:
    """Return the unscaled card features, imputing 0 for null or non-finite values."""
    return {name: F.coalesce(finite(name), F.lit(0.0)) for name in CARD_FEATURES}


def cross_validate(
    df: DataFrame,
    inputs: Inputs,
    penalties: Sequence[float] = PENALTIES,
    num_folds: int = 3,
) -> DataFrame:
    """Compute the mean out-of-fold log loss over all labelled rows for each penalty.

    Folds are assigned by ``record_id`` modulo ``num_folds``. The loss is null if any training split is missing a class.
    ``is_best`` marks the lowest loss, with ties broken by the larger penalty.
    """
    feature_names = list(inputs)
    labelled_df = checkpoint(
        select_training_inputs(
            df, inputs, F.pmod("record_id", F.lit(num_folds)).cast("int").alias("fold")
        )
    )
    folds_by_class_df = labelled_df.groupBy("is_fraud").agg(
        F.count_distinct("fold").alias("folds")
    )
    log_odds = F.lit(None).cast("double")
    if folds_by_class_df.filter(F.col("folds") > 1).count() == 2:
        features_df = checkpoint(assemble_features(labelled_df, feature_names))

        def fit_without_fold(params: tuple[float, int]) -> tuple[float, list[float]]:
            penalty, fold = params
            return fit_weights(
                features_df.filter(F.col("fold") != fold), penalty, standardize=False
            )

        param_grid = itertools.product(penalties, range(num_folds))
        models = map_concurrently(
            df.sparkSession, fit_without_fold, param_grid, _MAX_PARALLEL_FITS
        )
        log_odds = _predict_log_odds(
            models, F.col("candidate") * num_folds + F.col("fold"), feature_names
        )

    candidates = range(len(penalties))
    predictions_df = labelled_df.withColumn(
        "candidate", F.explode(literal_array(candidates))
    ).withColumn("odds", log_odds)
    losses_df = (
        with_placeholders(predictions_df, "candidate", candidates)
        .groupBy(
            F.get(literal_array(penalties, "double"), F.col("candidate")).alias(
                "penalty"
            )
        )
        .agg(
            F.count("is_fraud").alias("row_count"),
            F.avg(log_loss(F.col("odds"))).alias("log_loss"),
        )
    )
    rank = F.row_number().over(Window.orderBy("log_loss", F.desc("penalty")))
    return checkpoint(
        losses_df.withColumn("is_best", (rank == 1) & F.col("log_loss").isNotNull())
    )


def _predict_log_odds(
    models: Sequence[tuple[float, list[float]]],
    model_index: Column,
    feature_names: Sequence[str],
) -> Column:
    """Compute each row's log odds with the model at ``model_index``, so a single scan evaluates all models."""
    intercepts, weights = zip(*models)
    selected_weights = (
        F.get(literal_array(feature_weights, "double"), model_index)
        for feature_weights in zip(*weights)
    )
    terms = (
        weight * F.col(name) for weight, name in zip(selected_weights, feature_names)
    )
    return sum(terms, F.get(literal_array(intercepts, "double"), model_index))
