"""Logistic regression, trained with Spark ML and scored as a native column expression.

Scoring therefore needs no vectors or UDFs, works on streams, and decomposes exactly into per-feature contributions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.payments import is_fraud, is_labelled
from paysieve.models.convergence import MAX_ITERATIONS, require_convergence
from paysieve.sources.files import FileSystemClient

# Feature expressions keyed by name. Each must evaluate to a finite double for every row.
Inputs = Mapping[str, Column]


@dataclass(frozen=True)
class FraudModel:
    """A logistic model with per-feature weights and baselines (``usual``). Without weights, the score is constant."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)
    usual: dict[str, float] = field(default_factory=dict)

    def log_odds(self, inputs: Inputs) -> Column:
        """Return the log odds of fraud for each row."""
        return sum(
            (inputs[name] * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def score(self, inputs: Inputs) -> Column:
        """Return the fraud probability, from 0 to 1, for each row."""
        return 1 / (1 + F.exp(-self.log_odds(inputs)))

    def contributions(self, inputs: Inputs) -> dict[str, Column]:
        """Return each feature's contribution to the log odds, relative to its baseline value."""
        return {
            name: (inputs[name] - self.usual[name]) * weight
            for name, weight in self.weights.items()
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        FileSystemClient(spark).write_text(path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        """Load a model written by ``save``."""
        return cls(**json.loads(FileSystemClient(spark).read_text(path)))


def log_loss(log_odds: Column) -> Column:
    """Compute the log loss (natural log) of a labelled row, using a numerically stable form to avoid overflow."""
    negative_margin = F.when(is_fraud(), -log_odds).otherwise(log_odds)
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )


def select_training_inputs(
    df: DataFrame, inputs: Inputs, *extra_cols: Column | str
) -> DataFrame:
    """Filter to labelled rows and select the label, ``extra_cols`` and one column per feature."""
    return df.filter(is_labelled()).select(
        "is_fraud", *extra_cols, *(expr.alias(name) for name, expr in inputs.items())
    )


def fit(
    df: DataFrame, inputs: Inputs, penalty: float, standardize: bool = True
) -> FraudModel:
    """Fit on the labelled rows with an L2 ``penalty``. Return an intercept-only model if either class is missing."""
    training_df = select_training_inputs(df, inputs)
    fraud_count, non_fraud_count, *means = training_df.agg(
        F.count_if(is_fraud()), F.count_if(~is_fraud()), *map(F.avg, inputs)
    ).first()
    if not (fraud_count and non_fraud_count):
        return FraudModel(math.log((fraud_count + 1) / (non_fraud_count + 1)))
    intercept, weights = fit_weights(
        assemble_features(training_df, list(inputs)), penalty, standardize
    )
    return FraudModel(intercept, dict(zip(inputs, weights)), dict(zip(inputs, means)))


def assemble_features(training_df: DataFrame, feature_names: list[str]) -> DataFrame:
    """Replace the feature columns from ``select_training_inputs`` with a Spark ML ``features`` vector."""
    return training_df.withColumn(
        "features", array_to_vector(F.array(*feature_names))
    ).drop(*feature_names)


def fit_weights(
    training_df: DataFrame, penalty: float, standardize: bool
) -> tuple[float, list[float]]:
    """Return the intercept and weights that minimize mean log loss plus ``penalty`` / 2 times the squared weights."""
    estimator = LogisticRegression(
        labelCol="is_fraud", regParam=penalty, standardization=standardize
    )
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(training_df)
    require_convergence(model.summary.totalIterations)
    return model.intercept, model.coefficients.toArray().tolist()
