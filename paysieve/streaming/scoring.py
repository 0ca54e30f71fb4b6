"""Streaming inference and retraining for the card fraud model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.feeds import CARD, CARD_FEATURES
from paysieve.functions.payments import is_fraud
from paysieve.models.fraud_scores import CARD_MODEL_SPEC, card_inputs
from paysieve.models.logistic import FraudModel, fit, log_loss, select_training_inputs
from paysieve.operators.standardize import (
    filter_by_source,
    add_processed_timestamp,
    standardize,
)
from paysieve.schemas import Schema
from paysieve.sources.batch_tables import AppendTable
from paysieve.sources.files import FileSystemClient
from paysieve.sources.store import Store
from paysieve.sources.topics import BatchSource
from paysieve.streaming.consumers import STORED_COLUMNS
from paysieve.workspace import cached, checkpoint

CARD_SCORES_SCHEMA: Schema = {
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "is_fraud": "int",
    "fraud_score": "double",
}
REFRESH_LOG_SCHEMA: Schema = {
    "test_rows": "bigint",
    "test_frauds": "bigint",
    "current_log_loss": "double",
    "challenger_log_loss": "double",
    "gain_standard_error": "double",
    "is_promoted": "boolean",
}

# Promotion thresholds: the log loss improvement to exceed, in standard errors, and the minimum test rows per class.
REQUIRED_STANDARD_ERRORS = 2
MIN_TEST_ROWS_PER_CLASS = 10


def consume_with_scores(
    source: BatchSource, store: Store, model_path: str
) -> DataFrame:
    """Store every message, adding a ``fraud_score`` from the saved model to card messages.

    Returns the card messages' scores and original labels, keyed by topic partition and offset.
    """
    consumer = "scoring-consumer"
    store.create()
    model = FraudModel.load(store.spark, model_path)
    scores_table = AppendTable(
        store.spark, store.side_folder("card_scores"), CARD_SCORES_SCHEMA
    )
    output_columns = [*STORED_COLUMNS, "fraud_score"]

    def score_messages(messages_df: DataFrame) -> DataFrame:
        score = F.when(F.col("data_source") == CARD.tag, model.score(card_inputs()))
        scored_df = add_processed_timestamp(_with_card_fields(messages_df)).withColumn(
            "fraud_score", score
        )
        return scored_df.select("card_label", *output_columns)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            scores_table.append(
                filter_by_source(batch_df, CARD.tag).withColumn(
                    "is_fraud", F.col("card_label")
                ),
                batch_id,
            )
            store.append_batch(batch_df.select(*output_columns), consumer, batch_id)

    source.deliver(
        store.spark, score_messages, write_batch, store.progress_folder(consumer)
    )
    return scores_table.read().drop("batch_id")


def refresh_model(
    history_df: DataFrame, source: BatchSource, folder: str, training_batches: int = 100
) -> DataFrame:
    """Retrain the card model after each micro-batch with labels, and promote it if it outperforms the current model.

    A challenger is trained on the labelled card rows in ``history_df`` and in the latest ``training_batches`` batches.
    It is then evaluated against the current model on all labelled messages of the next micro-batch, which neither
    was trained on, and is promoted only if its log loss improvement is statistically significant. The current model
    is always at ``<folder>/current.json``. Returns the evaluation log by ``batch_id``.
    """
    spark = history_df.sparkSession
    feature_exprs = card_inputs()
    feature_cols = {name: F.col(name) for name in feature_exprs}
    base_training_df = checkpoint(select_training_inputs(history_df, feature_exprs))
    examples_table = AppendTable(
        spark, f"{folder}/examples", dict(base_training_df.dtypes)
    )
    decisions_table = AppendTable(spark, f"{folder}/decisions", REFRESH_LOG_SCHEMA)

    def extract_training_examples(messages_df: DataFrame) -> DataFrame:
        cards_df = filter_by_source(_with_card_fields(messages_df), CARD.tag)
        return select_training_inputs(
            cards_df.withColumn("is_fraud", F.col("card_label")), feature_exprs
        )

    def get_model_paths(batch_id: int) -> list[str]:
        return [
            f"{folder}/models/{role}-before-batch-{batch_id:012d}.json"
            for role in ("current", "challenger")
        ]

    def save_models(current: FraudModel, challenger: FraudModel, batch_id: int) -> None:
        for model, path in zip((current, challenger), get_model_paths(batch_id)):
            model.save(spark, path)
        current.save(spark, f"{folder}/current.json")

    def evaluate_and_retrain(batch_df: DataFrame, batch_id: int) -> None:
        current, challenger = (
            FraudModel.load(spark, path) for path in get_model_paths(batch_id)
        )
        new_examples_df = examples_table.append(batch_df, batch_id)
        if not new_examples_df.isEmpty():
            if challenger != current:
                decision = decisions_table.append(
                    _compare_models(new_examples_df, current, challenger), batch_id
                ).first()
                current = challenger if decision["is_promoted"] else current
            recent_examples_df = (
                examples_table.read()
                .filter(F.col("batch_id") > batch_id - training_batches)
                .drop("batch_id")
            )
            challenger = fit(
                base_training_df.unionByName(recent_examples_df),
                feature_cols,
                CARD_MODEL_SPEC.penalty,
            )
        save_models(current, challenger, batch_id + 1)

    if not FileSystemClient(spark).exists(f"{folder}/current.json"):
        initial_model = fit(base_training_df, feature_cols, CARD_MODEL_SPEC.penalty)
        save_models(initial_model, initial_model, 0)
    source.deliver(
        spark, extract_training_examples, evaluate_and_retrain, f"{folder}/progress"
    )
    return decisions_table.read().select("batch_id", *REFRESH_LOG_SCHEMA)


def _with_card_fields(messages_df: DataFrame) -> DataFrame:
    return standardize(messages_df, also=CARD_FEATURES).withColumn(
        "amount", F.col("card_amount")
    )


def _compare_models(
    test_df: DataFrame, current: FraudModel, challenger: FraudModel
) -> DataFrame:
    """Compare the two models on paired per-row log loss and return one row of ``REFRESH_LOG_SCHEMA``."""
    feature_cols = {name: F.col(name) for name in test_df.columns}
    log_odds = {
        "current": current.log_odds(feature_cols),
        "challenger": challenger.log_odds(feature_cols),
    }
    losses = {name: log_loss(F.col(name)) for name in log_odds}
    metrics_df = test_df.withColumns(log_odds).agg(
        F.count("*").alias("test_rows"),
        F.count_if(is_fraud()).alias("test_frauds"),
        *(F.avg(loss).alias(f"{name}_log_loss") for name, loss in losses.items()),
        (
            F.stddev(losses["current"] - losses["challenger"]) / F.sqrt(F.count("*"))
        ).alias("gain_standard_error"),
    )
    minority_class_count = F.least(
        "test_frauds", F.col("test_rows") - F.col("test_frauds")
    )
    gain = F.col("current_log_loss") - F.col("challenger_log_loss")
    is_significant = gain > REQUIRED_STANDARD_ERRORS * F.col("gain_standard_error")
    return metrics_df.withColumn(
        "is_promoted",
        (minority_class_count >= MIN_TEST_ROWS_PER_CLASS) & is_significant,
    )
