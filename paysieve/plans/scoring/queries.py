"""Fraud scoring, anomaly detection and segmentation on the ``card_feed`` and ``bank_feed`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.feeds import CARD_FEATURES
from paysieve.jobs import training
from paysieve.models import segments
from paysieve.models.anomalies import with_anomaly_score
from paysieve.models.fraud_scores import (
    BANK_MODEL_SPEC,
    CARD_MODEL_SPEC,
    MODEL_SPECS,
    ModelSpec,
    compute_calibration,
    explain_scores,
)
from paysieve.operators.frames import union_all
from paysieve.session import map_concurrently
from paysieve.sources.pacing import DateBatchedTopic
from paysieve.sources.store import ParquetStore
from paysieve.sources.tables import read_table, table_path
from paysieve.sources.topics import FolderTopic
from paysieve.streaming import scoring
from paysieve.workspace import new_working_folder


def card_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the card feed's first day and return fraud scores for the remaining card payments."""
    return training.train_and_score(
        _read_card_feed(spark, data_dir),
        CARD_MODEL_SPEC,
        new_working_folder(spark, "card-model"),
    )


def bank_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the bank feed's first 24 days and return fraud scores for the remaining bank payments."""
    bank_df = read_table(spark, data_dir, "bank_feed")
    return training.train_and_score(
        bank_df, BANK_MODEL_SPEC, new_working_folder(spark, "bank-model")
    )


def card_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card model's cross-validation loss for each candidate regularization penalty."""
    return training.select_card_model(
        _read_card_feed(spark, data_dir), new_working_folder(spark, "card-model")
    )


def fraud_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each high-scoring held-out payment in both feeds."""

    def explain_feed_scores(spec: ModelSpec) -> DataFrame:
        feed_df = read_table(spark, data_dir, spec.feed.table)
        explanations_df = explain_scores(
            spec.held_out(feed_df), spec.train(feed_df), spec.inputs()
        )
        return explanations_df.select(F.lit(spec.feed.tag).alias("data_source"), "*")

    return union_all(map_concurrently(spark, explain_feed_scores, MODEL_SPECS))


def fraud_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed fraud rates per feed across ten equal-width score bins."""

    def compute_feed_calibration(spec: ModelSpec) -> DataFrame:
        feed_df = read_table(spark, data_dir, spec.feed.table)
        scored_df = spec.held_out(feed_df).withColumn(
            "fraud_score", spec.train(feed_df).score(spec.inputs())
        )
        return compute_calibration(scored_df).select(
            F.lit(spec.feed.tag).alias("data_source"), "*"
        )

    return union_all(map_concurrently(spark, compute_feed_calibration, MODEL_SPECS))


def card_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each card payment."""
    return with_anomaly_score(_read_card_feed(spark, data_dir), CARD_FEATURES).select(
        "record_id", "is_fraud", "anomaly_score"
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into six segments by their mix of payment types."""
    return segments.segment_accounts(read_table(spark, data_dir, "bank_feed"))


def stream_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the card model, then score the card messages in the ``topic_messages`` table as a stream."""
    work_dir = new_working_folder(spark, "live-scores")
    CARD_MODEL_SPEC.train(_read_card_feed(spark, data_dir)).save(
        spark, training.get_model_path(work_dir)
    )
    topic = FolderTopic(table_path(data_dir, "topic_messages"))
    return scoring.consume_with_scores(
        topic,
        ParquetStore(spark, f"{work_dir}/store"),
        training.get_model_path(work_dir),
    )


def stream_model_refresh(
    spark: SparkSession, data_dir: str, table: str = "topic_messages"
) -> DataFrame:
    """Train on the card feed's first day and return the champion/challenger decision for each day of messages."""
    training_df = _read_card_feed(spark, data_dir).filter(
        CARD_MODEL_SPEC.in_training_period()
    )
    topic = DateBatchedTopic(table_path(data_dir, table))
    return scoring.refresh_model(
        training_df, topic, new_working_folder(spark, "model-refresh")
    )


def card_topic_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``stream_model_refresh`` on the ``card_messages`` table, a later topic with concept drift."""
    return stream_model_refresh(spark, data_dir, "card_messages")


def _read_card_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_feed")
