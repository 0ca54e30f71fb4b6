"""Tests that evaluate models on holdout data and against brute-force reference implementations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.feeds import CARD_FEATURES, PAY_TYPES
from paysieve.jobs import training
from paysieve.models.anomalies import with_anomaly_score
from paysieve.models.fraud_scores import (
    ALERT_THRESHOLD,
    BANK_MODEL_SPEC,
    CARD_MODEL_SPEC,
    compute_calibration,
    explain_scores,
)
from paysieve.models.logistic import FraudModel
from paysieve.models.segments import segment_accounts
from paysieve.operators.feature_stats import compute_correlations
from paysieve.plans.scoring import queries
from paysieve.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_df,
    pairwise_auc,
    read_pandas,
    sorted_rows,
)

RECIPES = {"card": CARD_MODEL_SPEC, "bank": BANK_MODEL_SPEC}


@pytest.mark.parametrize("name, least_auc", [("card", 0.95), ("bank", 0.9)])
def test_holdout_metrics(spark, large_sample_dir, tmp_path, name, least_auc):
    spec = RECIPES[name]
    df = read_table(spark, large_sample_dir, spec.feed.table)
    scores = training.train_and_score(df, spec, str(tmp_path)).toPandas()

    train_count = (
        df.where(spec.in_training_period()).where("is_fraud in (0, 1)").count()
    )
    assert len(scores) == df.count() - train_count
    assert pairwise_auc(scores, "fraud_score") >= least_auc

    metrics = read_pandas(str(tmp_path), "quality").set_index("detector")
    alerts = scores[
        scores["is_fraud"].isin([0, 1]) & (scores["fraud_score"] >= ALERT_THRESHOLD)
    ]
    assert metrics.loc["model", "auc"] == pytest.approx(
        pairwise_auc(scores, "fraud_score")
    )
    assert metrics.loc["model", "alert_precision"] == pytest.approx(
        alerts["is_fraud"].mean()
    )
    assert ("bank_flag" in metrics.index) == (name == "bank")


@pytest.mark.parametrize("name", RECIPES)
def test_model_scores_edge_cases_and_ignores_holdout_labels(spark, awkward_dir, name):
    spec = RECIPES[name]
    df = read_table(spark, awkward_dir, spec.feed.table)
    relabelled_df = df.withColumn(
        "is_fraud", F.when(spec.in_training_period(), F.col("is_fraud")).otherwise(1)
    )
    model = spec.train(df)
    assert spec.train(relabelled_df).weights == pytest.approx(model.weights, abs=1e-6)
    assert (
        df.select(model.score(spec.inputs()).alias("score"))
        .toPandas()["score"]
        .between(0, 1)
        .all()
    )


@pytest.mark.parametrize("label", [0, 1, None])
def test_scores_are_constant_when_a_class_is_missing(spark, awkward_dir, label):
    card_df = read_table(spark, awkward_dir, "card_feed").withColumn(
        "is_fraud", F.lit(label).cast("int")
    )
    ((score,),) = (
        card_df.select(CARD_MODEL_SPEC.train(card_df).score(CARD_MODEL_SPEC.inputs()))
        .distinct()
        .collect()
    )
    assert 0 < score < 1


def newton_fit(inputs, labels, penalty):
    ridge = np.diag([penalty] * (inputs.shape[1] - 1) + [0])
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-inputs @ weights))
        hessian = (inputs.T * probabilities * (1 - probabilities)) @ inputs / len(
            labels
        ) + ridge
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - labels) / len(labels) + ridge @ weights
        )
    return weights


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_cross_validation_matches_newtons_method(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    card_pdf = read_pandas(data_dir, "card_feed").query("is_fraud in (0, 1)")
    features = np.nan_to_num(
        card_pdf[list(CARD_FEATURES)].to_numpy(float), posinf=0, neginf=0
    )
    inputs = np.c_[features, np.ones(len(card_pdf))]
    labels = card_pdf["is_fraud"].to_numpy()
    folds = card_pdf["record_id"].to_numpy() % 3

    def compute_log_loss(penalty):
        fold_weights = np.array(
            [
                newton_fit(inputs[folds != fold], labels[folds != fold], penalty)
                for fold in range(3)
            ]
        )
        return np.logaddexp(
            0, (inputs * fold_weights[folds]).sum(axis=1) * (1 - 2 * labels)
        ).mean()

    expected = {
        penalty: compute_log_loss(penalty) for penalty in (0.001, 0.01, 0.1, 1.0)
    }
    best_penalty = min(expected, key=expected.get)
    result_df = training.select_card_model(
        read_table(spark, data_dir, "card_feed"), str(tmp_path)
    ).orderBy("penalty")
    assert [tuple(row) for row in result_df.collect()] == [
        (
            penalty,
            len(card_pdf),
            pytest.approx(loss, rel=0.005),
            penalty == best_penalty,
        )
        for penalty, loss in expected.items()
    ]
    saved_model = FraudModel.load(spark, training.get_model_path(str(tmp_path)))
    assert [*saved_model.weights.values(), saved_model.intercept] == pytest.approx(
        newton_fit(inputs, labels, best_penalty), abs=0.02
    )


def test_cross_validation_loss_is_null_when_one_fold_has_all_frauds(spark, tmp_path):
    card_df = make_df(
        spark,
        "card_feed",
        [{"record_id": n, "v1": n, "is_fraud": int(n % 3 == 0)} for n in range(12)],
    )
    result_df = training.select_card_model(card_df, str(tmp_path))
    assert sorted_rows(result_df.drop("penalty")) == [(12, None, False)] * 4


def test_anomaly_scores_detect_fraud(spark, large_sample_dir):
    assert (
        pairwise_auc(
            queries.card_anomaly_scores(spark, large_sample_dir).toPandas(),
            "anomaly_score",
        )
        >= 0.8
    )


def test_anomaly_scores_are_finite_and_need_no_labels(spark, awkward_dir):
    extremes_df = make_df(
        spark, "card_feed", [{"v1": 1e308}, {"v1": -1e308}, {"v6": 1e120}, {}]
    )
    card_df = (
        read_table(spark, awkward_dir, "card_feed").union(extremes_df).drop("is_fraud")
    )
    assert np.isfinite(
        with_anomaly_score(card_df, CARD_FEATURES).toPandas()["anomaly_score"]
    ).all()


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir", "awkward_dir"])
def test_segmentation_converges_to_compact_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bank_pdf = read_pandas(data_dir, "bank_feed")
    bank_pdf = bank_pdf[
        bank_pdf["pay_type"].isin(PAY_TYPES) & (bank_pdf["name_orig"] != "")
    ]
    counts = bank_pdf.groupby(["name_orig", "pay_type"]).size().unstack(fill_value=0)
    points = counts.div(counts.sum(axis=1), axis=0)
    segments = queries.account_segments(spark, data_dir).toPandas().set_index("account")

    assert segments["payment_count"].to_dict() == counts.sum(axis=1).to_dict()
    assert segments["segment"].between(0, 5).all()
    by_segment = points.groupby(segments["segment"])
    assigned_sq_dist = ((points - by_segment.transform("mean")) ** 2).sum(axis=1)
    nearest_sq_dist = (
        ((points.to_numpy()[:, None] - by_segment.mean().to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.95
    assert (
        assigned_sq_dist.sum() <= ((points - points.mean()) ** 2).to_numpy().sum() / 2
    )


@pytest.mark.parametrize("pay_types", [["DEBIT"], ["DEBIT", "PAYMENT", "DEBIT"]])
def test_one_segment_per_distinct_point_when_fewer_points_than_segments(
    spark, pay_types
):
    rows = [
        {"name_orig": f"C{index}", "pay_type": pay_type}
        for index, pay_type in enumerate(pay_types)
    ]
    assert segment_accounts(make_df(spark, "bank_feed", rows)).select(
        "segment"
    ).distinct().count() == len(set(pay_types))


def test_score_explanations_match_known_values(spark):
    model = FraudModel(
        -4.0, {"a": 2.0, "b": -1.0, "c": 1.0}, {"a": 1.0, "b": 0.0, "c": 1.0}
    )
    schema = {
        "record_id": "bigint",
        "is_fraud": "int",
        "a": "double",
        "b": "double",
        "c": "double",
    }
    df = make_df(spark, schema, [(1, 1, 1.25, -1.5, 0.0), (2, 0, 0.0, 0.0, 0.0)])
    reasons_df = explain_scores(df, model, {name: F.col(name) for name in "abc"})
    assert sorted_rows(reasons_df) == [
        (1, 1, 0.5, 1, "b", 1.5),
        (1, 1, 0.5, 2, "a", 0.5),
    ]


def test_calibration_matches_known_values(spark):
    rows = [(0, 0.0), (0, 0.2), (1, 0.4), (0, 0.5), (1, 1.0), (None, 0.9), (2, 0.9)]
    result_df = compute_calibration(
        make_df(spark, {"is_fraud": "int", "fraud_score": "double"}, rows), bands=2
    ).orderBy("score_from")
    expected = [(0.0, 3, 1, 0.2, 1 / 3, 0.4, 1.0), (0.5, 2, 1, 0.75, 0.5, 0.5, 0.5)]
    assert [tuple(row) for row in result_df.collect()] == [
        pytest.approx(row) for row in expected
    ]


def test_explained_payments_are_mostly_frauds(spark, sample_dir):
    reasons = queries.fraud_score_reasons(spark, sample_dir).toPandas()
    assert set(reasons["data_source"]) == {"kaggle_fraud", "bank_sim"}
    assert set(reasons["position"]) == {1, 2, 3}
    assert (reasons["is_fraud"] == 1).mean() > 0.5


@pytest.mark.parametrize(
    "query",
    [
        queries.card_fraud_model,
        queries.bank_fraud_model,
        queries.fraud_score_reasons,
        queries.fraud_score_calibration,
        queries.card_anomaly_scores,
        queries.account_segments,
        queries.stream_model_scores,
        queries.stream_model_refresh,
    ],
)
def test_empty_feeds_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_correlations_are_unchanged_by_a_large_shift(spark):
    df = spark.range(50_000, numPartitions=3).selectExpr(
        "id % 17 as a",
        "if(id % 5 = 0, null, id % 17 + id % 7) as b",
        "if(id < 12000, null, id div 1000) as c",
    )
    shifted_df = df.selectExpr("a + 1e9 as a", "b * 8 - 1e8 as b", "c + 1e6 as c")
    expected = df.toPandas().corr()
    for a, b, _, actual in compute_correlations(shifted_df, "abc").collect():
        assert actual == pytest.approx(expected.loc[a, b], abs=1e-7)
    assert_same_rows(
        compute_correlations(df.repartition(11), "abc"), compute_correlations(df, "abc")
    )
