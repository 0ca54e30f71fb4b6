"""Cluster senders into segments by their distribution of payment types."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.feeds import PAY_TYPES
from paysieve.functions.payments import account, is_fraud
from paysieve.models.convergence import MAX_ITERATIONS, require_convergence
from paysieve.session import map_concurrently
from paysieve.workspace import checkpoint


def segment_accounts(
    bank_df: DataFrame, num_segments: int = 6, num_runs: int = 3
) -> DataFrame:
    """Return each sender's payment count, fraud count and k-means ``segment``. Labels are not used for clustering.

    Most accounts share their payment type distribution with many others, so k-means runs on the distinct distributions,
    weighted by account count. The lowest-cost model from ``num_runs`` random initializations is used.
    """
    type_fractions = (
        F.count_if(F.col("pay_type") == pay_type) / F.count("*")
        for pay_type in PAY_TYPES
    )
    senders_df = checkpoint(
        bank_df.filter(
            account("name_orig").isNotNull() & F.col("pay_type").isin(*PAY_TYPES)
        )
        .groupBy(F.col("name_orig").alias("account"))
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if(is_fraud()).alias("fraud_count"),
            F.array(*type_fractions).alias("mix"),
        )
    )
    features = array_to_vector(F.col("mix"))
    distributions_df = checkpoint(
        senders_df.groupBy("mix").count().withColumn("features", features)
    )
    if distributions_df.isEmpty():
        return senders_df.withColumn("segment", F.lit(0)).drop("mix")

    def fit_kmeans(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
        estimator = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="count",
            predictionCol="segment",
            solver="row",
        )
        model = estimator.setMaxIter(MAX_ITERATIONS).fit(distributions_df)
        require_convergence(model.summary.numIter)
        return model

    models = map_concurrently(bank_df.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(senders_df.withColumn("features", features)).drop(
        "mix", "features"
    )
