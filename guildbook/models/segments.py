"""Behavioural user segmentation with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildbook.analytics.overviews import sum_per_user
from guildbook.distributed.workspace import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
)
from guildbook.sources.snapshot import Snapshot, Source

COUNT_FEATURES = {
    "n_messages": ("messages_in_servers", "user_id"),
    "n_friends": ("friends", "user_1_id"),
    "n_transfers": ("points_transactions", "sender_id"),
    "n_gifts": ("gifts_transactions", "sender_id"),
}
# K-means only finds a local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 1_000


def segment_users(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Cluster users by their log-scaled message, friend, transfer and gift counts.

    Users with identical counts are grouped into one weighted point to shrink the training set.
    """
    exprs_by_table = {
        table: [f"{user_col} AS user_id", f"1 AS {feature}"]
        for feature, (table, user_col) in COUNT_FEATURES.items()
    }
    counts = sum_per_user(Snapshot.open(spark, source), exprs_by_table)
    users = materialize(counts.drop("username").fillna(0))
    weighted_points, metrics = materialize_with_metrics(
        users.groupBy(*COUNT_FEATURES).count(), n="count(*)"
    )
    if metrics["n"] < 2:
        return users.selectExpr("*", "0 AS segment")

    def fit_model(seed: int) -> KMeansModel:
        kmeans = KMeans(
            seed=seed, maxIter=MAX_ITERATIONS, tol=0.02, solver="row", weightCol="count"
        )
        kmeans.setK(min(k, metrics["n"])).setPredictionCol("segment")
        model = kmeans.fit(_with_features(weighted_points))
        if model.summary.numIter >= MAX_ITERATIONS:
            raise RuntimeError(
                f"the segments did not settle in {MAX_ITERATIONS} iterations"
            )
        return model

    models = run_concurrently(spark, *((fit_model, seed) for seed in SEEDS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(_with_features(users)).drop("features")


def _with_features(df: DataFrame) -> DataFrame:
    log_counts = ", ".join(f"log1p({feature})" for feature in COUNT_FEATURES)
    return df.withColumn("features", array_to_vector(F.expr(f"array({log_counts})")))
