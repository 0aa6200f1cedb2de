"""Cluster branches into peer groups by their hourly order distribution."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketrail.operators.balance import lookup
from ticketrail.operators.histograms import hourly_profiles
from ticketrail.operators.timings import read_tickets
from ticketrail.rules import DEFAULT_RULES, Rules
from ticketrail.storage.workspace import checkpoint, run_in_parallel


def cluster_by_demand(
    tickets: DataFrame, num_clusters: int = 4, min_orders: int = 30, num_runs: int = 5
) -> DataFrame:
    """Return each branch with at least ``min_orders`` timed orders, its ``peer_group`` and that group's delay rate.

    Branches are clustered by the share of their orders in each hour. K-means can converge to a poor local
    optimum, so the best of ``num_runs`` seeded runs is kept.
    """
    hourly_shares = F.transform(
        "hourly_orders", lambda orders: orders / F.col("timed_orders")
    )
    branches = checkpoint(
        hourly_profiles(tickets)
        .filter(F.col("timed_orders") >= min_orders)
        .select(
            "branch_code",
            "timed_orders",
            "delayed_orders",
            "delay_rate",
            hourly_shares.alias("shares"),
        )
    ).withColumn("features", array_to_vector("shares"))
    num_clusters = branches.select("shares").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        clustered = branches.withColumn("peer_group", F.lit(0))
    else:
        clustered = _fit_best_kmeans(branches, num_clusters, num_runs).transform(
            branches
        )
    peer_rates = clustered.groupBy("peer_group").agg(
        (F.sum("delayed_orders") / F.sum("timed_orders")).alias("peer_delay_rate")
    )
    with_peer_rates = lookup(clustered, checkpoint(peer_rates), ["peer_group"])
    return with_peer_rates.select(
        "branch_code", "timed_orders", "delay_rate", "peer_group", "peer_delay_rate"
    )


def branch_peer_groups(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster branches by their daily demand pattern, so that each is compared with similar branches."""
    return cluster_by_demand(read_tickets(spark, data_dir, rules))


def _fit_best_kmeans(branches: DataFrame, k: int, num_runs: int) -> KMeansModel:
    estimators = (
        KMeans(k=k, initSteps=k, seed=seed, predictionCol="peer_group")
        for seed in range(num_runs)
    )
    models = run_in_parallel(
        branches.sparkSession,
        (partial(estimator.fit, branches) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)
