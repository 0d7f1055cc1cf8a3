"""Cluster stations by hourly weekday departure profile, such as morning, evening or midday peaks."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from spokeline.analytics.ridership import select_dated_trips
from spokeline.functions.sql import exprs
from spokeline.plans.concurrency import run_concurrently
from spokeline.plans.workspace import materialize
from spokeline.settings import STATION_KEY

_HOURS = range(24)


class ClusteringResult(NamedTuple):
    """Station assignments (``cluster_no``, ``distance``) and cluster centroids (``centre``)."""

    stations: DataFrame
    centres: DataFrame


def build_departure_profiles(trips: DataFrame, min_departures: int = 20) -> DataFrame:
    """Return weekday departure counts and 24 hourly shares for stations with at least ``min_departures``."""
    hourly_shares_sql = ", ".join(
        f"sum(IF(start_hour = {hour}, n, 0)) / sum(n)" for hour in _HOURS
    )
    return (
        select_dated_trips(trips, "start_code")
        .filter("start_code IS NOT NULL AND weekday(dt) < 5")
        .groupBy(
            "system_tag", *exprs("start_code AS code", "hour(start_ts) AS start_hour")
        )
        .agg(*exprs("count(*) AS n"))
        .groupBy(*STATION_KEY)
        .agg(*exprs("sum(n) AS n_departures", f"array({hourly_shares_sql}) AS profile"))
        .filter(f"n_departures >= {min_departures}")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 3, n_restarts: int = 4
) -> ClusteringResult:
    """Cluster the profiles of all systems together with k-means. Each centroid is its cluster's mean.

    A single run often converges to a poor local optimum, so the lowest-cost of several restarts is used.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        assignments = profiles.selectExpr("*", "0 AS cluster_no")
    else:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        kmeans_params = {
            "k": n_clusters,
            "initSteps": 4,
            "maxIter": 100,
            "predictionCol": "cluster_no",
        }
        fit_tasks = [
            partial(KMeans(seed=seed, **kmeans_params).fit, vectors)
            for seed in range(n_restarts)
        ]
        best_model = min(
            run_concurrently(profiles.sparkSession, *fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        assignments = materialize(best_model.transform(vectors).drop("features"))
    hourly_means_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    centroids = assignments.groupBy("cluster_no").agg(
        *exprs("count(*) AS n_stations", f"array({hourly_means_sql}) AS centre")
    )
    squared_diffs_sql = (
        "zip_with(profile, centre, (share, usual) -> pow(share - usual, 2))"
    )
    stations = assignments.join(centroids, "cluster_no").selectExpr(
        *STATION_KEY,
        "n_departures",
        "cluster_no",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance",
    )
    return ClusteringResult(stations, centroids)
