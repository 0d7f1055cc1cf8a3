"""Weighted PageRank of stations (Brin and Page, 1998)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokeline.analytics.routes import count_route_trips, with_origin_share
from spokeline.functions.sql import exprs
from spokeline.graphs.propagation import propagate, get_route_stations
from spokeline.plans.joins import materialize_with_join_hint
from spokeline.plans.workspace import materialize
from spokeline.settings import STATION_KEY


def compute_station_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute each station's PageRank ``score`` within the relative ``tolerance``. Scores sum to 1 per system.

    Dangling nodes (stations with no departures) redistribute their score uniformly, which only scales
    the solution of ``weight = 1 + damping * inflow``. That equation needs no per-system totals, so it
    is solved first and normalized once. Each weight's relative error is bounded by the largest change
    in the last iteration, and normalization at most doubles that bound.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be from 0 to below 1, not {damping}")
    routes = materialize(count_route_trips(trips))
    weights = propagate(
        with_origin_share(routes).drop("n_trips"),
        get_route_stations(routes).selectExpr("*", f"{1 / (1 - damping)}D AS weight"),
        [
            f"1 + {damping}D * sum(IF(is_loop, 0, weight * origin_share)) AS weight",
            "sum(IF(is_loop, weight, 0)) AS previous",
        ],
        unsettled=f"abs(weight - previous) > {tolerance / 2}D",
    )
    totals = weights.groupBy("system_tag").agg(*exprs("sum(weight) AS total"))
    return weights.join(materialize_with_join_hint(totals), "system_tag").selectExpr(
        *STATION_KEY, "weight / total AS score"
    )
