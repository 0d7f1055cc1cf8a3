"""Shortest travel times from each system's busiest station, using the Bellman-Ford algorithm."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokeline.analytics.durations import compute_exact_duration_stats
from spokeline.analytics.routes import select_trips_with_routes
from spokeline.functions.sql import exprs
from spokeline.graphs.propagation import propagate, get_route_stations
from spokeline.operators.rides import ROUTE_KEY
from spokeline.plans.workspace import materialize
from spokeline.settings import STATION_KEY


def compute_shortest_travel_times(trips: DataFrame) -> DataFrame:
    """Compute each station's minimum ``travel_sec`` from the hub and the fewest legs that achieve it.

    A leg is an edge between two different stations, weighted by the lower median of its positive trip
    durations. The hub is the station where most such trips start. Unreachable stations get nulls.
    """
    valid_trips = select_trips_with_routes(trips, "elapsed_sec").filter(
        "elapsed_sec > 0 AND start_code != end_code"
    )
    edges = materialize(
        compute_exact_duration_stats(valid_trips, ROUTE_KEY, [50]).select(
            *ROUTE_KEY, "n_trips", "p50_sec"
        )
    )
    hubs = materialize(
        edges.groupBy("system_tag", "start_code")
        .agg(*exprs("sum(n_trips) AS departures"))
        .groupBy("system_tag")
        .agg(*exprs("min_by(start_code, struct(-departures, start_code)) AS hub_code"))
    )
    initial_state = (
        get_route_stations(edges)
        .join(hubs, "system_tag")
        .selectExpr(
            *STATION_KEY,
            "IF(code = hub_code, struct(0L AS travel_sec, 0 AS n_legs), NULL) AS best",
            "code = hub_code AS improved",
        )
    )
    candidate_cost = (
        "struct(best.travel_sec + p50_sec AS travel_sec, best.n_legs + 1 AS n_legs)"
    )
    min_cost = f"min(IF(is_loop, best, {candidate_cost}))"
    distances = propagate(
        edges.drop("n_trips"),
        initial_state,
        [
            f"{min_cost} AS best",
            f"NOT {min_cost} <=> min(IF(is_loop, best, NULL)) AS improved",
        ],
        sends="improved",
        unsettled="improved",
    )
    return distances.join(hubs, "system_tag").select(*STATION_KEY, "hub_code", "best.*")
