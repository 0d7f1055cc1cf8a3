"""Traffic between stations. A route is an ordered pair of cleaned start and end station codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokeline.analytics.ridership import select_dated_trips
from spokeline.functions.geo import great_circle_km
from spokeline.functions.sql import exprs
from spokeline.operators.holidays import with_holiday_flag
from spokeline.operators.rides import HAS_ROUTE, ROUTE_KEY, with_typed_columns
from spokeline.operators.stations import (
    TRIP_CODE_COLUMNS,
    join_station,
    get_station_positions,
)
from spokeline.plans.joins import lookup_strategy
from spokeline.plans.workspace import materialize
from spokeline.settings import SOURCE_KEY, System


def select_trips_with_routes(trips: DataFrame, *columns: str) -> DataFrame:
    """Select trips that have both stations, adding cleaned codes and the requested typed columns."""
    return with_typed_columns(
        trips.filter(HAS_ROUTE), "start_code", "end_code", *columns
    )


def count_route_trips(trips: DataFrame) -> DataFrame:
    """Count trips per system and route."""
    return (
        select_trips_with_routes(trips)
        .groupBy(*ROUTE_KEY)
        .agg(*exprs("count(*) AS n_trips"))
    )


def build_route_matrix(trips: DataFrame) -> DataFrame:
    """Compute each route's trip count, origin share, reverse trip count and mean duration.

    Both directions of a station pair are aggregated in one group to avoid a self-join.
    """
    station_pairs = (
        select_trips_with_routes(trips, "elapsed_sec")
        .groupBy(
            "system_tag",
            *exprs(
                "least(start_code, end_code) AS a",
                "greatest(start_code, end_code) AS b",
            ),
        )
        .agg(
            *exprs(
                "count_if(start_code <= end_code) AS n_there",
                "count_if(start_code >= end_code) AS n_back",
                "avg(IF(start_code <= end_code AND elapsed_sec >= 0, elapsed_sec, NULL)) AS sec_there",
                "avg(IF(start_code > end_code AND elapsed_sec >= 0, elapsed_sec, NULL)) AS sec_back",
            )
        )
    )
    routes = materialize(
        station_pairs.selectExpr(
            "system_tag",
            """stack(2, a, b, n_there, n_back, sec_there, b, a, IF(a = b, 0, n_back), n_there, sec_back)
               AS (start_code, end_code, n_trips, n_reverse, mean_sec)""",
        ).filter("n_trips > 0")
    )
    return with_origin_share(routes).select(
        *ROUTE_KEY, "n_trips", "origin_share", "n_reverse", "mean_sec"
    )


def with_origin_share(routes: DataFrame) -> DataFrame:
    """Add each route's share of all trips from its start station. ``routes`` is read twice."""
    origin_key = ["system_tag", "start_code"]
    departures = routes.groupBy(*origin_key).agg(*exprs("sum(n_trips) AS departures"))
    return routes.join(departures, origin_key).selectExpr(
        "* EXCEPT (departures)", "n_trips / departures AS origin_share"
    )


def get_top_routes(
    trips: DataFrame, holidays: DataFrame, systems: Sequence[System], top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` busiest routes per system, year and day type (workday, weekend or holiday).

    Spark applies the rank limit in each task before the shuffle, so no task processes a whole group.
    """
    rides = select_dated_trips(trips.filter(HAS_ROUTE), "start_code", "end_code")
    day_type = "CASE WHEN is_holiday THEN 'holiday' WHEN weekday(dt) >= 5 THEN 'weekend' ELSE 'workday' END"
    rank = """row_number() OVER (PARTITION BY system_tag, start_year, day_type
        ORDER BY n_trips DESC, start_code, end_code)"""
    return (
        with_holiday_flag(rides, holidays, systems)
        .groupBy(
            *ROUTE_KEY, *exprs("year(dt) AS start_year", f"{day_type} AS day_type")
        )
        .agg(*exprs("count(*) AS n_trips"))
        .selectExpr(
            "system_tag",
            "start_year",
            "day_type",
            f"{rank} AS route_rank",
            "start_code",
            "end_code",
            "n_trips",
        )
        .filter(f"route_rank <= {top_n}")
    )


def with_distance(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the great-circle ``distance_km``; null unless the trip's source has both station positions."""
    stations = stations.select(*SOURCE_KEY, "code", "latitude", "longitude")
    positions = get_station_positions(stations).hint(lookup_strategy(stations))
    for code_column, suffix in zip(TRIP_CODE_COLUMNS, ("_start", "_end")):
        trips = join_station(trips, positions, code_column, suffix)
    return trips.selectExpr(
        "* EXCEPT (position_start, position_end)",
        f"{great_circle_km('position_start', 'position_end')} AS distance_km",
    )


def compute_trip_distances(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each trip's great-circle distance, duration and speed."""
    return with_distance(with_typed_columns(trips, "elapsed_sec"), stations).selectExpr(
        "row_id",
        "system_tag",
        "distance_km",
        "elapsed_sec",
        "IF(elapsed_sec > 0, distance_km * 3600 / elapsed_sec, NULL) AS speed_kmh",
    )
