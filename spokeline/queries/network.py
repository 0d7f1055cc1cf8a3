"""Station, route and bike movement queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.analytics import bikes, neighbours, routes, stations
from spokeline.plans.workspace import new_scratch_path
from spokeline.settings import has_station_lists_sql
from spokeline.sinks.published import publish
from spokeline.sources.tables import Tables


def station_demand_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return daily demand features per station, including days with no departures."""
    tables = Tables(spark, data_dir)
    departures_df = stations.count_departures(tables["trips"])
    features_df = stations.build_demand_features(
        departures_df, tables["holiday_dates"], tables.systems
    )
    return publish(
        features_df, output_dir or new_scratch_path(spark, "demand-features")
    )


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a station directory from trip records, including systems without station lists."""
    return stations.build_station_directory(Tables(spark, data_dir)["trips"])


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly departures, arrivals and net flow per station."""
    return stations.compute_hourly_flow(Tables(spark, data_dir)["trips"])


def station_daily_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and docks each station needed per day to avoid rebalancing."""
    return stations.compute_daily_imbalance(Tables(spark, data_dir)["trips"])


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each system's origin-destination matrix with reverse flow and mean trip duration."""
    return routes.build_route_matrix(Tables(spark, data_dir)["trips"])


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per system, year and day type (workday, weekend or holiday)."""
    tables = Tables(spark, data_dir)
    return routes.get_top_routes(
        tables["trips"], tables["holiday_dates"], tables.systems
    )


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute great-circle trip distance and speed for systems that publish station coordinates."""
    tables = Tables(spark, data_dir)
    trips_df = tables["trips"].filter(has_station_lists_sql(tables.systems))
    return routes.compute_trip_distances(trips_df, tables["stations"])


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours per list, as fallbacks when it is full or empty."""
    return neighbours.find_nearest_stations(Tables(spark, data_dir)["stations"])


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rebalancing moves where a bike's start station differs from its previous end station."""
    return bikes.compute_relocation_stats(Tables(spark, data_dir)["trips"])
