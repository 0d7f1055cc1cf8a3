"""Queries for the main enrichment transform and its individual steps, over already loaded trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.functions.sql import exprs
from spokeline.functions.times import parse_time
from spokeline.operators import holidays, stations, timestamps
from spokeline.operators.enrich import enrich
from spokeline.operators.positions import backfill_positions
from spokeline.operators.rides import with_typed_columns
from spokeline.operators.time_recovery import recover_times
from spokeline.plans.workspace import new_scratch_path
from spokeline.settings import SOURCE_KEY, has_station_lists_sql
from spokeline.sinks.published import publish
from spokeline.sources.tables import Tables


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every trip with its stations, start and end time features, and nearest holidays."""
    tables = Tables(spark, data_dir)
    return enrich_from_tables(tables, tables["trips"])


def enrich_from_tables(
    tables: Tables, trips: DataFrame, *, by_source: bool = False
) -> DataFrame:
    """Enrich a subset of the stored trips using the stored lookup tables."""
    trip_records = trips.drop("landed_at")
    station_lists = tables["stations"].drop("landed_at")
    return enrich(
        trip_records,
        station_lists,
        tables["holiday_dates"],
        tables.systems,
        by_source=by_source,
    )


def parse_timestamps(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse trip start and end timestamps to microsecond precision. ``strict`` fails on unparseable values."""
    return Tables(spark, data_dir)["trips"].selectExpr(
        "row_id",
        f"{parse_time('start_date', keep_fraction=True, strict=strict)} AS start_ts",
        f"{parse_time('end_date', keep_fraction=True, strict=strict)} AS end_ts",
    )


def recover_odd_timestamps(
    spark: SparkSession, data_dir: str, *, numbers: bool = False
) -> DataFrame:
    """Parse trip timestamps in any recognised format and report the format detected for each.

    ``numbers`` also parses plain numbers as spreadsheet serial dates or Unix epoch seconds.
    """
    return recover_times(Tables(spark, data_dir)["trips"], numbers=numbers)


def time_form_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the value count and time range of each timestamp format detected in each irregular source.

    A null ``form`` counts the values that remain unparseable. Review this before relying on recovered timestamps.
    """
    parsed_times = recover_times(Tables(spark, data_dir)["irregular_trips"]).selectExpr(
        *SOURCE_KEY,
        "stack(2, start_form, start_date, start_ts, end_form, end_date, end_ts) AS (form, text, ts)",
    )
    agg_exprs = [
        "count(*) AS n_values",
        "min(text) AS example",
        "min(ts) AS earliest",
        "max(ts) AS latest",
    ]
    return (
        parsed_times.filter("text IS NOT NULL")
        .groupBy(*SOURCE_KEY, "form")
        .agg(*exprs(*agg_exprs))
    )


def split_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date, time-of-day, fraction-of-day and weekday features from each trip's start and end."""
    trips = Tables(spark, data_dir)["trips"]
    return timestamps.split_timestamps(
        trips.select("row_id", *timestamps.TRIP_TIME_COLUMNS)
    )


def join_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join start and end station names and coordinates to the trips of systems that publish station lists."""
    tables = Tables(spark, data_dir)
    trips = tables["trips"].filter(has_station_lists_sql(tables.systems))
    return stations.join_stations(
        trips.select("row_id", *SOURCE_KEY, *stations.TRIP_CODE_COLUMNS, "name"),
        tables["stations"].drop("landed_at"),
    )


def backfill_station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up trip endpoint coordinates in the source's station list, falling back to the list nearest in time."""
    tables = Tables(spark, data_dir)
    return backfill_positions(
        tables["trips"].filter(has_station_lists_sql(tables.systems)),
        tables["stations"],
    )


def holiday_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the recurring holiday rules for 1990 to 2060 and publish a table suitable for enrichment."""
    rules = Tables(spark, data_dir)["holiday_rules"]
    return publish(holidays.expand_rules(rules), new_scratch_path(spark, "holidays"))


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's trip start dates in order, with the previous and next holiday."""
    tables = Tables(spark, data_dir)
    rides = with_typed_columns(tables["trips"], "start_dt")
    return holidays.build_holiday_calendar(
        rides, tables["holiday_dates"], tables.systems
    )


def join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days until the next and since the previous regional holiday for each trip."""
    tables = Tables(spark, data_dir)
    rides = with_typed_columns(tables["trips"], "start_dt").select(
        "row_id", "system_tag", "start_dt"
    )
    return holidays.join_calendar(rides, tables["holiday_dates"], tables.systems)
