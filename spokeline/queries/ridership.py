"""Queries for ridership trends and holiday effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.analytics import durations, ridership
from spokeline.sources.tables import Tables


def daily_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trips per system, with the rider mix, 7-day trailing mean and nearest holidays."""
    tables = Tables(spark, data_dir)
    return ridership.compute_daily_ridership(
        tables["trips"], tables["holiday_dates"], tables.systems
    )


def ridership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips and active stations by month, year and system, with year-over-year growth."""
    return ridership.rollup(Tables(spark, data_dir)["trips"])


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by system, day of week and hour, grouping holidays separately."""
    tables = Tables(spark, data_dir)
    return ridership.compute_hour_of_week_profile(
        tables["trips"], tables["holiday_dates"], tables.systems
    )


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridership on each holiday with the same weekday in the surrounding weeks."""
    tables = Tables(spark, data_dir)
    return ridership.compute_holiday_effect(
        tables["trips"], tables["holiday_dates"], tables.systems
    )


def holiday_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily ridership by day offset from the nearest holiday."""
    tables = Tables(spark, data_dir)
    trips_df = tables["trips"]
    holidays_df = tables["holiday_dates"]
    return ridership.compute_holiday_distance_profile(
        trips_df, holidays_df, tables.systems
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trip duration statistics per system, year and rider type."""
    return durations.compute_duration_percentiles(Tables(spark, data_dir)["trips"])


def ridership_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with anomalous ridership relative to the same weekday in the surrounding weeks.

    Possible causes include storms, events, and duplicate or partial data loads.
    """
    return ridership.detect_anomalies(Tables(spark, data_dir)["trips"])


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per day, which is the minimum fleet size for that day."""
    return ridership.compute_peak_concurrent_trips(Tables(spark, data_dir)["trips"])
