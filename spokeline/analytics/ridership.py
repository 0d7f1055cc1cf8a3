"""Ridership volumes and patterns over time.

Trips are pre-aggregated per system and day (or hour, or second), which allows map-side combining.
Window functions run only on those counts, so their partition sizes are bounded by the date range
regardless of trip volume. Trips with an unparseable start time are excluded; duplicates are counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokeline.functions.sql import exprs
from spokeline.functions.times import iso_weekday
from spokeline.operators.holidays import (
    join_calendar,
    get_system_holidays,
    with_holiday_flag,
)
from spokeline.operators.rides import with_typed_columns
from spokeline.settings import System

DAY_KEY = ["system_tag", "dt"]


def select_dated_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Select trips with a valid start time, adding its date as ``dt`` and the requested typed columns."""
    rides = with_typed_columns(trips, "start_ts", *columns).filter(
        "start_ts IS NOT NULL"
    )
    return rides.selectExpr("*", "CAST(start_ts AS DATE) AS dt")


def count_daily_trips(trips: DataFrame) -> DataFrame:
    """Count trips per system and service day (a date on which at least one of its trips starts)."""
    return (
        select_dated_trips(trips).groupBy(*DAY_KEY).agg(*exprs("count(*) AS n_trips"))
    )


def compute_daily_ridership(
    trips: DataFrame, holidays: DataFrame, systems: Sequence[System]
) -> DataFrame:
    """Count trips per service day by rider type, with a 7-day moving average and holiday columns."""
    daily_counts = (
        select_dated_trips(trips, "rider_type")
        .groupBy(*DAY_KEY)
        .agg(
            *exprs(
                "count(*) AS n_trips",
                "count_if(rider_type = 'member') AS n_member",
                "count_if(rider_type = 'casual') AS n_casual",
            )
        )
        .selectExpr(
            *DAY_KEY,
            f"{iso_weekday('dt')} AS day_of_week",
            "n_trips",
            "n_member",
            "n_casual",
            """sum(n_trips) OVER (PARTITION BY system_tag ORDER BY dt RANGE 6 PRECEDING) / 7
               AS mean_7d""",
        )
    )
    return join_calendar(daily_counts, holidays, systems, "dt")


def rollup(trips: DataFrame) -> DataFrame:
    """Count trips and start stations by month, year, system and overall, with year-over-year growth."""
    station_months = (
        select_dated_trips(trips, "start_code")
        .groupBy(
            "system_tag",
            *exprs("year(dt) AS start_year", "month(dt) AS start_month"),
            "start_code",
        )
        .agg(*exprs("count(*) AS n"))
    )
    totals = station_months.rollup("system_tag", "start_year", "start_month").agg(
        *exprs(
            "elt(bit_count(grouping_id()) + 1, 'month', 'year', 'system', 'all') AS grain",
            "sum(n) AS n_trips",
            "count(DISTINCT system_tag, start_code) AS n_stations",
        )
    )
    prior_year_trips = """sum(n_trips) OVER (PARTITION BY grain, system_tag, start_month
        ORDER BY start_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    return totals.selectExpr(
        "grain",
        "* EXCEPT (grain)",
        f"IF(start_year IS NULL, NULL, n_trips / {prior_year_trips}) AS growth",
    )


def compute_hour_of_week_profile(
    trips: DataFrame, holidays: DataFrame, systems: Sequence[System]
) -> DataFrame:
    """Compute trip share and mean trips per service day by holiday flag, weekday and hour."""
    hourly_counts = (
        select_dated_trips(trips)
        .groupBy(*DAY_KEY, *exprs("hour(start_ts) AS start_hour"))
        .agg(*exprs("count(*) AS n"))
        .selectExpr("*", f"{iso_weekday('dt')} AS day_of_week")
    )
    by_day_type = "PARTITION BY system_tag, is_holiday, day_of_week"
    return (
        with_holiday_flag(hourly_counts, holidays, systems)
        .selectExpr("*", f"dense_rank() OVER ({by_day_type} ORDER BY dt) AS day_no")
        .groupBy("system_tag", "is_holiday", "day_of_week", "start_hour")
        .agg(*exprs("sum(n) AS n_trips", "max(day_no) AS day_no"))
        .selectExpr(
            "* EXCEPT (day_no)",
            "n_trips / sum(n_trips) OVER (PARTITION BY system_tag, is_holiday) AS trip_share",
            f"n_trips / max(day_no) OVER ({by_day_type}) AS mean_trips",
        )
    )


def compute_holiday_effect(
    trips: DataFrame, holidays: DataFrame, systems: Sequence[System]
) -> DataFrame:
    """Compare each holiday's trip count with the mean of non-holidays 7 and 14 days before and after."""
    comparison_days = (
        get_system_holidays(holidays, systems)
        .withColumnRenamed("dt", "holiday_date")
        .selectExpr("*", "explode(array(-14, -7, 0, 7, 14)) AS shift")
        .selectExpr("*", "date_add(holiday_date, shift) AS dt")
    )
    return (
        with_holiday_flag(comparison_days, holidays, systems)
        .join(count_daily_trips(trips), DAY_KEY, "left")
        .groupBy("system_tag", "holiday_date", "holiday_name")
        .agg(
            *exprs(
                "sum(coalesce(n_trips, 0)) FILTER (WHERE shift = 0) AS n_trips",
                "avg(coalesce(n_trips, 0)) FILTER (WHERE NOT is_holiday) AS baseline",
            )
        )
        .selectExpr("*", "try_divide(n_trips, baseline) AS effect")
    )


def compute_holiday_distance_profile(
    trips: DataFrame, holidays: DataFrame, systems: Sequence[System]
) -> DataFrame:
    """Average trips per service day by ``offset_days`` from the nearest holiday (-1 is the day before)."""
    offset = """CASE
        WHEN next_holiday IS NOT NULL AND (prev_holiday IS NULL OR next_delay < prev_delay)
        THEN -next_delay
        WHEN prev_holiday IS NOT NULL THEN prev_delay
    END AS offset_days"""
    return (
        join_calendar(count_daily_trips(trips), holidays, systems, "dt")
        .groupBy("system_tag", *exprs(offset))
        .agg(*exprs("count(*) AS n_days", "sum(n_trips) AS n_trips"))
        .selectExpr("*", "n_trips / n_days AS mean_trips")
    )


def detect_anomalies(trips: DataFrame) -> DataFrame:
    """Classify daily trip counts against the same-weekday median of the four weeks before and after."""
    weekday_window = "PARTITION BY system_tag, weekday(dt) ORDER BY dt RANGE BETWEEN"
    return (
        count_daily_trips(trips)
        .selectExpr(
            "*",
            f"""sort_array(concat(
                collect_list(n_trips) OVER ({weekday_window} 28 PRECEDING AND 7 PRECEDING),
                collect_list(n_trips) OVER ({weekday_window} 7 FOLLOWING AND 28 FOLLOWING)
            ), false) AS busiest_first""",
        )
        .selectExpr(
            "* EXCEPT (busiest_first)",
            # Days without trips have no row, so treat missing array elements as zero.
            "(coalesce(get(busiest_first, 3), 0) + coalesce(get(busiest_first, 4), 0)) / 2 AS expected",
            """CASE WHEN n_trips < expected / 2 THEN 'low' WHEN n_trips > 2 * expected THEN 'high'
                    ELSE 'normal' END AS verdict""",
        )
    )


def compute_peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per service day and when it was first reached.

    Starts and ends are netted per second and accumulated within each day. Trips still in progress
    at midnight are then carried over to the next day.
    """
    deltas = (
        with_typed_columns(trips, "start_ts", "end_ts")
        .filter("end_ts > start_ts")
        .selectExpr(
            "system_tag", "stack(2, start_ts, 1, end_ts, -1) AS (moment, change)"
        )
        .groupBy("system_tag", "moment")
        .agg(*exprs("sum(change) AS change", "bool_or(change > 0) AS has_start"))
        .selectExpr("*", "CAST(moment AS DATE) AS dt")
    )
    daily_stats = (
        deltas.selectExpr(
            "*",
            "sum(change) OVER (PARTITION BY dt, system_tag ORDER BY moment) AS level",
        )
        .groupBy("dt", "system_tag")
        .agg(
            *exprs(
                "max(level) AS rise",
                "min_by(moment, struct(-level, moment)) AS risen_at",
                "min(moment) AS first_event",
                "sum(change) AS net",
                "bool_or(has_start) AS has_start",
            )
        )
        .selectExpr(
            "*",
            "sum(net) OVER (PARTITION BY system_tag ORDER BY dt) - net AS carried",
            "rise <= 0 AND first_event > CAST(dt AS TIMESTAMP_NTZ) AS peaks_at_midnight",
        )
    )
    return daily_stats.filter("has_start").selectExpr(
        *DAY_KEY,
        "carried + IF(peaks_at_midnight, 0, rise) AS peak_trips",
        "IF(peaks_at_midnight, CAST(dt AS TIMESTAMP_NTZ), risen_at) AS peak_at",
    )
