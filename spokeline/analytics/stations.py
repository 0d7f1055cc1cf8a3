"""Station-level reports. Stations are keyed by system and a non-null cleaned station code.

Trips are pre-aggregated per station and time bucket before any window function runs, so window
partition sizes are bounded by the date range even for the busiest station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokeline.analytics.ridership import DAY_KEY, select_dated_trips
from spokeline.functions.sql import exprs, nulls_last_sort_key
from spokeline.functions.times import truncate_to_hour, iso_weekday
from spokeline.operators.holidays import join_calendar
from spokeline.operators.rides import with_typed_columns
from spokeline.operators.stations import with_clean_codes
from spokeline.plans.workspace import materialize, spill
from spokeline.settings import STATION_KEY, System

_BY_STATION = "PARTITION BY code, system_tag"


def extract_station_events(trips: DataFrame, *, with_names: bool = False) -> DataFrame:
    """Unpivot trips into departure (``change`` -1) and arrival (+1) events with a non-null ``code``."""
    start_name, end_name = ("name", "end_name") if with_names else ("NULL", "NULL")
    return (
        with_typed_columns(trips, "start_ts", "end_ts", "start_code", "end_code")
        .selectExpr(
            "system_tag",
            f"""stack(2, start_code, start_ts, -1, {start_name}, end_code, end_ts, 1, {end_name})
                AS (code, moment, change, name)""",
        )
        .filter("code IS NOT NULL")
    )


def build_station_directory(trips: DataFrame) -> DataFrame:
    """Derive each station's most frequent name, traffic and active date range from trips alone."""
    name_stats = (
        extract_station_events(trips, with_names=True)
        .groupBy(*STATION_KEY, *exprs("nullif(trim(name), '') AS name"))
        .agg(
            *exprs(
                "count_if(change < 0) AS departures",
                "count_if(change > 0) AS arrivals",
                "min(moment) AS first_seen",
                "max(moment) AS last_seen",
            )
        )
    )
    return name_stats.groupBy(*STATION_KEY).agg(
        *exprs(
            "min_by(name, struct(name IS NULL, -(departures + arrivals), name)) AS station_name",
            "count(name) AS n_names",
            "sum(departures) AS n_departures",
            "sum(arrivals) AS n_arrivals",
            "CAST(min(first_seen) AS DATE) AS first_dt",
            "CAST(max(last_seen) AS DATE) AS last_dt",
        )
    )


def compute_hourly_flow(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals and net flow per station and clock hour."""
    return (
        extract_station_events(trips)
        .filter("moment IS NOT NULL")
        .groupBy(*STATION_KEY, *exprs(f"{truncate_to_hour('moment')} AS hour_start"))
        .agg(
            *exprs(
                "count_if(change < 0) AS n_departures",
                "count_if(change > 0) AS n_arrivals",
            )
        )
        .selectExpr("*", "n_arrivals - n_departures AS net_flow")
    )


def compute_daily_imbalance(trips: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needed at midnight to avoid rebalancing that day."""
    return (
        extract_station_events(trips)
        .filter("moment IS NOT NULL")
        .groupBy(*STATION_KEY, "moment")
        .agg(*exprs("sum(change) AS change", "CAST(moment AS DATE) AS dt"))
        .selectExpr(
            "*",
            "sum(change) OVER (PARTITION BY dt, code, system_tag ORDER BY moment) AS balance",
        )
        .groupBy(*STATION_KEY, "dt")
        .agg(
            *exprs(
                "sum(change) AS net_flow",
                "greatest(-min(balance), 0) AS bikes_needed",
                "greatest(max(balance), 0) AS docks_needed",
            )
        )
    )


def summarize_daily_departures(trips: DataFrame) -> DataFrame:
    """Return the departure count and first and last departure times per station and date.

    Dates without departures are omitted. Supports streaming input.
    """
    return (
        select_dated_trips(trips, "start_code")
        .filter("start_code IS NOT NULL")
        .groupBy("system_tag", *exprs("start_code AS code"), "dt")
        .agg(
            *exprs(
                "count(*) AS n_departures",
                "min(start_ts) AS first_start",
                "max(start_ts) AS last_start",
            )
        )
    )


def count_departures(trips: DataFrame) -> DataFrame:
    """Count departures per start code and date, and materialize the result.

    Null codes are kept because their dates still count as service days.
    """
    by_day = select_dated_trips(trips, "start_code").groupBy(
        "system_tag", *exprs("start_code AS code"), "dt"
    )
    return materialize(by_day.agg(*exprs("count(*) AS n_departures")))


def build_demand_features(
    departures: DataFrame, holidays: DataFrame, systems: Sequence[System]
) -> DataFrame:
    """Build departure counts per station and service day with lag, weekday and holiday distance features.

    Gaps between a station's first and last departure dates are zero-filled. To avoid a range join,
    the system's service days are numbered, and each day with departures is exploded into the day
    numbers up to the station's next such day.

    Args:
        departures: The result of :func:`count_departures`.
    """
    numbered_days = (
        departures.select(*DAY_KEY)
        .distinct()
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY system_tag ORDER BY dt) AS day_no"
        )
    )
    service_days = spill(join_calendar(numbered_days, holidays, systems, "dt"))
    gap_filled = (
        departures.filter("code IS NOT NULL")
        .join(service_days, DAY_KEY)
        .selectExpr(
            *STATION_KEY,
            "n_departures",
            "day_no AS busy_day",
            f"lead(day_no) OVER ({_BY_STATION} ORDER BY day_no) - 1 AS last_idle_day",
        )
        .selectExpr(
            "*",
            "explode(sequence(busy_day, coalesce(last_idle_day, busy_day))) AS day_no",
        )
        .selectExpr(
            *STATION_KEY,
            "day_no",
            "IF(day_no = busy_day, n_departures, 0) AS n_departures",
        )
        .join(service_days, ["system_tag", "day_no"])
    )

    def sum_departures(start_offset: str, end_offset: str) -> str:
        frame = f"RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING"
        return (
            f"coalesce(sum(n_departures) OVER ({_BY_STATION} ORDER BY dt {frame}), 0)"
        )

    # Subtract two running totals: each costs one addition per row, versus 28 for a sliding frame.
    total_28d = (
        f"{sum_departures('UNBOUNDED', '1')} - {sum_departures('UNBOUNDED', '29')}"
    )
    return gap_filled.selectExpr(
        *STATION_KEY,
        "dt",
        "n_departures",
        f"{sum_departures('1', '1')} AS lag_1",
        f"{sum_departures('7', '7')} AS lag_7",
        f"({total_28d}) / 28 AS mean_28",
        f"{iso_weekday('dt')} AS day_of_week",
        "next_delay",
        "prev_delay",
    )


def build_station_history(stations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name and position, with validity periods.

    Stations are deduplicated per source, so a window partition holds one row per published list.
    """
    window = f"OVER ({_BY_STATION} ORDER BY landed_at, source_id)"
    sort_key = (
        f"struct({nulls_last_sort_key('name', 'latitude', 'longitude')}, landed_at)"
    )
    snapshots = (
        with_clean_codes(stations.filter("code IS NOT NULL"))
        .groupBy(*STATION_KEY, "source_id")
        .agg(*exprs(f"min({sort_key}) AS entry"))
        .selectExpr(
            *STATION_KEY,
            "source_id",
            "entry.landed_at",
            "struct(entry.name, entry.latitude, entry.longitude) AS state",
        )
    )
    versions = (
        snapshots.selectExpr("*", f"NOT state <=> lag(state) {window} AS changed")
        .selectExpr("*", f"INT(sum(INT(changed)) {window}) AS version_no")
        .groupBy(*STATION_KEY, "version_no", "state")
        .agg(*exprs("min(landed_at) AS valid_from", "count(*) AS n_sources"))
    )
    return versions.selectExpr(
        *STATION_KEY,
        "version_no",
        "state.*",
        "valid_from",
        f"lead(valid_from) OVER ({_BY_STATION} ORDER BY version_no) AS valid_to",
        "n_sources",
    )
