"""Derive typed analysis columns from raw trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokeline.functions.times import parse_time, seconds_between
from spokeline.functions.values import normalize_station_code, rider_type
from spokeline.plans.columns import with_pushdown_barrier

_PARSED_COLUMNS = {
    "start_ts": parse_time("start_date"),
    "end_ts": parse_time("end_date"),
    "start_code": normalize_station_code("start_station_code"),
    "end_code": normalize_station_code("end_station_code"),
    "rider_type": rider_type("user_type"),
}
# Columns that are cheap to derive from parsed columns: name -> (SQL expression, dependencies).
_DERIVED_COLUMNS = {
    "start_dt": ("CAST(start_ts AS DATE)", ("start_ts",)),
    "end_dt": ("CAST(end_ts AS DATE)", ("end_ts",)),
    "elapsed_sec": (seconds_between("start_ts", "end_ts"), ("start_ts", "end_ts")),
}

ROUTE_KEY = ["system_tag", "start_code", "end_code"]
HAS_ROUTE = "start_station_code IS NOT NULL AND end_station_code IS NOT NULL"
# Direction-independent hash of a trip's station pair; null if either station is missing.
STATION_PAIR_HASH = f"""IF({HAS_ROUTE},
    xxhash64(least(start_code, end_code), greatest(start_code, end_code)), NULL)"""


def with_typed_columns(trips: DataFrame, *columns: str) -> DataFrame:
    """Add the requested typed columns to ``trips``, parsing only the required inputs, once each.

    Supported columns are ``start_ts`` and ``end_ts`` (second precision), ``start_dt`` and ``end_dt``,
    ``elapsed_sec``, the normalized codes ``start_code`` and ``end_code``, and ``rider_type``. Each is
    null if its input is missing or unparseable.
    """
    derived_columns = {
        name: _DERIVED_COLUMNS[name] for name in columns if name in _DERIVED_COLUMNS
    }
    parsed_columns = [name for name in columns if name not in derived_columns]
    parsed_columns += [
        name for _, dependencies in derived_columns.values() for name in dependencies
    ]
    parsed_trips = with_pushdown_barrier(
        trips, **{name: _PARSED_COLUMNS[name] for name in parsed_columns}
    )
    if not derived_columns:
        return parsed_trips
    return parsed_trips.selectExpr(
        "*", *(f"{sql} AS {name}" for name, (sql, _) in derived_columns.items())
    )
