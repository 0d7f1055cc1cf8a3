"""Read trips and stations from the CSV files of extracted sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from spokeline.functions.sql import exprs, literal, text_array
from spokeline.functions.times import parse_time
from spokeline.functions.values import (
    normalize_station_code,
    parse_double,
    parse_bigint,
)
from spokeline.operators.stations import deduplicate_stations
from spokeline.operators.timestamps import TRIP_TIME_COLUMNS
from spokeline.settings import SOURCE_KEY, System, has_station_lists_sql
from spokeline.sources import csv_files, file_tree

FILE_KEY = [*SOURCE_KEY, "file_path"]
TRIP_COLUMNS = [
    *TRIP_TIME_COLUMNS,
    "start_station_code",
    "name",
    "end_station_code",
    "end_name",
]
STATION_COLUMNS = ["code", "name", "latitude", "longitude"]
ROLES = ("is_trip", "is_station")
HAS_ROLE = "(is_trip OR is_station)"
HAS_DUPLICATE_COLUMN = "size(array_distinct(column_names)) < size(column_names)"


def missing_columns_sql(*required_columns: str) -> str:
    """Return a SQL predicate for headers that are missing any of the given canonical column names."""
    all_present = " AND ".join(
        f"array_contains(column_names, {literal(name)})" for name in required_columns
    )
    return f"NOT ({all_present})"


def _header_error_sql(*required_columns: str) -> str:
    return f"""CASE WHEN {HAS_DUPLICATE_COLUMN} THEN 'duplicate_column'
                    WHEN {missing_columns_sql(*required_columns)} THEN 'missing_column' END"""


TRIP_HEADER_ERROR = _header_error_sql(*TRIP_TIME_COLUMNS)
STATION_HEADER_ERROR = _header_error_sql("code")
IS_VALID_TRIP_FILE = f"(is_trip AND {TRIP_HEADER_ERROR} IS NULL)"
IS_VALID_STATION_FILE = f"(is_station AND {STATION_HEADER_ERROR} IS NULL)"


def describe(
    files: DataFrame,
    systems: Sequence[System],
    aliases: Mapping[str, str],
    roles: Sequence[str] = ROLES,
    scratch: str | None = None,
) -> DataFrame:
    """Return the trip and station files in ``files``, with their roles, header and column names.

    The result is the input to this module's filters and readers.

    Args:
        roles: The roles the job needs. All other role flags are set to false.
        scratch: See :func:`spokeline.sources.text_lines.inspect_files`.
    """
    disabled_roles = {role: lit(False) for role in ROLES if role not in roles}
    classified_files = file_tree.with_roles(
        file_tree.drop_junk_files(files), systems
    ).withColumns(disabled_roles)
    return csv_files.describe_files(classified_files.filter(HAS_ROLE), aliases, scratch)


def extra_column_names_sql(known_columns: Sequence[str]) -> str:
    """Return SQL for a file's sorted column names, excluding ``known_columns``."""
    return f"array_sort(array_except(column_names, {text_array(known_columns)}))"


def key_value_pairs_sql(names: str, values: str) -> str:
    """Return SQL that formats non-null ``values`` as ``|``-delimited ``name=value`` pairs, or null if none."""
    return f"nullif(array_join(zip_with({names}, {values}, (n, v) -> concat(n, '=', v)), '|'), '')"


def filter_valid_trip_files(files: DataFrame) -> DataFrame:
    """Return the trip files that have both timestamp columns and no duplicate columns."""
    return files.filter(IS_VALID_TRIP_FILE)


def filter_valid_station_files(files: DataFrame) -> DataFrame:
    """Return the station files that have a ``code`` column and no duplicate columns."""
    return files.filter(IS_VALID_STATION_FILE)


def refused_files(files: DataFrame) -> DataFrame:
    """Return one row per file and ``role`` that fails header validation, with the ``reason`` and ``header``."""
    return files.selectExpr(
        *FILE_KEY,
        f"""stack(2, 'trip', IF(is_trip, {TRIP_HEADER_ERROR}, NULL),
                     'station', IF(is_station, {STATION_HEADER_ERROR}, NULL)) AS (role, reason)""",
        "header",
    ).filter("reason IS NOT NULL")


def find_sources_without_stations(
    files: DataFrame, systems: Sequence[System]
) -> DataFrame:
    """Return the sources that are missing an expected station file."""
    return (
        files.filter(has_station_lists_sql(systems))
        .groupBy(*SOURCE_KEY)
        .agg(*exprs("bool_or(is_station) AS has_stations"))
        .filter("NOT has_stations")
        .select(*SOURCE_KEY)
    )


def rejected_lines(files: DataFrame) -> DataFrame:
    """Return the lines to quarantine from valid files: those with too many fields or broken quoting."""
    return csv_files.read_rejected_lines(
        files.filter(f"{IS_VALID_TRIP_FILE} OR {IS_VALID_STATION_FILE}"), FILE_KEY
    )


def read_trips(files: DataFrame, keep: Sequence[str] = tuple(FILE_KEY)) -> DataFrame:
    """Read all valid trip files into the string columns ``TRIP_COLUMNS`` and ``other_columns``.

    ``other_columns`` holds the remaining non-null values as ``|``-delimited ``name=value`` pairs.
    """
    valid_files = filter_valid_trip_files(files).selectExpr(
        "*", f"{extra_column_names_sql(TRIP_COLUMNS)} AS own_names"
    )
    records = csv_files.read_records(
        valid_files, [*keep, "own_names"], TRIP_COLUMNS, others="own_names"
    )
    return records.selectExpr(
        *keep,
        *TRIP_COLUMNS,
        f"{key_value_pairs_sql('own_names', 'others')} AS other_columns",
    )


def read_typed_trips(
    files: DataFrame, keep: Sequence[str] = tuple(FILE_KEY)
) -> DataFrame:
    """Read all valid trip files, parsing timestamps and integers and normalizing station codes."""
    columns = [*TRIP_COLUMNS, "ride_id", "duration_sec", "bike_id", "user_type"]
    return csv_files.read_records(
        filter_valid_trip_files(files), keep, columns
    ).selectExpr(
        *keep,
        "ride_id",
        f"{parse_time('start_date')} AS start_ts",
        f"{parse_time('end_date')} AS end_ts",
        f"{normalize_station_code('start_station_code')} AS start_station_code",
        "name",
        f"{normalize_station_code('end_station_code')} AS end_station_code",
        "end_name",
        f"{parse_bigint('duration_sec')} AS duration_sec",
        f"{parse_bigint('bike_id')} AS bike_id",
        "user_type",
    )


def read_stations(files: DataFrame, extra_names_column: str | None = None) -> DataFrame:
    """Read all valid station files, whose headers may differ, and deduplicate stations within each source.

    Args:
        extra_names_column: A column of ``files`` that lists attributes beyond ``STATION_COLUMNS``. Their
            values are appended as the array column ``others``.
    """
    records = csv_files.read_records(
        filter_valid_station_files(files),
        SOURCE_KEY,
        STATION_COLUMNS,
        extra_names_column,
    )
    coordinates = {name: expr(parse_double(name)) for name in ("latitude", "longitude")}
    return deduplicate_stations(records.withColumns(coordinates))
