"""Reports on the headers, column types and sizes of trip and station files, given their metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokeline.functions import csv_text
from spokeline.functions.sql import NULL_TEXT, exprs, literal
from spokeline.operators.holidays import HOLIDAY_COLUMNS
from spokeline.operators.stations import TRIP_CODE_COLUMNS, join_stations
from spokeline.operators.timestamps import TRIP_TIME_COLUMNS, feature_types
from spokeline.plans.workspace import materialize
from spokeline.settings import SOURCE_KEY, System
from spokeline.sources import csv_files, trip_files

# Ordered from narrowest to widest. A column's inferred type is the widest among its values.
VALUE_TYPES = ("empty", "integer", "float", "text")


def extract_header_fields(files: DataFrame) -> DataFrame:
    """Return each header field's raw, normalized and canonical name, flagging name collisions."""
    return files.selectExpr(
        "file_id",
        "column_names",
        f"posexplode({csv_text.parse_header_names('header')}) AS (i, raw_name)",
    ).selectExpr(
        "file_id",
        "i + 1 AS field_no",
        "raw_name",
        f"{csv_text.normalize_name('raw_name')} AS normal_name",
        "column_names[i] AS column_name",
        "size(column_names) - size(array_remove(column_names, column_names[i])) > 1 AS collides",
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report the distinct canonical column sets of each system's trip files and when they landed."""
    return (
        files.filter("is_trip")
        .groupBy(
            "system_tag",
            *exprs("array_join(sort_array(column_names), ',') AS column_set"),
        )
        .agg(
            *exprs(
                "count(*) AS n_files",
                "count(DISTINCT source_id) AS n_sources",
                "min(landed_at) AS first_landed_at",
                "max(landed_at) AS last_landed_at",
                f"bool_and({trip_files.TRIP_HEADER_ERROR} IS NULL) AS usable",
            )
        )
    )


def column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest of ``VALUE_TYPES`` that fits each column of each valid trip file."""
    valid_files = trip_files.filter_valid_trip_files(files)
    file_key = ["file_id", "system_tag"]
    records = csv_files.read_fields(
        valid_files, {name: name for name in (*file_key, "column_names")}
    )
    cells = records.selectExpr(
        *file_key,
        "inline(arrays_zip(column_names, fields)) AS (column_name, value)",
        "1 AS n_cells",
    )
    # Zero-count placeholder rows keep the columns of header-only files in the result.
    placeholders = valid_files.selectExpr(
        *file_key, "explode(column_names)", NULL_TEXT, "0"
    )
    number_pattern = literal(r"\A-?\d+(?:\.\d+)?\z")
    type_rank = f"""CASE WHEN value IS NULL THEN 1 WHEN NOT value RLIKE {number_pattern} THEN 4
                     WHEN contains(value, '.') THEN 3 ELSE 2 END"""
    return (
        cells.union(placeholders)
        .groupBy("file_id", "column_name", "system_tag")
        .agg(
            *exprs(
                f"elt(max({type_rank}), {', '.join(map(literal, VALUE_TYPES))}) AS inferred_type",
                "count(value) AS n_values",
                "sum(n_cells) - count(value) AS n_nulls",
            )
        )
    )


def compute_output_shapes(files: DataFrame, systems: Sequence[System]) -> DataFrame:
    """Compute each valid trip file's record count and its row and column counts after enrichment.

    This does not run the enrichment. To account for join fan-out, each record counts once per
    combination of distinct start and end station rows.
    """
    headers = materialize(
        files.select("file_id", *SOURCE_KEY, "is_trip", "is_station", "column_names")
    )
    conflicts = materialize(
        trip_files.read_stations(files)
        .groupBy(*SOURCE_KEY, "code")
        .agg(*exprs("count(*) AS variants"))
        .filter("variants > 1")
    )
    records = csv_files.read_records(
        trip_files.filter_valid_trip_files(files),
        ["file_id", *SOURCE_KEY],
        TRIP_CODE_COLUMNS,
    )
    row_counts = (
        join_stations(records, conflicts)
        .groupBy("file_id")
        .agg(
            *exprs(
                "count(*) AS n_records",
                "sum(coalesce(variants, 1) * coalesce(variants_end, 1)) AS n_rows",
            )
        )
    )
    attribute_counts = (
        trip_files.filter_valid_station_files(headers)
        .selectExpr(*SOURCE_KEY, "explode(array_remove(column_names, 'code')) AS name")
        .groupBy(*SOURCE_KEY)
        .agg(*exprs("count(DISTINCT name) AS n_attributes"))
    )
    n_derived = len(feature_types()) + len(HOLIDAY_COLUMNS) - len(TRIP_TIME_COLUMNS)
    return (
        trip_files.filter_valid_trip_files(headers)
        .join(
            trip_files.find_sources_without_stations(headers, systems),
            SOURCE_KEY,
            "left_anti",
        )
        .join(attribute_counts, SOURCE_KEY, "left")
        .join(row_counts, "file_id", "left")
        .selectExpr(
            "file_id",
            *SOURCE_KEY,
            "coalesce(n_records, 0) AS n_records",
            "coalesce(n_rows, 0) AS n_rows",
            f"INT(size(column_names) + {n_derived} + 2 * coalesce(n_attributes, 0)) AS n_columns",
        )
    )
