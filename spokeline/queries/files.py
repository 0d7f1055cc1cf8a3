"""Queries that read, validate and enrich the files of already unpacked sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokeline.analytics import file_reports
from spokeline.jobs import unpacked
from spokeline.plans.concurrency import run_concurrently
from spokeline.plans.workspace import new_scratch_path
from spokeline.settings import SOURCE_KEY
from spokeline.sources import file_tree, trip_files
from spokeline.sources.tables import Tables

_FILE_KEY = ["file_id", *SOURCE_KEY]

# Header aliases that the typed trip table needs in addition to the stored ones.
EXTRA_ALIASES: Mapping[str, str] = {
    "start_time": "start_date",
    "end_time": "end_date",
    "trip_id": "ride_id",
    "duration": "duration_sec",
    "tripduration": "duration_sec",
    "bikeid": "bike_id",
    "bike_number": "bike_id",
    "usertype": "user_type",
    "member_type": "user_type",
}


def list_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the unpacked source tree with their sizes and roles, excluding junk files."""
    tables = Tables(spark, data_dir)
    root = new_scratch_path(spark, "sources")
    file_tree.export_sources(tables["source_files"], root)
    files = file_tree.decode_exported_names(file_tree.list_sources(spark, root))
    return file_tree.with_roles(file_tree.drop_junk_files(files), tables.systems).drop(
        "location"
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field of each trip or station file to its canonical column."""
    return file_reports.extract_header_fields(
        _describe_table_files(Tables(spark, data_dir))
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in each system's trip files: the column sets over time and whether each is readable."""
    return file_reports.detect_header_drift(
        _describe_table_files(Tables(spark, data_dir))
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every trip file to reveal type mismatches between files."""
    return file_reports.column_types(_describe_table_files(Tables(spark, data_dir)))


def output_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each trip file after enrichment."""
    tables = Tables(spark, data_dir)
    return file_reports.compute_output_shapes(
        _describe_table_files(tables), tables.systems
    )


def scan_trips(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read trip files of all dialects into canonical columns, leaving the values as strings.

    Rejected files and records with too many fields are reported under ``output_dir``.
    """
    files = _describe_tree_files(Tables(spark, data_dir), "is_trip")
    write_reports = partial(
        unpacked.report_unread,
        files,
        output_dir or new_scratch_path(spark, "trip-scan"),
    )
    return run_concurrently(
        spark, lambda: trip_files.read_trips(files, _FILE_KEY), write_reports
    )[0]


def scan_stations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Union and deduplicate each source's station files. Reports are written under ``output_dir``."""
    files = _describe_tree_files(Tables(spark, data_dir), "is_station")
    unpacked.report_unread(files, output_dir or new_scratch_path(spark, "station-scan"))
    return trip_files.read_stations(files)


def harmonize_trip_files(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_aliases: Mapping[str, str] = EXTRA_ALIASES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a single typed trip table for all systems, merging ``extra_aliases`` with the stored aliases."""
    tables = Tables(spark, data_dir)
    aliases = {**tables.aliases, **extra_aliases}
    folder = output_dir or new_scratch_path(spark, "harmonized")
    return unpacked.harmonize(
        _export_source_tree(tables), tables.systems, aliases, folder, _FILE_KEY
    )


def enrich_unpacked_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Enrich the trips of all unpacked sources, write them as CSV folders and return them."""
    tables = Tables(spark, data_dir)
    config = unpacked.EnrichmentConfig(
        tables.systems, tables["holiday_dates"], tables.aliases
    )
    folder = output_dir or new_scratch_path(spark, "enriched")
    return unpacked.enrich_tree(
        _export_source_tree(tables), config, folder, _FILE_KEY
    ).drop("name_trip")


def _export_source_tree(tables: Tables) -> DataFrame:
    return file_tree.export_sources(
        tables["source_files"], new_scratch_path(tables.spark, "sources")
    )


def _describe_tree_files(tables: Tables, role: str) -> DataFrame:
    return trip_files.describe(
        _export_source_tree(tables), tables.systems, tables.aliases, [role]
    )


def _describe_table_files(tables: Tables) -> DataFrame:
    return trip_files.describe(tables["source_files"], tables.systems, tables.aliases)
