"""Data quality checks to run before analysing trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.analytics import quality
from spokeline.operators.discovery import extract_download_links, with_source_identity
from spokeline.queries.discovery import load_wanted_years
from spokeline.settings import has_station_lists_sql
from spokeline.sources.tables import Tables


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per source with unparseable timestamps, invalid durations or missing stations."""
    return quality.quality_report(Tables(spark, data_dir)["trips"])


def unmatched_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station codes referenced by trips but missing from their source's station list."""
    tables = Tables(spark, data_dir)
    trips_df = tables["trips"].filter(has_station_lists_sql(tables.systems))
    return quality.unmatched_codes(trips_df, tables["stations"])


def station_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with conflicting rows in a station list, which cause fan-out when joined to trips."""
    tables = Tables(spark, data_dir)
    return quality.code_conflicts(tables["trips"], tables["stations"])


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per ride, with its occurrence count and distinct source count."""
    return quality.deduplicate(Tables(spark, data_dir)["trips"])


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no trips, which indicate closures or sources that were never ingested."""
    return quality.coverage_gaps(Tables(spark, data_dir)["trips"])


def year_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips wrongly excluded or included by filtering on the year in the source name."""
    tables = Tables(spark, data_dir)
    return quality.year_filter_audit(tables["trips"], load_wanted_years(tables))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's duplicate rides, grouped by the source that first published them."""
    return quality.source_overlap(Tables(spark, data_dir)["trips"])


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data arrival lag per trip month, to show when monthly figures become reliable."""
    return quality.delivery_lag(Tables(spark, data_dir)["trips"])


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's pipeline stage: listed, landed, extracted, parsed or completed."""
    tables = Tables(spark, data_dir)
    return quality.source_inventory(
        {
            "n_listings": with_source_identity(
                extract_download_links(tables["listing_pages"], tables.systems)
            ),
            "n_archives": with_source_identity(tables["archives"]),
            "n_files": tables["source_files"],
            "n_trips": tables["trips"],
            "n_ledger_entries": tables["ingest_ledger"],
        }
    )
