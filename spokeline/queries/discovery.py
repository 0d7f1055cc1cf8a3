"""Queries that discover sources in the saved listings and identify those pending ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.functions import urls
from spokeline.operators import discovery, years
from spokeline.plans.workspace import new_scratch_path
from spokeline.settings import SOURCE_KEY
from spokeline.sinks.published import publish
from spokeline.sources.tables import Tables

# Upper bound for open-ended year ranges in the stored tables, pinned so that results are reproducible.
CURRENT_YEAR = 2024


def load_wanted_years(tables: Tables, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Return each system's requested years from the stored year ranges."""
    return years.wanted_years(tables["year_ranges"], tables.systems, current_year)


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract download links from the saved web pages using each system's link class."""
    tables = Tables(spark, data_dir)
    links = discovery.extract_links_by_class(tables["listing_pages"], tables.systems)
    return links.select("page_id", "link_no", "system_tag", "url")


def find_links_by_text(
    spark: SparkSession,
    data_dir: str,
    *,
    tag: str = "a",
    text_pattern: str = "20[0-9][0-9]",
) -> DataFrame:
    """Find links on the saved web pages whose visible text matches ``text_pattern`` (a year by default)."""
    tables = Tables(spark, data_dir)
    pages = discovery.filter_pages_by_kind(
        tables["listing_pages"], tables.systems, "html"
    )
    links = discovery.find_elements(pages, tag, text_pattern)
    return links.select("page_id", "link_no", "system_tag", "link_text", "url")


def extract_bucket_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract object keys and their download URLs from the saved bucket indexes."""
    tables = Tables(spark, data_dir)
    keys = discovery.extract_object_keys(tables["listing_pages"], tables.systems)
    return keys.select("page_id", "link_no", "system_tag", "object_key", "url")


def expand_year_ranges(
    spark: SparkSession, data_dir: str, *, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Expand the year ranges to one row per system and requested year."""
    return load_wanted_years(Tables(spark, data_dir), current_year)


def filter_sources_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed URLs that contain a year requested for their system, with the matched years."""
    tables = Tables(spark, data_dir)
    listed_urls = discovery.extract_distinct_urls(
        tables["listing_pages"], tables.systems
    )
    return years.filter_by_year(listed_urls, load_wanted_years(tables)).selectExpr(
        "system_tag", "url", "array_join(matched_years, ',') AS matched_years"
    )


def new_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested, supported sources that no run has finished ingesting.

    The output is written partitioned by ``landed``, so the ``landed=false`` partition holds the
    URLs that still need to be downloaded.
    """
    tables = Tables(spark, data_dir)
    sources = discovery.find_new_sources(
        tables["listing_pages"],
        tables.systems,
        load_wanted_years(tables),
        tables["ingest_ledger"],
    )
    pending_sources = discovery.with_landed_flag(
        sources, tables["archives"]
    ).selectExpr(
        *SOURCE_KEY,
        "url",
        f"{urls.file_name('url')} AS file_name",
        f"{urls.extract_extension('url')} AS ext",
        "fetched_at AS first_listed_at",
        "landed",
    )
    return publish(pending_sources, new_scratch_path(spark, "work-list"), ["landed"])
