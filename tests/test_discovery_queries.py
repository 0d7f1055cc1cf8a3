"""Compare the discovery queries with a reference built on the standard library's HTML parser."""

import re
from collections import Counter

import pytest

from spokeline.queries import discovery, quality, streams
from tests.support import plain_listings
from tests.support.compare import assert_rows
from tests.support.plain_files import ReferenceDataset
from tests.support.tables import read_table


@pytest.fixture
def folder(tables_dir):
    return ReferenceDataset(tables_dir)


def test_links_by_class(spark, folder):
    assert_rows(
        discovery.extract_links(spark, folder.path),
        plain_listings.links_by_class(folder),
    )


def test_links_by_text(spark, folder):
    expected = plain_listings.links_by_text(folder, re.compile("20[0-9][0-9]"))
    assert_rows(discovery.find_links_by_text(spark, folder.path), expected)


def test_bucket_keys(spark, folder):
    assert_rows(
        discovery.extract_bucket_keys(spark, folder.path),
        plain_listings.bucket_keys(folder),
    )


def test_year_filter_returns_distinct_urls(spark, folder):
    links = [link for link in plain_listings.all_links(folder) if link["matched_years"]]
    expected = {
        (link["system_tag"], link["url"], link["matched_years"]) for link in links
    }
    assert_rows(discovery.filter_sources_by_year(spark, folder.path), expected)


def test_new_sources(spark, folder):
    landed_urls = {
        (archive["system_tag"], archive["url"]) for archive in folder.archives
    }
    expected = [
        {
            **link,
            "file_name": link["url"].split("/")[-1],
            "first_listed_at": link["fetched_at"],
            "landed": (link["system_tag"], link["url"]) in landed_urls,
        }
        for link in plain_listings.new_sources(folder)
    ]
    assert_rows(discovery.new_sources(spark, folder.path), expected)


def test_stream_emits_each_new_source_once(spark, folder):
    assert_rows(
        streams.stream_new_sources(spark, folder.path),
        plain_listings.new_sources(folder),
    )


def test_inventory_counts_each_source_at_every_stage(spark, folder):
    tables = (
        read_table(folder.path, name)
        for name in ("source_files", "trips", "ingest_ledger")
    )
    stage_counts = [
        Counter((row["system_tag"], row["source_id"]) for row in rows)
        for rows in (plain_listings.all_links(folder), folder.archives, *tables)
    ]
    expected = {
        (*source, *(counts[source] for counts in stage_counts))
        for stage in stage_counts
        for source in stage
    }
    assert_rows(quality.source_inventory(spark, folder.path), expected)
