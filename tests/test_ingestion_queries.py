"""Compare the archive and ingestion queries with a record-by-record reference implementation."""

import hashlib
from collections import Counter
from datetime import datetime

import pytest

from spokeline.queries import ingestion, streams
from tests.support import plain_listings
from tests.support.compare import assert_rows
from tests.support.plain_files import ReferenceDataset, format_key_value_pairs
from tests.support.queries import find_queries, started_ahead


@pytest.fixture(scope="module")
def answer(spark, sample_dir, awkward_dir):
    queries = [streams.stream_ingest_archives, *find_queries(ingestion)]
    with started_ahead(spark, queries, [sample_dir, awkward_dir]) as get_result:
        yield get_result


@pytest.fixture
def folder(tables_dir):
    return ReferenceDataset(tables_dir)


def test_expand_archives_lists_all_members(answer, folder):
    expected = [
        (
            archive["archive_id"],
            file.path,
            *file.source,
            len(file.content),
            hashlib.sha256(file.content).hexdigest(),
        )
        for archive in folder.archives
        for file in archive["files"] or []
    ]
    assert_rows(answer(ingestion.expand_archives, folder.path), expected)


def test_validate_archives_reports_statuses(answer, folder):
    assert_rows(answer(ingestion.validate_archives, folder.path), folder.archives)


@pytest.mark.parametrize(
    "query", [ingestion.ingest_sources, streams.stream_ingest_archives]
)
def test_ingests_all_landed_sources(answer, folder, query):
    assert_rows(answer(query, folder.path), folder.ingested())


@pytest.mark.parametrize(
    ("query", "tag"),
    [
        (ingestion.ingest_station_system, "alder"),
        (ingestion.ingest_portal_system, "birch"),
        (ingestion.ingest_bucket_system, "cedar"),
        (ingestion.ingest_two_city_system, "dogwood"),
    ],
)
def test_ingests_single_system_from_listing(answer, folder, query, tag):
    links = plain_listings.all_links(folder)
    selected_urls = {
        link["url"]
        for link in links
        if link["system_tag"] == tag and link["matched_years"]
    }
    archives = [
        a
        for a in folder.archives
        if a["system_tag"] == tag and a["url"] in selected_urls
    ]
    assert_rows(answer(query, folder.path), folder.ingested(archives))


def expected_ingestion_report(dataset, links, matches_year):
    links = {(link["system_tag"], link["url"]): link for link in links}
    selected_keys = {key for key, link in links.items() if matches_year(link)}
    landed = [
        a for a in dataset.archives if (a["system_tag"], a["url"]) in selected_keys
    ]
    row_counts = {
        (a["system_tag"], a["url"]): len(dataset.enriched(a["files"]))
        for a in dataset.chosen(landed)
    }
    expected = []
    for key, link in links.items():
        statuses = [a["status"] for a in landed if (a["system_tag"], a["url"]) == key]
        status_conditions = {
            "other_year": not matches_year(link),
            "unsupported": link["ext"] not in ("zip", "csv"),
            "done_before": link["source"] in dataset.ledger,
            "pending": not statuses,
            "refused": "ok" not in statuses,
            "written": key in row_counts,
        }
        status = next(
            (status for status, is_met in status_conditions.items() if is_met),
            "superseded",
        )
        expected.append((*key, link["source_id"], status, row_counts.get(key)))
    return expected


def test_report_covers_every_listed_url(answer, folder):
    def matches_year(link):
        return any(year in link["url"] for year in ("2017", "2019", "2020", "2021"))

    expected = expected_ingestion_report(
        folder, plain_listings.all_links(folder), matches_year
    )
    assert_rows(answer(ingestion.run_configured_job, folder.path), expected)


def test_report_covers_every_selected_url(answer, folder):
    links = plain_listings.all_links(folder, ingestion.LINK_SELECTORS)
    expected = expected_ingestion_report(
        folder, links, lambda link: link["matched_years"]
    )
    assert_rows(answer(ingestion.ingest_selected_links, folder.path), expected)


def to_round_trip_rows(rows):
    columns = ("ride_id", "bike_id", "user_type")
    return [
        row
        | {"other_columns": format_key_value_pairs(row["written"])}
        | {name: row["written"].get(name) for name in columns}
        for row in rows
    ]


def test_ingests_irregular_sources(answer, tables_dir):
    expected = ReferenceDataset(tables_dir, irregular=True).ingested()
    assert_rows(
        answer(ingestion.ingest_irregular_sources, tables_dir),
        to_round_trip_rows(expected),
    )


def test_trip_store_merges_two_runs_by_column_name(answer, folder):
    second_run = ReferenceDataset(folder.path, irregular=True)
    second_run.ledger |= {archive["source"] for archive in folder.chosen()}
    assert_rows(
        answer(ingestion.read_trip_store, folder.path),
        to_round_trip_rows(folder.ingested() + second_run.ingested()),
    )


def test_incremental_ingest_across_runs(answer, folder):
    expected = [
        {
            **archive,
            "run_number": 1 if archive["landed_at"] < datetime(2020, 7, 1) else 2,
            "n_rows": len(folder.enriched(archive["files"])),
        }
        for archive in folder.chosen()
    ]
    assert_rows(answer(ingestion.incremental_ingest, folder.path), expected)


def test_resumed_ingest_matches_uninterrupted_run(answer, folder):
    counts = Counter(
        (row["system_tag"], row["source_id"], row["start_dt"])
        for row in folder.ingested()
    )
    assert_rows(
        answer(ingestion.resume_ingest, folder.path),
        [(*key, n) for key, n in counts.items()],
    )


def test_replaces_republished_sources(answer, folder):
    folder.ledger = set()
    latest_by_source = {
        archive["source"]: archive for archive in folder.chosen(folder.archives[::-1])
    }
    expected = []
    for original in folder.chosen():
        versions = original, latest_by_source[original["source"]]
        content_changed = versions[0]["content"] != versions[1]["content"]
        row_counts = [len(folder.enriched(archive["files"])) for archive in versions]
        expected.append(
            (
                *original["source"],
                *(archive["archive_id"] for archive in versions),
                content_changed,
                *row_counts,
            )
        )
    assert_rows(answer(ingestion.replace_republished_sources, folder.path), expected)
