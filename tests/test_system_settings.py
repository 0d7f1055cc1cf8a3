"""Test that a system's behavior depends only on its settings, never on its tag."""

import pytest

from spokeline.queries import discovery, enrichment, files, ingestion
from spokeline.queries.enrichment_sql import ENRICHED_TRIPS
from spokeline.sources import tables
from tests.support import awkward_tables, plain_listings
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.plain_files import ReferenceDataset
from tests.support.tables import SYSTEMS, write_tables


@pytest.mark.parametrize(
    "changes",
    [
        {"link_class": None, "trip_token": None, "station_token": None},
        {
            "link_class": "wide",
            "trip_token": "OD_",
            "station_token": "Stations",
            "region": "nowhere",
        },
    ],
    ids=["no settings", "station lists everywhere"],
)
def test_queries_match_reference_when_systems_share_settings(spark, tmp_path, changes):
    systems = [vars(system) | changes for system in SYSTEMS]
    dataset = ReferenceDataset(
        write_tables(tmp_path, systems=systems, **awkward_tables.TABLES)
    )
    assert_matches_sql(
        enrichment.enrich_trips(spark, dataset.path), ENRICHED_TRIPS, dataset.path
    )
    assert_rows(
        discovery.extract_links(spark, dataset.path),
        plain_listings.links_by_class(dataset),
    )
    assert_rows(
        files.scan_trips(spark, dataset.path),
        [trip for file in dataset.files for trip in file.trips()],
    )
    assert_rows(ingestion.ingest_sources(spark, dataset.path), dataset.ingested())


def test_oversized_settings_table_raises_instead_of_truncating(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SETTINGS_ROWS", 3)
    with pytest.raises(ValueError, match="systems is configuration"):
        enrichment.enrich_trips(spark, awkward_dir)
