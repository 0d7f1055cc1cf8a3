"""Test that backlogs of many small files are processed without one task per file."""

import threading

import pytest

from spokeline.jobs.ingest import ArchiveIngestor
from spokeline.jobs.unpacked import EnrichmentConfig
from spokeline.plans import joins
from spokeline.queries import files, ingestion, streams
from spokeline.sinks.store import TripStore
from spokeline.sources import text_lines
from tests.support.awkward_tables import TRIPS_BY_CODE_CSV, STATIONS_BY_PK_CSV
from tests.support.compare import assert_rows
from tests.support.plain_files import ReferenceDataset
from tests.support.tables import LANDED_AT, SYSTEMS, make_df, write_tables, make_zip
from tests.support.work import scheduled

N_SOURCES = 200
ARCHIVE = make_zip({"od_1.csv": TRIPS_BY_CODE_CSV, "stations.csv": STATIONS_BY_PK_CSV})
ARCHIVES = [
    (n, "alder", f"https://a.example/2020-{n}.zip", LANDED_AT, ARCHIVE)
    for n in range(N_SOURCES)
]


@pytest.fixture(autouse=True)
def listing_as_on_a_cluster(configure):
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": 32})


@pytest.fixture
def in_waves(spark, tmp_path):
    config = EnrichmentConfig(SYSTEMS, make_df(spark, "holiday_dates", []))
    return ArchiveIngestor(
        TripStore(spark, str(tmp_path / "store")), config, wave_archives=10
    )


def test_ingest_avoids_one_task_per_file(spark, tmp_path):
    tables_dir = write_tables(tmp_path, archives=ARCHIVES)
    with scheduled(spark) as metrics:
        assert_rows(
            ingestion.ingest_sources(spark, tables_dir),
            ReferenceDataset(tables_dir).ingested(),
        )
    assert metrics.most_tasks < N_SOURCES


def test_bundled_and_unbundled_files_are_read_identically(
    spark, awkward_dir, monkeypatch
):
    dataset = ReferenceDataset(awkward_dir)
    max_file_bytes = max(
        len(file.content) for file in dataset.files if file.gives_trips
    )
    monkeypatch.setattr(text_lines, "_FEW_FILES", 0)
    monkeypatch.setattr(text_lines, "_SMALL_FILE_BYTES", max_file_bytes - 1)
    trips = files.scan_trips(spark, awkward_dir)
    assert {name.endswith(".bundle") for name in trips.inputFiles()} == {True, False}
    assert_rows(trips, [trip for file in dataset.files for trip in file.trips()])
    assert_rows(ingestion.ingest_sources(spark, awkward_dir), dataset.ingested())


def test_waves_run_concurrently_without_losing_entries(spark, in_waves, monkeypatch):
    store = in_waves.store
    barrier = threading.Barrier(2, timeout=120)
    monkeypatch.setattr(store, "report_refused", lambda _: barrier.wait())
    in_waves.run(make_df(spark, "archives", ARCHIVES[:20]))
    assert store.ledger.read().count() == store.quarantined().count() == 20


@pytest.mark.parametrize(("n_archives", "shuffled"), [(10, False), (40, True)])
def test_waves_in_one_run_share_broadcast_limit(
    spark, in_waves, configure, monkeypatch, n_archives, shuffled
):
    # Each station list is about 10 kB, so one wave fits within the limit and four waves exceed it.
    configure({joins.BROADCAST_LIMIT_SETTING: 250_000})
    archive = make_zip(
        {
            "od_1.csv": TRIPS_BY_CODE_CSV,
            "stations.csv": f"code,name\n1,{'x' * 10_000}\n",
        }
    )
    strategies = set()
    original_enrich = EnrichmentConfig.enrich

    def record_strategy(config, trips, stations, strategy):
        strategies.add(strategy)
        return original_enrich(config, trips, stations, strategy)

    monkeypatch.setattr(EnrichmentConfig, "enrich", record_strategy)
    in_waves.run(
        make_df(
            spark, "archives", [(*row[:-1], archive) for row in ARCHIVES[:n_archives]]
        )
    )
    assert (joins.SORT_MERGE in strategies) == shuffled
    assert in_waves.store.trips().count() == 3 * n_archives


@pytest.fixture(scope="module")
def backlog_dir(tmp_path_factory):
    link_class = next(
        system.link_class for system in SYSTEMS if system.system_tag == "alder"
    )
    page = "".join(
        f'<a class="{link_class}" href="{url}">Download</a>'
        for _, _, url, _, _ in ARCHIVES
    )
    members = [
        ("od_1.csv", TRIPS_BY_CODE_CSV),
        ("stations.csv", STATIONS_BY_PK_CSV),
    ] * N_SOURCES
    return write_tables(
        tmp_path_factory.mktemp("backlog"),
        archives=ARCHIVES,
        irregular_archives=ARCHIVES,
        listing_pages=[(1, "alder", LANDED_AT, page)],
        source_files=[
            (n, "alder", str(n // 2), LANDED_AT, *member)
            for n, member in enumerate(members)
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        ingestion.ingest_irregular_sources,
        ingestion.replace_republished_sources,
        streams.stream_ingest_archives,
        ingestion.incremental_ingest,
        ingestion.run_configured_job,
        ingestion.ingest_selected_links,
        files.enrich_unpacked_files,
        ingestion.ingest_station_system,
    ],
)
def test_processes_all_sources_without_one_task_per_file(spark, backlog_dir, query):
    with scheduled(spark) as metrics:
        assert (
            query(spark, backlog_dir).select("source_id").distinct().count()
            == N_SOURCES
        )
    assert metrics.most_tasks < N_SOURCES
