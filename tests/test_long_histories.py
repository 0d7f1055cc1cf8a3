"""Test that large ingestion histories are not collected to the driver on every wave, batch or run."""

from dataclasses import replace

import pytest

from spokeline.jobs.collect import collect_system
from spokeline.jobs.ingest import ArchiveIngestor
from spokeline.jobs.unpacked import EnrichmentConfig
from spokeline.plans import joins
from spokeline.queries.ingestion import run_configured_job
from spokeline.sinks.store import TripStore
from spokeline.sources.landing import land_table
from spokeline.sources.tables import create_inline_table
from spokeline.streaming.replay import replay
from spokeline.streaming.sources import ingest_archives
from tests.support.awkward_tables import TRIPS_BY_CODE_CSV, STATIONS_BY_PK_CSV
from tests.support.tables import LANDED_AT, SYSTEMS, make_df, write_tables, make_zip
from tests.support.work import task_results

N_HISTORICAL_SOURCES = 30_000
# Well above the overhead of a task result, and well below the size of the historical keys.
MAX_BYTES = 100_000
ARCHIVE = make_zip({"od_1.csv": TRIPS_BY_CODE_CSV, "stations.csv": STATIONS_BY_PK_CSV})


def make_archive_row(archive_id, source_id, content=ARCHIVE, landed_at=LANDED_AT):
    return archive_id, "alder", f"https://a.example/{source_id}.zip", landed_at, content


def make_history_df(spark, template_df):
    """Generate historical sources with the columns of ``template_df`` and keys that compress poorly."""
    history_df = spark.range(N_HISTORICAL_SOURCES, numPartitions=1).selectExpr(
        "'alder' AS system_tag",
        "md5(STRING(id)) AS source_id",
        "xxhash64(id) AS archive_id",
        "concat('https://a.example/', source_id, '.xlsx') AS url",
        "source_id AS location",
        "id AS n_bytes",
        "'unsupported' AS status",
    )
    return history_df.unionByName(
        template_df.limit(0), allowMissingColumns=True
    ).select(*template_df.columns)


@pytest.fixture
def ingest(spark, tmp_path):
    return ArchiveIngestor(
        TripStore(spark, str(tmp_path / "store")),
        EnrichmentConfig(SYSTEMS, make_df(spark, "holiday_dates", [])),
    )


@pytest.fixture
def with_history(spark, tmp_path):
    def write_with_history(manifest):
        path = str(tmp_path / "manifest")
        manifest.union(make_history_df(spark, manifest)).write.parquet(path)
        return spark.read.parquet(path)

    return write_with_history


def test_replace_republished_keeps_ledger_manifest_and_rejections_on_executors(
    spark, ingest, with_history, tmp_path
):
    store = ingest.store
    larger_archive = make_zip(
        {
            "od_1.csv": TRIPS_BY_CODE_CSV,
            "od_2.csv": TRIPS_BY_CODE_CSV,
            "stations.csv": STATIONS_BY_PK_CSV,
        }
    )
    downloads = [
        make_archive_row(1, "a"),
        make_archive_row(2, "b"),
        make_archive_row(3, "a", larger_archive),
        make_archive_row(4, "b"),
        make_archive_row(5, "b", b""),
    ]
    manifest = land_table(
        make_df(spark, "archives", downloads), str(tmp_path / "landing")
    )
    ingest.run(manifest)
    for table in (store.ledger, store.refused):
        table.append(make_history_df(spark, table.read()))
    with task_results(spark, tmp_path) as result_sizes:
        result = ingest.replace_republished(with_history(manifest))
    assert {row.archive_id: row.n_rows for row in result.collect()} == {
        3: 6,
        4: None,
        5: None,
    }
    assert store.refused.read().count() == N_HISTORICAL_SOURCES + 1
    assert max(result_sizes) < MAX_BYTES


def test_micro_batches_share_broadcast_limit(spark, ingest, configure, monkeypatch):
    # Each station list is about 10 kB, so two batches fit within the limit and the third exceeds it.
    configure({joins.BROADCAST_LIMIT_SETTING: 25_000})
    archive = make_zip(
        {
            "od_1.csv": TRIPS_BY_CODE_CSV,
            "stations.csv": f"code,name\n1,{'x' * 10_000}\n",
        }
    )
    downloads = [
        make_archive_row(day, day, archive, LANDED_AT.replace(day=day))
        for day in (1, 2, 3)
    ]
    strategies = []
    original_enrich = EnrichmentConfig.enrich

    def record_strategy(config, trips, stations, strategy):
        if not stations.isEmpty():
            strategies.append(strategy)
        return original_enrich(config, trips, stations, strategy)

    monkeypatch.setattr(EnrichmentConfig, "enrich", record_strategy)
    trips = replay(
        make_df(spark, "archives", downloads),
        "landed_at",
        lambda stream: ingest_archives(stream, ingest),
    )
    assert (trips.count(), trips.filter("length(name) = 10000").count()) == (9, 6)
    assert strategies == [joins.BROADCAST, joins.BROADCAST, joins.SORT_MERGE]


@pytest.mark.parametrize("as_manifest", [False, True])
def test_incremental_run_keeps_ledger_on_executors(
    spark, ingest, tmp_path, as_manifest
):
    ledger = make_df(spark, "ingest_ledger", [("alder", "old", LANDED_AT)])
    ingest.store.adopt(ledger.union(make_history_df(spark, ledger)))
    archives = make_df(
        spark,
        "archives",
        [
            make_archive_row(1, "old"),
            make_archive_row(2, "new"),
            make_archive_row(3, "new"),
        ],
    )
    if as_manifest:
        archives = land_table(archives, str(tmp_path / "landing"))
    with task_results(spark, tmp_path) as result_sizes:
        result = ingest.run(archives)
    assert sorted((row.archive_id, row.n_rows) for row in result.collect()) == [
        (2, 3),
        (3, None),
    ]
    assert max(result_sizes) < MAX_BYTES


def test_configured_job_keeps_ledger_on_executors(spark, tmp_path):
    landed = make_archive_row(1, "2020-01")
    tables_dir = write_tables(
        tmp_path,
        systems=[vars(SYSTEMS[0])],
        archives=[landed],
        listing_pages=[
            (
                1,
                "alder",
                LANDED_AT,
                f'<a class="{SYSTEMS[0].link_class}" href="{landed[2]}">Download</a>',
            )
        ],
        ingest_ledger=make_history_df(
            spark, make_df(spark, "ingest_ledger", [])
        ).collect(),
    )
    with task_results(spark, tmp_path) as result_sizes:
        runs = [
            run_configured_job(
                spark, tables_dir, output_dir=str(tmp_path / "out")
            ).collect()
            for _ in range(2)
        ]
    assert [(row.status, row.n_rows) for (row,) in runs] == [
        ("written", 3),
        ("done_before", None),
    ]
    assert max(result_sizes) < MAX_BYTES


def test_link_statuses_are_computed_on_executors(spark, ingest, with_history, tmp_path):
    landed = make_archive_row(1, "landed")
    pending = make_archive_row(2, "awaited")
    manifest = with_history(
        land_table(make_df(spark, "archives", [landed]), str(tmp_path / "landing"))
    )
    links = create_inline_table(
        spark, [landed[:3], pending[:3]], "listed_no int, system_tag string, url string"
    )
    single_wave_ingestor = replace(ingest, wave_archives=2 * N_HISTORICAL_SOURCES)
    with task_results(spark, tmp_path) as result_sizes:
        report = collect_system(
            single_wave_ingestor, SYSTEMS[0], links, None, lambda *_: manifest
        ).collect()
    assert sorted((row.source_id, row.status) for row in report) == [
        ("awaited", "pending"),
        ("landed", "written"),
    ]
    assert [row.source_id for row in ingest.store.pending("alder").collect()] == [
        "awaited"
    ]
    assert max(result_sizes) < MAX_BYTES
