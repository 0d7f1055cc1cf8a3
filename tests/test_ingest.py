"""Test store contents after ingestion, including reruns and interrupted runs."""

import csv
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from spokeline.jobs.ingest import ArchiveIngestor
from spokeline.jobs.unpacked import EnrichmentConfig
from spokeline.plans.joins import BROADCAST_LIMIT_SETTING
from spokeline.plans.workspace import get_scratch_root
from spokeline.queries.ingestion import ingest_sources
from spokeline.settings import SOURCE_KEY
from spokeline.sinks.store import TripStore
from spokeline.sources.landing import land_table
from spokeline.streaming.replay import replay
from spokeline.streaming.sources import ingest_archives
from tests.support.awkward_tables import (
    TRIPS_BY_CODE_CSV,
    TRIPS_BY_NAME_CSV,
    STATIONS_BY_PK_CSV,
    WIDE_CSV,
)
from tests.support.compare import assert_rows, records
from tests.support.plain_files import ReferenceDataset
from tests.support.tables import SYSTEMS, get_file_mtimes, make_df, make_zip

VALID_ARCHIVE = make_zip({"t.csv": TRIPS_BY_CODE_CSV})
MIXED_SCHEMA_SOURCES = [
    ("a.csv", b"start_date,end_date,x,ride_id\n,,1,R1\n"),
    (
        "b.zip",
        make_zip(
            {"1": "y,start_date,end_date\n2,,\n", "2": "start_date,end_date,b\n,,3\n"}
        ),
    ),
    ("wide.csv", WIDE_CSV.encode()),
]
OVERLONG_LINE = TRIPS_BY_CODE_CSV.splitlines()[-1]


@pytest.fixture
def store(spark, tmp_path):
    return TripStore(spark, str(tmp_path / "store"))


@pytest.fixture
def ingest_with(spark, store):
    return lambda **options: ArchiveIngestor(
        store, EnrichmentConfig(SYSTEMS, make_df(spark, "holiday_dates", []), **options)
    )


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that lands (file name, content) pairs one day apart and returns their manifest."""

    def land_archives(*archives, system="cedar"):
        rows = [
            (n, system, f"https://a.example/{name}", datetime(2020, 1, 1 + n), content)
            for n, (name, content) in enumerate(archives)
        ]
        return land_table(make_df(spark, "archives", rows), str(tmp_path / "landing"))

    return land_archives


def read_written_rows(store):
    paths = sorted(Path(store.trips_path).rglob("*.csv"))
    return [
        row for path in paths for row in csv.DictReader(path.read_text().splitlines())
    ]


def read_written_lines(store):
    """Return sorted (partition directory, header, line) tuples for all output data lines."""
    files = [
        (path.parent.name, *path.read_text().splitlines())
        for path in Path(store.trips_path).rglob("*.csv")
    ]
    return sorted(
        (partition, header, line)
        for partition, header, *lines in files
        for line in lines
    )


def test_reruns_retry_rejected_sources_without_modifying_existing_files(
    spark, store, ingest_with, land
):
    # The second archive is intentionally truncated.
    archives = [("a.zip", VALID_ARCHIVE), ("b.zip", VALID_ARCHIVE[:50])]
    ingestor = ingest_with()
    ingestor.run(land(*archives))
    initial_mtimes = get_file_mtimes(store.root)
    assert ingestor.run(land(*archives)).filter("chosen").count() == 0
    assert get_file_mtimes(store.root) == initial_mtimes

    ingestor.run(
        land(*archives, ("a.csv", TRIPS_BY_NAME_CSV.encode()), ("b.zip", VALID_ARCHIVE))
    )
    assert initial_mtimes.items() < get_file_mtimes(store.root).items()
    assert_rows(
        store.ledger.read().select("source_id", "archive_id", "n_rows"),
        [("a", 0, 3), ("b", 3, 3)],
    )
    assert_rows(
        store.refused.read().select("archive_id", "status"), [(1, "bad_archive")]
    )
    assert_rows(
        store.quarantined().select("source_id", "record"),
        [("a", OVERLONG_LINE), ("b", OVERLONG_LINE)],
    )
    assert not list(
        Path(get_scratch_root(spark).removeprefix("file:")).glob("staging-*")
    )


def test_retry_of_uncommitted_run_creates_no_duplicates(store, ingest_with, land):
    manifest = land(("a.zip", VALID_ARCHIVE))
    ingest_with().run(manifest, record=False)
    assert store.ledger.read().count() == store.quarantined().count() == 0
    ingest_with().run(manifest)
    assert (
        store.trips().count(),
        store.ledger.read().count(),
        store.quarantined().count(),
    ) == (3, 1, 1)


def test_failed_write_commits_nothing(store, ingest_with, land):
    with pytest.raises(Exception, match="Unreadable time: never"):
        ingest_with(strict=True).run(land(("a.zip", VALID_ARCHIVE)))
    assert store.ledger.read().count() == store.trips().count() == 0


def test_preserves_unknown_columns_with_special_names(store, ingest_with, land):
    ingest_with(chunk_size=2).run(land(("a.csv", TRIPS_BY_NAME_CSV.encode())))
    row = next(
        row for row in read_written_rows(store) if row["start_dt"] == "2019-03-10"
    )
    expected = {
        "name": ' Pier "4", east ',
        "latitude_trip": "1.5",
        "_trip": "0",
        'a"b`c': "-3",
        "${x}": "\\",
    }
    assert expected.items() <= row.items()
    assert len(list(Path(store.trips_path).rglob("*.csv"))) == 3


def test_preserves_source_specific_columns_including_wide_schemas(
    store, ingest_with, land
):
    ingest_with().run(land(*MIXED_SCHEMA_SOURCES))
    extra_columns = {
        partition: header.partition("name_trip,")[2].split(",")
        for partition, header, _ in read_written_lines(store)
    }
    wide_columns = sorted(f"c{n}" for n in range(250))
    assert extra_columns == {
        "source_id=a": ["ride_id", "x"],
        "source_id=b": ["b", "y"],
        "source_id=wide": wide_columns,
    }
    df = store.all_columns()
    assert df.columns[-254:] == ["b", *wide_columns, "ride_id", "x", "y"]
    populated = [
        {name: value for name, value in row.items() if value}
        for row in records(df.drop(*SOURCE_KEY))
    ]
    expected = [
        {"b": "3"},
        {name: name[1:] for name in wide_columns},
        {"ride_id": "R1", "x": "1"},
        {"y": "2"},
    ]
    assert sorted(populated, key=list) == expected


def test_incremental_resumed_streamed_and_batched_runs_match_full_run(
    spark, store, ingest_with, land, tmp_path
):
    manifest = land(*MIXED_SCHEMA_SOURCES)
    ingest_with().run(manifest)
    incremental, resumed, streamed, batched = ingestors = [
        replace(ingest_with(), store=TripStore(spark, str(tmp_path / str(n))))
        for n in range(4)
    ]
    incremental.run(manifest.filter("archive_id = 0"))
    incremental.run(manifest)
    resumed.run(manifest.filter("archive_id > 0"), record=False)
    resumed.run(manifest)
    replay(
        manifest,
        "landed_at",
        lambda stream_df: ingest_archives(stream_df, streamed),
        count=2,
    )
    replace(batched, wave_archives=1).run(manifest)
    assert [read_written_lines(ingestor.store) for ingestor in ingestors] == [
        read_written_lines(store)
    ] * 4


def test_retry_after_batch_failure_skips_committed_batches(
    store, ingest_with, land, monkeypatch
):
    manifest = land(*((f"{n}.zip", VALID_ARCHIVE) for n in range(8)))
    ingestor = replace(ingest_with(), wave_archives=4)
    original_record = store.record

    def fail_after_first_commit(outcome):
        if store.ledger.exists():
            raise ConnectionError("lost in the second wave")
        original_record(outcome)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store, "record", fail_after_first_commit)
        ingestor.run(manifest)
    n_committed = store.ledger.read().count()
    assert 0 < n_committed < 8
    assert ingestor.run(manifest).count() == 8 - n_committed
    assert (store.ledger.read().count(), store.trips().count()) == (8, 24)


def test_ingested_and_unsupported_archives_are_not_copied(
    spark, store, ingest_with, monkeypatch
):
    names = ["done.zip", "sheet.xlsx", "fresh.zip"]
    rows = [
        (n, "cedar", f"https://a.example/{name}", datetime(2020, 1, 1), VALID_ARCHIVE)
        for n, name in enumerate(names)
    ]
    store.adopt(make_df(spark, "ingest_ledger", [("cedar", "done", None)]))
    scratch_dir = Path(get_scratch_root(spark).removeprefix("file:"))
    copied = []
    monkeypatch.setattr(
        store,
        "record",
        lambda _: copied.extend(p.name for p in scratch_dir.glob("landing-*/*/*")),
    )
    ingest_with().run(make_df(spark, "archives", rows))
    assert copied == ["2-fresh.zip"]
    assert_rows(
        store.refused.read().select("archive_id", "status"), [(1, "unsupported")]
    )


def test_later_archives_are_validated_but_staged_only_if_selected(
    spark, store, ingest_with, land, monkeypatch
):
    # The second and fourth archives are intentionally truncated.
    manifest = land(
        *zip(
            ["a.zip"] * 3 + ["b.zip"] * 3,
            [
                VALID_ARCHIVE,
                VALID_ARCHIVE[:50],
                VALID_ARCHIVE,
                VALID_ARCHIVE[:50],
                VALID_ARCHIVE,
                VALID_ARCHIVE,
            ],
        )
    )
    scratch_dir = Path(get_scratch_root(spark).removeprefix("file:"))
    staged = []
    original_report = store.report_refused

    def capture_staged_and_report(outcome):
        staged.extend(path.parent.name for path in scratch_dir.glob("staging-*/*/*"))
        original_report(outcome)

    monkeypatch.setattr(store, "report_refused", capture_staged_and_report)
    ingest_with().run(manifest)
    assert sorted(staged) == ["0", "4"]
    assert_rows(
        store.ledger.read().select("source_id", "archive_id", "n_rows"),
        [("a", 0, 3), ("b", 4, 3)],
    )
    assert_rows(
        store.refused.read().select("archive_id", "status"),
        [(1, "bad_archive"), (3, "bad_archive")],
    )


def test_recovers_timestamps_when_enabled(store, ingest_with, land):
    ingest_with(recover_times=True).run(
        land(("a.csv", b"starttime,stoptime\n7/4/19 1:05 PM,2019-07-04T14:00Z\n"))
    )
    assert_rows(
        store.trips().select("start_year", "start_month", "start_hour", "end_hour"),
        [(2019, 7, 13, 14)],
    )
    with pytest.raises(ValueError, match="recover_times"):
        ingest_with(recover_times=True, day_first=True)


def test_quarantines_multiline_records_and_unclosed_quotes(store, ingest_with, land):
    # The second record intentionally spans multiple lines, and the fourth has an unclosed quote.
    multiline = [',,2,"first line', "second, line", 'last ""line""",x']
    unclosed = [',,4,"never closed']
    lines = [
        "start_date,end_date,n,note,more",
        ',,1,5" nail',
        *multiline,
        ',,3,"a, b"',
        *unclosed,
        ",,5,",
    ]
    ingest_with().run(land(("a.csv", "\r\n".join(lines).encode())))
    assert sorted(row["n"] for row in read_written_rows(store)) == ["1", "3", "5"]
    assert_rows(store.quarantined().select("record"), zip(multiline + unclosed))


@pytest.mark.parametrize("wanted", [["docks", "absent"], "all"])
def test_includes_extra_station_columns_when_requested(
    store, ingest_with, land, wanted
):
    archive = make_zip(
        {"od_1.csv": TRIPS_BY_CODE_CSV, "stations.csv": STATIONS_BY_PK_CSV}
    )
    ingest_with(station_columns=wanted).run(land(("a.zip", archive), system="alder"))
    docks = sorted((row["docks"], row["docks_end"]) for row in read_written_rows(store))
    assert docks == [("", ""), ("12", ""), ("12", "")]


def test_station_lookup_exceeding_broadcast_limit(spark, awkward_dir, configure):
    configure({BROADCAST_LIMIT_SETTING: 0})
    assert_rows(
        ingest_sources(spark, awkward_dir), ReferenceDataset(awkward_dir).ingested()
    )
