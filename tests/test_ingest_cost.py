"""Test that ingestion avoids redundant scans and recomputation."""

import random
import re
from datetime import date

import pytest

from spokeline.jobs import ingest
from spokeline.jobs.unpacked import EnrichmentConfig, with_layouts
from spokeline.operators import validation
from spokeline.plans.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from spokeline.plans.workspace import materialize, observe_metrics, get_observed_metrics
from spokeline.queries.ingestion import (
    read_trip_store,
    replace_republished_sources,
    resume_ingest,
)
from spokeline.settings import DEFAULT_ALIASES
from spokeline.sinks import own_columns
from spokeline.sinks.store import TripStore
from spokeline.sources import csv_files, file_tree, text_lines
from spokeline.sources.landing import land_table
from spokeline.sources.tables import create_inline_table
from tests.support.compare import assert_rows
from tests.support.tables import LANDED_AT, SYSTEMS, make_df, write_tables, make_zip
from tests.support.work import executed_plans, task_metrics

TRIP_HEADER = "start_date,end_date,start_station_code,end_station_code\n"
TRIP = "2019-07-04 08:00,2019-07-04 08:10,1,2\n"


def make_archive_row(archive_id, source, members):
    return (
        archive_id,
        "alder",
        f"https://a.example/{source}.zip",
        LANDED_AT,
        make_zip(members),
    )


def capture_materialized_plans(module, monkeypatch):
    """Return a list that collects the optimized plan of each DataFrame ``module`` materializes."""
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans


def test_ingestion_avoids_redundant_line_scans(spark, tmp_path):
    n_sources, n_lines = 20, 500
    # The last trip intentionally has an extra field.
    members = {
        "od_1.csv": TRIP_HEADER + TRIP * n_lines + ",,1,2,surplus",
        "stations.csv": "code,name\n"
        + "".join(f"{n},Stop {n}\n" for n in range(n_lines)),
    }
    archive_rows = [make_archive_row(n, n, members) for n in range(2 * n_sources)]
    input_dir = write_tables(
        tmp_path,
        archives=archive_rows[:n_sources],
        irregular_archives=archive_rows[n_sources:],
    )
    store = TripStore(spark, str(tmp_path / "store"))
    with task_metrics(spark, tmp_path) as tasks:
        assert (
            read_trip_store(spark, input_dir, output_dir=store.root).count()
            == len(archive_rows) * n_lines
        )
    assert_rows(
        store.quarantined().select("record"), [(",,1,2,surplus",)] * len(archive_rows)
    )
    # Both runs scan stations and trips; the second rescans its trips to infer the day/month order.
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in tasks)
        < 5.2 * n_sources * n_lines
    )


def test_counts_and_sizes_require_no_extra_scans(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_lines, "_FEW_FILES", 0)
    valid = {"od_1.csv": TRIP_HEADER + TRIP, "stations.csv": "code\n1\n"}
    no_stations = {"od_1.csv": TRIP_HEADER}
    input_dir = write_tables(
        tmp_path,
        archives=[
            make_archive_row(1, "a", no_stations),
            make_archive_row(2, "a", valid),
            make_archive_row(3, "done", valid),
        ],
        irregular_archives=[
            make_archive_row(4, "b", no_stations),
            make_archive_row(5, "b", valid),
            make_archive_row(6, "empty", {}),
        ],
        ingest_ledger=[("alder", "done", None)] * 2,
    )
    store = TripStore(spark, str(tmp_path / "store"))
    with executed_plans(spark, tmp_path) as plans:
        assert_rows(
            read_trip_store(spark, input_dir, output_dir=store.root).select(
                "source_id"
            ),
            [("a",), ("b",)],
        )
    assert_rows(store.refused.read().select("archive_id"), [(1,), (4,), (6,)])
    assert_rows(
        store.ledger.read().select("source_id", "n_rows"),
        [("a", 1), ("b", 1), *[("done", None)] * 2],
    )
    # Expect one aggregation per run to size its batches, plus one to size the reader's tasks.
    assert (
        sum("SinglePartition, ENSURE" in plan and "n_bytes" in plan for plan in plans)
        == 3
    )
    assert sum("ingest_ledger.parquet" in plan for plan in plans) == 1


@pytest.mark.parametrize(
    ("rows", "totals"),
    [([], [0, 0]), ([(None,)], [1, 0]), ([(2,), (2,), (None,)], [3, 4])],
)
def test_observed_metrics_include_null_and_duplicate_rows(spark, rows, totals):
    observed_df = observe_metrics(
        create_inline_table(spark, rows, "n int").repartition(2), "count(*)", "sum(n)"
    )
    assert_rows(materialize(observed_df), rows)
    assert get_observed_metrics(observed_df) == totals


@pytest.mark.parametrize("small_bytes", [1 << 20, 20])
def test_bundled_and_direct_reads_detect_same_malformed_records(
    spark, tmp_path, monkeypatch, small_bytes
):
    # The files are synthetic, and most are intentionally malformed.
    rng = random.Random(5)
    tokens = [
        b",",
        b",",
        b'"',
        b'""',
        b'"x,y"',
        b"\n",
        b"\r\n",
        b"\r",
        b" ",
        b"a,b",
        "é ".encode(),
    ]
    headers = [b"a,b\n", b"\xef\xbb\xbfa,b\r\n", b"\n\r\na,b,c\n", b""]
    contents = [
        rng.choice(headers) + b"".join(rng.choices(tokens, k=rng.randrange(20)))
        for _ in range(300)
    ]
    for n, content in enumerate(
        [b"", b"\n", b"a,b", b"a,b\na,b\n1,2", b"a,b\n1,2,3\r\r\n", *contents]
    ):
        (tmp_path / f"{n}.csv").write_bytes(content)

    def read_files(bundle_threshold):
        monkeypatch.setattr(text_lines, "_FEW_FILES", bundle_threshold)
        files_df = csv_files.describe_files(
            file_tree.list_files(spark, str(tmp_path)), DEFAULT_ALIASES
        )
        flags_df = files_df.select("path", "needs_order", "has_rejects")
        lines_df = csv_files.read_lines(files_df, {"path": "path"})
        rejected_df = csv_files.read_rejected_lines(files_df, ["path"])
        return [sorted(df.collect()) for df in (flags_df, lines_df, rejected_df)]

    monkeypatch.setattr(text_lines, "_SMALL_FILE_BYTES", small_bytes)
    bundled = read_files(bundle_threshold=0)
    direct = read_files(bundle_threshold=1000)
    assert {row[1:] for row in bundled[0]} == {
        (False, False),
        (False, True),
        (True, True),
    }
    assert bundled == direct


def test_bundled_read_tolerates_invalid_bytes(spark, tmp_path, monkeypatch):
    # The file is intentionally corrupted for this test.
    (tmp_path / "t.csv").write_bytes(b"a\xff,b\n1,\xff\n2,\xff,3")
    monkeypatch.setattr(text_lines, "_FEW_FILES", 0)
    files_df = csv_files.describe_files(
        file_tree.list_files(spark, str(tmp_path)), DEFAULT_ALIASES
    )
    assert_rows(
        csv_files.read_records(files_df, [], ["a\ufffd", "b"]), [("1", "\ufffd")]
    )
    assert_rows(csv_files.read_rejected_lines(files_df, []), [("2,\ufffd,3",)])


def test_replacement_computes_archive_and_file_lists_once(spark, tmp_path, monkeypatch):
    one_trip, two_trips = (
        {"od_1.csv": TRIP_HEADER + TRIP * n, "stations.csv": "code\n1\n"}
        for n in (1, 2)
    )
    no_stations = {"od_1.csv": TRIP_HEADER + TRIP}
    versions = [
        ("a", no_stations),
        ("a", one_trip),
        ("a", two_trips),
        ("a", no_stations),
        ("b", one_trip),
        ("b", one_trip),
    ]
    input_dir = write_tables(
        tmp_path,
        archives=[make_archive_row(n, *version) for n, version in enumerate(versions)],
    )
    validation_plans = capture_materialized_plans(validation, monkeypatch)
    ingest_plans = capture_materialized_plans(ingest, monkeypatch)
    expected = [("alder", "a", 1, 2, True, 1, 2), ("alder", "b", 4, 5, False, 1, 1)]
    assert_rows(replace_republished_sources(spark, input_dir), expected)
    assert max(plan.count("Window [") for plan in validation_plans) == 1
    assert [plan.count("Join ") for plan in ingest_plans if "collect_set" in plan] == [
        1,
        1,
    ]


def test_replacement_extracts_only_archives_that_replace_a_source(
    spark, tmp_path, monkeypatch
):
    one_trip, two_trips = (
        {"od_1.csv": TRIP_HEADER + TRIP * n, "stations.csv": "code\n1\n"}
        for n in (1, 2)
    )
    versions = [
        ("a", one_trip),
        ("a", one_trip),
        ("a", two_trips),
        ("a", {}),
        ("b", one_trip),
        ("b", one_trip),
    ]
    input_dir = write_tables(
        tmp_path,
        archives=[make_archive_row(n, *version) for n, version in enumerate(versions)],
    )
    extracted_ids = []
    original_unpack = validation.unpack

    def unpack_spy(archives, *args, **kwargs):
        extracted_ids.append(sorted(row.archive_id for row in archives.collect()))
        return original_unpack(archives, *args, **kwargs)

    monkeypatch.setattr(validation, "unpack", unpack_spy)
    expected = [("alder", "a", 0, 2, True, 1, 2), ("alder", "b", 4, 5, False, 1, 1)]
    assert_rows(replace_republished_sources(spark, input_dir), expected)
    assert extracted_ids == [[0, 1, 2, 3, 4, 5], [2]]


def test_replacement_with_reused_statuses_matches_revalidation_on_edge_cases(
    spark, tmp_path
):
    no_trips, one_trip, two_trips = (
        {"od_1.csv": TRIP_HEADER + TRIP * n, "stations.csv": "code\n1\n"}
        for n in range(3)
    )
    archive_rows = [
        *(
            make_archive_row(1, "emptied", one_trip),
            make_archive_row(2, "emptied", no_trips),
        ),
        *(
            make_archive_row(3, "repeated", one_trip),
            make_archive_row(4, "repeated", two_trips),
            make_archive_row(4, "repeated", two_trips),
        ),
        *(
            (*make_archive_row(5, "undated", one_trip)[:3], None, make_zip(one_trip)),
            make_archive_row(6, "undated", two_trips),
        ),
        *(
            make_archive_row(7, "", one_trip),
            make_archive_row(8, "", one_trip),
            make_archive_row(9, "", {}),
        ),
    ]
    manifest = land_table(
        make_df(spark, "archives", archive_rows), str(tmp_path / "landing")
    )
    config = EnrichmentConfig(SYSTEMS, make_df(spark, "holiday_dates", []))
    results = []
    for reuse_statuses in (False, True):
        ingestor = ingest.ArchiveIngestor(
            TripStore(spark, str(tmp_path / str(reuse_statuses))), config
        )
        validated_df = ingestor.run(manifest)
        result_df = ingestor.replace_republished(
            validated_df if reuse_statuses else manifest, checked=reuse_statuses
        ).drop("run_id")
        output_dfs = (
            result_df.select(*sorted(result_df.columns)),
            ingestor.store.trips(),
            ingestor.store.refused.read(),
        )
        results.append([sorted(df.collect(), key=repr) for df in output_dfs])
    assert {row.archive_id for row in results[0][0] if row.chosen} == {2, 4, 6}
    assert results[0] == results[1]


def test_resume_ingest_counts_read_only_start_dates(spark, tmp_path):
    members = {
        "od_1.csv": f"{TRIP_HEADER}{TRIP}{TRIP},,,\n",
        "stations.csv": 'code,name\n1,"Pier, east"\n',
    }
    counts_df = resume_ingest(
        spark, write_tables(tmp_path, archives=[make_archive_row(1, "", members)])
    )
    assert_rows(counts_df, [("alder", "", date(2019, 7, 4), 2), ("alder", "", None, 1)])
    assert (
        "end_station_code"
        not in counts_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_column_projection_handles_nulls_empty_strings_and_duplicates(spark, tmp_path):
    rows = [
        ("a", "1", 'x,"y"\n', None, 1),
        ("a", "1", None, "", None),
        ("a", "1", None, "", None),
    ]
    df = create_inline_table(
        spark,
        rows,
        "system_tag string, source_id string, note string, code string, n int",
    )
    output_df = df.selectExpr(
        "*", "'' AS further_header", "CAST(array() AS ARRAY<STRING>) AS further_values"
    )
    path = str(tmp_path / "trips")
    own_columns.write_sources(output_df, ["note", "code", "n"], path, None)
    full_df = own_columns.read_sources(spark, path, df.schema, with_own=False)
    for columns in (["code"], ["n", "note"]):
        projected_df = own_columns.read_sources(
            spark, path, df.schema, with_own=False, only=columns
        )
        assert projected_df.columns == ["system_tag", "source_id", *columns]
        assert sorted(projected_df.collect(), key=repr) == sorted(
            full_df.select(projected_df.columns).collect(), key=repr
        )
    assert own_columns.read_sources(
        spark, str(tmp_path / "nothing"), df.schema, only=["n"]
    ).isEmpty()


def test_layouts_keep_duplicate_and_empty_files_and_drop_null_source_keys(spark):
    time_columns = ["start_date", "end_date"]
    rows = [
        ("birch", "a", [*time_columns, "y"]),
        ("birch", "a", [*time_columns, "y"]),
        ("birch", "a", ["x", *time_columns]),
        ("birch", "a", ["lacks_times"]),
        ("birch", "", []),
        ("birch", None, [*time_columns, "z"]),
        (None, "a", [*time_columns, "z"]),
    ]
    files_df = create_inline_table(
        spark, rows, "system_tag string, source_id string, column_names array<string>"
    )
    files_df = files_df.selectExpr("*", "true AS is_trip", "false AS is_station")
    config = EnrichmentConfig(SYSTEMS, make_df(spark, "holiday_dates", []))
    layouts_df = with_layouts(files_df, config).select(
        "source_id", "attribute_names", "own_names"
    )
    assert sorted(layouts_df.collect()) == [("", [], [])] + [("a", [], ["x", "y"])] * 4
    assert with_layouts(files_df.limit(0), config).isEmpty()


@pytest.mark.parametrize("broadcast_limit", [DEFAULT_BROADCAST_LIMIT, 0])
def test_stations_are_deduplicated_only_once(
    spark, tmp_path, monkeypatch, configure, broadcast_limit
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_limit})
    # Only code 2's two names fan out the join. Code 1 and the null code are duplicates after normalization.
    stations_csv = (
        "code,name\n1,Pier\n01,Pier\n1.0,Pier\n2,Park\n2,Old park\n,Depot\nNA,Depot\n"
    )
    members = {
        "od_1.csv": f"{TRIP_HEADER}{TRIP},,,\n",
        "stations.csv": stations_csv,
        "stations_2.csv": stations_csv,
    }
    plans = capture_materialized_plans(own_columns, monkeypatch)
    counts_df = resume_ingest(
        spark, write_tables(tmp_path, archives=[make_archive_row(1, "a", members)])
    )
    assert_rows(
        counts_df, [("alder", "a", date(2019, 7, 4), 2), ("alder", "a", None, 1)]
    )
    write_plans = [plan for plan in plans if "_list_code" in plan]
    assert len(write_plans) == 2
    assert not any(
        re.search(r"Aggregate \[system_tag#\d+, source_id#\d+, code#", plan)
        for plan in write_plans
    )
