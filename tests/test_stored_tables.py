"""Test overwrite and upsert semantics for CSV directories and Parquet tables."""

import itertools
from datetime import date, datetime

import duckdb
import pytest

from spokeline.jobs import maintenance
from spokeline.operators.holidays import join_calendar
from spokeline.plans import joins
from spokeline.queries.enrichment_sql import ENRICHED_TRIPS
from spokeline.queries.publishing_sql import CURRENT_STATIONS
from spokeline.sinks import csv_folders, swap
from spokeline.sinks.parquet_tables import ParquetTable
from spokeline.sinks.published import publish, read_published
from spokeline.sources.tables import Tables, create_inline_table
from tests.support.compare import assert_matches_sql, assert_rows, records
from tests.support.tables import (
    SYSTEMS,
    get_file_mtimes,
    make_df,
    make_station,
    make_trip,
)

NOTES_SCHEMA = "system_tag string, source_id string, note string"


def test_rewriting_source_overwrites_only_that_source(spark, tmp_path):
    initial_df = create_inline_table(
        spark,
        [("a", "1", "old"), ("a", "01", "other"), ("b", "1", "other")],
        NOTES_SCHEMA,
    )
    csv_folders.write_sources(initial_df, str(tmp_path))
    csv_folders.write_sources(
        create_inline_table(spark, [("a", "1", "new")], NOTES_SCHEMA), str(tmp_path)
    )
    stored = csv_folders.read_sources(spark, str(tmp_path), initial_df.schema)
    assert_rows(stored, [("a", "1", "new"), ("a", "01", "other"), ("b", "1", "other")])


def test_publish_overwrites_table_only_on_success(spark, tmp_path):
    path = str(tmp_path)
    (tmp_path / "unrelated.txt").touch()
    for rows in ([("a", "1", "old"), ("b", "1", "old")], [("a", "1", "new")]):
        assert_rows(
            publish(
                create_inline_table(spark, rows, NOTES_SCHEMA), path, ["system_tag"]
            ),
            rows,
        )
    with pytest.raises(Exception, match="disk full"):
        publish(
            spark.range(1).selectExpr("STRING(raise_error('disk full')) AS note"), path
        )
    assert_rows(read_published(spark, path).select("note"), [("new",)])
    assert (tmp_path / "unrelated.txt").exists()


@pytest.mark.parametrize("whole_table", [False, True])
def test_swap_recovers_from_crash_at_any_step_without_data_loss(
    spark, tmp_path, monkeypatch, whole_table
):
    old_rows = [("a", "1", "old"), ("a", "2", "old"), ("b", "1", "old")]
    new_rows = [("a", "1", "new"), ("c", "1", "new")]
    original_move = swap.move
    for n_moves in itertools.count():
        remaining_moves = iter(range(n_moves))

        def move_until_crash(*args, remaining_moves=remaining_moves):
            if next(remaining_moves, None) is None:
                raise ConnectionError
            original_move(*args)

        path = str(tmp_path / str(n_moves))
        table = ParquetTable(
            spark,
            path,
            create_inline_table(spark, [], NOTES_SCHEMA).schema,
            ["system_tag", "source_id"],
        )
        table.append(create_inline_table(spark, old_rows, NOTES_SCHEMA))
        with monkeypatch.context() as patch:
            patch.setattr(swap, "move", move_until_crash)
            try:
                (table.replace if whole_table else table.replace_partitions)(
                    create_inline_table(spark, new_rows, NOTES_SCHEMA)
                )
                break
            except ConnectionError:
                pass
        with pytest.raises(RuntimeError, match="being replaced"):
            table.read()
        assert_rows(
            table.read_for_update(),
            new_rows if whole_table else new_rows + old_rows[1:],
        )
    assert n_moves >= 5


def test_one_changed_station_rewrites_one_bucket(spark, tmp_path):
    path = str(tmp_path / "master")
    maintenance.merge_stations(
        make_df(spark, "stations", [make_station(str(n)) for n in range(200)]), path
    )
    mtimes_before = get_file_mtimes(path)
    assert (
        maintenance.merge_stations(
            make_df(spark, "stations", [make_station("7", "New")]), path
        ).count()
        == 200
    )
    assert (
        len(mtimes_before),
        len(mtimes_before.items() - get_file_mtimes(path).items()),
    ) == (16, 1)


@pytest.mark.parametrize("most_listed", [1, 10])
def test_upsert_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch, most_listed
):
    monkeypatch.setattr(joins, "MAX_LISTED_PARTITIONS", most_listed)
    old_rows = [
        ("a", "1", "old"),
        (None, "2", "old"),
        ("a", "3", "old"),
        (None, "4", "old"),
        ("b", "5", "old"),
    ]
    new_rows = [("a", "1", "new"), (None, "2", "new")]
    table = ParquetTable(
        spark,
        str(tmp_path / "t"),
        create_inline_table(spark, [], NOTES_SCHEMA).schema,
        ["system_tag"],
    )
    table.upsert(create_inline_table(spark, old_rows, NOTES_SCHEMA), ["source_id"])
    mtimes_before = get_file_mtimes(tmp_path / "t/system_tag=b")
    table.upsert(create_inline_table(spark, new_rows, NOTES_SCHEMA), ["source_id"])
    assert_rows(table.read(), new_rows + old_rows[2:])
    assert get_file_mtimes(tmp_path / "t/system_tag=b") == mtimes_before


def test_merge_stations_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    stations = Tables(spark, awkward_dir)["stations"]
    named = stations.filter("name IS NOT NULL")
    unnamed = stations.filter("name IS NULL")
    for batch in (unnamed, named, stations.limit(0), unnamed):
        master = maintenance.merge_stations(batch, str(tmp_path / "master"))
    assert_matches_sql(master, CURRENT_STATIONS, awkward_dir)


def test_correction_clears_month_partition_of_superseded_record(spark, tmp_path):
    original = make_trip(ride_id="r", landed_at=datetime(2020, 1, 5))
    unrelated = make_trip(landed_at=datetime(2020, 2, 5))
    corrected = make_trip(ride_id="r", destination=None, landed_at=datetime(2020, 3, 5))
    path = str(tmp_path / "rides")
    maintenance.merge_rides(make_df(spark, "trips", [original, unrelated]), path)
    mtimes_before = get_file_mtimes(f"{path}/landed_month=2020-02-01")
    for batch in ([corrected], [original], [corrected], []):
        assert_rows(
            maintenance.merge_rides(make_df(spark, "trips", batch), path),
            [unrelated, corrected],
        )
    assert (
        mtimes_before
        and get_file_mtimes(f"{path}/landed_month=2020-02-01") == mtimes_before
    )
    assert_rows(
        maintenance.merge_rides(make_df(spark, "trips", [unrelated]), path),
        [unrelated, corrected],
    )


def test_refreshing_holidays_keeps_all_rows_and_is_idempotent(spark, tmp_path):
    initial_holidays = [("north", date(2020, 1, 1), "Old")]
    trip_dates = [
        ("alder", date(2020, 1, 1)),
        ("alder", date(2020, 1, 5)),
        ("alder", None),
    ]
    trips = create_inline_table(
        spark,
        [*trip_dates, ("birch", date(2020, 1, 5))],
        "system_tag string, start_dt date",
    )
    initial_df = join_calendar(
        trips, make_df(spark, "holiday_dates", initial_holidays), SYSTEMS
    )
    table = ParquetTable(spark, str(tmp_path / "t"), initial_df.schema, ["system_tag"])
    table.append(initial_df)
    updated_holidays = make_df(
        spark, "holiday_dates", [*initial_holidays, ("north", date(2020, 1, 7), "New")]
    )

    changed_df = maintenance.refresh_holidays(table, updated_holidays, SYSTEMS)
    assert_rows(changed_df, [("alder", date(2020, 1, 5), 2, "New", 4, "Old")])
    assert_rows(table.read(), records(join_calendar(trips, updated_holidays, SYSTEMS)))
    mtimes_after_refresh = get_file_mtimes(table.path)
    assert maintenance.refresh_holidays(table, updated_holidays, SYSTEMS).count() == 0
    assert get_file_mtimes(table.path) == mtimes_after_refresh
