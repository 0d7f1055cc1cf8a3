"""Test reading and writing CSV directories where each source has its own header."""

import pytest

from spokeline.jobs.ingest import ArchiveIngestor
from spokeline.jobs.unpacked import EnrichmentConfig
from spokeline.sinks import csv_folders, own_columns
from spokeline.sinks.store import TripStore
from spokeline.sources.tables import create_inline_table
from tests.support.compare import assert_rows
from tests.support.tables import LANDED_AT, SYSTEMS, get_file_mtimes, make_df
from tests.support.work import scheduled

NOTES_SCHEMA = "system_tag string, source_id string, note string, further_header string, further_values array<string>"
COMMON_COLUMNS = ["system_tag", "source_id", "note"]


def test_job_count_does_not_scale_with_distinct_headers(spark, tmp_path):
    def count_ingest_jobs(n_headers):
        bodies = [
            f"start_date,end_date,c{n % n_headers}\n,,{n}\n".encode() for n in range(30)
        ]
        rows = [
            (n, "cedar", f"https://a.example/{n}.csv", LANDED_AT, body)
            for n, body in enumerate(bodies)
        ]
        store = TripStore(spark, str(tmp_path / str(n_headers)))
        with scheduled(spark) as metrics:
            ArchiveIngestor(
                store, EnrichmentConfig(SYSTEMS, make_df(spark, "holiday_dates", []))
            ).run(make_df(spark, "archives", rows))
        stored = dict(store.with_own_columns().select("source_id", "own").collect())
        assert stored == {str(n): {f"c{n % n_headers}": str(n)} for n in range(30)}
        return metrics.n_jobs

    assert count_ingest_jobs(30) < count_ingest_jobs(1) + 10


def test_special_characters_round_trip_with_custom_and_spark_readers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(own_columns, "_BLOCK_BYTES", 3)
    texts = ["a,b", '5" nail', "two\nlines", "a\rb", " é\\ ", "\ufeffmark", "NA", None]
    expected = [
        ("a", source, text)
        for source in ("", "01", "Q1%20 +é", "a/b=c:[d]{e}^#")
        for text in texts
    ]
    df = create_inline_table(
        spark, [(*row, ',"x,y"', [row[2]]) for row in expected], NOTES_SCHEMA
    )
    path = str(tmp_path / "t")
    schema = df.select(*COMMON_COLUMNS).schema
    own_columns.write_sources(df, ["note"], path, None)
    expected_with_extra = [(*row, row[2]) for row in expected]
    assert_rows(
        own_columns.read_merged_schema(spark, path, schema).toDF(
            *COMMON_COLUMNS, "again"
        ),
        expected_with_extra,
    )
    assert_rows(
        csv_folders.read_sources(spark, path, schema.add("again", "string")),
        expected_with_extra,
    )


def test_files_fill_to_row_limit_across_arrow_batches(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    df = create_inline_table(
        spark, [("a", str(n % 2), "x", "", []) for n in range(14)], NOTES_SCHEMA
    ).coalesce(1)
    counts = own_columns.write_sources(df, ["note"], str(tmp_path / "t"), 3)
    assert_rows(counts.select("source_id", "n_rows"), [("0", 7), ("1", 7)])
    assert (
        sorted(path.read_text() for path in tmp_path.rglob("*.csv"))
        == ["note\nx\n"] * 2 + ["note\nx\nx\nx\n"] * 4
    )


def test_source_is_overwritten_only_on_successful_write(spark, tmp_path):
    path = str(tmp_path / "t")
    initial_df = create_inline_table(
        spark, [("a", "1", "old", "", []), ("a", "2", "old", "", [])], NOTES_SCHEMA
    )
    own_columns.write_sources(initial_df, ["note"], path, None)
    mtimes_before = get_file_mtimes(tmp_path)
    failing_expr = "IF(source_id = '1', 'new', raise_error('disk full')) AS note"
    with pytest.raises(Exception, match="disk full"):
        own_columns.write_sources(
            initial_df.repartition(1).selectExpr("* EXCEPT (note)", failing_expr),
            ["note"],
            path,
            None,
        )
    assert get_file_mtimes(tmp_path) == mtimes_before
    own_columns.write_sources(
        create_inline_table(spark, [("a", "1", "new", "", [])], NOTES_SCHEMA),
        ["note"],
        path,
        None,
    )
    stored = own_columns.read_merged_schema(
        spark, path, initial_df.select(*COMMON_COLUMNS).schema
    )
    assert_rows(stored, [("a", "1", "new"), ("a", "2", "old")])
    assert [file.read_text() for file in (tmp_path / "_t.replaced").rglob("*.csv")] == [
        "note\nold\n"
    ]
