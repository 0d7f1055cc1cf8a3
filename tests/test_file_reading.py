"""Tests for recursive file listing and byte-range reads of files and archives."""

import random
import re

import pytest

from spokeline.plans.file_tasks import RANGE_BYTES_SETTING
from spokeline.queries import files, ingestion
from spokeline.settings import DEFAULT_ALIASES
from spokeline.sinks.published import read_published
from spokeline.sources import file_tree, trip_files
from tests.support.compare import assert_rows, records
from tests.support.plain_files import ReferenceDataset
from tests.support.tables import LANDED_AT, SYSTEMS, write_tables, make_zip

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def test_listing_is_recursive_and_includes_empty_and_hidden_files(spark, tmp_path):
    sizes = {
        "birch/Q1%20é/t.csv": 3,
        "birch/Q1%20é/a/b/c/_t.csv": 1,
        "alder/s/.empty": 0,
        "alder/stray": 2,
    }
    for path, size in sizes.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("x" * size)
    expected = [
        (*path.split("/", 2), size)
        for path, size in sizes.items()
        if path != "alder/stray"
    ]
    assert_rows(file_tree.list_sources(spark, str(tmp_path)).drop("location"), expected)
    assert file_tree.list_sources(spark, str(tmp_path / "missing")).count() == 0


def test_reads_files_with_special_names(spark, tmp_path):
    names = [
        "_a.csv",
        ".b",
        "_c/d.csv",
        "e:1.csv",
        "f.csv.gz",
        "g[1]{2}*?.csv",
        "h%20 +#é\u00a0\u2003🚲,|^`=.csv",
    ]
    for n, name in enumerate(names):
        (tmp_path / "birch/s" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "birch/s" / name).write_text(
            f"\ufeff\n\nstart_date,end_date\n{n},a\rb"
        )
    files_df = trip_files.describe(
        file_tree.list_sources(spark, str(tmp_path)), SYSTEMS, DEFAULT_ALIASES
    )
    trips_df = trip_files.read_trips(files_df).select(
        "file_path", "start_date", "end_date"
    )
    assert_rows(trips_df, [(name, str(n), "a\rb") for n, name in enumerate(names)])


@pytest.mark.parametrize("query", [files.scan_trips, files.scan_stations])
def test_scan_uses_text_source_without_python_udfs(spark, sample_dir, query):
    plan = query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1
    assert not re.search("Python|InArrow|InPandas|SortMergeJoin|Window", plan)


@pytest.mark.parametrize("step", [1, 2, 3, 7])
def test_encoding_validation_is_independent_of_split_boundaries(
    spark, tmp_path, configure, step
):
    configure({RANGE_BYTES_SETTING: step})
    # All files except the first are intentionally corrupted.
    valid = "start_date,end_date\né駅🚲🚲,é".encode()
    contents = [valid, valid[:-1], valid + b"\x80" * 5, valid.replace(b"\xf0", b"")]
    rows = [
        (n, "cedar", f"https://a.example/{n}.csv", LANDED_AT, c)
        for n, c in enumerate(contents)
    ]
    validated_df = ingestion.validate_archives(
        spark, write_tables(tmp_path, archives=rows)
    )
    assert_rows(
        validated_df.select("archive_id", "status"),
        enumerate(["ok"] + ["bad_encoding"] * 3),
    )


def test_results_are_independent_of_split_boundaries(spark, awkward_dir, configure):
    configure(
        {RANGE_BYTES_SETTING: 37, SPLIT_BYTES: 97, "spark.sql.files.openCostInBytes": 0}
    )
    reference = ReferenceDataset(awkward_dir)
    assert_rows(
        files.scan_trips(spark, awkward_dir),
        [t for file in reference.files for t in file.trips()],
    )
    assert_rows(ingestion.validate_archives(spark, awkward_dir), reference.archives)
    assert_rows(ingestion.ingest_sources(spark, awkward_dir), reference.ingested())


def test_large_file_is_split_across_partitions(spark, tmp_path, configure):
    configure({SPLIT_BYTES: 20_000})
    (tmp_path / "birch/s").mkdir(parents=True)
    (tmp_path / "birch/s/t.csv").write_text(
        "start_date,end_date\n" + "2019-01-01,2019-01-02\n" * 30_000
    )
    files_df = trip_files.describe(
        file_tree.list_sources(spark, str(tmp_path)), SYSTEMS, DEFAULT_ALIASES
    )
    by_partition = (
        trip_files.read_trips(files_df)
        .selectExpr("spark_partition_id() task")
        .groupBy("task")
    )
    counts = [row["count"] for row in by_partition.count().collect()]
    assert sum(counts) == 30_000
    assert len(counts) >= min(4, spark.sparkContext.defaultParallelism)


def test_invalid_archives_do_not_fail_job_or_escape_staging_dir(spark, tmp_path):
    # The archives are intentionally corrupted for this test.
    valid_zip = make_zip(
        {"a.csv": "start_date,end_date\n" * 9, "b.zip": make_zip({"b.csv": "x"})}
    )
    rng = random.Random(3)
    corrupted = [
        valid_zip[:i] + bytes([rng.randrange(256)]) + valid_zip[i + 1 :]
        for i in range(len(valid_zip))
    ]
    contents = [
        valid_zip,
        make_zip({"../../out.csv": "x"}),
        *corrupted,
        *(valid_zip[:i] for i in range(0, 300, 7)),
    ]
    rows = [
        (n, "cedar", f"https://a.example/{n}.zip", LANDED_AT, c)
        for n, c in enumerate(contents)
    ]
    (tmp_path / "tables").mkdir()
    input_dir = write_tables(tmp_path / "tables", archives=rows)
    members = records(
        ingestion.expand_archives(spark, input_dir, output_dir=str(tmp_path / "out"))
    )
    assert {m["sha256"] for m in members} == {
        m["sha256"] for m in members if m["archive_id"] == 0
    }
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "skipped",
        "staging",
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["out", "tables"]
    assert (
        read_published(spark, str(tmp_path / "out/skipped"))
        .where("archive_id = 1")
        .count()
        == 1
    )
