"""Test streaming jobs that fail after writing a micro-batch and reprocess it on restart."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from spokeline.jobs.unpacked import EnrichmentConfig
from spokeline.queries.streams import stream_distinct_trips
from spokeline.sources.tables import SCHEMAS
from spokeline.streaming import jobs, sources, trips
from spokeline.streaming.replay import split_into_batches
from tests.support.compare import assert_rows, records
from tests.support.tables import SYSTEMS, make_df, read_table, make_trip
from tests.support.work import get_job_count_and_max_tasks

INITIAL_TRIP = make_trip("2019-06-03 08:00", "2019-06-03 08:10", "1", "2", bike_id=7)
FAR_FUTURE_TRIP = make_trip("2099-01-01 08:00", None, "1", "2", bike_id=7)
DUPLICATE_TRIP = make_trip("2019-06-03 08:00", "2019-06-03 08:10", "1", "2", bike_id=7)
OLDER_TRIP = make_trip("2019-06-03 07:00", "2019-06-03 07:10", "01", "3", bike_id=7)


@pytest.fixture
def run_with_crash(spark, tmp_path, monkeypatch):
    """Run a job over two micro-batches, failing the second once between its write and its commit."""
    original_each_batch = jobs.each_batch
    batch_ids_to_fail = [1]

    def each_batch_with_crash(stream, handler, *options):
        def handle_and_crash(batch, batch_id):
            handler(batch, batch_id)
            if batch_id in batch_ids_to_fail:
                batch_ids_to_fail.remove(batch_id)
                raise ConnectionError("lost before the commit")

        return original_each_batch(stream, handle_and_crash, *options)

    def run(build_job):
        input_dir = str(tmp_path / "inbox")
        make_df(spark, "trips", [INITIAL_TRIP, FAR_FUTURE_TRIP]).write.parquet(
            input_dir
        )
        job = build_job(
            spark.readStream.schema(SCHEMAS["trips"]).parquet(input_dir),
            str(tmp_path / "job"),
        )
        job.drain()
        make_df(spark, "trips", [DUPLICATE_TRIP, OLDER_TRIP]).write.parquet(
            input_dir, mode="append"
        )
        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            job.drain()
        job.drain()
        # The RocksDB state store writes ZIP snapshots, while the on-heap state store writes delta files.
        assert {".zip"} == {path.suffix for path in (tmp_path / "job").rglob("*")} & {
            ".zip",
            ".delta",
        }
        return job.read()

    monkeypatch.setattr(jobs, "each_batch", each_batch_with_crash)
    return run


def test_departure_counts_are_correct_after_batch_retry(run_with_crash):
    counts = run_with_crash(trips.count_departures).select(
        "n_departures", "first_start"
    )
    assert_rows(counts, [(3, datetime(2019, 6, 3, 7)), (1, datetime(2099, 1, 1, 8))])


def test_bike_positions_are_correct_after_batch_retry(run_with_crash):
    expected = [
        ("alder", 7, DUPLICATE_TRIP["row_id"], "2", datetime(2019, 6, 3, 8, 10), 3)
    ]
    assert_rows(run_with_crash(trips.track_bikes), expected)


def test_rides_are_deduplicated_after_batch_retry(run_with_crash):
    assert_rows(
        run_with_crash(trips.pass_distinct_rides),
        [INITIAL_TRIP, FAR_FUTURE_TRIP, OLDER_TRIP],
    )


def test_empty_and_hidden_files_are_processed_exactly_once(spark, tmp_path):
    root = tmp_path / "tree"
    job_dir = str(tmp_path / "job")
    (root / "birch/s/_deep").mkdir(parents=True)
    config = EnrichmentConfig(SYSTEMS, make_df(spark, "holiday_dates", []))
    names = ["plain.csv", "_hidden.csv", "_deep/a.csv", "_a=b.csv"]
    for batch in (
        dict.fromkeys(names, "starttime,stoptime\n,\n"),
        {"empty.csv": ""},
        {},
    ):
        for name, body in batch.items():
            (root / "birch/s" / name).write_text(body)
        job = sources.enrich_csv_files(
            sources.watch_tree(spark, str(root), job_dir), config, job_dir
        )
        job.drain()
    assert_rows(job.read().select("file_path"), zip(names))
    rejected_df = spark.read.parquet(f"{job_dir}/refused_files").select(
        "file_path", "reason"
    )
    assert_rows(rejected_df, [("empty.csv", "missing_column")])


def test_available_now_listing_avoids_one_task_per_file(spark, tmp_path, configure):
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": 32})
    root = tmp_path / "tree"
    job_dir = str(tmp_path / "job")
    config = EnrichmentConfig(SYSTEMS, make_df(spark, "holiday_dates", []))
    backlog_files = [(str(n), "t.csv") for n in range(200)]
    hidden_files = [("0", "_late.csv")]
    for batch in (backlog_files, hidden_files):
        for source, name in batch:
            (root / "birch" / source).mkdir(parents=True, exist_ok=True)
            (root / "birch" / source / name).write_text("starttime,stoptime\n,\n")
        file_stream = sources.watch_tree(spark, str(root), job_dir, while_running=False)
        job = sources.enrich_csv_files(file_stream, config, job_dir)
        job.writer.trigger(availableNow=True)
        query = job.start()
        query.awaitTermination()
        assert get_job_count_and_max_tasks(spark, query.runId)[1] < len(backlog_files)
    assert_rows(
        job.read().select("source_id", "file_path"), backlog_files + hidden_files
    )


def test_batches_are_consecutive_and_keep_equal_timestamps_together(spark):
    rows = [make_trip(landed_at=datetime(2020, 1, 1 + n // 2)) for n in range(12)]
    batches = split_into_batches(make_df(spark, "trips", rows), "landed_at")
    days = [sorted(row["landed_at"].day for row in records(batch)) for batch in batches]
    assert days == [[1, 1, 2, 2], [3, 3, 4, 4], [5, 5, 6, 6]]
