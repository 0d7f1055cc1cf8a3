"""Queries that replay the stored tables through the streaming jobs.

Each query feeds its table in time-based batches, stops and restarts the job from its checkpoint
between batches, and returns the job's final stored output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokeline.analytics.quality import RIDE_IDENTITY
from spokeline.jobs.unpacked import EnrichmentConfig
from spokeline.plans.workspace import materialize, new_scratch_path, scratch_folder
from spokeline.queries.discovery import load_wanted_years
from spokeline.queries.ingestion import build_incremental_ingest
from spokeline.settings import has_station_lists_sql
from spokeline.sources import file_tree, storage
from spokeline.sources.tables import Tables
from spokeline.streaming import sources, trips
from spokeline.streaming.jobs import StreamJob
from spokeline.streaming.replay import split_into_batches, replay


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives as they land and return the enriched trips."""
    tables = Tables(spark, data_dir)
    ingestor = build_incremental_ingest(tables)
    return replay(
        tables["archives"],
        "landed_at",
        lambda stream_df: sources.ingest_archives(stream_df, ingestor),
    )


def stream_csv_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV files as they appear in a directory tree and return the enriched trips."""
    tables = Tables(spark, data_dir)
    config = EnrichmentConfig(tables.systems, tables["holiday_dates"], tables.aliases)
    files_df = tables["source_files"].filter(
        f"NOT {has_station_lists_sql(tables.systems)}"
    )
    output_path = output_dir or new_scratch_path(spark, "csv-stream")
    with scratch_folder(spark, "sources") as input_dir:
        storage.create_folder(input_dir)
        tree = sources.watch_tree(spark, input_dir, output_path, while_running=False)
        job = sources.enrich_csv_files(
            tree._replace(files=file_tree.decode_exported_names(tree.files)),
            config,
            output_path,
        )
        for batch_df in split_into_batches(files_df, "landed_at"):
            file_tree.export_sources(batch_df, input_dir)
            job.drain()
    return job.read()


def stream_new_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue each pending source for the requested years once, from the first page that lists it."""
    tables = Tables(spark, data_dir)
    years_df = materialize(load_wanted_years(tables))
    ledger_df = tables["ingest_ledger"]
    output_path = new_scratch_path(spark, "work-list")
    return replay(
        tables["listing_pages"],
        "fetched_at",
        lambda pages_df: sources.enqueue_new_sources(
            pages_df, tables.systems, years_df, ledger_df, output_path
        ),
    )


def stream_enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trip records as they arrive."""
    tables = Tables(spark, data_dir)
    stations_df = tables["stations"].drop("landed_at")
    holidays_df = tables["holiday_dates"]

    def build_job(stream_df: DataFrame, output_path: str) -> StreamJob:
        return trips.enrich_stream(
            stream_df.drop("landed_at"),
            stations_df,
            holidays_df,
            tables.systems,
            output_path,
        )

    return _replay_trips(tables["trips"], build_job)


def stream_station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain departure counts per station and day, including arbitrarily late data."""
    columns = ["landed_at", "system_tag", "start_date", "start_station_code"]
    trips_df = Tables(spark, data_dir)["trips"].select(*columns)
    return _replay_trips(trips_df, trips.count_departures).drop("start_month")


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed rides across overlapping sources."""
    trips_df = Tables(spark, data_dir)["trips"].select(
        "landed_at", "row_id", *RIDE_IDENTITY
    )
    return _replay_trips(trips_df, trips.pass_distinct_rides)


def stream_bike_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each bike's last known station, handling out-of-order trips."""
    columns = [
        "landed_at",
        "row_id",
        "system_tag",
        "bike_id",
        "end_date",
        "end_station_code",
    ]
    return _replay_trips(
        Tables(spark, data_dir)["trips"].select(*columns), trips.track_bikes
    )


def _replay_trips(
    trips_df: DataFrame, build_job: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    output_path = new_scratch_path(trips_df.sparkSession, "trip-stream")
    return replay(
        trips_df, "landed_at", lambda stream_df: build_job(stream_df, output_path)
    )
