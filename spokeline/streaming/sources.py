"""Jobs that watch for new listings, archives and CSV files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokeline.jobs.ingest import ArchiveIngestor
from spokeline.jobs.unpacked import EnrichmentConfig
from spokeline.operators.discovery import find_new_sources, filter_unprocessed
from spokeline.plans.concurrency import run_concurrently
from spokeline.plans.workspace import materialize, qualify_path, scratch_folder
from spokeline.settings import System, has_station_lists_sql
from spokeline.sinks.parquet_tables import ParquetTable, empty_frame
from spokeline.sources import file_tree, storage, trip_files
from spokeline.streaming.jobs import (
    StreamJob,
    each_batch,
    write_batch,
    get_output_table,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_SCHEMA = "location string, path string, n_bytes bigint"
# Matches the files that Spark's file sources skip.
_SKIPPED_BY_SPARK = "(n_bytes = 0 OR path RLIKE '(^|/)[._]|[.]_COPYING_(/|$)')"


def enqueue_new_sources(
    pages: DataFrame,
    systems: Sequence[System],
    years: DataFrame,
    ledger: DataFrame,
    folder: str,
) -> StreamJob:
    """Append each newly listed, in-scope, unprocessed source to a work queue exactly once.

    Sources are deduplicated against the queue itself, so no separate state is needed.
    """
    empty_pages = empty_frame(pages.sparkSession, pages.schema)
    work_queue = get_output_table(
        find_new_sources(empty_pages, systems, years, ledger), folder
    )

    def enqueue_batch(batch_df: DataFrame, _: int) -> None:
        work_queue.append(
            filter_unprocessed(
                find_new_sources(batch_df, systems, years, ledger), work_queue.read()
            )
        )

    return StreamJob(
        pages.sparkSession, each_batch(pages, enqueue_batch, folder), work_queue.read
    )


def ingest_archives(archives: DataFrame, ingestor: ArchiveIngestor) -> StreamJob:
    """Ingest each incoming archive whose source has not been fully processed.

    The stream is a landing manifest, or carries each archive's ``content``. The ledger makes
    batch retries idempotent. The checkpoint is kept in the store's root folder.
    """
    writer = each_batch(
        archives, lambda batch_df, _: ingestor.run(batch_df), ingestor.store.root
    )
    return StreamJob(archives.sparkSession, writer, ingestor.store.trips)


class TreeWatcher(NamedTuple):
    """A stream of ``files`` and a ``reconcile`` callback that adds the files Spark's listing skips."""

    files: DataFrame
    reconcile: Callable[[], None]


def watch_tree(
    spark: SparkSession,
    root: str,
    folder: str,
    files_per_batch: int | None = None,
    *,
    while_running: bool = True,
) -> TreeWatcher:
    """Stream the names and sizes of the files that appear in a source directory tree.

    Contents are not part of the stream, so a file can be of any size and is read by many tasks. Spark
    skips files that are empty or have a path component with a leading dot or underscore. Reconciliation
    lists the tree and records new skipped files in ``<folder>/overlooked``, which the stream also reads.

    Args:
        while_running: Also detect files that appear after the stream has started. This makes Spark collect the
            full listing on the driver before each batch. Jobs that only run through ``drain`` can disable it;
            reconciliation then records every new file, on executors. Must not change for a given ``folder``.
    """
    root = qualify_path(spark, root)
    manifest = ParquetTable(
        spark,
        qualify_path(spark, f"{folder}/overlooked"),
        StructType.fromDDL(_FILE_SCHEMA),
    )
    storage.create_folder(manifest.path)

    def reconcile() -> None:
        listed_df = file_tree.list_files(spark, root).filter(
            _SKIPPED_BY_SPARK if while_running else "true"
        )
        new_df = materialize(
            listed_df.join(manifest.read(), "path", "left_anti").select(
                *manifest.schema.names
            )
        )
        if not new_df.isEmpty():
            new_df.write.option("maxRecordsPerFile", files_per_batch or 0).parquet(
                manifest.path, mode="append"
            )

    manifest_reader = spark.readStream.schema(manifest.schema)
    if files_per_batch:
        manifest_reader = manifest_reader.option("maxFilesPerTrigger", 1)
    files = manifest_reader.parquet(manifest.path)
    if while_running:
        files = _read_file_stream(spark, root, files_per_batch).union(files)
    return TreeWatcher(file_tree.with_tree_names(files), reconcile)


def _read_file_stream(
    spark: SparkSession, root: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(root, schema=_BINARY_FILE_SCHEMA).selectExpr(
        "path AS location",
        f"substring(path, {len(root) + 2}) AS path",
        "length AS n_bytes",
    )
    return files.filter(f"NOT {_SKIPPED_BY_SPARK}")


def enrich_csv_files(
    watcher: TreeWatcher, config: EnrichmentConfig, folder: str
) -> StreamJob:
    """Enrich and append the trips in each incoming file, for systems that need no station list.

    Any batch may introduce a new header dialect. In addition to ``rows``, the job writes the
    ``refused_files`` and ``quarantine`` tables under ``folder``.
    """
    files = watcher.files
    spark = watcher.files.sparkSession

    def describe_files(
        batch_df: DataFrame, scratch_dir: str | None = None
    ) -> DataFrame:
        return trip_files.describe(
            batch_df, config.systems, config.aliases, scratch=scratch_dir
        )

    def read_enriched_trips(file_metadata: DataFrame) -> DataFrame:
        return config.enrich(
            trip_files.read_trips(file_metadata).drop("other_columns"), None
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def make_write_task(
            table_name: str, transform: Callable[[DataFrame], DataFrame]
        ) -> Callable[[], None]:
            return lambda: write_batch(
                transform(file_metadata), batch_id, f"{folder}/{table_name}"
            )

        with scratch_folder(spark, "bundles") as scratch_dir:
            file_metadata = describe_files(batch_df, scratch_dir)
            run_concurrently(
                spark,
                make_write_task("rows", read_enriched_trips),
                make_write_task("refused_files", trip_files.refused_files),
                make_write_task("quarantine", trip_files.rejected_lines),
            )

    def read_output() -> DataFrame:
        return get_output_table(
            read_enriched_trips(describe_files(empty_frame(spark, files.schema))),
            folder,
        ).read()

    self_contained_files = files.filter(f"NOT {has_station_lists_sql(config.systems)}")
    return StreamJob(
        spark,
        each_batch(self_contained_files, process_batch, folder),
        read_output,
        watcher.reconcile,
    )
