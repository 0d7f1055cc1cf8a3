"""Streaming jobs and their exactly-once sinks.

A job's folder holds the Parquet table ``rows`` and the checkpoint ``progress``. Spark may
reprocess a micro-batch after a failure, so every sink in this module is idempotent.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokeline.session import LOCAL_SETTINGS
from spokeline.sinks.parquet_tables import ParquetTable, empty_frame

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query and a ``read`` function that returns its output so far.

    Call :meth:`drain` from a scheduler, or :meth:`start` to keep it running.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    before_start: Callable[[], None] | None = None

    def start(self) -> StreamingQuery:
        """Resume from the checkpoint, using RocksDB unless the session configures another state store."""
        if self.before_start:
            self.before_start()
        with _start_lock, _with_rocksdb(self.spark):
            return self.writer.start()

    def drain(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.writer.trigger(availableNow=True)
        self.start().awaitTermination()


def create_append_job(rows: DataFrame, folder: str) -> StreamJob:
    """Create a job that appends rows using Spark's built-in file sink."""
    table = get_output_table(rows, folder)
    writer = _writer(rows, folder).format("parquet").option("path", table.path)
    return StreamJob(table.spark, writer, table.read)


def create_upsert_job(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
    folder: str,
) -> StreamJob:
    """Create a job that upserts the changed groups of a streaming aggregation after each micro-batch."""
    table = get_output_table(aggregated_df, folder, partition_by)
    writer = each_batch(
        aggregated_df,
        lambda batch_df, _: table.upsert(batch_df, keys),
        folder,
        "update",
    )
    return StreamJob(table.spark, writer, table.read)


def create_foreach_batch_job(
    rows: DataFrame, folder: str, mode: str = "append"
) -> StreamJob:
    """Create an append job using :func:`write_batch`, which unlike the file sink supports any output mode."""
    table = get_output_table(rows, folder)
    writer = each_batch(
        rows,
        lambda batch_df, batch_id: write_batch(batch_df, batch_id, table.path),
        folder,
        mode,
    )
    return StreamJob(table.spark, writer, table.read)


def each_batch(
    rows: DataFrame,
    handle: Callable[[DataFrame, int], None],
    folder: str,
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch and its ID to ``handle``, which must be idempotent."""
    # Micro-batches run in a cloned session, where stateful queries disable adaptive execution and all code
    # is recompiled. A union with an empty DataFrame rebinds the batch to the caller's session.
    empty_df = empty_frame(rows.sparkSession, rows.schema)
    writer = _writer(rows, folder).outputMode(mode)
    return writer.foreachBatch(
        lambda batch_df, batch_id: handle(empty_df.union(batch_df), batch_id)
    )


def write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch to its own ``batch_id`` partition, which is overwritten on retry."""
    rows.write.parquet(f"{path}/batch_id={batch_id}", mode="overwrite")


def get_output_table(
    template_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> ParquetTable:
    """Return the job's output table, with the schema of ``template_df``."""
    return ParquetTable(
        template_df.sparkSession, f"{folder}/rows", template_df.schema, partition_by
    )


@contextmanager
def _with_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset RocksDB settings; a query copies the session config when it starts."""
    defaults = {STATE_STORE_SETTING: ROCKSDB}
    if (
        spark.conf.get("spark.hadoop.fs.file.impl", None)
        == LOCAL_SETTINGS["spark.hadoop.fs.file.impl"]
    ):
        # Hadoop can only upload RocksDB files through its default local file system.
        defaults |= {
            "fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _writer(rows: DataFrame, folder: str) -> DataStreamWriter:
    return rows.writeStream.option("checkpointLocation", f"{folder}/progress")
