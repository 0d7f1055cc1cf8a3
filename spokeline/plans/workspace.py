"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spokeline.functions.sql import exprs
from spokeline.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_METRICS_NAME = "totals"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's folder under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(qualify_path(spark, configured_dir)):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokeline-"))
    return sc.getCheckpointDir()


def new_scratch_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the scratch root."""
    return f"{parent or get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def new_app_scoped_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch folder that is deleted when the application exits."""
    folder = new_scratch_path(spark, purpose)
    filesystem, path = _hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a unique folder path under ``parent`` or the scratch root, and delete it when the context exits."""
    folder = new_scratch_path(spark, purpose, parent)
    try:
        yield folder
    finally:
        filesystem, path = _hadoop_path(spark, folder)
        filesystem.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, which also truncates its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def observe_metrics(df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Register SQL aggregates to be collected while ``df`` is materialized, avoiding an extra scan."""
    return df.observe(_METRICS_NAME, *exprs(*agg_exprs))


def get_observed_metrics(df: DataFrame) -> list[int]:
    """Return the metrics from :func:`observe_metrics` once ``df`` is materialized. A sum over no rows is 0.

    An ``Observation`` would wait for them on the listener bus, and block forever if a busy bus drops the event.
    """
    row = df._jdf.queryExecution().observedMetrics().apply(_METRICS_NAME)
    return [row.get(i) or 0 for i in range(row.size())]


def spill(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table that is deleted when the application exits.

    This has more startup overhead than :func:`materialize`, but readers get column pruning and the
    actual data size rather than an estimate.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "spill")
    df.write.parquet(folder, compression=compression)
    filesystem, path = _hadoop_path(spark, folder)
    filesystem.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, so that Python tasks resolve it as Spark does."""
    filesystem, path = _hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = _hadoop_path(spark, location)
    return filesystem.exists(path)


def list_folder_names(spark: SparkSession, location: str) -> list[str]:
    """Return the entry names in a small folder, or an empty list if it does not exist."""
    filesystem, path = _hadoop_path(spark, location)
    entries = filesystem.listStatus(path) if filesystem.exists(path) else []
    return [entry.getPath().getName() for entry in entries]


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    filesystem, path = _hadoop_path(spark, location)
    filesystem.create(path, False).close()


def move(spark: SparkSession, origin: str, destination: str) -> None:
    """Rename a file or folder to a ``destination`` that must not exist yet."""
    filesystem, target = _hadoop_path(spark, destination)
    if not filesystem.exists(target.getParent()):
        filesystem.mkdirs(target.getParent())
    if filesystem.exists(target) or not filesystem.rename(
        _hadoop_path(spark, origin)[1], target
    ):
        raise OSError(f"Cannot move {origin} to {destination}")


def _hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
