"""Parquet tables published by full overwrite. See :mod:`spokeline.sinks.swap` for the commit protocol."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokeline.sinks.parquet_tables import ParquetTable
from spokeline.sinks.swap import require_no_pending_swap


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back. A failed write leaves the old table intact."""
    table = ParquetTable(df.sparkSession, path, df.schema, partition_by)
    table.replace(df)
    return table.read()


def publish_if_changed(df: DataFrame, path: str) -> None:
    """Publish ``df`` unless the table already has exactly the same rows. ``df`` should be cheap to recompute."""
    table = ParquetTable(df.sparkSession, path, df.schema)
    existing_df = table.read_for_update()
    if not (
        table.exists()
        and df.exceptAll(existing_df).union(existing_df.exceptAll(df)).isEmpty()
    ):
        table.replace(df)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path``, raising RuntimeError if a swap is pending."""
    require_no_pending_swap(spark, path)
    return spark.read.parquet(path)
