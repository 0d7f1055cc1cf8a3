"""Parquet tables with a fixed schema that support appends and partition-level overwrites and merges."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from spokeline.functions.sql import quoted
from spokeline.plans.joins import prune_partitions
from spokeline.plans.workspace import (
    exists,
    materialize,
    observe_metrics,
    get_observed_metrics,
)
from spokeline.sinks import swap

DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class ParquetTable:
    """A table at ``path`` that reads as empty until its first write. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        if not self.exists():
            return empty_frame(self.spark, self.schema)
        swap.require_no_pending_swap(self.spark, self.path)
        return self._in_order(self.spark.read.schema(self.schema).parquet(self.path))

    def read_for_update(self) -> DataFrame:
        """Complete any swap that a previous writer left unfinished, then read the table."""
        swap.complete_swap(self.spark, self.path)
        return self.read()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``, once they are fully staged."""
        with swap.replacing(self.spark, self.path, whole_table=True) as output_dir:
            self._writer(rows).save(output_dir)

    def replace_partitions(
        self, rows: DataFrame, partitions_to_truncate: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, once the rows are fully staged.

        Args:
            partitions_to_truncate: Directories of additional partitions to truncate in the same swap.
        """
        if not self.partition_by:
            raise ValueError(
                f"{self.path} has no partitions; replace it as a whole instead"
            )
        with swap.replacing(self.spark, self.path, whole_table=False) as output_dir:
            self._writer(rows).save(output_dir)
            for partition in partitions_to_truncate:
                rows.drop(*self.partition_by).limit(0).write.parquet(
                    f"{output_dir}/{partition}"
                )

    def append(self, rows: DataFrame) -> None:
        self._writer(rows).save(self.path)

    def append_if_any(self, rows: DataFrame) -> None:
        """Append ``rows``, evaluating them once. Skip the write if there are none, to avoid an empty file."""
        observed_df = observe_metrics(self._in_order(rows), "count(*)")
        rows = materialize(observed_df)
        if any(get_observed_metrics(observed_df)):
            self.append(rows)

    def merge(
        self, batch: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``batch`` with ``merge_fn(existing_rows, batch)``."""
        if not self.exists():
            self.replace_partitions(merge_fn(self.read(), batch))
            return
        batch = materialize(batch)
        affected_df = prune_partitions(self.read_for_update(), batch, self.partition_by)
        self.replace_partitions(merge_fn(affected_df, batch))

    def upsert(self, batch: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``batch``, replacing rows with matching ``keys``. A key must stay in the same partition."""
        self.merge(
            batch,
            lambda old, new: old.join(new, list(keys), "left_anti").unionByName(new),
        )

    def _in_order(self, rows: DataFrame) -> DataFrame:
        names = self.schema.names
        return rows if rows.columns == names else rows.selectExpr(*map(quoted, names))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = self._in_order(rows)
        if self.partition_by:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        return (
            rows.write.format("parquet").partitionBy(*self.partition_by).mode("append")
        )


def with_bucket(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Add a hash ``bucket`` partition column, so updating a few keys rewrites only a small part of the table."""
    return rows.selectExpr("*", f"pmod(hash({key}), {n_buckets}) AS bucket")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()})" for field in schema
    )
    return spark.sql(f"SELECT {nulls} LIMIT 0").toDF(*schema.names)
