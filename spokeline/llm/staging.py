"""Helpers for staging intermediate tables in shared scratch storage and choosing their join strategy.

Adaptive query execution (AQE) only splits skewed join keys when the join does not read directly from an
aggregate, which is another reason to materialize aggregates first.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spokeline.plans.joins import (
    BROADCAST,
    BROADCAST_LIMIT_SETTING,
    DEFAULT_BROADCAST_LIMIT,
    SORT_MERGE,
    estimate_size_bytes,
)
from spokeline.plans.workspace import scratch_folder, spill

_COMPRESSION = "zstd"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Size of a broadcast hash table relative to the raw size of its rows, assuming narrow rows.
_HASH_TABLE_FACTOR = 6


def stage(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and let Spark clean up the upstream shuffle files.

    Downstream steps read from the table, so they tolerate executor loss, and a job only needs enough shuffle
    disk for its largest step rather than for all steps combined.
    """
    with _shuffle_cleanup_enabled(frame.sparkSession):
        return spill(frame, _COMPRESSION)


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the table when the context exits."""
    spark = frame.sparkSession
    with scratch_folder(spark, "staged") as path:
        with _shuffle_cleanup_enabled(spark):
            frame.write.parquet(path, compression=_COMPRESSION)
        yield spark.read.schema(frame.schema).parquet(path)


def stage_for_shuffle_join(frame: DataFrame) -> DataFrame:
    """Stage a join input that scales with the corpus, with a sort-merge hint so it is never broadcast."""
    return stage(frame).hint(SORT_MERGE)


def with_join_hint(table: DataFrame) -> DataFrame:
    """Hint a broadcast join for a flat, materialized table if its estimated size fits, otherwise sort-merge."""
    can_broadcast = _HASH_TABLE_FACTOR * estimate_size_bytes(table) <= broadcast_limit(
        table.sparkSession
    )
    return table.hint(BROADCAST if can_broadcast else SORT_MERGE)


def stage_lookup(frame: DataFrame) -> DataFrame:
    """Stage a join input that is usually small and choose its join hint by size."""
    return with_join_hint(stage(frame))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to their standard types."""
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(text AS string) AS text"
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
