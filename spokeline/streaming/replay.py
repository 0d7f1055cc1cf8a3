"""Backfills: replay a stored table through a streaming job in arrival order."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame

from spokeline.plans.workspace import scratch_folder
from spokeline.sources import storage
from spokeline.streaming.jobs import StreamJob

DEFAULT_NUM_BATCHES = 3


def split_into_batches(
    df: DataFrame, arrival_col: str, count: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split ``df`` by ``arrival_col`` into up to ``count`` consecutive time ranges with similar row counts."""
    if count == 1:
        return [df]
    fractions = ", ".join(f"{i / count}D" for i in range(1, count))
    quantiles_sql = f"CAST(percentile_approx({arrival_col}, array({fractions}), 100) AS ARRAY<STRING>)"
    cutoffs = df.selectExpr(f"array_distinct({quantiles_sql})").first()[0] or []
    predicates = [f"{arrival_col} <= TIMESTAMP_NTZ '{cutoff}'" for cutoff in cutoffs]
    return [
        df.filter(f"NOT {lower} AND {upper}")
        for lower, upper in pairwise(["false", *predicates, "true"])
    ]


def replay(
    df: DataFrame,
    arrival_col: str,
    build_job: Callable[[DataFrame], StreamJob],
    count: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream ``df`` through a new job, restarting the job for each batch, and return its output."""
    spark = df.sparkSession
    with scratch_folder(spark, "inbox") as input_dir:
        storage.create_folder(input_dir)
        job = build_job(spark.readStream.schema(df.schema).parquet(input_dir))
        for batch_df in split_into_batches(df, arrival_col, count):
            batch_df.write.parquet(input_dir, mode="append")
            job.drain()
    return job.read()
