"""Approximate queries whose memory usage does not grow with the number of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.analytics import sketches
from spokeline.plans.workspace import new_scratch_path
from spokeline.sinks.published import publish
from spokeline.sources.tables import Tables


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly sketches and use them to estimate distinct bikes and routes per month and year."""
    monthly_sketches = sketches.build_monthly_sketches(Tables(spark, data_dir)["trips"])
    published_sketches = publish(
        monthly_sketches, output_dir or new_scratch_path(spark, "monthly-summaries")
    )
    return sketches.estimate_distinct_counts(published_sketches)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration quantiles for each start station."""
    return sketches.estimate_duration_quantiles(Tables(spark, data_dir)["trips"])


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.2 percent of their system's trips."""
    return sketches.find_frequent_routes(Tables(spark, data_dir)["trips"])
