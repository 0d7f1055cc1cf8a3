"""Exact trip duration statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokeline.functions.sql import exprs
from spokeline.operators.rides import with_typed_columns
from spokeline.plans.windows import with_running_total
from spokeline.plans.workspace import materialize


def compute_exact_duration_stats(
    rides: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute the count, mean, percentiles and maximum of ``elapsed_sec`` per group of non-null ``keys``.

    Percentile ``p`` is the smallest duration with at least ``p`` percent of trips at or below it. It
    is computed from a histogram of whole seconds, so a group's trips are never sorted or collected.
    """
    histogram = materialize(
        rides.groupBy(*keys, "elapsed_sec").agg(
            *exprs("count(*) AS n", "elapsed_sec DIV 86400 AS whole_days")
        )
    )
    return (
        with_running_total(histogram, keys, "whole_days", "elapsed_sec", "n")
        .groupBy(*keys)
        .agg(
            *exprs(
                "sum(n) AS n_trips",
                "sum(DOUBLE(elapsed_sec) * n) / sum(n) AS mean_sec",
                *(
                    f"min(elapsed_sec) FILTER (WHERE 100 * running_total >= {p} * total) AS p{p}_sec"
                    for p in percentiles
                ),
                "max(elapsed_sec) AS max_sec",
            )
        )
    )


def compute_duration_percentiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact statistics of non-negative durations per system, start year and rider type.

    See :func:`compute_exact_duration_stats`.
    """
    rides = (
        with_typed_columns(trips, "elapsed_sec", "rider_type")
        .filter("elapsed_sec >= 0")
        .selectExpr(
            "system_tag",
            "year(start_ts) AS start_year",
            "coalesce(rider_type, 'unknown') AS rider_type",
            "elapsed_sec",
        )
    )
    return compute_exact_duration_stats(
        rides, ["system_tag", "start_year", "rider_type"], percentiles
    )
