"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokeline.analytics.ridership import select_dated_trips
from spokeline.analytics.routes import select_trips_with_routes
from spokeline.functions.sql import exprs
from spokeline.operators.rides import with_typed_columns

# Encode a route as one string. The length prefix keeps it unambiguous whatever the codes contain.
_ROUTE_KEY_EXPR = "concat(length(start_code), ':', start_code, end_code)"


def build_monthly_sketches(trips: DataFrame, precision: int = 14) -> DataFrame:
    """Build trip counts and HyperLogLog sketches of bikes and routes per system and month.

    The default of 2**14 registers takes about 8 kB per sketch for a standard error of 0.8 percent.
    """
    return (
        select_dated_trips(trips, "start_code", "end_code")
        .groupBy(
            "system_tag", *exprs("year(dt) AS start_year", "month(dt) AS start_month")
        )
        .agg(
            *exprs(
                "count(*) AS n_trips",
                f"hll_sketch_agg(bike_id, {precision}) AS bikes",
                f"hll_sketch_agg({_ROUTE_KEY_EXPR}, {precision}) AS routes",
            )
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bikes and routes per month and per year (null month) from monthly sketches."""
    year_key = ["system_tag", "start_year"]
    month_key = [*year_key, "start_month"]
    return sketches.groupingSets([month_key, year_key], *month_key).agg(
        *exprs(
            "sum(n_trips) AS n_trips",
            "hll_sketch_estimate(hll_union_agg(bikes)) AS approx_bikes",
            "hll_sketch_estimate(hll_union_agg(routes)) AS approx_routes",
        )
    )


def estimate_duration_quantiles(
    trips: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate duration percentiles per start station, with relative rank error at most ``rank_error``."""
    probabilities = ", ".join(f"{p / 100}D" for p in percentiles)
    quantiles = f"percentile_approx(elapsed_sec, array({probabilities}), {math.ceil(1 / rank_error)})"
    return (
        with_typed_columns(
            trips.filter("start_station_code IS NOT NULL"), "start_code", "elapsed_sec"
        )
        .filter("elapsed_sec >= 0")
        .groupBy("system_tag", *exprs("start_code AS code"))
        .agg(*exprs("count(*) AS n_trips", f"{quantiles} AS quantiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(f"quantiles[{i}] AS p{p}_sec" for i, p in enumerate(percentiles)),
        )
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all routes with at least ``min_share`` of their system's trips, and none below half of that.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of all trips. It is
    sized to keep that below ``min_share / 4``, and the threshold is midway between the two bounds.
    """
    threshold = 0.75 * min_share
    sketch = f"approx_top_k({_ROUTE_KEY_EXPR}, {math.ceil(2 / min_share)}, {math.ceil(16 / min_share)})"
    return (
        select_trips_with_routes(trips)
        .groupBy("system_tag")
        .agg(*exprs("count(*) AS n_trips", f"{sketch} AS busiest"))
        .selectExpr("system_tag", "n_trips", "inline(busiest) AS (route, approx_trips)")
        .filter(f"approx_trips >= {threshold}D * n_trips")
        .selectExpr("*", "split(route, ':', 2) AS parts")
        .selectExpr(
            "system_tag",
            "left(parts[1], INT(parts[0])) AS start_code",
            "substring(parts[1], INT(parts[0]) + 1) AS end_code",
            "approx_trips",
        )
    )
