"""Bike relocations and last known positions. Bikes are keyed by ``system_tag`` and ``bike_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokeline.functions.sql import exprs
from spokeline.operators.rides import with_typed_columns
from spokeline.plans.windows import with_previous
from spokeline.plans.workspace import materialize

BIKE_KEY = ["system_tag", "bike_id"]


def compute_relocation_stats(trips: DataFrame) -> DataFrame:
    """Count relocations: trips that start at a station other than where the bike's previous trip ended.

    Trips are deduplicated by bike and start time, keeping the highest ``row_id``, so duplicates do
    not count as moves. Each bike's history is partitioned by month for sorting, which limits skew
    even when a placeholder id appears on a third of all trips.
    """
    legs = materialize(
        with_typed_columns(
            trips.filter("bike_id IS NOT NULL"), "start_ts", "start_code", "end_code"
        )
        .filter("start_ts IS NOT NULL")
        .groupBy("start_ts", *BIKE_KEY)
        .agg(*exprs("max_by(struct(start_code, end_code), row_id) AS leg"))
        .selectExpr(
            *BIKE_KEY, "start_ts", "trunc(start_ts, 'month') AS start_month", "leg.*"
        )
    )
    return (
        with_previous(
            legs, BIKE_KEY, "start_month", "start_ts", "end_code", "from_code"
        )
        .filter("from_code != start_code")
        .groupBy("system_tag", "from_code", *exprs("start_code AS to_code"))
        .agg(*exprs("count(*) AS n_moves", "count(DISTINCT bike_id) AS n_bikes"))
    )


def get_last_positions(trips: DataFrame) -> DataFrame:
    """Return the end station and end time of each bike's latest trip. Supports streaming input."""
    return (
        with_typed_columns(trips.filter("bike_id IS NOT NULL"), "end_ts", "end_code")
        .filter("end_ts IS NOT NULL AND end_code IS NOT NULL")
        .groupBy(*BIKE_KEY)
        .agg(
            *exprs(
                "max(struct(end_ts, row_id, end_code)) AS latest", "count(*) AS n_trips"
            )
        )
        .selectExpr(
            *BIKE_KEY,
            "latest.row_id AS last_row_id",
            "latest.end_code AS last_code",
            "latest.end_ts AS last_end",
            "n_trips",
        )
    )
