"""Predict a trip's destination station at departure time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokeline.analytics.ridership import select_dated_trips
from spokeline.functions.sql import exprs
from spokeline.models.training import before_cutoff_sql, build_error_report
from spokeline.operators.rides import HAS_ROUTE, ROUTE_KEY
from spokeline.plans.joins import materialize_with_join_hint
from spokeline.plans.workspace import spill

_RANKS = (1, 2, 3)


def predict_destinations(trips: DataFrame, cutoff: str) -> DataFrame:
    """Return each trip on or after ``cutoff`` with its ``end_code`` and top three predictions, best first.

    Predictions are the most frequent training destinations for the same start station, with ties broken
    by station popularity. The system's most frequent destinations serve as the ``baseline`` and as
    the fallback for stations with little or no history.
    """
    dated_trips = spill(
        select_dated_trips(trips.filter(HAS_ROUTE), "start_code", "end_code").select(
            "row_id", *ROUTE_KEY, "dt"
        )
    )
    route_counts = spill(
        dated_trips.filter(before_cutoff_sql(cutoff))
        .groupBy(*ROUTE_KEY)
        .agg(*exprs("count(*) AS n_trips"))
    )
    arrival_counts = route_counts.groupBy("system_tag", "end_code").agg(
        *exprs("sum(n_trips) AS n_arrivals")
    )
    candidates = route_counts.join(arrival_counts, ["system_tag", "end_code"])
    top_by_station = _get_top_destinations(
        candidates,
        ["system_tag", "start_code"],
        "n_trips DESC, n_arrivals DESC",
        "nearby",
    )
    top_by_system = _get_top_destinations(
        arrival_counts, ["system_tag"], "n_arrivals DESC", "common"
    )
    station_cols, system_cols = (
        ", ".join(f"{prefix}_{n}" for n in _RANKS) for prefix in ("nearby", "common")
    )
    return (
        dated_trips.filter(f"NOT {before_cutoff_sql(cutoff)}")
        .join(top_by_station, ["system_tag", "start_code"], "left")
        .join(top_by_system, "system_tag", "left")
        .selectExpr(
            "*",
            f"array_distinct(array_compact(array({station_cols}, {system_cols}))) AS guesses",
        )
        .selectExpr(
            "row_id",
            "system_tag",
            "end_code",
            *(f"try_element_at(guesses, {n}) AS guess_{n}" for n in _RANKS),
            f"array({system_cols}) AS baseline",
        )
    )


def _get_top_destinations(
    candidates: DataFrame, group_keys: list[str], order_by: str, prefix: str
) -> DataFrame:
    """Build a lookup table of each group's top-ranked end codes, in columns ``<prefix>_1`` and so on."""
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY {order_by}, end_code)"
    return materialize_with_join_hint(
        candidates.selectExpr("*", f"{rank_sql} AS place")
        .filter(f"place <= {max(_RANKS)}")
        .groupBy(*group_keys)
        .agg(
            *exprs(
                *(
                    f"max(IF(place = {n}, end_code, NULL)) AS {prefix}_{n}"
                    for n in _RANKS
                )
            )
        )
    )


def destination_report(predictions: DataFrame) -> DataFrame:
    """Report the top-3 hit rate of :func:`predict_destinations` and its baseline."""
    prediction_cols = ", ".join(f"guess_{n}" for n in _RANKS)
    hit_exprs = (
        f"(end_code IN ({prediction_cols})) IS TRUE",
        "array_contains(baseline, end_code) IS TRUE",
    )
    return build_error_report(predictions, "hit rate", *hit_exprs)
