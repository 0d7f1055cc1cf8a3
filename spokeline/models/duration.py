"""Predict a trip's duration at departure time."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from spokeline.analytics.ridership import select_dated_trips
from spokeline.analytics.routes import with_distance
from spokeline.functions.sql import exprs
from spokeline.models.training import (
    before_cutoff_sql,
    build_error_report,
    with_prediction,
)
from spokeline.operators.holidays import with_holiday_flag
from spokeline.operators.rides import STATION_PAIR_HASH
from spokeline.plans.joins import materialize_with_join_hint
from spokeline.plans.workspace import spill
from spokeline.settings import System

MAX_DURATION_SEC = 86_400
_DEFAULT_DURATION_SEC = 600
# Smoothing pseudo-count: each station pair gets this many extra trips with a zero residual.
_PRIOR_TRIPS = 0.5


def predict_durations(
    trips: DataFrame,
    stations: DataFrame,
    holidays: DataFrame,
    systems: Sequence[System],
    cutoff: str,
) -> DataFrame:
    """Predict the duration of each trip on or after ``cutoff`` that lasted between 1 second and 1 day.

    Regressing log duration on system, rider type, time and straight-line distance gives an initial
    estimate. It is corrected by the station pair's mean training residual, shrunk toward zero for
    pairs with few trips. The ``baseline`` is the system's median duration in the training period.
    """
    dataset = select_dated_trips(
        trips, "elapsed_sec", "start_code", "end_code", "rider_type"
    ).filter(f"elapsed_sec BETWEEN 1 AND {MAX_DURATION_SEC}")
    dataset = spill(
        with_holiday_flag(
            with_distance(dataset, stations), holidays, systems
        ).selectExpr(
            "row_id",
            "system_tag",
            f"{STATION_PAIR_HASH} AS pair",
            f"{before_cutoff_sql(cutoff)} AS is_training",
            "elapsed_sec AS actual_sec",
            "ln(elapsed_sec) AS label",
            "rider_type",
            "IF(is_holiday OR weekday(dt) >= 5, 'day off', STRING(hour(start_ts) DIV 3)) AS period",
            """CASE WHEN start_code = end_code THEN 'loop' WHEN distance_km IS NULL THEN system_tag
                    ELSE 'located' END AS course""",
            "IF(course = 'located', ln(distance_km + 0.3D), 0) AS log_distance",
        )
    )
    feature_cols = ["rider_type", "period", "course", "log_distance"]
    scored_df = with_prediction(
        dataset,
        dataset.filter("is_training"),
        FeatureHasher(inputCols=feature_cols, outputCol="features", numFeatures=256),
        LinearRegression(regParam=1e-3, solver="normal"),
        untrained=math.log(_DEFAULT_DURATION_SEC),
    )
    corrections = (
        scored_df.filter("is_training AND pair IS NOT NULL")
        .groupBy("system_tag", "pair")
        .agg(
            *exprs(
                f"sum(label - prediction) / (count(*) + {_PRIOR_TRIPS}D) AS correction"
            )
        )
    )
    # The exact median keeps one counter per distinct duration, so it needs at most MAX_DURATION_SEC counters.
    medians = (
        dataset.filter("is_training")
        .groupBy("system_tag")
        .agg(*exprs("median(actual_sec) baseline"))
    )
    return (
        scored_df.filter("NOT is_training")
        .join(materialize_with_join_hint(corrections), ["system_tag", "pair"], "left")
        .join(materialize_with_join_hint(medians), "system_tag", "left")
        .selectExpr(
            "row_id",
            "system_tag",
            "actual_sec",
            f"least(greatest(exp(prediction + coalesce(correction, 0)), 1), {MAX_DURATION_SEC}) predicted_sec",
            "baseline",
        )
    )


def duration_report(predictions: DataFrame) -> DataFrame:
    """Report the mean absolute error of :func:`predict_durations` and its baseline, in seconds."""
    error_exprs = "abs(predicted_sec - actual_sec)", "abs(baseline - actual_sec)"
    return build_error_report(predictions, "mean absolute error", *error_exprs)
