"""Daily trip forecasts: year-ahead per system and day-ahead per station."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from spokeline.analytics.ridership import DAY_KEY, count_daily_trips
from spokeline.analytics.stations import build_demand_features, count_departures
from spokeline.functions.sql import exprs, literal
from spokeline.models.training import (
    before_cutoff_sql,
    build_error_report,
    with_prediction,
)
from spokeline.operators.holidays import join_calendar
from spokeline.plans.concurrency import run_concurrently
from spokeline.plans.workspace import spill
from spokeline.settings import STATION_KEY, System

_RIDGE_PENALTY = 20.0
_MAX_NEWTON_STEPS = 500
_MIN_STEP_SIZE = 1e-9


def forecast_ridership(
    trips: DataFrame, holidays: DataFrame, systems: Sequence[System], cutoff: str
) -> DataFrame:
    """Return ``n_trips``, ``predicted`` and ``baseline`` for each service day on or after ``cutoff``.

    The baseline is the system's mean trips per service day in the training period.
    """
    return with_expected_trips(
        count_daily_trips(trips), holidays, systems, cutoff
    ).filter(f"NOT {before_cutoff_sql(cutoff)}")


def ridership_report(forecast: DataFrame) -> DataFrame:
    """Report the mean absolute error of :func:`forecast_ridership` and its baseline."""
    error_exprs = "abs(predicted - n_trips)", "abs(baseline - n_trips)"
    return build_error_report(forecast, "mean absolute error", *error_exprs)


def with_expected_trips(
    days: DataFrame, holidays: DataFrame, systems: Sequence[System], cutoff: str
) -> DataFrame:
    """Return each service day's ``n_trips`` with the count predicted from calendar features alone.

    Fits one Poisson regression per system on seasonality, month, weekday, holidays and trend, using
    daily counts before ``cutoff``, so the training set has one row per date regardless of trip volume.
    The trend is clipped to five years back and one ahead so outlier dates cannot distort or inflate it.
    """
    angle_sql = "2 * pi() * dayofyear(dt) / 365.25D"
    feature_exprs = [
        f"least(1, greatest(-5, datediff(dt, DATE {literal(cutoff)}) / 365.25D))",
        *(
            f"{trig_func}({harmonic} * {angle_sql})"
            for harmonic in (1, 2)
            for trig_func in ("sin", "cos")
        ),
        *(f"month(dt) = {month}" for month in range(1, 13)),
        *(f"weekday(dt) = {weekday}" for weekday in range(7)),
        "next_delay = 0",
        "next_delay = 1",
        "prev_delay = 1",
    ]
    return (
        join_calendar(days, holidays, systems, "dt")
        .selectExpr(
            *DAY_KEY,
            "n_trips",
            f"{before_cutoff_sql(cutoff)} AS is_training",
            f"array({', '.join(f'DOUBLE({expr})' for expr in feature_exprs)}) AS terms",
        )
        .groupBy("system_tag")
        .applyInArrow(
            _fit_system,
            "system_tag string, dt date, n_trips bigint, predicted double, baseline double",
        )
    )


def _fit_system(days: pa.Table) -> pa.Table:
    """Fit a ridge-penalized Poisson regression with Newton's method, initialized at the mean."""
    days = days.sort_by("dt")
    train_mask = days["is_training"].to_numpy()
    counts = days["n_trips"].to_numpy()[train_mask]
    design_matrix = np.column_stack(
        [np.ones(len(days)), np.stack(days["terms"].to_numpy())]
    )
    baseline = counts.mean() if train_mask.any() else 0.0
    weights = np.zeros(design_matrix.shape[1])
    train_matrix = design_matrix[train_mask]
    penalty = np.diag([1e-9] + [_RIDGE_PENALTY] * (len(weights) - 1))
    for _ in range(_MAX_NEWTON_STEPS):
        rates = baseline * np.exp(train_matrix @ weights)
        gradient = train_matrix.T @ (counts - rates) - penalty @ weights
        step = np.linalg.solve(
            train_matrix.T * rates @ train_matrix + penalty, gradient
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _MIN_STEP_SIZE:
            break
    else:
        raise RuntimeError(
            f"The daily model of {days['system_tag'][0]} did not converge"
        )
    return (
        days.select([*DAY_KEY, "n_trips"])
        .append_column(
            "predicted", [baseline * np.exp((design_matrix * weights).sum(axis=1))]
        )
        .append_column("baseline", [np.full(len(days), baseline)])
    )


def forecast_station_demand(
    trips: DataFrame, holidays: DataFrame, systems: Sequence[System], cutoff: str
) -> DataFrame:
    """Return ``n_departures``, ``predicted`` and ``baseline`` per station and day on or after ``cutoff``.

    A station's long-run and recent shares of the system's expected trips each give a daily estimate.
    A linear regression trained on data before ``cutoff`` combines them with the raw lag features.
    No same-day or future data is used. The baseline is the station's training mean.
    """
    departures = count_departures(trips)
    daily_trips = departures.groupBy(*DAY_KEY).agg(
        *exprs("sum(n_departures) AS n_trips")
    )
    forecast = with_expected_trips(daily_trips, holidays, systems, cutoff)
    features, expected_trips = run_concurrently(
        trips.sparkSession,
        lambda: build_demand_features(departures, holidays, systems),
        lambda: spill(forecast.selectExpr(*DAY_KEY, "predicted AS expected")),
    )
    station_partition = "PARTITION BY code, system_tag"

    def build_share_estimate_sql(lookback: str) -> str:
        window = f"OVER ({station_partition} ORDER BY dt RANGE BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"
        share_sql = (
            f"try_divide(sum(n_departures) {window}, sum(expected) {window} + expected)"
        )
        return f"expected * coalesce({share_sql}, 0)"

    feature_cols = ["long_run", "recent", "lag_1", "lag_7", "mean_28"]
    dataset = spill(
        features.join(expected_trips, DAY_KEY).selectExpr(
            *STATION_KEY,
            "dt",
            "n_departures",
            f"{build_share_estimate_sql('UNBOUNDED')} AS long_run",
            f"{build_share_estimate_sql('28')} AS recent",
            *feature_cols[2:],
            f"coalesce(avg(IF({before_cutoff_sql(cutoff)}, n_departures, NULL)) OVER ({station_partition}), 0) AS baseline",
        )
    )
    return with_prediction(
        dataset.filter(f"NOT {before_cutoff_sql(cutoff)}"),
        dataset.filter(before_cutoff_sql(cutoff)),
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LinearRegression(labelCol="n_departures", regParam=1e-3, solver="normal"),
        untrained=0.0,
    ).selectExpr(
        *STATION_KEY,
        "dt",
        "n_departures",
        "greatest(prediction, 0) AS predicted",
        "baseline",
    )


def station_demand_report(forecast: DataFrame) -> DataFrame:
    """Report the mean squared error of :func:`forecast_station_demand` and its baseline."""
    error_exprs = "pow(predicted - n_departures, 2)", "pow(baseline - n_departures, 2)"
    return build_error_report(forecast, "mean squared error", *error_exprs)
