"""Models trained on trips before a cutoff date and evaluated on trips after it.

Each query writes its report (holdout metrics compared with a simple baseline, or the cluster
centres) to ``report_dir``, which defaults to a new scratch folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokeline.models import demand, destination, duration, rider_type, station_profiles
from spokeline.models.training import publish_report
from spokeline.plans.workspace import materialize, new_scratch_path
from spokeline.sinks.published import publish
from spokeline.sources.tables import Tables

CUTOFF = "2021-01-01"


def forecast_daily_ridership(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = CUTOFF,
    report_dir: str | None = None,
) -> DataFrame:
    """Forecast each system's daily trips from season, weekday and holiday proximity."""
    tables = Tables(spark, data_dir)
    forecast_df = demand.forecast_ridership(
        tables["trips"], tables["holiday_dates"], tables.systems, cutoff
    )
    return _report_and_drop_baseline(forecast_df, demand.ridership_report, report_dir)


def forecast_station_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = CUTOFF,
    report_dir: str | None = None,
) -> DataFrame:
    """Forecast each station's next-day departures from recent demand and calendar features."""
    tables = Tables(spark, data_dir)
    forecast_df = demand.forecast_station_demand(
        tables["trips"], tables["holiday_dates"], tables.systems, cutoff
    )
    return _report_and_drop_baseline(
        forecast_df, demand.station_demand_report, report_dir
    )


def predict_trip_duration(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = CUTOFF,
    report_dir: str | None = None,
) -> DataFrame:
    """Predict each trip's duration from its stations, start time and rider type."""
    tables = Tables(spark, data_dir)
    predictions_df = duration.predict_durations(
        tables["trips"],
        tables["stations"],
        tables["holiday_dates"],
        tables.systems,
        cutoff,
    )
    return _report_and_drop_baseline(
        predictions_df, duration.duration_report, report_dir
    )


def classify_rider_type(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = CUTOFF,
    report_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of a casual rider for each trip, including unlabelled trips."""
    tables = Tables(spark, data_dir)
    predictions_df = rider_type.classify_riders(
        tables["trips"], tables["holiday_dates"], tables.systems, cutoff
    )
    return _report_and_drop_baseline(
        predictions_df, rider_type.rider_type_report, report_dir
    )


def predict_destination(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = CUTOFF,
    report_dir: str | None = None,
) -> DataFrame:
    """Predict each trip's three most likely end stations from features known at departure."""
    predictions_df = destination.predict_destinations(
        Tables(spark, data_dir)["trips"], cutoff
    )
    return _report_and_drop_baseline(
        predictions_df, destination.destination_report, report_dir
    )


def cluster_station_profiles(
    spark: SparkSession, data_dir: str, *, report_dir: str | None = None
) -> DataFrame:
    """Group stations into three clusters by their hourly weekday departure profiles."""
    profiles_df = station_profiles.build_departure_profiles(
        Tables(spark, data_dir)["trips"]
    )
    stations_df, centres_df = station_profiles.cluster_profiles(profiles_df)
    publish(centres_df, report_dir or new_scratch_path(spark, "cluster-centres"))
    return stations_df


def _report_and_drop_baseline(
    predictions_df: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    report_dir: str | None,
) -> DataFrame:
    predictions_df = materialize(predictions_df)
    publish_report(
        build_report(predictions_df),
        report_dir or new_scratch_path(predictions_df.sparkSession, "report"),
    )
    return predictions_df.drop("baseline")
