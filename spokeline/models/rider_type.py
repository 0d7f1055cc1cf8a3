"""Classify trips by rider type: casual or member."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

from spokeline.analytics.ridership import select_dated_trips
from spokeline.functions.sql import exprs
from spokeline.models.training import (
    before_cutoff_sql,
    build_error_report,
    with_prediction,
)
from spokeline.operators.holidays import with_holiday_flag
from spokeline.operators.rides import STATION_PAIR_HASH
from spokeline.plans.joins import materialize_with_join_hint
from spokeline.plans.workspace import materialize, spill
from spokeline.settings import System

_FEATURE_COLUMNS = ["system_tag", "time_slot", "length", "pace"]
_UNKNOWN = -99


def classify_riders(
    trips: DataFrame, holidays: DataFrame, systems: Sequence[System], cutoff: str
) -> DataFrame:
    """Predict ``p_casual`` for trips on or after ``cutoff`` and for earlier unlabeled trips.

    Uses four categorical features: system, hour on a working or non-working day, bucketed duration, and
    bucketed pace relative to other pre-cutoff trips for the same station pair. A logistic regression is
    fitted to label counts per feature combination, so the cost per iteration does not grow with trip volume.
    """
    features = spill(_with_features(trips, holidays, systems, cutoff))
    label_counts = materialize(
        features.groupBy(*_FEATURE_COLUMNS).agg(
            *exprs(
                "count_if(is_training AND rider_type = 'casual') AS n_casual",
                "count_if(is_training AND rider_type = 'member') AS n_member",
            )
        )
    )
    # Additive smoothing keeps the coefficients finite when a feature combination has only one class.
    train_df = label_counts.filter("n_casual + n_member > 0").selectExpr(
        *_FEATURE_COLUMNS,
        "stack(2, 1D, n_casual + 1e-3, 0D, n_member + 1e-3) AS (label, weight)",
    )
    scores = with_prediction(
        label_counts.select(*_FEATURE_COLUMNS),
        train_df,
        FeatureHasher(
            inputCols=_FEATURE_COLUMNS,
            categoricalCols=_FEATURE_COLUMNS,
            outputCol="features",
            numFeatures=4096,
        ),
        LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4),
        untrained=0.5,
    )
    return (
        features.filter("NOT is_training")
        .join(materialize_with_join_hint(scores), _FEATURE_COLUMNS)
        .selectExpr("row_id", "system_tag", "rider_type", "prediction AS p_casual")
    )


def _with_features(
    trips: DataFrame, holidays: DataFrame, systems: Sequence[System], cutoff: str
) -> DataFrame:
    dataset = select_dated_trips(
        trips, "elapsed_sec", "start_code", "end_code", "rider_type"
    )
    dataset = spill(
        with_holiday_flag(dataset, holidays, systems).selectExpr(
            "row_id",
            "system_tag",
            "rider_type",
            f"{STATION_PAIR_HASH} AS pair",
            f"{before_cutoff_sql(cutoff)} AS is_early",
            "hour(start_ts) + IF(is_holiday OR weekday(dt) >= 5, 24, 0) AS time_slot",
            "ln(IF(elapsed_sec BETWEEN 1 AND 86400, elapsed_sec, NULL)) AS log_sec",
        )
    )
    pair_stats = (
        dataset.filter("is_early AND pair IS NOT NULL")
        .groupBy("system_tag", "pair")
        .agg(*exprs("sum(log_sec) AS pair_sum", "count(log_sec) AS pair_count"))
    )
    leave_one_out_mean_sql = (
        "try_divide(pair_sum - IF(is_early, log_sec, 0), pair_count - INT(is_early))"
    )
    return dataset.join(
        materialize_with_join_hint(pair_stats), ["system_tag", "pair"], "left"
    ).selectExpr(
        "row_id",
        "rider_type",
        "is_early AND rider_type IS NOT NULL AS is_training",
        "system_tag",
        "time_slot",
        f"coalesce(floor(2 * log_sec), {_UNKNOWN}) AS length",
        f"coalesce(floor(6 * tanh(log_sec - {leave_one_out_mean_sql})), {_UNKNOWN}) AS pace",
    )


def rider_type_report(predictions: DataFrame) -> DataFrame:
    """Report the ROC AUC of the labeled predictions against a random baseline of 0.5."""
    labeled_df = predictions.filter("rider_type IS NOT NULL").selectExpr(
        "p_casual", "DOUBLE(rider_type = 'casual') AS label"
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="p_casual", numBins=0
    ).evaluate(labeled_df)
    return build_error_report(labeled_df, "area under the ROC curve", f"{auc}D", "0.5")
