"""Shared model helpers: time-based train/test split, fitting with a fallback, and holdout evaluation."""

from __future__ import annotations

import logging

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from spokeline.functions.sql import literal
from spokeline.sinks.published import publish

logger = logging.getLogger(__name__)


def before_cutoff_sql(cutoff: str) -> str:
    """Return a SQL predicate for the training period, where ``dt`` is strictly before ``cutoff``."""
    return f"dt < DATE {literal(cutoff)}"


def with_prediction(
    df: DataFrame,
    train_df: DataFrame,
    encoder: Transformer,
    estimator: Estimator,
    untrained: float,
) -> DataFrame:
    """Fit on ``train_df`` and add ``prediction`` to ``df`` (for classifiers, the probability of label 1).

    If ``train_df`` is empty, the prediction falls back to ``untrained``.
    """
    if train_df.isEmpty():
        return df.selectExpr("*", f"{untrained}D AS prediction")
    scored_df = estimator.fit(encoder.transform(train_df)).transform(
        encoder.transform(df)
    )
    if "probability" in scored_df.columns:
        scored_df = scored_df.withColumn(
            "prediction", vector_to_array("probability")[1]
        )
    return scored_df.select(*df.columns, "prediction")


def build_error_report(
    predictions: DataFrame, metric: str, model_sql: str, baseline_sql: str
) -> DataFrame:
    """Build a one-row report with the means of the expressions ``model_sql`` and ``baseline_sql``."""
    return predictions.selectExpr(
        f"{literal(metric)} AS metric",
        "count(*) AS n_rows",
        f"avg(DOUBLE({model_sql})) AS model",
        f"avg(DOUBLE({baseline_sql})) AS baseline",
    )


def publish_report(report: DataFrame, path: str) -> None:
    """Publish and log a one-row holdout evaluation report."""
    row = publish(report, path).first()
    logger.info("Held-out %s over %d rows: %s (baseline %s); stored at %s", *row, path)
