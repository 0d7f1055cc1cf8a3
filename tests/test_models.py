"""Test that the models outperform their baselines on held-out trips without data leakage."""

import math
import os
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from spokeline.queries import models
from spokeline.queries.network_sql import DEMAND_FEATURES
from spokeline.sinks.published import read_published
from tests.support.compare import records, fetch_sql_records
from tests.support.plain_rides import build_reference_rides
from tests.support.tables import read_table, write_tables

CUTOFF = datetime(2021, 1, 1)
SINGLE_DAY_COLUMNS = {"start_date": "2021-07-01"}


@pytest.fixture
def rides(tables_dir):
    return [
        ride
        for ride in build_reference_rides(read_table(tables_dir, "trips"))
        if ride.start
    ]


@pytest.fixture
def run(spark, tables_dir, tmp_path):
    return lambda query: records(
        query(spark, tables_dir, report_dir=str(tmp_path / "report"))
    )


@pytest.fixture
def check_quality(spark, tables_dir, sample_dir, tmp_path):
    """Check the stored report against recomputed metrics.

    The quality threshold applies only to the sample dataset, as only it has enough training data.
    """

    def check(model_metric, baseline_metric, *, meets_threshold):
        report = read_published(spark, str(tmp_path / "report")).first()
        assert (report.model, report.baseline) == pytest.approx(
            (model_metric, baseline_metric), rel=1e-3
        )
        assert meets_threshold or tables_dir != sample_dir

    return check


def average_by_key(pairs, average=statistics.fmean):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return defaultdict(float, {key: average(values) for key, values in groups.items()})


def test_daily_ridership_forecast(rides, run, check_quality):
    counts = Counter((ride.system_tag, ride.start.date()) for ride in rides)
    train_means = average_by_key(
        (system, n) for (system, dt), n in counts.items() if dt < CUTOFF.date()
    )
    rows = run(models.forecast_daily_ridership)
    held_out = [(*key, n) for key, n in counts.items() if key[1] >= CUTOFF.date()]
    assert sorted((r["system_tag"], r["dt"], r["n_trips"]) for r in rows) == sorted(
        held_out
    )
    assert all(0 <= r["predicted"] < math.inf for r in rows)
    mae = statistics.fmean(abs(r["predicted"] - r["n_trips"]) for r in rows)
    baseline_mae = statistics.fmean(
        abs(train_means[r["system_tag"]] - r["n_trips"]) for r in rows
    )
    check_quality(mae, baseline_mae, meets_threshold=mae <= 0.9 * baseline_mae)


def test_station_demand_forecast(tables_dir, run, check_quality):
    daily_counts = [
        tuple(row.values())[:4]
        for row in fetch_sql_records(DEMAND_FEATURES, tables_dir)
    ]
    train_means = average_by_key(
        ((system, code), n)
        for system, code, dt, n in daily_counts
        if dt < CUTOFF.date()
    )
    rows = [tuple(row.values()) for row in run(models.forecast_station_demand)]
    assert sorted(row[:4] for row in rows) == sorted(
        day for day in daily_counts if day[2] >= CUTOFF.date()
    )
    assert all(0 <= predicted < math.inf for *_, predicted in rows)
    mse = statistics.fmean((predicted - n) ** 2 for *_, n, predicted in rows)
    baseline_mse = statistics.fmean(
        (train_means[system, code] - n) ** 2 for system, code, _, n, _ in rows
    )
    check_quality(mse, baseline_mse, meets_threshold=mse <= baseline_mse)


@pytest.mark.parametrize(
    ("query", "most"),
    [(models.forecast_daily_ridership, 0.6), (models.forecast_station_demand, 0.8)],
)
def test_forecasts_improve_with_longer_history(spark, tmp_path, query, most):
    query(
        spark,
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"),
        report_dir=str(tmp_path / "report"),
    )
    report = read_published(spark, str(tmp_path / "report")).first()
    assert report.model <= most * report.baseline


def test_trip_duration_prediction(rides, run, check_quality):
    valid_rides = [ride for ride in rides if 1 <= (ride.elapsed_sec or 0) <= 86400]
    train_medians = average_by_key(
        ((r.system_tag, r.elapsed_sec) for r in valid_rides if r.start < CUTOFF),
        statistics.median,
    )
    rows = run(models.predict_trip_duration)
    held_out = [
        (ride.row_id, ride.elapsed_sec) for ride in valid_rides if ride.start >= CUTOFF
    ]
    assert sorted((r["row_id"], r["actual_sec"]) for r in rows) == sorted(held_out)
    assert all(0 < r["predicted_sec"] < math.inf for r in rows)
    mae = statistics.fmean(abs(r["predicted_sec"] - r["actual_sec"]) for r in rows)
    baseline_mae = statistics.fmean(
        abs(train_medians[r["system_tag"]] - r["actual_sec"]) for r in rows
    )
    check_quality(mae, baseline_mae, meets_threshold=mae <= 0.8 * baseline_mae)


def test_rider_type_classification(rides, run, check_quality):
    rows = run(models.classify_rider_type)
    expected = [
        (r.row_id, r.rider_type)
        for r in rides
        if r.start >= CUTOFF or r.rider_type is None
    ]
    assert sorted((r["row_id"], r["rider_type"]) for r in rows) == sorted(expected)
    assert all(0 <= r["p_casual"] <= 1 for r in rows)
    casual_scores, member_scores = (
        [r["p_casual"] for r in rows if r["rider_type"] == t]
        for t in ("casual", "member")
    )
    roc_auc = (np.sign(np.subtract.outer(casual_scores, member_scores)).mean() + 1) / 2
    check_quality(roc_auc, 0.5, meets_threshold=roc_auc >= 0.75)


def test_destination_prediction(rides, run, check_quality):
    arrivals = defaultdict(Counter)
    for ride in rides:
        if ride.has_route and ride.start < CUTOFF:
            arrivals[ride.system_tag][ride.end_code] += 1
    rows = [tuple(row.values()) for row in run(models.predict_destination)]
    held_out = [
        (r.row_id, r.system_tag, r.end_code)
        for r in rides
        if r.has_route and r.start >= CUTOFF
    ]
    assert sorted(row[:3] for row in rows) == sorted(held_out)
    assert all(
        len(set(predictions) & set(arrivals[system])) == 3
        for _, system, _, *predictions in rows
    )
    top_destinations = {
        s: sorted(counts, key=lambda code: (-counts[code], code))[:3]
        for s, counts in arrivals.items()
    }
    hit_rate = statistics.fmean(
        end_code in predictions for _, _, end_code, *predictions in rows
    )
    baseline_hit_rate = statistics.fmean(
        end_code in top_destinations[system] for _, system, end_code, *_ in rows
    )
    check_quality(
        hit_rate, baseline_hit_rate, meets_threshold=hit_rate >= 1.2 * baseline_hit_rate
    )


def test_station_profile_clustering(spark, sample_dir, tmp_path):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for ride in build_reference_rides(read_table(sample_dir, "trips")):
        if ride.start and ride.start.weekday() < 5 and ride.start_code is not None:
            hourly_counts[ride.system_tag, ride.start_code][ride.start.hour] += 1
    rows = models.cluster_station_profiles(
        spark, sample_dir, report_dir=str(tmp_path / "c")
    ).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*s, h.sum()) for s, h in hourly_counts.items() if h.sum() >= 20
    )
    profiles = np.array([hourly_counts[row[:2]] / row.n_departures for row in rows])
    labels = np.array([row.cluster_no for row in rows])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(3)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.65 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    stored = read_published(spark, str(tmp_path / "c")).orderBy("cluster_no").collect()
    assert np.array([row.centre for row in stored]) == pytest.approx(centroids)


@pytest.mark.parametrize(
    ("query", "change", "columns"),
    [
        (
            models.forecast_daily_ridership,
            SINGLE_DAY_COLUMNS,
            ["system_tag", "dt", "predicted"],
        ),
        (
            models.forecast_station_demand,
            SINGLE_DAY_COLUMNS,
            ["system_tag", "code", "dt", "predicted"],
        ),
        (
            models.predict_trip_duration,
            {"end_date": "2021-07-02 00:00"},
            ["row_id", "predicted_sec"],
        ),
        (models.classify_rider_type, {"user_type": "casual"}, ["row_id", "p_casual"]),
        (models.predict_destination, {"end_station_code": "1"}, ["row_id", "guess_1"]),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, query, change, columns
):
    trips = read_table(sample_dir, "trips")
    modified_trips = [
        row | change if ride.start and ride.start.date() >= date(2021, 7, 1) else row
        for row, ride in zip(trips, build_reference_rides(trips))
    ]
    lookup_tables = {
        name: read_table(sample_dir, name)
        for name in ("systems", "stations", "holiday_dates")
    }
    before = query(spark, sample_dir).select(*columns)
    after = query(
        spark, write_tables(tmp_path, trips=modified_trips, **lookup_tables)
    ).select(*columns)
    joined_rows = (
        before.toDF(*columns[:-1], "before").join(after, columns[:-1]).collect()
    )
    assert len(joined_rows) > 500
    assert all(
        old == new or math.isclose(old, new, rel_tol=1e-6)
        for *_, old, new in joined_rows
    )
