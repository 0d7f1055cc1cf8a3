"""Check that approximate aggregations stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from spokeline.analytics import sketches
from spokeline.queries import estimates
from tests.support.plain_rides import build_reference_rides
from tests.support.tables import read_table


def test_distinct_counts(spark, tables_dir):
    rides_by_period = defaultdict(list)
    for ride in build_reference_rides(read_table(tables_dir, "trips")):
        for month in (ride.start.month, None) if ride.start else ():
            rides_by_period[ride.system_tag, ride.start.year, month].append(ride)
    for (
        *period,
        n_trips,
        approx_bikes,
        approx_routes,
    ) in estimates.approx_distinct_counts(spark, tables_dir).collect():
        rides = rides_by_period.pop(tuple(period))
        n_bikes = len({ride.bike_id for ride in rides} - {None})
        n_routes = len(
            {(ride.start_code, ride.end_code) for ride in rides if ride.has_route}
        )
        assert n_trips == len(rides)
        for estimate, exact in ((approx_bikes, n_bikes), (approx_routes, n_routes)):
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)
    assert not rides_by_period


def test_duration_quantiles(spark, tables_dir):
    durations_by_station = defaultdict(list)
    for ride in build_reference_rides(read_table(tables_dir, "trips")):
        if (
            ride.start_code is not None
            and ride.elapsed_sec is not None
            and ride.elapsed_sec >= 0
        ):
            durations_by_station[ride.system_tag, ride.start_code].append(
                ride.elapsed_sec
            )
    for system, code, n, *quantiles in estimates.approx_duration_quantiles(
        spark, tables_dir
    ).collect():
        durations = sorted(durations_by_station.pop((system, code)))
        assert n == len(durations)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(durations, value) + 1, bisect_right(durations, value) + 1
            )
            assert any(abs(rank - probability * n) <= 0.005 * n + 1 for rank in ranks)
    assert not durations_by_station


def assert_frequency_estimates(result_df, exact_counts):
    system_totals = Counter()
    for (system, *_), n in exact_counts.items():
        system_totals[system] += n
    estimated_counts = {
        tuple(route): estimate for *route, estimate in result_df.collect()
    }
    assert {
        route
        for route, n in exact_counts.items()
        if n >= 0.002 * system_totals[route[0]]
    } <= set(estimated_counts)
    for route, estimate in estimated_counts.items():
        assert (
            abs(estimate - exact_counts[route])
            <= 0.001 * system_totals[route[0]]
            <= exact_counts[route]
        )


def test_frequent_routes(spark, tables_dir):
    rides = build_reference_rides(read_table(tables_dir, "trips"))
    exact_counts = Counter(
        (r.system_tag, r.start_code, r.end_code) for r in rides if r.has_route
    )
    assert_frequency_estimates(
        estimates.approx_frequent_routes(spark, tables_dir), exact_counts
    )


def test_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    trips_df = spark.range(0, 300_000, 1, 4).selectExpr(
        "'alder' AS system_tag",
        "'1:2' AS start_station_code",
        """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 498 = 1 THEN 'just frequent'
                WHEN id % 1002 = 2 THEN 'just rare' ELSE STRING(id) END AS end_station_code""",
    )
    exact_counts = Counter(zip(*trips_df.toArrow().to_pydict().values()))
    assert_frequency_estimates(sketches.find_frequent_routes(trips_df), exact_counts)
