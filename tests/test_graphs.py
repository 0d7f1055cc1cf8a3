"""Test graph algorithms against single-machine reference implementations."""

import heapq
import random
from collections import defaultdict

import numpy as np
import pytest

from spokeline.graphs import identity, paths, rank, zones
from spokeline.queries import graphs
from tests.support.compare import assert_rows, records
from tests.support.plain_rides import build_reference_rides
from tests.support.tables import make_df, read_table, make_station, make_trip


def build_flow_matrices(rides):
    """Yield each system with its sorted station codes and origin-destination trip count matrix."""
    routes_by_system = defaultdict(list)
    for ride in rides:
        if ride.has_route:
            routes_by_system[ride.system_tag].append((ride.start_code, ride.end_code))
    for system, routes in routes_by_system.items():
        code_index = {
            code: n
            for n, code in enumerate(
                sorted({code for route in routes for code in route})
            )
        }
        matrix = np.zeros((len(code_index), len(code_index)))
        for start, end in routes:
            matrix[code_index[start], code_index[end]] += 1
        yield system, list(code_index), matrix


def assert_ranks(result_df, trips):
    expected = {}
    for system, codes, matrix in build_flow_matrices(build_reference_rides(trips)):
        n = len(codes)
        matrix[matrix.sum(axis=1) == 0] = 1
        transition_matrix = matrix / matrix.sum(axis=1, keepdims=True)
        scores = np.linalg.solve(
            np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
        )
        expected |= {(system, code): score for code, score in zip(codes, scores)}
    assert {row[:2]: row.score for row in result_df.collect()} == pytest.approx(
        expected, rel=1e-4
    )


def test_pagerank(spark, sample_dir):
    assert_ranks(
        graphs.station_rank(spark, sample_dir), read_table(sample_dir, "trips")
    )


def test_pagerank_with_dangling_nodes_source_nodes_and_self_loops(spark):
    routes = [
        ("a", "b"),
        ("a", "b"),
        ("b", "b"),
        ("b", "dead end"),
        ("source", "a"),
        ("a", None),
    ]
    trips = [make_trip(None, None, *route) for route in routes] + [
        make_trip(None, None, "01", "1", system_tag="b")
    ]
    assert_ranks(rank.compute_station_pagerank(make_df(spark, "trips", trips)), trips)


def reference_shortest_times(trips):
    edge_durations = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for ride in build_reference_rides(trips):
        if (
            ride.has_route
            and ride.start_code != ride.end_code
            and (ride.elapsed_sec or 0) > 0
        ):
            edge_durations[ride.system_tag][ride.start_code][ride.end_code].append(
                ride.elapsed_sec
            )
    for system, adjacency in edge_durations.items():
        hub = min(
            adjacency, key=lambda code: (-sum(map(len, adjacency[code].values())), code)
        )
        codes = set(adjacency).union(*adjacency.values())
        distances, queue = {}, [(0, 0, hub)]
        while queue:
            seconds, n_hops, code = heapq.heappop(queue)
            if code not in distances:
                distances[code] = seconds, n_hops
                for end, durations in adjacency[code].items():
                    heapq.heappush(
                        queue,
                        (
                            seconds + sorted(durations)[(len(durations) - 1) // 2],
                            n_hops + 1,
                            end,
                        ),
                    )
        yield from (
            (system, code, hub, *distances.get(code, (None, None))) for code in codes
        )


def test_travel_times(spark, tables_dir):
    expected = reference_shortest_times(read_table(tables_dir, "trips"))
    assert_rows(graphs.station_travel_times(spark, tables_dir), expected)


def test_travel_times_on_long_path_with_equal_cost_shortcut(spark):
    trips = [make_trip(origin=str(n), destination=str(n + 1)) for n in range(15)]
    trips.append(make_trip(end="2019-06-03 08:30", origin="0", destination="3"))
    trips.append(make_trip(origin="unreachable", destination="0"))
    assert_rows(
        paths.compute_shortest_travel_times(make_df(spark, "trips", trips)),
        reference_shortest_times(trips),
    )


def test_identity_resolution_follows_long_rename_chain(spark):
    codes = [str(code) for code in random.Random(2).sample(range(1000, 9999), 150)]
    stations = [
        make_station(code, f"Name {n + i}")
        for n, code in enumerate(codes)
        for i in (0, 1)
    ]
    trips = [
        make_trip(origin="9", destination=None, name=" "),
        make_trip(origin="8", destination="7", name=" "),
    ]
    components_df = identity.resolve_station_identity(
        make_df(spark, "trips", trips), make_df(spark, "stations", stations)
    )
    singletons = [("alder", code, code, 1) for code in "789"]
    assert_rows(
        components_df, [("alder", code, min(codes), 150) for code in codes] + singletons
    )


def verify_modularity(result_df, trips, tolerance=0.005):
    """Return modularity per system, asserting no node move or zone merge gains more than ``tolerance``."""
    rows = {(row["system_tag"], row["code"]): row for row in records(result_df)}
    modularity = {}
    for system, codes, matrix in build_flow_matrices(
        r for r in build_reference_rides(trips) if r.start_code != r.end_code
    ):
        stations = [rows.pop((system, code)) for code in codes]
        weights = (matrix + matrix.T) / (2 * matrix.sum())
        assert [s["n_trips"] for s in stations] == list((matrix + matrix.T).sum(axis=0))
        zone_codes = sorted({s["zone_code"] for s in stations})
        membership = np.array(
            [
                [s["zone_code"] == zone_code for zone_code in zone_codes]
                for s in stations
            ],
            float,
        )
        assert [
            codes[first_index] for first_index in membership.argmax(axis=0)
        ] == zone_codes
        modularity_matrix = weights - np.outer(weights.sum(axis=0), weights.sum(axis=0))
        zone_matrix = membership.T @ modularity_matrix @ membership
        zone_affinity = (
            modularity_matrix - np.diag(modularity_matrix.diagonal())
        ) @ membership
        assert 2 * (zone_matrix - np.diag(zone_matrix.diagonal())).max() <= tolerance
        assert (
            2
            * (
                zone_affinity.max(axis=1).clip(0)
                - (zone_affinity * membership).sum(axis=1)
            ).max()
            <= tolerance
        )
        modularity[system] = zone_matrix.trace()
    assert not rows
    return modularity


def test_zones_are_locally_optimal(spark, tables_dir, sample_dir):
    result_df = graphs.station_communities(spark, tables_dir)
    modularity = verify_modularity(result_df, read_table(tables_dir, "trips"))
    assert min(modularity.values()) >= (0.1 if tables_dir == sample_dir else 0)


def test_zone_detection_scales_to_thousands_of_stations(spark):
    rng = random.Random(4)

    def random_station(district):
        return f"{district}-{rng.randrange(600)}"

    districts = [rng.randrange(4) for _ in range(32_000)]
    trips = [
        make_trip(
            None,
            None,
            random_station(d),
            random_station(d if rng.random() < 0.9 else 3 - d),
        )
        for d in districts
    ]
    trips += [make_trip(None, None, "hub", f"leaf-{n % 600}") for n in range(3600)]
    result_df = zones.detect_station_zones(make_df(spark, "trips", trips))
    assert verify_modularity(result_df, trips)["alder"] > 0.68
