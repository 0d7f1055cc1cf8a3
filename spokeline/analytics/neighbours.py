"""Exact k-nearest-neighbour search within each station list, without an all-pairs comparison.

1. Sort stations along a Z-order curve. The distances to nearby stations on the curve give an upper
   bound on the distance to a station's true neighbours: its search radius (``reach``).
2. Search a grid whose cells are just wider than twice that radius, so at most eight cells hold all
   of a station's candidates. Dense areas use fine grids and isolated stations use coarse ones.

Cells are cubes in 3D Cartesian space, so the poles and the date line need no special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from spokeline.functions.geo import EARTH_RADIUS_KM, great_circle_km
from spokeline.functions.sql import exprs
from spokeline.operators.stations import get_station_positions
from spokeline.plans.workspace import materialize
from spokeline.settings import SOURCE_KEY

_RADIUS_M = 1000 * EARTH_RADIUS_KM
_CARTESIAN_COORDS = {
    "x": f"{_RADIUS_M} * cos(radians(position.latitude)) * cos(radians(position.longitude))",
    "y": f"{_RADIUS_M} * cos(radians(position.latitude)) * sin(radians(position.longitude))",
    "z": f"{_RADIUS_M} * sin(radians(position.latitude))",
}
_BY_SOURCE = "PARTITION BY system_tag, source_id"
# Distances are ranked in whole metres, so a station up to a metre farther can still tie.
_TIE_MARGIN_M = 1.5


def find_nearest_stations(stations: DataFrame, k: int = 3) -> DataFrame:
    """Find the ``k`` nearest neighbours of each geolocated station in its source, at any distance."""
    points = materialize(_with_search_radius(get_station_positions(stations), k))
    distance_m = f"1000 * {great_circle_km('position', 'neighbour_position')}"
    rank = f"row_number() OVER ({_BY_SOURCE}, code ORDER BY distance_m, neighbour_code)"
    return (
        _explode_search_cells(points)
        .join(
            _assign_candidate_cells(points, k),
            [*SOURCE_KEY, "cell_size", *_CARTESIAN_COORDS],
        )
        .filter("code != neighbour_code")
        .selectExpr("*", f"stack(1, floor({distance_m} + 0.5D)) AS distance_m")
        .filter("distance_m <= reach")
        .selectExpr(
            *SOURCE_KEY,
            "code",
            f"{rank} AS neighbour_rank",
            "neighbour_code",
            "distance_m",
        )
        .filter(f"neighbour_rank <= {k}")
    )


def _with_search_radius(positions: DataFrame, k: int) -> DataFrame:
    """Add the search radius (``reach``) and grid ``cell_size``, both in metres.

    Any ``k`` other stations give a valid upper bound, so the curve can be range-partitioned at
    arbitrary points to distribute a large station list across tasks.
    """

    def spread_bits(degrees: str) -> str:
        # Parsing binary digits as base 4 interleaves the bits with zeros.
        return f"BIGINT(conv(bin(floor(({degrees}) * 1e6)), 4, 10))"

    z_order = f"2 * {spread_bits('position.latitude + 90')} + {spread_bits('position.longitude + 180')}"
    nearby_positions = f"""collect_list(position) OVER ({_BY_SOURCE}, stretch ORDER BY curve, code
        ROWS BETWEEN {2 * k} PRECEDING AND {2 * k} FOLLOWING)"""
    distances = f"sort_array(transform(nearby, other -> 1000 * {great_circle_km('position', 'other')}))"
    upper_bound = f"coalesce(get({distances}, {k}), {math.pi * _RADIUS_M}D)"
    return (
        positions.selectExpr("*", f"{z_order} AS curve")
        .repartitionByRange(*SOURCE_KEY, "curve", "code")
        .selectExpr("*", "spark_partition_id() AS stretch")
        .selectExpr("*", f"{nearby_positions} AS nearby")
        .selectExpr(
            *positions.columns,
            f"{upper_bound} + {_TIE_MARGIN_M}D AS reach",
            "shiftleft(1L, INT(ceil(log2(2 * reach)))) AS cell_size",
        )
    )


def _explode_search_cells(points: DataFrame) -> DataFrame:
    for axis, coord in _CARTESIAN_COORDS.items():
        min_cell, max_cell = (
            f"floor(({coord} {sign} reach) / cell_size)" for sign in "-+"
        )
        points = points.selectExpr(
            "*", f"explode(sequence({min_cell}, {max_cell})) AS {axis}"
        )
    return points


def _assign_candidate_cells(points: DataFrame, k: int) -> DataFrame:
    """Assign each candidate neighbour to a grid cell for every cell size used in its source.

    Among stations at the same position, only the first ``k + 1`` by code can be nearest neighbours.
    """
    cell_sizes = points.groupBy(*SOURCE_KEY).agg(
        *exprs("collect_set(cell_size) AS cell_sizes")
    )
    rank_at_position = f"row_number() OVER ({_BY_SOURCE}, position ORDER BY code)"
    return (
        points.selectExpr(
            *SOURCE_KEY, "code", "position", f"{rank_at_position} AS place"
        )
        .filter(f"place <= {k + 1}")
        .join(cell_sizes, SOURCE_KEY)
        .selectExpr("*", "explode(cell_sizes) AS cell_size")
        .selectExpr(
            *SOURCE_KEY,
            "cell_size",
            *(
                f"floor({coord} / cell_size) AS {axis}"
                for axis, coord in _CARTESIAN_COORDS.items()
            ),
            "code AS neighbour_code",
            "position AS neighbour_position",
        )
    )
