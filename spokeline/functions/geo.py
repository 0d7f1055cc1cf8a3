"""Geospatial expressions for coordinates in degrees, assuming a spherical Earth."""

from __future__ import annotations

EARTH_RADIUS_KM = 6371


def is_valid_position(latitude: str, longitude: str) -> str:
    """Check that the coordinates are in range and are not the (0, 0) placeholder."""
    return (
        f"(abs({latitude}) <= 90 AND abs({longitude}) <= 180 "
        f"AND NOT ({latitude} = 0 AND {longitude} = 0))"
    )


def great_circle_km(a: str, b: str) -> str:
    """Compute the haversine distance in km between two structs of ``latitude`` and ``longitude``."""
    haversine = f"""pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)"""
    distance = f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1D, {haversine})))"
    return f"IF({a} IS NULL OR {b} IS NULL, NULL, {distance})"
