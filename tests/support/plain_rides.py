"""Trips as typed Python records."""

from datetime import datetime
from typing import NamedTuple

from tests.support.plain_files import clean_code, read_time


class Ride(NamedTuple):
    row_id: int
    system_tag: str
    start: datetime | None
    elapsed_sec: int | None
    start_code: str | None
    end_code: str | None
    bike_id: int | None
    rider_type: str | None

    @property
    def has_route(self):
        return self.start_code is not None and self.end_code is not None


def build_reference_rides(trips):
    rides = []
    for row in trips:
        start = read_time(row["start_date"])
        end = read_time(row["end_date"])
        rider_type = (row.get("user_type") or "").strip(" ").lower()
        rides.append(
            Ride(
                row["row_id"],
                row["system_tag"],
                start,
                int((end - start).total_seconds()) if start and end else None,
                clean_code(row["start_station_code"]),
                clean_code(row["end_station_code"]),
                row.get("bike_id"),
                rider_type if rider_type in ("member", "casual") else None,
            )
        )
    return rides
