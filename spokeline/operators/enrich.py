"""Core trip enrichment transform, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokeline.operators.columns import resolve_name_collisions, rename
from spokeline.operators.holidays import HOLIDAY_COLUMNS, join_calendar
from spokeline.operators.stations import attach_stations
from spokeline.operators.timestamps import split_timestamps
from spokeline.settings import SOURCE_KEY, System


def enrich(
    trips: DataFrame,
    stations: DataFrame | None,
    holidays: DataFrame,
    systems: Sequence[System],
    *,
    strategy: str | None = None,
    stations_distinct: bool = False,
    by_source: bool = False,
    day_first: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Enrich trips with station attributes, start and end time features and the nearest holidays.

    The result has the input columns except the two raw timestamps, the start and end station
    attributes, nine features per timestamp, and four holiday columns for the start date. No trip is
    dropped or deduplicated. Trips are scanned once, without Python UDFs. The joins shuffle them only
    if the station lists are too large to broadcast, and do so before the features widen the rows.

    Args:
        trips: Batch or streaming DataFrame with ``system_tag``, ``source_id`` and canonical column names.
        stations: The station list of each source, or None to skip the station join.
        strategy: Join hint for the stations; by default it is chosen from their measured size.
        stations_distinct: Whether the stations are already deduplicated and have normalized codes.
        by_source: Rebalance rows by source for a partitioned write. This runs while the rows are
            still narrow, and a large source is still split across tasks.
        day_first: Parse slash-separated dates as day/month/year.
        strict: Fail on an unparseable timestamp instead of returning null features.
    """
    if stations is not None:
        trips = attach_stations(
            trips, stations, systems, strategy, already_distinct=stations_distinct
        )
    if by_source:
        trips = trips.hint("rebalance", *SOURCE_KEY)
    trips = rename(trips, resolve_name_collisions(trips.columns, HOLIDAY_COLUMNS))
    trips_with_features = split_timestamps(trips, day_first=day_first, strict=strict)
    return join_calendar(trips_with_features, holidays, systems)
