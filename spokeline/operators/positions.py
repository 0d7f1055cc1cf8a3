"""Backfill trip endpoint positions that are missing or invalid in the source's own station list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokeline.functions.sql import exprs
from spokeline.operators.rides import with_typed_columns
from spokeline.operators.stations import get_station_positions, with_clean_codes
from spokeline.plans.joins import materialize_with_join_hint
from spokeline.plans.windows import with_running_max
from spokeline.plans.workspace import materialize
from spokeline.settings import SOURCE_KEY, STATION_KEY

_SOURCE_STATION_KEY = [*SOURCE_KEY, "code"]


def backfill_positions(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each trip's ``start`` and ``end`` position, with the station list used and the match ``basis``.

    A list qualifies if it has exactly one valid position for the station, effective from the earliest
    ``landed_at`` of its rows for that station. Precedence is the trip's ``own`` list, the latest ``earlier``
    list, then the first ``later`` list; otherwise the basis is ``none``. Ties are broken by the smallest
    ``source_id``. The joins never duplicate a trip.

    Positions are resolved once per station, source and landing time, then joined back to the trips.
    """
    endpoints = with_typed_columns(trips, "start_code", "end_code").selectExpr(
        "row_id",
        *SOURCE_KEY,
        "landed_at",
        "stack(2, 'start', start_code, 'end', end_code) AS (side, code)",
    )
    landing_times = (
        with_clean_codes(stations)
        .groupBy(*_SOURCE_STATION_KEY)
        .agg(*exprs("min(landed_at) AS landed_at"))
    )
    entry_sql = (
        "struct(landed_at, source_id, position.latitude, position.longitude) AS entry"
    )
    positions = materialize(
        get_station_positions(stations)
        .join(landing_times, _SOURCE_STATION_KEY)
        .selectExpr(*_SOURCE_STATION_KEY, "landed_at", entry_sql)
    )
    lookup_keys = (
        endpoints.filter("code IS NOT NULL")
        .select(*_SOURCE_STATION_KEY, "landed_at")
        .distinct()
    )
    lookup_keys = materialize(
        lookup_keys.join(
            positions.selectExpr(*_SOURCE_STATION_KEY, "entry AS own"),
            _SOURCE_STATION_KEY,
            "left",
        )
    )

    timeline = (
        positions.unionByName(
            lookup_keys.filter("own IS NULL").drop("own"), allowMissingColumns=True
        )
        .groupBy(*STATION_KEY, "landed_at")
        .agg(*exprs("min(entry) AS entry", "CAST(landed_at AS DATE) AS day"))
    )
    as_of_positions = with_running_max(
        materialize(timeline), STATION_KEY, "day", "landed_at", "entry", "earlier"
    )
    first_positions = positions.groupBy(*STATION_KEY).agg(*exprs("min(entry) AS later"))
    basis_cases = " ".join(
        f"WHEN {name} IS NOT NULL THEN '{name}'" for name in ("own", "earlier", "later")
    )
    resolved_positions = (
        lookup_keys.join(as_of_positions, [*STATION_KEY, "landed_at"], "left")
        .join(first_positions, STATION_KEY)
        .selectExpr(
            *_SOURCE_STATION_KEY,
            "landed_at",
            f"CASE {basis_cases} END AS basis",
            "coalesce(own, earlier, later) AS found",
        )
        .selectExpr(
            "* EXCEPT (found)",
            "found.source_id AS list_source_id",
            "found.latitude",
            "found.longitude",
        )
    )
    return endpoints.join(
        materialize_with_join_hint(resolved_positions),
        [*_SOURCE_STATION_KEY, "landed_at"],
        "left",
    ).selectExpr(
        "row_id",
        "side",
        *STATION_KEY,
        "coalesce(basis, 'none') AS basis",
        "list_source_id",
        "latitude",
        "longitude",
    )
