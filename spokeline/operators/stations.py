"""Prepare station lists and join them to trips from the same source."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokeline.functions.geo import is_valid_position
from spokeline.functions.sql import exprs, quoted
from spokeline.functions.values import normalize_station_code
from spokeline.operators.columns import resolve_name_collisions, rename, require_columns
from spokeline.plans.joins import BROADCAST, lookup_strategy
from spokeline.settings import SOURCE_KEY, System, has_station_lists_sql

TRIP_CODE_COLUMNS = ("start_station_code", "end_station_code")
END_SUFFIX = "_end"


def union_stations(station_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union station lists by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        station_dfs,
    )


def with_clean_codes(stations: DataFrame) -> DataFrame:
    """Normalize the ``code`` column."""
    return stations.withColumn(
        "code", expr(normalize_station_code("CAST(code AS STRING)"))
    )


def deduplicate_stations(stations: DataFrame) -> DataFrame:
    """Normalize station codes and drop exact duplicate rows.

    Rows that share a code but differ in another column are all kept.
    """
    return with_clean_codes(stations).distinct()


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return the ``position`` of each source's non-null normalized codes that have exactly one valid position."""
    return (
        with_clean_codes(stations.filter(is_valid_position("latitude", "longitude")))
        .filter("code IS NOT NULL")
        .groupBy(*SOURCE_KEY, "code")
        .agg(
            *exprs(
                "struct(min(latitude) AS latitude, min(longitude) AS longitude) AS position",
                "min(latitude) = max(latitude) AND min(longitude) = max(longitude) AS agreed",
            )
        )
        .filter("agreed")
        .drop("agreed")
    )


def join_stations(
    trips: DataFrame,
    stations: DataFrame,
    strategy: str | None = None,
    *,
    already_distinct: bool = False,
) -> DataFrame:
    """Add all start station attributes, then all end station attributes with the suffix ``_end``.

    The join key is the source and the normalized station code, with a null-safe comparison on the
    code. Unmatched trips get null attributes; a code with several distinct rows duplicates the
    trip. Trip columns whose names collide with an added column get the suffix ``_trip``.

    Args:
        stations: DataFrame with ``system_tag``, ``source_id``, ``code`` and any attribute columns.
        strategy: Join hint; by default it is chosen from the measured size of ``stations``.
        already_distinct: Skip the deduplication shuffle because ``stations`` comes from :func:`deduplicate_stations`.
    """
    require_columns(trips, [*SOURCE_KEY, *TRIP_CODE_COLUMNS])
    require_columns(stations, [*SOURCE_KEY, "code"])
    unique_stations = stations if already_distinct else deduplicate_stations(stations)
    lookup = unique_stations.hint(strategy or lookup_strategy(stations))
    joined = _rename_conflicting_columns(trips, stations)
    for code_column, suffix in zip(TRIP_CODE_COLUMNS, ("", END_SUFFIX)):
        joined = join_station(joined, lookup, code_column, suffix)
    return joined


def join_station(
    trips: DataFrame, stations: DataFrame, code_column: str, suffix: str
) -> DataFrame:
    """Left-join stations with normalized codes to one trip endpoint.

    Attributes are renamed after the join so that both endpoints reuse the same broadcast or shuffle.
    """
    attribute_aliases = {
        f"_list_{i}": name for i, name in enumerate(_get_attribute_columns(stations))
    }
    key_aliases = {
        "_list_system": "system_tag",
        "_list_source": "source_id",
        "_list_code": "code",
    }
    lookup = stations.selectExpr(
        *(
            f"{quoted(name)} AS {alias}"
            for alias, name in (key_aliases | attribute_aliases).items()
        )
    )
    code_sql = normalize_station_code(f"CAST({code_column} AS STRING)")
    join_condition = "system_tag = _list_system AND source_id = _list_source AND _trip_code <=> _list_code"
    return (
        trips.selectExpr("*", f"{code_sql} AS _trip_code")
        .join(lookup, expr(join_condition), "left")
        .selectExpr(
            f"* EXCEPT (_trip_code, {', '.join(key_aliases | attribute_aliases)})",
            *(
                f"{alias} AS {quoted(name + suffix)}"
                for alias, name in attribute_aliases.items()
            ),
        )
    )


def attach_stations(
    trips: DataFrame,
    stations: DataFrame,
    systems: Sequence[System],
    strategy: str | None = None,
    *,
    already_distinct: bool = False,
) -> DataFrame:
    """Apply :func:`join_stations` to a mix of systems with and without station lists.

    Trips from systems without lists stay unmatched and keep their own ``name``. When the lists are
    too large to broadcast, those trips bypass both shuffles.
    """
    has_station_lists = has_station_lists_sql(systems)
    stations = stations.filter(has_station_lists)
    strategy = strategy or lookup_strategy(stations)
    if strategy == BROADCAST or all(
        system.station_token is not None for system in systems
    ):
        joined = join_stations(
            trips, stations, strategy, already_distinct=already_distinct
        )
    else:
        joined = join_stations(
            trips.filter(has_station_lists),
            stations,
            strategy,
            already_distinct=already_distinct,
        ).unionByName(
            _rename_conflicting_columns(
                trips.filter(f"NOT {has_station_lists}"), stations
            ),
            allowMissingColumns=True,
        )
    trip_name_column = resolve_name_collisions(
        trips.columns, _get_added_columns(stations)
    ).get("name")
    if trip_name_column is None:
        return joined
    return joined.withColumn(
        "name", expr(f"IF({has_station_lists}, name, {trip_name_column})")
    )


def _get_attribute_columns(stations: DataFrame) -> list[str]:
    return [name for name in stations.columns if name not in (*SOURCE_KEY, "code")]


def _get_added_columns(stations: DataFrame) -> list[str]:
    return [
        name + suffix
        for suffix in ("", END_SUFFIX)
        for name in _get_attribute_columns(stations)
    ]


def _rename_conflicting_columns(trips: DataFrame, stations: DataFrame) -> DataFrame:
    return rename(
        trips, resolve_name_collisions(trips.columns, _get_added_columns(stations))
    )
