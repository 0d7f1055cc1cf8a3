"""Incremental maintenance of stored tables.

Each job rewrites only the affected partitions. The jobs are idempotent, and their results do not
depend on how rows are split into batches or on the order of the batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokeline.functions.sql import exprs, is_in, nulls_last_sort_key, quoted
from spokeline.operators.holidays import HOLIDAY_COLUMNS, join_calendar
from spokeline.operators.stations import with_clean_codes
from spokeline.plans.joins import prune_partitions, materialize_with_join_hint
from spokeline.plans.workspace import materialize
from spokeline.settings import STATION_KEY, System
from spokeline.sinks.parquet_tables import DEFAULT_BUCKETS, ParquetTable, with_bucket

_RIDE_KEY = ["system_tag", "_ride"]


def merge_stations(
    stations: DataFrame, path: str, n_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Upsert station lists into the master table at ``path`` and return it, with one row per station.

    The row from the latest landed list wins; stations missing from later lists are retained. Each system
    is bucketed by station code into ``n_buckets``, which must be the same for every batch.
    """
    batch = with_clean_codes(stations.filter("code IS NOT NULL")).selectExpr(
        *STATION_KEY,
        "source_id",
        "name",
        "latitude",
        "longitude",
        "landed_at AS first_landed_at",
        "landed_at AS last_landed_at",
    )
    batch = with_bucket(batch, "code", n_buckets)
    master = ParquetTable(
        stations.sparkSession, path, batch.schema, ["system_tag", "bucket"]
    )
    master.merge(
        batch,
        lambda existing, updates: _get_latest_stations(existing.unionByName(updates)),
    )
    return master.read().drop("bucket")


def _get_latest_stations(stations: DataFrame) -> DataFrame:
    tiebreak_sql = (
        f"min(struct({nulls_last_sort_key('name', 'latitude', 'longitude')}))"
    )
    first_landed_sql = "min(first_landed_at) AS first_landed_at"
    return (
        stations.groupBy(*STATION_KEY, "bucket", "last_landed_at", "source_id")
        .agg(*exprs(f"{tiebreak_sql} AS entry", first_landed_sql))
        .groupBy(*STATION_KEY, "bucket")
        .agg(
            *exprs(
                "max(struct(last_landed_at, source_id, entry)) AS latest",
                first_landed_sql,
            )
        )
        .select(
            *STATION_KEY,
            "latest.source_id",
            "latest.entry.name",
            "latest.entry.latitude",
            "latest.entry.longitude",
            "first_landed_at",
            "latest.last_landed_at",
            "bucket",
        )
    )


def merge_rides(trips: DataFrame, path: str) -> DataFrame:
    """Upsert trips into the table at ``path``, keeping each ride's latest version, and return the table.

    Records are deduplicated by system and ``ride_id``; those without an id are all retained. The
    table is partitioned by landing month. Apart from the batch's own partitions, only those holding
    another version of one of its rides are rewritten; the rest are scanned only for their ride ids.
    Existing rides that are not in the batch are left unchanged.
    """
    batch = trips.selectExpr("*", "STRING(trunc(landed_at, 'month')) AS landed_month")
    table = ParquetTable(trips.sparkSession, path, batch.schema, ["landed_month"])
    existing = _with_ride_key(table.read_for_update())
    batch = _with_ride_key(batch)
    batch_keys = materialize_with_join_hint(batch.select(*_RIDE_KEY).distinct())
    versions = existing.join(batch_keys, _RIDE_KEY, "left_semi").unionByName(batch)
    affected_months = _collect_landing_months(versions)
    latest = versions.groupBy(*_RIDE_KEY).agg(
        *exprs(
            f"max_by(struct({', '.join(map(quoted, table.schema.names))}), struct(landed_at, row_id)) AS latest"
        )
    )
    unchanged = existing.filter(is_in("landed_month", affected_months)).join(
        batch_keys, _RIDE_KEY, "left_anti"
    )
    merged = materialize(latest.select("latest.*")).unionByName(unchanged.drop("_ride"))
    table.replace_partitions(
        merged,
        [
            f"landed_month={month}"
            for month in affected_months - _collect_landing_months(merged)
        ],
    )
    return table.read().drop("landed_month")


def _with_ride_key(rides: DataFrame) -> DataFrame:
    return rides.selectExpr(
        "*", "coalesce(concat('ride ', ride_id), STRING(row_id)) AS _ride"
    )


def _collect_landing_months(rides: DataFrame) -> set[str]:
    """Collect the distinct landing months, whose low cardinality makes this safe for the driver."""
    return {row[0] for row in rides.select("landed_month").distinct().collect()}


def refresh_holidays(
    table: ParquetTable, holidays: DataFrame, systems: Sequence[System]
) -> DataFrame:
    """Recompute the holiday columns of a partitioned trip table from a new holiday list.

    Returns the changed rows with their new values.
    """
    columns_sql = ", ".join(HOLIDAY_COLUMNS)

    def recompute_holidays(trips: DataFrame) -> DataFrame:
        without_holidays = trips.selectExpr(
            f"* EXCEPT ({columns_sql})", f"struct({columns_sql}) AS _before"
        )
        return join_calendar(without_holidays, holidays, systems)

    changed = materialize(
        recompute_holidays(table.read_for_update())
        .filter(f"NOT _before <=> struct({columns_sql})")
        .drop("_before")
    )
    if not changed.isEmpty():
        table.replace_partitions(
            recompute_holidays(
                prune_partitions(table.read(), changed, table.partition_by)
            )
        )
    return changed
