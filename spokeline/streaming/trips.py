"""Streaming jobs over trip records.

None of them sets a watermark: sources arrive months late and outlier dates lie decades in the
future, so any watermark would drop valid rows. State therefore grows with the number of groups,
and is kept on disk in RocksDB.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from spokeline.analytics.bikes import BIKE_KEY, get_last_positions
from spokeline.analytics.quality import RIDE_IDENTITY
from spokeline.analytics.stations import summarize_daily_departures
from spokeline.functions.sql import exprs
from spokeline.operators.enrich import enrich
from spokeline.settings import STATION_KEY, System
from spokeline.sinks.parquet_tables import DEFAULT_BUCKETS, with_bucket
from spokeline.streaming.jobs import (
    StreamJob,
    create_append_job,
    create_foreach_batch_job,
    create_upsert_job,
)


def enrich_stream(
    trips: DataFrame,
    stations: DataFrame | None,
    holidays: DataFrame,
    systems: Sequence[System],
    folder: str,
) -> StreamJob:
    """Enrich and append each incoming trip. The job is stateless."""
    return create_append_job(enrich(trips, stations, holidays, systems), folder)


def count_departures(trips: DataFrame, folder: str) -> StreamJob:
    """Upsert departure counts per station and day; a late row updates the count for its event date."""
    daily_counts = summarize_daily_departures(trips).selectExpr(
        "*", "trunc(dt, 'month') AS start_month"
    )
    return create_upsert_job(
        daily_counts, [*STATION_KEY, "dt"], ["start_month"], folder
    )


def track_bikes(
    trips: DataFrame, folder: str, n_buckets: int = DEFAULT_BUCKETS
) -> StreamJob:
    """Upsert each bike's last known station; a late row for an older ride does not overwrite it.

    Each system's bikes are partitioned into ``n_buckets``, which must stay the same across restarts.
    """
    positions = with_bucket(get_last_positions(trips), "bike_id", n_buckets)
    job = create_upsert_job(positions, BIKE_KEY, ["system_tag", "bucket"], folder)
    return replace(job, read=lambda: job.read().drop("bucket"))


def pass_distinct_rides(trips: DataFrame, folder: str) -> StreamJob:
    """Deduplicate rides, appending each one once no matter how late its duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a ride to one task, whereas an aggregation
    combines them map-side first. A ride is new if its earliest and latest batch timestamps match.
    Spark records that timestamp in the checkpoint and reuses it when it retries a batch.
    """
    distinct_rides = (
        trips.selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy(*RIDE_IDENTITY)
        .agg(
            *exprs(
                "min(row_id) AS row_id", "min(batch_time) = max(batch_time) AS is_new"
            )
        )
    )
    return create_foreach_batch_job(
        distinct_rides.filter("is_new").drop("is_new"), folder, mode="update"
    )
