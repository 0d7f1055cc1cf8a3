"""Storage for the output and metadata of ingest runs.

::

    <root>/trips/system_tag=<tag>/source_id=<id>/   enriched trips as CSV
    <root>/ledger/        ingested sources, each with its archive and row count
    <root>/refused/       archives that could not be ingested, with the reason
    <root>/quarantine/    records with too many fields
    <root>/pending/       selected URLs that have not landed, one table per system
    <root>/_trips.replaced/   previous files of overwritten sources
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokeline.functions.sql import exprs
from spokeline.operators.holidays import HOLIDAY_COLUMN_TYPES
from spokeline.operators.timestamps import feature_types
from spokeline.plans.joins import shuffled
from spokeline.settings import SOURCE_KEY
from spokeline.sinks import own_columns
from spokeline.sinks.parquet_tables import ParquetTable
from spokeline.sinks.published import publish_if_changed, read_published
from spokeline.sources.storage import encode_path_segment

# Columns common to all enriched trips, regardless of publisher.
OUTPUT_COLUMN_TYPES = {
    "start_station_code": "string",
    "end_station_code": "string",
    "end_name": "string",
    "name": "string",
    "latitude": "double",
    "longitude": "double",
    "name_end": "string",
    "latitude_end": "double",
    "longitude_end": "double",
    **feature_types(),
    **HOLIDAY_COLUMN_TYPES,
}
# Every output file begins with these columns, followed by the source-specific ones.
FILE_COLUMN_TYPES = {**OUTPUT_COLUMN_TYPES, "name_trip": "string"}

_SOURCE_DDL = "system_tag string, source_id string"
_ARCHIVE_DDL = "archive_id bigint, url string, landed_at timestamp_ntz"


class TripStore:
    """An ingest output directory. Concurrent runs on the same store are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.trips_path = f"{root}/trips"
        self.ledger = self._table(
            "ledger",
            f"{_ARCHIVE_DDL}, n_rows bigint, run_id string, done_at timestamp_ntz",
        )
        self.refused = self._table(
            "refused", f"{_ARCHIVE_DDL}, status string, detail string"
        )
        self.quarantine = self._table(
            "quarantine", "file_path string, record string, run_id string"
        )
        # A run processes batches concurrently, but each table supports only one writer at a time.
        self._refusing = threading.Lock()
        self._quarantining = threading.Lock()

    def pending(self, system_tag: str) -> DataFrame:
        """Return a system's selected URLs that had not landed as of its last run."""
        return read_published(self.spark, self._pending_path(system_tag))

    def trips(self, *columns: str) -> DataFrame:
        """Read all enriched trips with the common columns, or with just the source key and the given ``columns``."""
        schema = _build_schema(OUTPUT_COLUMN_TYPES)
        return own_columns.read_sources(
            self.spark, self.trips_path, schema, with_own=False, only=columns
        )

    def all_columns(self) -> DataFrame:
        """Read all enriched trips, including source-specific columns as strings, merged by name."""
        return own_columns.read_merged_schema(
            self.spark, self.trips_path, _build_schema(FILE_COLUMN_TYPES)
        )

    def with_own_columns(self) -> DataFrame:
        """Read all enriched trips with their source-specific columns in the map column ``own``."""
        return own_columns.read_sources(
            self.spark, self.trips_path, _build_schema(FILE_COLUMN_TYPES)
        )

    def adopt(self, ingested_sources: DataFrame) -> None:
        """Import ledger entries from earlier runs, so that their sources are not ingested again."""
        existing_df = self.ledger.read()
        new_entries = ingested_sources.join(
            shuffled(existing_df), SOURCE_KEY, "left_anti"
        )
        self.ledger.append_if_any(
            new_entries.unionByName(existing_df.limit(0), allowMissingColumns=True)
        )

    def record(self, results_df: DataFrame) -> None:
        """Append a run's selected archives to the ledger. Their output must already be complete."""
        selected_df = results_df.filter("chosen")
        if not selected_df.isEmpty():
            self.ledger.append(
                selected_df.selectExpr("*", "localtimestamp() AS done_at")
            )

    def report_refused(self, results_df: DataFrame) -> None:
        """Record a run's rejected archives, skipping those already recorded with the same status."""
        rejected_df = results_df.filter("status != 'ok'")
        with self._refusing:
            existing_df = shuffled(self.refused.read())
            self.refused.append_if_any(
                rejected_df.join(existing_df, ["archive_id", "status"], "left_anti")
            )

    def report_rejected(self, malformed_df: DataFrame) -> None:
        """Append a run's malformed records to the quarantine table."""
        with self._quarantining:
            self.quarantine.append(malformed_df)

    def report_pending(self, system_tag: str, links: DataFrame) -> None:
        """Publish the links that a system still needs to download, if they have changed."""
        publish_if_changed(links, self._pending_path(system_tag))

    def current_entries(self) -> DataFrame:
        """Return the ledger entry for the current output of each source written to this store."""
        return (
            self.ledger.read()
            .filter("archive_id IS NOT NULL")
            .groupBy(*SOURCE_KEY)
            .agg(*exprs("max(struct(landed_at, archive_id, run_id, n_rows)) AS entry"))
            .select(*SOURCE_KEY, "entry.*")
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined records for the current output, excluding aborted or superseded runs."""
        current_df = self.current_entries()
        return (
            self.quarantine.read()
            .join(current_df, [*SOURCE_KEY, "run_id"], "left_semi")
            .drop("run_id")
        )

    def _pending_path(self, system_tag: str) -> str:
        return f"{self.root}/pending/{encode_path_segment(system_tag)}"

    def _table(self, name: str, columns_ddl: str) -> ParquetTable:
        schema = StructType.fromDDL(f"{_SOURCE_DDL}, {columns_ddl}")
        return ParquetTable(self.spark, f"{self.root}/{name}", schema)


def _build_schema(column_types: dict[str, str]) -> StructType:
    return StructType.fromDDL(
        ", ".join([_SOURCE_DDL, *map(" ".join, column_types.items())])
    )
