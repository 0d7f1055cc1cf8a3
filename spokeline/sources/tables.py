"""Schemas and readers for the input tables of the built-in queries."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeline.functions.sql import literal
from spokeline.settings import System

SCHEMAS = {
    "systems": """system_tag string, region string, listing_url string, listing_kind string,
        link_class string, trip_token string, station_token string""",
    "column_aliases": "alias_name string, canonical_name string",
    "year_ranges": "system_tag string, from_year int, to_year int",
    "holiday_dates": "region string, holiday_date date, holiday_name string",
    "holiday_rules": """region string, holiday_name string, rule_month int, rule_day int,
        rule_weekday int, easter_offset int, observed string, from_year int""",
    "listing_pages": "page_id bigint, system_tag string, fetched_at timestamp_ntz, body string",
    "archives": """archive_id bigint, system_tag string, url string, landed_at timestamp_ntz,
        content binary""",
    "ingest_ledger": "system_tag string, source_id string, done_at timestamp_ntz",
    "source_files": """file_id bigint, system_tag string, source_id string,
        landed_at timestamp_ntz, file_path string, body string""",
    "trips": """row_id bigint, system_tag string, source_id string, landed_at timestamp_ntz,
        ride_id string, start_date string, end_date string, start_station_code string, name string,
        end_station_code string, end_name string, duration_sec bigint, bike_id bigint,
        user_type string""",
    "stations": """system_tag string, source_id string, landed_at timestamp_ntz, code string,
        name string, latitude double, longitude double""",
}
# Additional sources for the same systems, with different timestamp formats and extra station attributes.
SCHEMAS |= {
    "irregular_trips": SCHEMAS["trips"],
    "irregular_archives": SCHEMAS["archives"],
}
MAX_SETTINGS_ROWS = 10_000


class Tables:
    """Reader for a directory with one ``<name>.parquet`` per entry in ``SCHEMAS``, e.g. ``tables["trips"]``.

    ``systems`` and ``column_aliases`` are configuration tables. They are loaded as Python values so
    that they can be inlined in the query plan as literals instead of being joined.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def of_system(self, name: str, system_tag: str) -> DataFrame:
        return self[name].where(f"system_tag = {literal(system_tag)}")

    @cached_property
    def systems(self) -> list[System]:
        return [System(**row.asDict()) for row in self._settings("systems")]

    @cached_property
    def aliases(self) -> dict[str, str]:
        return {alias: name for alias, name in self._settings("column_aliases")}

    def _settings(self, name: str) -> list[Row]:
        rows = self[name].take(MAX_SETTINGS_ROWS + 1)
        if len(rows) > MAX_SETTINGS_ROWS:
            raise ValueError(
                f"{name} is configuration and may hold {MAX_SETTINGS_ROWS} rows at most"
            )
        return sorted(rows, key=lambda row: row[0])


def landed_before(cutoff: str) -> str:
    """Return a SQL predicate for ``landed_at`` before ``cutoff``, a date or timestamp such as ``2021-01-01``."""
    return f"landed_at < TIMESTAMP_NTZ {literal(cutoff)}"


def create_inline_table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a small constant DataFrame of configuration rows that Spark can read without a Python task."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
