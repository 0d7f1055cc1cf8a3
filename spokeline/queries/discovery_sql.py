"""DuckDB reference SQL for the queries in :mod:`spokeline.queries.discovery` that need no markup parser."""

from spokeline.queries.common_sql import WITH_TYPED_TABLES

WANTED_YEARS = f"{WITH_TYPED_TABLES} SELECT * FROM wanted_years"
