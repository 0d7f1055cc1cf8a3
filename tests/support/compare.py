"""Helpers for comparing query results regardless of row order."""

import math

import duckdb

from spokeline.sources.tables import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def records(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def run_sql(query, tables_dir):
    """Return the DuckDB relation for a query over the Parquet tables in ``tables_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{tables_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(query)


def fetch_sql_records(query, tables_dir):
    relation = run_sql(query, tables_dir)
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def assert_matches_sql(df, query, tables_dir):
    relation = run_sql(query, tables_dir)
    expected_types = [
        _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
        for duckdb_type in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, expected_types))
    assert_rows(df, relation.fetchall())


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the ``expected`` rows, given as tuples or dicts with at least its columns."""
    columns = df.columns
    actual_rows = sorted(
        (tuple(row.values()) for row in records(df)), key=_row_sort_key
    )
    expected_rows = sorted(
        (
            tuple(row[column] for column in columns) if isinstance(row, dict) else row
            for row in expected
        ),
        key=_row_sort_key,
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ):
            raise AssertionError(
                f"{columns}\n  got      {actual_row}\n  expected {expected_row}"
            )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _row_sort_key(row):
    return [
        repr(round(value, 6) + 0.0 if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
