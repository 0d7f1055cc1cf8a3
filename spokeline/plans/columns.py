"""Helpers for evaluating expensive column expressions once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_pushdown_barrier(df: DataFrame, **columns: str) -> DataFrame:
    """Add SQL expressions as columns, blocking predicate pushdown so filters do not re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a parsed
    column that is filtered and joined on would be parsed three times. Filters on a generator's
    output are not pushed down, and ``stack(1, ...)`` is a generator that yields exactly one row.
    Filters on the existing columns are still pushed down to the scan.
    """
    if not columns:
        return df
    return df.selectExpr(
        "*", f"stack(1, {', '.join(columns.values())}) AS ({', '.join(columns)})"
    )
