"""Replace raw timestamp strings with date and time features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokeline.functions.sql import quoted
from spokeline.functions.times import TIME_FEATURE_TYPES, parse_time, time_features
from spokeline.operators.columns import resolve_name_collisions, rename, require_columns
from spokeline.plans.columns import with_pushdown_barrier

TRIP_TIME_COLUMNS = ("start_date", "end_date")


def feature_name(column: str, feature: str) -> str:
    """Prefix ``feature`` with the column name minus ``date``, e.g. ``start_year`` for ``start_date``."""
    return column.replace("date", "") + feature


def feature_types(columns: Sequence[str] = TRIP_TIME_COLUMNS) -> dict[str, str]:
    """Return the names and types of the columns added by :func:`split_timestamps`, in order."""
    return {
        feature_name(column, feature): data_type
        for column in columns
        for feature, data_type in TIME_FEATURE_TYPES.items()
    }


def split_timestamps(
    df: DataFrame,
    columns: Sequence[str] = TRIP_TIME_COLUMNS,
    *,
    day_first: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Replace each timestamp column with its date, date parts, fraction of the day and weekday.

    An unparseable timestamp produces nine nulls and the row is kept, unless ``strict`` makes it an error.
    """
    require_columns(df, columns)
    df = rename(df, resolve_name_collisions(df.columns, feature_types(columns)))
    timestamp_exprs = {
        f"_moment_{i}": parse_time(
            f"CAST({quoted(column)} AS STRING)", day_first=day_first, strict=strict
        )
        for i, column in enumerate(columns)
    }
    return with_pushdown_barrier(df, **timestamp_exprs).selectExpr(
        f"* EXCEPT ({', '.join(map(quoted, [*columns, *timestamp_exprs]))})",
        *(
            f"{sql} AS {quoted(feature_name(column, feature))}"
            for column, parsed_column in zip(columns, timestamp_exprs)
            for feature, sql in time_features(parsed_column).items()
        ),
    )
