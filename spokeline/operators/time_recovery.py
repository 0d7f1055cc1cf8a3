"""Parse non-standard timestamps by inferring each source's date field order.

Supports three-field dates with any separator, two-digit years and month names; compact dates;
12-hour times; and time zone suffixes, which are dropped. Numeric values can optionally be parsed as
spreadsheet serial dates or Unix seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokeline.functions.sql import NULL_TEXT, exprs, literal, lookup
from spokeline.functions.times import parse_time
from spokeline.operators.timestamps import TRIP_TIME_COLUMNS
from spokeline.plans.columns import with_pushdown_barrier
from spokeline.plans.joins import materialize_with_join_hint
from spokeline.settings import SOURCE_KEY

# Indexes of year, month and day among a date's three fields, most likely order first.
FIELD_ORDERS = {
    "month_first": (2, 0, 1),
    "day_first": (2, 1, 0),
    "year_first": (0, 1, 2),
}
TIME_FORMATS = ("standard", *FIELD_ORDERS, "day_number", "unix_seconds")
MONTH_NAMES = "january february march april may june july august september october november december"
# Pivot year: two-digit years map to the 100-year window starting here.
TWO_DIGIT_YEAR_START = 1974
# To override a more likely order, an order must parse more values by both this count and this fraction.
MIN_LEAD_VALUES, MIN_LEAD_SHARE = 2, 0.02

_AMBIGUOUS_DATE = literal(r"\A *\d\d?[-/. ]\d")
_MIXED_SEPARATORS = literal(r"\A\d+([-/.])\d+(?!\1)[-/.]")
_TIME_OF_DAY = literal(
    r"[ t,_]+(\d\d?:\d\d(?::\d\d)?)(?:[.,]\d+)? ?(?:([ap])\.?m\.?)? ?(?:z|utc|gmt)?(?:[+-]\d\d:?\d\d)?\z"
)
_TIME_DIGITS = literal(r"\d\d?:\d\d(?::\d\d)?")
_COMPACT_DATE = literal(r"\A((?:19|20)\d\d)(\d\d)(\d\d)(?=\z|[ t_]|\d{6}\z)")
_COMPACT_TIME = literal(r"\A(\d{4}-\d\d-\d\d)[ t_]?(\d\d)(\d\d)(\d\d)z?\z")
_WEEKDAY_OR_ORDINAL = literal(
    r"\A(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*[., ]+|(?<=\d)(?:st|nd|rd|th)\b"
)
_FIELD = literal(r"[^-/., ]+")


def recover_times(trips: DataFrame, *, numbers: bool = False) -> DataFrame:
    """Return each trip's ``start_ts`` and ``end_ts`` (second precision) and the ``TIME_FORMATS`` entry each matched.

    A date like ``1/2/19`` is ambiguous, so the field order is inferred per source. Month-first is used unless
    another order parses clearly more ambiguous values to valid timestamps no later than ``landed_at``, so a
    single outlier has no effect. A value that does not parse in its source's order is retried with month and
    day swapped, and stays null unless the result is no later than ``landed_at``.
    """
    columns = ["row_id", *SOURCE_KEY, *TRIP_TIME_COLUMNS]
    return _with_recovered_times(trips.select(*columns, "landed_at"), numbers).drop(
        "landed_at"
    )


def with_standard_times(trips: DataFrame) -> DataFrame:
    """Normalize ``start_date`` and ``end_date`` to the standard format, parsing them as in :func:`recover_times`."""
    return _with_recovered_times(trips).selectExpr(
        *(
            (
                f"STRING({name.replace('date', 'ts')}) AS {name}"
                if name in TRIP_TIME_COLUMNS
                else name
            )
            for name in trips.columns
        )
    )


def _with_recovered_times(trips: DataFrame, numbers: bool = False) -> DataFrame:
    result = trips.join(
        materialize_with_join_hint(infer_date_orders(trips)), SOURCE_KEY, "left"
    ).select(*trips.columns, "source_order")
    format_conditions = [
        *(
            (
                order,
                f"is_ambiguous AND source_order = '{order}' AND {order} IS NOT NULL",
            )
            for order in FIELD_ORDERS
        ),
        *((order, f"{order} <= landed_at") for order in ("month_first", "day_first")),
        *((fmt, f"NOT is_ambiguous AND {fmt} IS NOT NULL") for fmt in TIME_FORMATS),
    ]
    for side in ("start", "end"):
        candidates = _with_parse_candidates(result, f"{side}_date", numbers)
        result = with_pushdown_barrier(
            candidates, is_ambiguous=f"{side}_date RLIKE {_AMBIGUOUS_DATE}"
        ).selectExpr(
            *result.columns,
            f"CASE {' '.join(f'WHEN {condition} THEN {literal(fmt)}' for fmt, condition in format_conditions)} END AS {side}_form",
            f"CASE {' '.join(f'WHEN {condition} THEN {fmt}' for fmt, condition in format_conditions)} END AS {side}_ts",
        )
    return result.drop("source_order")


def infer_date_orders(trips: DataFrame) -> DataFrame:
    """Infer the date field order (``source_order``) of each source that has ambiguous dates."""
    raw_timestamps = trips.selectExpr(
        *SOURCE_KEY, "landed_at", "stack(2, start_date, end_date) AS text"
    )
    # Strip the time of day: it does not affect inference, and this leaves few distinct values per source.
    date_counts = (
        raw_timestamps.filter(f"text RLIKE {_AMBIGUOUS_DATE}")
        .groupBy(
            *SOURCE_KEY,
            "landed_at",
            *exprs(f"regexp_replace(lower(trim(text)), {_TIME_OF_DAY}, '') AS text"),
        )
        .count()
    )
    margin_sql = (
        f"(greatest({MIN_LEAD_VALUES}, ceil({MIN_LEAD_SHARE} * sum(count))) - 0.5)"
    )
    score_exprs = [
        f"struct(sum(IF({order} <= landed_at, count, 0)) - {rank} * {margin_sql} AS votes, '{order}' AS name)"
        for rank, order in enumerate(FIELD_ORDERS)
    ]
    best_order_sql = f"greatest({', '.join(score_exprs)}).name AS source_order"
    return (
        _with_parse_candidates(date_counts, "text")
        .groupBy(*SOURCE_KEY)
        .agg(*exprs(best_order_sql))
    )


def _with_parse_candidates(
    df: DataFrame, column: str, numbers: bool = False
) -> DataFrame:
    """Add one timestamp column per format, holding ``column`` parsed in that format or null.

    Standard dates that begin with the year are unambiguous and skip all further parsing.
    """
    df = with_pushdown_barrier(
        df, standard=f"IF(contains({column}, '/'), NULL, {parse_time(column)})"
    )
    normalized_sql = f"lower(trim(IF(standard IS NULL AND trim({column}) NOT RLIKE {_MIXED_SEPARATORS}, {column}, NULL)))"
    hyphenated_sql = f"regexp_replace({normalized_sql}, {_COMPACT_DATE}, '$1-$2-$3')"
    df = with_pushdown_barrier(
        df, odd=f"regexp_replace({hyphenated_sql}, {_COMPACT_TIME}, '$1 $2:$3:$4')"
    )
    df = with_pushdown_barrier(df, clock_text=f"regexp_extract(odd, {_TIME_OF_DAY}, 0)")
    date_only_sql = f"regexp_replace(left(odd, length(odd) - length(clock_text)), {_WEEKDAY_OR_ORDINAL}, '')"
    fields_sql = f"transform(regexp_extract_all({date_only_sql}, {_FIELD}, 0), field -> {_parse_field_sql('field')})"
    df = with_pushdown_barrier(
        df,
        fields=f"transform({fields_sql}, field -> {_date_part_candidates_sql('field.text', 'field.value')})",
        clock=f"CAST(split(regexp_substr(clock_text, {_TIME_DIGITS}), ':') AS ARRAY<INT>)",
        half="CASE WHEN contains(clock_text, 'p') THEN 'p' WHEN contains(clock_text, 'a') THEN 'a' ELSE '' END",
        number="odd" if numbers else NULL_TEXT,
    )
    return with_pushdown_barrier(
        df,
        **{order: _in_order(*indexes) for order, indexes in FIELD_ORDERS.items()},
        day_number=_timestamp_from_epoch_sql(
            "1899-12-30", r"\A[2-7]\d{4}(?:\.\d+)?\z", unit_seconds=86400
        ),
        unix_seconds=_timestamp_from_epoch_sql(
            "1970-01-01", r"\A1\d{9}\z", unit_seconds=1
        ),
    )


def _parse_field_sql(field: str) -> str:
    """Return SQL for a struct of the field's ``text`` and numeric ``value`` (or null), so it is parsed only once."""
    return f"struct({field} AS text, INT(IF({field} RLIKE '^[0-9]{{1,4}}$', {field}, NULL)) AS value)"


def _date_part_candidates_sql(field: str, number: str) -> str:
    """Return SQL for a struct of the field parsed as a year, a month and a day, each null if invalid."""
    months = enumerate(MONTH_NAMES.split(), start=1)
    month_lookup_sql = lookup(
        field,
        {alias: str(n) for n, name in months for alias in (name[:3], name[:4], name)},
    )
    return f"""struct(
        CASE WHEN {number} >= 1900 THEN {number}
             WHEN length({field}) = 2 THEN {TWO_DIGIT_YEAR_START} + pmod({number} - {TWO_DIGIT_YEAR_START}, 100)
        END AS year,
        CASE WHEN {number} IS NULL THEN INT({month_lookup_sql})
             WHEN length({field}) <= 2 AND {number} BETWEEN 1 AND 12 THEN {number}
        END AS month,
        IF(length({field}) <= 2 AND {number} BETWEEN 1 AND 31, {number}, NULL) AS day)"""


def _in_order(year_index: int, month_index: int, day_index: int) -> str:
    hour, minute, second = (f"coalesce(get(clock, {i}), 0)" for i in range(3))
    return f"""IF(size(fields) = 3 AND {second} < 60, try_make_timestamp_ntz(
        get(fields, {year_index}).year, get(fields, {month_index}).month, get(fields, {day_index}).day,
        CASE WHEN half = '' THEN {hour}
             WHEN {hour} BETWEEN 1 AND 12 THEN {hour} % 12 + IF(half = 'p', 12, 0) END,
        {minute}, {second}), NULL)"""


def _timestamp_from_epoch_sql(epoch: str, pattern: str, unit_seconds: int) -> str:
    offset_sql = f"DOUBLE(IF(number RLIKE {literal(pattern)}, number, NULL))"
    return f"TIMESTAMP_NTZ '{epoch}' + CAST(BIGINT(rint({offset_sql} * {unit_seconds})) AS INTERVAL SECOND)"
