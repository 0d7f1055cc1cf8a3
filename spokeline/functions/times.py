"""Published times as wall-clock values.

Everything stays in ``TIMESTAMP_NTZ``. ``date_trunc``, ``timestampdiff`` and ``to_timestamp`` are
avoided on purpose: they pass through the session's time zone and move times that fall in a
daylight-saving gap.
"""

from __future__ import annotations

from spokeline.functions.sql import literal

_YEAR = r"(?:[2-9]\d|19)\d\d"
_TIME_OF_DAY = r"(?:[ T]\d\d?+:\d\d(?::\d\d(?:\.\d++)?+)?+)?+"
_DASHED_TIMESTAMP = literal(rf"\A *+{_YEAR}-\d\d?+-\d\d?+{_TIME_OF_DAY} *+\z")
_SLASHED_TIMESTAMP = literal(rf"\A *+\d\d?+/\d\d?+/{_YEAR}{_TIME_OF_DAY} *+\z")
_SLASHED_DATE = literal(r"\A *+(\d++)/(\d++)/(\d++)")

TIME_FEATURE_TYPES = {
    "dt": "date",
    "year": "int",
    "month": "int",
    "day": "int",
    "hour": "int",
    "minute": "int",
    "second": "int",
    "time_ratio": "double",
    "day_of_week": "int",
}


def parse_time(
    text: str,
    *,
    keep_fraction: bool = False,
    day_first: bool = False,
    strict: bool = False,
) -> str:
    """Read ``yyyy-M-d`` or ``M/d/yyyy`` from 1900 on, with an optional clock time.

    Anything else is null, or with ``strict`` an error that quotes the text (null stays null).
    ``day_first`` reads dates with slashes as ``d/M/yyyy``. Fractions of a second are cut off
    unless ``keep_fraction`` is set.
    """
    value = text if keep_fraction else f"substring_index({text}, '.', 1)"
    reordered = literal("$3-$2-$1" if day_first else "$3-$1-$2")
    parsed = f"""try_cast(CASE
        WHEN {text} RLIKE {_DASHED_TIMESTAMP} THEN {value}
        WHEN {text} RLIKE {_SLASHED_TIMESTAMP} THEN regexp_replace({value}, {_SLASHED_DATE}, {reordered})
    END AS TIMESTAMP_NTZ)"""
    if not strict:
        return parsed
    failure = f"raise_error(concat('Unreadable time: ', {text}))"
    return f"coalesce({parsed}, IF({text} IS NULL, NULL, {failure}))"


def iso_weekday(moment: str) -> str:
    """Monday is 1 and Sunday is 7."""
    return f"(weekday({moment}) + 1)"


def time_ratio(moment: str) -> str:
    """The elapsed fraction of the day in whole seconds, from 0 to below 1."""
    return f"((hour({moment}) + minute({moment}) / 60 + second({moment}) / 3600) / 24)"


def time_features(moment: str) -> dict[str, str]:
    """The calendar and clock features of a timestamp, named as in ``TIME_FEATURE_TYPES``."""
    parts = ("year", "month", "day", "hour", "minute", "second")
    return {
        "dt": f"CAST({moment} AS DATE)",
        **{part: f"{part}({moment})" for part in parts},
        "time_ratio": time_ratio(moment),
        "day_of_week": iso_weekday(moment),
    }


def seconds_between(start: str, end: str) -> str:
    """Whole seconds on the wall clock from ``start`` to ``end``."""
    return f"CAST({end} - {start} AS BIGINT)"


def truncate_to_hour(moment: str) -> str:
    """The timestamp cut to its hour."""
    return f"(CAST(CAST({moment} AS DATE) AS TIMESTAMP_NTZ) + CAST(hour({moment}) AS INTERVAL HOUR))"
