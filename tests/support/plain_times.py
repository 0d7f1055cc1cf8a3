"""Reference implementation of lenient timestamp parsing, using only the standard library."""

import calendar
import math
import re
from datetime import datetime
from functools import cache

_MONTHS = {
    name[:end].lower(): n
    for n, name in enumerate(calendar.month_name)
    for end in (3, None)
    if n
}
_YEAR_PATTERN = r"(?P<y>\d{4}|\d\d)"
_DATE_PATTERNS = [
    r"(?P<y>\d{4})([-/])(?P<m>\d\d?)\2(?P<d>\d\d?)",
    rf"(?P<d>\d\d?)([- ])(?P<m>[a-z]+)\2{_YEAR_PATTERN}",
    rf"(?P<m>[a-z]+) (?P<d>\d\d?),? {_YEAR_PATTERN}",
    rf"(?P<m>\d\d?)(?P<either_way>[-/.])(?P<d>\d\d?)\2{_YEAR_PATTERN}",
]
_TIME_PATTERN = r"([ T](?P<H>\d\d?):(?P<M>\d\d)(:(?P<S>\d\d)(\.\d+)?)?( ?((?P<half>[ap])m|z|utc|[+-]\d\d:\d\d))?)?"


@cache
def readings(text):
    """Return candidate timestamps: (month-first, day-first) for ambiguous numeric formats, otherwise one."""
    matches = (
        re.fullmatch(
            pattern + _TIME_PATTERN, (text or "").strip(" ").lower(), re.IGNORECASE
        )
        for pattern in _DATE_PATTERNS
    )
    match = next(filter(None, matches), None)
    if not match:
        return (None,)
    field_orders = ["md", "dm"] if "either_way" in match.groupdict() else ["md"]
    return tuple(
        _match_to_datetime(match, match[month], match[day])
        for month, day in field_orders
    )


def make_timestamp_parser(raw_timestamps, landed_at):
    """Return a parser that prefers the day/month order inferred from one source's timestamps."""

    def is_plausible(timestamp):
        return timestamp is not None and timestamp <= landed_at

    candidate_pairs = [
        candidates
        for candidates in map(readings, raw_timestamps)
        if len(candidates) == 2
    ]
    day_first_margin = sum(
        is_plausible(day_first) - is_plausible(month_first)
        for month_first, day_first in candidate_pairs
    )
    step = (
        -1 if day_first_margin >= max(2, math.ceil(0.02 * len(candidate_pairs))) else 1
    )

    def parse_timestamp(text):
        preferred, *fallbacks = readings(text)[::step]
        return preferred or next(filter(is_plausible, fallbacks), None)

    return parse_timestamp


def _match_to_datetime(match, month, day):
    year = (
        int(match["y"]) if len(match["y"]) == 4 else 1974 + (int(match["y"]) - 74) % 100
    )
    hour, minute, second = (int(match[part] or 0) for part in "HMS")
    if match["half"]:
        hour = hour % 12 + 12 * (match["half"] == "p") if 1 <= hour <= 12 else -1
    try:
        timestamp = datetime(
            year, _MONTHS.get(month) or int(month), int(day), hour, minute, second
        )
    except ValueError:
        return None
    return timestamp if year >= 1900 else None
