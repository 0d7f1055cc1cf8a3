"""Built-in rules for the main public holidays of four regions.

Minor and one-off holidays are not included. If you need an authoritative or different calendar,
pass your own holiday list or rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spokeline.sources.tables import SCHEMAS, create_inline_table

MONDAY, TUESDAY, THURSDAY = 1, 2, 4


class HolidayRule(NamedTuple):
    """A holiday on a fixed date, the first ``weekday`` on or after that date, or an offset from Easter Sunday."""

    name: str
    month: int | None = None
    day: int | None = None
    weekday: int | None = None
    easter_offset: int | None = None
    observed: str | None = None
    from_year: int | None = None


_CANADA = [
    HolidayRule("New Year's Day", 1, 1, observed="monday"),
    HolidayRule("Good Friday", easter_offset=-2),
    HolidayRule("Canada Day", 7, 1, observed="monday"),
    HolidayRule("Labor Day", 9, 1, MONDAY),
    HolidayRule("Thanksgiving", 10, 8, MONDAY),
    HolidayRule("Christmas Day", 12, 25, observed="monday"),
]
_UNITED_STATES = [
    HolidayRule("New Year's Day", 1, 1, observed="nearest"),
    HolidayRule("Martin Luther King Jr. Day", 1, 15, MONDAY),
    HolidayRule("Washington's Birthday", 2, 15, MONDAY),
    HolidayRule("Memorial Day", 5, 25, MONDAY),
    HolidayRule("Juneteenth", 6, 19, observed="nearest", from_year=2021),
    HolidayRule("Independence Day", 7, 4, observed="nearest"),
    HolidayRule("Labor Day", 9, 1, MONDAY),
    HolidayRule("Columbus Day", 10, 8, MONDAY),
    HolidayRule("Veterans Day", 11, 11, observed="nearest"),
    HolidayRule("Thanksgiving", 11, 22, THURSDAY),
    HolidayRule("Christmas Day", 12, 25, observed="nearest"),
]
RULES_BY_REGION = {
    "CA-ON": [
        *_CANADA,
        HolidayRule("Family Day", 2, 15, MONDAY, from_year=2008),
        HolidayRule("Victoria Day", 5, 18, MONDAY),
        HolidayRule("Boxing Day", 12, 26, observed="monday"),
    ],
    "CA-QC": [
        *_CANADA,
        HolidayRule("National Patriots' Day", 5, 18, MONDAY, from_year=2003),
        HolidayRule("St. Jean Baptiste Day", 6, 24, observed="monday"),
    ],
    "US-DC": [
        *_UNITED_STATES,
        HolidayRule("Emancipation Day", 4, 16, observed="nearest", from_year=2005),
    ],
    "US-NY": [
        *_UNITED_STATES,
        HolidayRule("Lincoln's Birthday", 2, 12, observed="nearest"),
        HolidayRule("Election Day", 11, 2, TUESDAY),
    ],
}


def get_public_holiday_rules(
    spark: SparkSession, regions: Sequence[str] = tuple(RULES_BY_REGION)
) -> DataFrame:
    """Return the rules for ``regions``, as input to :func:`spokeline.operators.holidays.expand_rules`."""
    if unknown_regions := sorted(set(regions) - set(RULES_BY_REGION)):
        raise ValueError(
            f"No built-in holidays for {unknown_regions}, only for {list(RULES_BY_REGION)}"
        )
    rows = [(region, *rule) for region in regions for rule in RULES_BY_REGION[region]]
    return create_inline_table(spark, rows, SCHEMAS["holiday_rules"])
