"""Expand requested year ranges and filter download links by year."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokeline.functions.sql import exprs
from spokeline.settings import System
from spokeline.sources.tables import create_inline_table

EARLIEST_YEAR = 2010


def wanted_years(
    ranges: DataFrame, systems: Sequence[System], current_year: int | None = None
) -> DataFrame:
    """Expand inclusive ``from_year`` and ``to_year`` ranges into ``system_tag``, ``wanted_year`` rows.

    A null start defaults to 2010 and a null end to the current year. A reversed range produces no
    rows. A system without a range uses both defaults.
    """
    current_year = current_year or datetime.date.today().year
    tags = [(system.system_tag,) for system in systems]
    return (
        create_inline_table(ranges.sparkSession, tags, "system_tag string")
        .join(ranges, "system_tag", "left")
        .selectExpr(
            "system_tag",
            f"coalesce(from_year, {EARLIEST_YEAR}) AS first_year",
            f"coalesce(to_year, {current_year}) AS last_year",
        )
        .filter("first_year <= last_year")
        .selectExpr(
            "system_tag", "explode(sequence(first_year, last_year)) AS wanted_year"
        )
        .distinct()
    )


def with_matched_years(
    df: DataFrame, years: DataFrame, text_column: str = "url"
) -> DataFrame:
    """Add ``matched_years``, a sorted array of the system's requested years found in ``text_column``.

    This is a plain substring match, so ``202011`` matches both 2020 and 2011. Years are aggregated into
    one array per system, allowing an equi-join that never duplicates rows.
    """
    years_by_system = years.groupBy("system_tag").agg(
        *exprs("CAST(sort_array(collect_set(wanted_year)) AS ARRAY<STRING>) AS _years")
    )
    return df.join(years_by_system, "system_tag", "left").selectExpr(
        "* EXCEPT (_years)",
        f"filter(coalesce(_years, array()), digits -> contains({text_column}, digits)) AS matched_years",
    )


def filter_by_year(links: DataFrame, years: DataFrame) -> DataFrame:
    """Keep rows whose ``url`` contains a requested year. Individual trips are never filtered by date."""
    return with_matched_years(links, years).filter("size(matched_years) > 0")
