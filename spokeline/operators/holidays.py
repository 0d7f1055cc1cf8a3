"""Build holiday tables and compute the days from a date to the previous and next holiday.

A holiday table has the columns ``region``, ``holiday_date`` and ``holiday_name``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokeline.functions.sql import exprs
from spokeline.plans.columns import with_pushdown_barrier
from spokeline.settings import System, system_setting_sql
from spokeline.sources.tables import create_inline_table

HORIZON_DAYS = 365
HOLIDAY_COLUMN_TYPES = {
    "next_delay": "int",
    "next_holiday": "string",
    "prev_delay": "int",
    "prev_holiday": "string",
}
HOLIDAY_COLUMNS = list(HOLIDAY_COLUMN_TYPES)


def expand_rules(
    rules: DataFrame, first_year: int = 1990, last_year: int = 2060
) -> DataFrame:
    """Expand recurring rules into a holiday table, including observed dates.

    A rule is an ``easter_offset``, or a ``rule_month`` and ``rule_day``, optionally rolled forward to the
    next ``rule_weekday``. For a date on a weekend, ``observed`` adds the following Monday
    (``monday``) or the closest weekday (``nearest``). Invalid rules and dates produce no rows.
    """
    rule_years = rules.selectExpr(
        "*", f"explode(sequence({first_year}, {last_year})) AS y"
    ).filter("from_year IS NULL OR y >= from_year")
    anchor_dates = with_pushdown_barrier(
        _with_easter(rule_years),
        anchor="""IF(easter_offset IS NOT NULL, date_add(easter, easter_offset),
            CAST(try_make_timestamp_ntz(y, rule_month, rule_day, 0, 0, 0) AS DATE))""",
    )
    resolved_dates = anchor_dates.selectExpr(
        "region",
        "holiday_name",
        """CASE WHEN easter_offset IS NOT NULL OR rule_weekday IS NULL THEN anchor
                WHEN rule_weekday BETWEEN 1 AND 7
                THEN date_add(anchor, pmod(rule_weekday - 1 - weekday(anchor), 7))
           END AS actual""",
        """CASE WHEN weekday(actual) = 5 AND observed = 'nearest' THEN date_sub(actual, 1)
                WHEN weekday(actual) >= 5 AND observed IN ('monday', 'nearest')
                THEN next_day(actual, 'Monday')
           END AS made_up""",
    )
    holidays = resolved_dates.selectExpr(
        "region",
        """stack(2, actual, holiday_name, made_up, concat(holiday_name, ' (observed)'))
           AS (holiday_date, holiday_name)""",
    )
    return merge_same_day_holidays(holidays.filter("holiday_date IS NOT NULL"))


def _with_easter(years: DataFrame) -> DataFrame:
    """Add Easter Sunday of year ``y`` using the anonymous Gregorian algorithm (Nature, 1876)."""
    return years.selectExpr(
        "*",
        "y DIV 100 AS century",
        """pmod(19 * (y % 19) + century - century DIV 4
                - (century - (century + 8) DIV 25 + 1) DIV 3 + 15, 30) AS to_full_moon""",
        """pmod(32 + 2 * (century % 4) + 2 * (y % 100 DIV 4) - to_full_moon - y % 4, 7)
           AS to_sunday""",
        "(y % 19 + 11 * to_full_moon + 22 * to_sunday) DIV 451 AS weeks_back",
        """date_add(make_date(y, 3, 22), CAST(to_full_moon + to_sunday - 7 * weeks_back AS INT))
           AS easter""",
    )


def merge_same_day_holidays(holidays: DataFrame) -> DataFrame:
    """Return one row per region and date, with the distinct names sorted and joined by ``; ``."""
    return holidays.groupBy("region", "holiday_date").agg(
        *exprs(
            "array_join(sort_array(collect_set(holiday_name)), '; ') AS holiday_name"
        )
    )


def extend_holidays(holidays: DataFrame, additions: DataFrame) -> DataFrame:
    """Append ``additions`` whose region and date are not in ``holidays``; existing names take precedence."""
    return holidays.unionByName(
        additions.join(holidays, ["region", "holiday_date"], "left_anti")
    )


def get_system_holidays(holidays: DataFrame, systems: Sequence[System]) -> DataFrame:
    """Return each system's holidays as ``system_tag``, ``dt`` and ``holiday_name``."""
    system_regions = [(system.system_tag, system.region) for system in systems]
    return (
        merge_same_day_holidays(holidays)
        .join(
            create_inline_table(
                holidays.sparkSession,
                system_regions,
                "system_tag string, region string",
            ),
            "region",
        )
        .selectExpr("system_tag", "holiday_date AS dt", "holiday_name")
    )


def with_holiday_flag(
    df: DataFrame, holidays: DataFrame, systems: Sequence[System]
) -> DataFrame:
    """Add ``is_holiday``, true if ``dt`` is a holiday in the region of the row's system."""
    holiday_dates = holidays.selectExpr(
        "region AS _region", "holiday_date AS _dt"
    ).distinct()
    join_condition = expr(
        f"{system_setting_sql(systems, 'region')} = _region AND dt = _dt"
    )
    return df.join(holiday_dates, join_condition, "left").selectExpr(
        "* EXCEPT (_region, _dt)", "_dt IS NOT NULL AS is_holiday"
    )


def compute_holiday_distances(holidays: DataFrame) -> DataFrame:
    """Compute the holiday columns for every ``region`` and ``dt`` within ``HORIZON_DAYS`` of a holiday.

    This lookup table replaces two as-of joins with one equi-join. Each holiday generates the dates since
    the previous holiday, plus later dates for which the next holiday is beyond the horizon. The size depends
    only on the holiday table (about 365 rows per region and year), so it needs no scan of the trips and
    also works for streaming. The next or previous columns are null if that holiday is beyond the horizon.
    """
    window_sql = "OVER (PARTITION BY region ORDER BY holiday_date)"
    holiday_intervals = merge_same_day_holidays(
        holidays.repartition("region")
    ).selectExpr(
        "*",
        f"lag(holiday_date) {window_sql} AS earlier_date",
        f"lag(holiday_name) {window_sql} AS earlier_name",
        f"lead(holiday_date) {window_sql} AS later_date",
    )
    day_offsets = holiday_intervals.selectExpr(
        "*",
        f"""explode(sequence(
            greatest(-{HORIZON_DAYS}, datediff(earlier_date, holiday_date) + 1),
            greatest(0, least({HORIZON_DAYS},
                              datediff(later_date, holiday_date) - {HORIZON_DAYS} - 1))
        )) AS shift""",
    )
    return day_offsets.selectExpr(
        "region",
        "date_add(holiday_date, shift) AS dt",
        "IF(shift <= 0, -shift, NULL) AS next_delay",
        "IF(shift <= 0, holiday_name, NULL) AS next_holiday",
        f"""CASE WHEN shift >= 0 THEN shift
                 WHEN datediff(dt, earlier_date) <= {HORIZON_DAYS} THEN datediff(dt, earlier_date)
            END AS prev_delay""",
        """CASE WHEN shift >= 0 THEN holiday_name WHEN prev_delay IS NOT NULL THEN earlier_name
           END AS prev_holiday""",
    )


def with_holidays(
    df: DataFrame, holidays: DataFrame, region_sql: str, date_column: str
) -> DataFrame:
    """Add the name of and distance in days to the next and previous holiday, including the date itself.

    If there is no holiday within 365 days in one direction, its delay is 365 and its name is null. A null
    date produces four nulls. The row count is preserved.

    Args:
        region_sql: SQL expression for the row's region.
        date_column: Name of the date column to measure from.
    """
    distances = compute_holiday_distances(holidays).toDF(
        "_region", "_dt", *HOLIDAY_COLUMNS
    )
    default_delay_sql = f"IF({date_column} IS NULL, NULL, {HORIZON_DAYS})"
    return df.join(
        distances, expr(f"{region_sql} = _region AND {date_column} = _dt"), "left"
    ).selectExpr(
        f"* EXCEPT (_region, _dt, {', '.join(HOLIDAY_COLUMNS)})",
        f"coalesce(next_delay, {default_delay_sql}) AS next_delay",
        "next_holiday",
        f"coalesce(prev_delay, {default_delay_sql}) AS prev_delay",
        "prev_holiday",
    )


def join_calendar(
    df: DataFrame,
    holidays: DataFrame,
    systems: Sequence[System],
    date_column: str = "start_dt",
) -> DataFrame:
    """Apply :func:`with_holidays` using the region of each row's ``system_tag``."""
    return with_holidays(
        df, holidays, system_setting_sql(systems, "region"), date_column
    )


def build_holiday_calendar(
    df: DataFrame,
    holidays: DataFrame,
    systems: Sequence[System],
    date_column: str = "start_dt",
) -> DataFrame:
    """Return the distinct regions and dates in ``df`` with their holiday columns, sorted by date."""
    dates = df.filter(f"{date_column} IS NOT NULL").selectExpr(
        f"{system_setting_sql(systems, 'region')} AS region", f"{date_column} AS dt"
    )
    return with_holidays(dates.distinct(), holidays, "region", "dt").orderBy(
        "dt", "region"
    )
