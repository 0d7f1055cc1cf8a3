"""DuckDB SQL fragments shared by the ``*_sql`` modules."""


def parse_timestamp_sql(column: str, *, keep_fraction: bool = False) -> str:
    """Return SQL that parses a string column as a timestamp, yielding null for unparseable values."""
    trimmed = f"trim({column}, ' ')"
    normalized = (
        rf"regexp_replace({trimmed}, '^(\d\d?)/(\d\d?)/(\d{{4}})( |T|$)', '\3-\1-\2\4')"
    )
    pattern = r"^(\d{4})-(\d\d?)-(\d\d?)(?:[ T]([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?$"

    def extract_group(index: int) -> str:
        return f"regexp_extract({normalized}, '{pattern}', {index})"

    date = f"TRY_CAST(concat_ws('-', {extract_group(1)}, {extract_group(2)}, {extract_group(3)}) AS DATE)"
    seconds = " + ".join(
        f"('0' || {extract_group(n)})::BIGINT * {60 ** (6 - n)}" for n in (4, 5, 6)
    )
    micros = f"rpad({extract_group(7)}, 6, '0')::BIGINT" if keep_fraction else "0"
    return f"""CASE WHEN {extract_group(1)} >= '1900'
        THEN {date} + to_microseconds(({seconds}) * 1000000 + {micros}) END"""


def clean_code_sql(column: str) -> str:
    """Return SQL that normalizes the station code in a string column."""
    return rf"""CASE WHEN regexp_full_match({column}, '\d+(\.0*)?')
        THEN coalesce(nullif(ltrim(split_part({column}, '.', 1), '0'), ''), '0') ELSE {column} END"""


def time_features_sql(prefix: str) -> str:
    """Return SQL for the nine time features derived from ``<prefix>_ts``."""
    ts_col = f"{prefix}_ts"
    parts = ("year", "month", "day", "hour", "minute", "second")
    return f"""{ts_col}::DATE AS {prefix}_dt,
        {", ".join(f"{part}({ts_col})::INT AS {prefix}_{part}" for part in parts)},
        (hour({ts_col}) + minute({ts_col}) / 60 + second({ts_col}) / 3600) / 24 AS {prefix}_time_ratio,
        isodow({ts_col})::INT AS {prefix}_day_of_week"""


def holiday_calendar_sql(holidays_table: str) -> str:
    """Return SQL that joins each system's service days to the next and previous holiday in ``holidays_table``."""
    return f"""(
    SELECT d.system_tag, d.region, d.dt,
        least(n.holiday_date - d.dt, 365)::INT AS next_delay,
        CASE WHEN n.holiday_date - d.dt <= 365 THEN n.holiday_name END AS next_holiday,
        least(d.dt - p.holiday_date, 365)::INT AS prev_delay,
        CASE WHEN d.dt - p.holiday_date <= 365 THEN p.holiday_name END AS prev_holiday
    FROM (SELECT system_tag, region, dt FROM service_days JOIN systems USING (system_tag)) d
    ASOF LEFT JOIN {holidays_table} n ON n.region = d.region AND d.dt <= n.holiday_date
    ASOF LEFT JOIN {holidays_table} p ON p.region = d.region AND d.dt >= p.holiday_date
)"""


def great_circle_km_sql(a: str, b: str) -> str:
    """Return SQL for the haversine distance in kilometres between the coordinates of two table aliases."""
    return f"""2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))"""


# Shared WITH clause to prepend to a query; DuckDB only evaluates the CTEs that the query references.
WITH_TYPED_TABLES = f"""
WITH RECURSIVE timed AS MATERIALIZED (
    SELECT *, {parse_timestamp_sql("start_date")} AS start_ts, {parse_timestamp_sql("end_date")} AS end_ts
    FROM trips
), rides AS (
    SELECT *, start_ts::DATE AS dt, date_diff('second', start_ts, end_ts) AS elapsed_sec,
        {clean_code_sql("start_station_code")} AS start_code, {clean_code_sql("end_station_code")} AS end_code,
        lower(trim(user_type, ' ')) AS rider
    FROM timed
), service_days AS (
    SELECT system_tag, dt, count(*) AS n_trips FROM rides WHERE dt IS NOT NULL GROUP BY ALL
), calendar AS {holiday_calendar_sql("holiday_dates")}, system_holidays AS (
    SELECT system_tag, holiday_date AS dt, holiday_name FROM systems JOIN holiday_dates USING (region)
), station_rows AS (
    SELECT * REPLACE ({clean_code_sql("code")} AS code) FROM stations
), station_lists AS (
    SELECT DISTINCT system_tag, source_id, code, name, latitude, longitude FROM station_rows
), wanted_years AS (
    SELECT DISTINCT system_tag, y::INT AS wanted_year
    FROM systems LEFT JOIN year_ranges USING (system_tag)
    JOIN range(10000) all_years(y) ON y BETWEEN coalesce(from_year, 2010) AND coalesce(to_year, 2024)
)"""
