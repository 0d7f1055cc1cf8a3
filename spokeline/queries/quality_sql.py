"""DuckDB SQL equivalents of the queries in :mod:`spokeline.queries.quality`."""

from spokeline.queries.common_sql import WITH_TYPED_TABLES

SOURCE_QUALITY = f"""{WITH_TYPED_TABLES}
SELECT system_tag, source_id, count(*) AS n_rows,
    count(*) - count(start_ts) AS n_bad_start, count(*) - count(end_ts) AS n_bad_end,
    count(*) FILTER (elapsed_sec < 0) AS n_negative,
    count(*) FILTER (elapsed_sec > 86400) AS n_over_day,
    count(*) FILTER (abs(elapsed_sec - duration_sec::HUGEINT) > 60) AS n_duration_off,
    count(*) - count(start_code) AS n_no_start_code, count(*) - count(end_code) AS n_no_end_code,
    min(dt) AS first_dt, max(dt) AS last_dt
FROM rides GROUP BY ALL
"""

UNMATCHED_CODES = f"""{WITH_TYPED_TABLES}, uses AS (
    SELECT system_tag, source_id, start_code AS code, true AS is_start FROM rides
    UNION ALL SELECT system_tag, source_id, end_code, false FROM rides
), counted AS (
    SELECT system_tag, source_id, code,
        count(*) FILTER (is_start) AS n_starts, count(*) FILTER (NOT is_start) AS n_ends
    FROM uses JOIN systems USING (system_tag)
    WHERE station_token IS NOT NULL AND code IS NOT NULL GROUP BY ALL
)
SELECT u.*, EXISTS (FROM station_lists s WHERE s.system_tag = u.system_tag AND s.code = u.code
                    AND s.source_id != u.source_id) AS known_elsewhere
FROM counted u ANTI JOIN station_lists USING (system_tag, source_id, code)
"""

CONFLICTING_CODES = f"""{WITH_TYPED_TABLES}, conflicts AS (
    SELECT system_tag, source_id, code, count(*) AS n_variants
    FROM station_lists GROUP BY ALL HAVING count(*) > 1
)
SELECT system_tag, source_id, code, n_variants,
    count(row_id) FILTER (start_code IS NOT DISTINCT FROM code) AS n_starts,
    count(row_id) FILTER (end_code IS NOT DISTINCT FROM code) AS n_ends
FROM conflicts LEFT JOIN rides USING (system_tag, source_id) GROUP BY ALL
"""

DEDUPLICATED_TRIPS = """
SELECT row_id, system_tag, source_id, ride_id, start_date, end_date, start_station_code,
    end_station_code, bike_id,
    count(*) OVER ride AS n_copies, count(DISTINCT source_id) OVER ride AS n_sources
FROM trips
WINDOW ride AS (PARTITION BY system_tag, ride_id, start_date, end_date, start_station_code,
                end_station_code, bike_id)
QUALIFY row_number() OVER (ride ORDER BY landed_at, row_id) = 1
"""

DAYS_WITHOUT_TRIPS = f"""{WITH_TYPED_TABLES}
SELECT a.system_tag, a.dt + 1 AS gap_start, b.dt - 1 AS gap_end, (b.dt - a.dt - 1)::INT AS n_days
FROM service_days a ASOF JOIN service_days b ON a.system_tag = b.system_tag AND a.dt < b.dt
WHERE b.dt - a.dt > 1
"""

TRIPS_BY_WANTED_YEAR = f"""{WITH_TYPED_TABLES}, counted AS (
    SELECT r.system_tag, source_id, count(wanted_year) AS n_wanted,
        count(dt) - count(wanted_year) AS n_unwanted, count(*) - count(dt) AS n_unreadable
    FROM rides r LEFT JOIN wanted_years w ON w.system_tag = r.system_tag AND wanted_year = year(dt)
    GROUP BY ALL
)
SELECT system_tag, source_id,
    EXISTS (FROM wanted_years w WHERE w.system_tag = c.system_tag
            AND contains(c.source_id, wanted_year::TEXT)) AS selected,
    n_wanted, n_unwanted, n_unreadable
FROM counted c
"""

DUPLICATE_RIDES = """
WITH deliveries AS (
    SELECT DISTINCT system_tag, ride_id, start_date, end_date, start_station_code, end_station_code,
        bike_id, source_id,
        first(source_id) OVER (
            PARTITION BY system_tag, ride_id, start_date, end_date, start_station_code,
                end_station_code, bike_id
            ORDER BY landed_at, source_id
        ) AS first_source_id
    FROM trips
)
SELECT system_tag, source_id, first_source_id, count(*) AS n_rides
FROM deliveries WHERE source_id != first_source_id GROUP BY ALL
"""

LANDING_LAG_DAYS = f"""{WITH_TYPED_TABLES}
SELECT system_tag, date_trunc('month', dt)::DATE AS start_month, count(*) AS n_trips,
    count(*) FILTER (landed_at::DATE > dt + 90) AS n_late, avg(landed_at::DATE - dt) AS mean_lag_days,
    max(landed_at::DATE - dt)::INT AS max_lag_days,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM rides WHERE dt IS NOT NULL GROUP BY ALL
"""
