"""DuckDB reference SQL for the queries in :mod:`spokeline.queries.enrichment`."""

from spokeline.queries.common_sql import (
    WITH_TYPED_TABLES,
    time_features_sql,
    parse_timestamp_sql,
)

_STATION_JOINS = """
FROM rides r
JOIN systems y ON y.system_tag = r.system_tag
LEFT JOIN station_lists s ON s.system_tag = r.system_tag AND s.source_id = r.source_id
    AND s.code IS NOT DISTINCT FROM r.start_code
    AND s.system_tag = CASE WHEN y.station_token IS NOT NULL THEN y.system_tag END
LEFT JOIN station_lists e ON e.system_tag = r.system_tag AND e.source_id = r.source_id
    AND e.code IS NOT DISTINCT FROM r.end_code
    AND e.system_tag = CASE WHEN y.station_token IS NOT NULL THEN y.system_tag END
"""

ENRICHED_TRIPS = f"""{WITH_TYPED_TABLES}
SELECT r.row_id, r.system_tag, r.source_id, r.ride_id, r.start_station_code, r.name AS name_trip,
    r.end_station_code, r.end_name, r.duration_sec, r.bike_id, r.user_type,
    CASE WHEN y.station_token IS NULL THEN r.name ELSE s.name END AS name, s.latitude, s.longitude,
    e.name AS name_end, e.latitude AS latitude_end, e.longitude AS longitude_end,
    {time_features_sql("start")}, {time_features_sql("end")},
    c.next_delay, c.next_holiday, c.prev_delay, c.prev_holiday
{_STATION_JOINS}
LEFT JOIN calendar c ON c.system_tag = r.system_tag AND c.dt = r.dt
"""

TRIPS_WITH_STATIONS = f"""{WITH_TYPED_TABLES}
SELECT r.row_id, r.system_tag, r.source_id, r.start_station_code, r.end_station_code,
    r.name AS name_trip, s.name, s.latitude, s.longitude,
    e.name AS name_end, e.latitude AS latitude_end, e.longitude AS longitude_end
{_STATION_JOINS}
WHERE y.station_token IS NOT NULL
"""

PARSED_TIMES = f"""
SELECT row_id, {parse_timestamp_sql("start_date", keep_fraction=True)} AS start_ts,
    {parse_timestamp_sql("end_date", keep_fraction=True)} AS end_ts
FROM trips
"""

TIME_FEATURES = f"""{WITH_TYPED_TABLES}
SELECT row_id, {time_features_sql("start")}, {time_features_sql("end")} FROM rides
"""

# Unlike the Spark implementation, this uses Lichtenberg's variant of Gauss's Easter algorithm.
RECURRING_HOLIDAYS = """
WITH years AS (
    SELECT y, (3 * (y // 100) + 3) // 4 AS leap_skips,
        (19 * (y % 19) + 15 + leap_skips - (8 * (y // 100) + 13) // 25) % 30 AS seed,
        21 + seed - (seed + y % 19 // 11) // 29 AS full_moon,
        7 - (y + y // 4 + 2 - leap_skips) % 7 AS first_sunday,
        make_date(y, 3, 1) + (full_moon + 6 - (full_moon - first_sunday) % 7)::INT AS easter
    FROM range(1990, 2061) span(y)
), dated AS (
    SELECT region, holiday_name, observed,
        TRY_CAST(y || '-' || rule_month || '-' || rule_day AS DATE) AS anchor,
        CASE WHEN easter_offset IS NOT NULL THEN easter + easter_offset
             WHEN rule_weekday IS NULL THEN anchor
             WHEN rule_weekday BETWEEN 1 AND 7
             THEN anchor + ((rule_weekday + 7 - isodow(anchor)) % 7)::INT END AS actual
    FROM holiday_rules JOIN years ON y >= coalesce(from_year, 0)
), days AS (
    SELECT region, actual AS holiday_date, holiday_name FROM dated WHERE actual IS NOT NULL
    UNION
    SELECT region,
        actual + CASE WHEN isodow(actual) = 7 THEN 1 WHEN observed = 'monday' THEN 2 ELSE -1 END,
        holiday_name || ' (observed)'
    FROM dated WHERE isodow(actual) > 5 AND observed IN ('monday', 'nearest')
)
SELECT region, holiday_date, string_agg(holiday_name, '; ' ORDER BY holiday_name) AS holiday_name
FROM days GROUP BY region, holiday_date
"""

REGION_CALENDAR = f"""{WITH_TYPED_TABLES}
SELECT DISTINCT * EXCLUDE (system_tag) FROM calendar ORDER BY dt
"""

TRIPS_WITH_HOLIDAYS = f"""{WITH_TYPED_TABLES}
SELECT row_id, system_tag, dt AS start_dt, next_delay, next_holiday, prev_delay, prev_holiday
FROM rides LEFT JOIN calendar USING (system_tag, dt)
"""

BACKFILLED_POSITIONS = f"""{WITH_TYPED_TABLES}, trip_ends AS (
    SELECT row_id, system_tag, source_id, landed_at, unnest(['start', 'end']) AS side,
        unnest([start_code, end_code]) AS code
    FROM rides JOIN systems USING (system_tag) WHERE station_token IS NOT NULL
), located AS (
    SELECT system_tag, source_id, code, min(landed_at) AS as_of,
        list(DISTINCT [latitude, longitude]) FILTER (
            abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)) AS places
    FROM station_rows GROUP BY system_tag, source_id, code HAVING len(places) = 1
)
SELECT row_id, side, e.system_tag, e.code,
    CASE WHEN l.source_id = e.source_id THEN 'own' WHEN as_of <= landed_at THEN 'earlier'
         WHEN as_of > landed_at THEN 'later' ELSE 'none' END AS basis,
    l.source_id AS list_source_id, places[1][1] AS latitude, places[1][2] AS longitude
FROM trip_ends e LEFT JOIN located l ON l.system_tag = e.system_tag AND l.code = e.code
QUALIFY row_number() OVER (PARTITION BY row_id, side ORDER BY basis != 'own', basis,
                           abs(epoch_us(as_of) - epoch_us(landed_at)), l.source_id) = 1
"""
