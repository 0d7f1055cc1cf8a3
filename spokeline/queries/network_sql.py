"""DuckDB SQL equivalents of the queries in :mod:`spokeline.queries.network`."""

from spokeline.queries.common_sql import WITH_TYPED_TABLES, great_circle_km_sql

_WITH_STATIONS = f"""{WITH_TYPED_TABLES}, sightings AS (
    SELECT system_tag, start_code AS code, start_ts AS moment, -1 AS step, name
    FROM rides WHERE start_code IS NOT NULL
    UNION ALL SELECT system_tag, end_code, end_ts, 1, end_name FROM rides WHERE end_code IS NOT NULL
), positions AS (
    SELECT DISTINCT * EXCLUDE (name) FROM station_lists
    WHERE code IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND (latitude != 0 OR longitude != 0) AND isfinite(latitude + longitude)
), located AS (
    FROM positions QUALIFY count(*) OVER (PARTITION BY system_tag, source_id, code) = 1
)"""

DEMAND_FEATURES = f"""{WITH_TYPED_TABLES}, departures AS (
    SELECT system_tag, start_code AS code, dt, count(*) AS n
    FROM rides WHERE dt IS NOT NULL AND start_code IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT system_tag, code, min(dt) AS first_dt, max(dt) AS last_dt FROM departures GROUP BY ALL
), echoes AS (
    SELECT system_tag, code, dt + age AS dt, sum(n) FILTER (age = 0) AS today,
        sum(n) FILTER (age = 1) AS day_ago, sum(n) FILTER (age = 7) AS week_ago,
        sum(n) FILTER (age > 0) AS four_weeks
    FROM (SELECT *, unnest(range(29))::INT AS age FROM departures) GROUP BY 1, 2, 3
)
SELECT system_tag, code, dt, coalesce(today, 0)::BIGINT AS n_departures,
    coalesce(day_ago, 0)::BIGINT AS lag_1, coalesce(week_ago, 0)::BIGINT AS lag_7,
    coalesce(four_weeks, 0) / 28 AS mean_28, isodow(dt)::INT AS day_of_week, next_delay, prev_delay
FROM spans JOIN calendar USING (system_tag) LEFT JOIN echoes USING (system_tag, code, dt)
WHERE dt BETWEEN first_dt AND last_dt
"""

STATION_DIRECTORY = f"""{_WITH_STATIONS}, name_counts AS (
    SELECT system_tag, code, trim(name, ' ') AS trimmed, count(*) AS n
    FROM sightings WHERE trimmed != '' GROUP BY ALL
), names AS (
    SELECT system_tag, code, first(trimmed ORDER BY n DESC, trimmed) AS station_name, count(*) AS n
    FROM name_counts GROUP BY ALL
)
SELECT system_tag, code, station_name, coalesce(n, 0) AS n_names,
    count(*) FILTER (step < 0) AS n_departures, count(*) FILTER (step > 0) AS n_arrivals,
    min(moment::DATE) AS first_dt, max(moment::DATE) AS last_dt
FROM sightings LEFT JOIN names USING (system_tag, code) GROUP BY ALL
"""

HOURLY_FLOW = f"""{_WITH_STATIONS}
SELECT system_tag, code, date_trunc('hour', moment) AS hour_start,
    count(*) FILTER (step < 0) AS n_departures, count(*) FILTER (step > 0) AS n_arrivals,
    sum(step)::BIGINT AS net_flow
FROM sightings WHERE moment IS NOT NULL GROUP BY ALL
"""

DAILY_BALANCES = f"""{_WITH_STATIONS}, balances AS (
    SELECT *, moment::DATE AS dt,
        sum(step) OVER (PARTITION BY system_tag, code, dt ORDER BY moment) AS balance
    FROM sightings WHERE moment IS NOT NULL
)
SELECT system_tag, code, dt, sum(step)::BIGINT AS net_flow,
    max(greatest(-balance, 0))::BIGINT AS bikes_needed, max(greatest(balance, 0))::BIGINT AS docks_needed
FROM balances GROUP BY ALL
"""

ROUTE_FLOWS = f"""{WITH_TYPED_TABLES}, routes AS (
    SELECT system_tag, start_code, end_code, count(*) AS n_trips,
        avg(elapsed_sec) FILTER (elapsed_sec >= 0) AS mean_sec
    FROM rides WHERE start_code IS NOT NULL AND end_code IS NOT NULL GROUP BY ALL
)
SELECT a.* EXCLUDE (mean_sec),
    a.n_trips / sum(a.n_trips) OVER (PARTITION BY a.system_tag, a.start_code) AS origin_share,
    coalesce(b.n_trips, 0) AS n_reverse, a.mean_sec
FROM routes a LEFT JOIN routes b
    ON b.system_tag = a.system_tag AND b.start_code = a.end_code AND b.end_code = a.start_code
"""

BUSIEST_ROUTES = f"""{WITH_TYPED_TABLES}, routes AS (
    SELECT system_tag, year(dt)::INT AS start_year,
        CASE WHEN holiday_name IS NOT NULL THEN 'holiday' WHEN isodow(dt) > 5 THEN 'weekend'
             ELSE 'workday' END AS day_type,
        start_code, end_code, count(*) AS n_trips
    FROM rides LEFT JOIN system_holidays USING (system_tag, dt)
    WHERE dt IS NOT NULL AND start_code IS NOT NULL AND end_code IS NOT NULL GROUP BY ALL
)
SELECT system_tag, start_year, day_type,
    (row_number() OVER (PARTITION BY system_tag, start_year, day_type
                        ORDER BY n_trips DESC, start_code, end_code))::INT AS route_rank,
    start_code, end_code, n_trips
FROM routes QUALIFY route_rank <= 10
"""

TRIP_SPEEDS = f"""{_WITH_STATIONS}
SELECT row_id, r.system_tag,
    CASE WHEN a.code IS NOT NULL AND b.code IS NOT NULL THEN {great_circle_km_sql("a", "b")} END
        AS distance_km,
    elapsed_sec, CASE WHEN elapsed_sec > 0 THEN distance_km * 3600 / elapsed_sec END AS speed_kmh
FROM rides r
LEFT JOIN located a ON a.system_tag = r.system_tag AND a.source_id = r.source_id AND a.code = start_code
LEFT JOIN located b ON b.system_tag = r.system_tag AND b.source_id = r.source_id AND b.code = end_code
WHERE r.system_tag IN (SELECT system_tag FROM systems WHERE station_token IS NOT NULL)
"""

NEAREST_NEIGHBOURS = f"""{_WITH_STATIONS}, distances AS (
    SELECT system_tag, source_id, a.code, b.code AS neighbour_code,
        floor(1000 * {great_circle_km_sql("a", "b")} + 0.5)::BIGINT AS distance_m
    FROM located a JOIN located b USING (system_tag, source_id) WHERE a.code != b.code
)
SELECT system_tag, source_id, code,
    (row_number() OVER (PARTITION BY system_tag, source_id, code
                        ORDER BY distance_m, neighbour_code))::INT AS neighbour_rank,
    neighbour_code, distance_m
FROM distances QUALIFY neighbour_rank <= 3
"""

BIKE_MOVES = f"""{WITH_TYPED_TABLES}, legs AS (
    FROM rides WHERE bike_id IS NOT NULL AND start_ts IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY system_tag, bike_id, start_ts)
), moves AS (
    SELECT system_tag, bike_id, start_code AS to_code,
        lag(end_code) OVER (PARTITION BY system_tag, bike_id ORDER BY start_ts) AS from_code
    FROM legs
)
SELECT system_tag, from_code, to_code, count(*) AS n_moves, count(DISTINCT bike_id) AS n_bikes
FROM moves WHERE from_code != to_code GROUP BY ALL
"""
