"""DuckDB SQL equivalents of the queries in :mod:`spokeline.queries.ridership`."""

from spokeline.queries.common_sql import WITH_TYPED_TABLES

DAILY_TRIPS = f"""{WITH_TYPED_TABLES}, days AS (
    SELECT system_tag, dt, isodow(dt)::INT AS day_of_week, count(*) AS n_trips,
        count(*) FILTER (rider = 'member') AS n_member, count(*) FILTER (rider = 'casual') AS n_casual
    FROM rides WHERE dt IS NOT NULL GROUP BY ALL
)
SELECT d.*,
    (SELECT sum(w.n_trips) / 7 FROM service_days w
     WHERE w.system_tag = d.system_tag AND w.dt BETWEEN d.dt - 6 AND d.dt) AS mean_7d,
    next_delay, next_holiday, prev_delay, prev_holiday
FROM days d JOIN calendar USING (system_tag, dt)
"""

TRIPS_BY_GRAIN = f"""{WITH_TYPED_TABLES}, dated AS (
    SELECT system_tag, year(dt)::INT AS y, month(dt)::INT AS m, system_tag || '/' || start_code AS s
    FROM rides WHERE dt IS NOT NULL
), grains AS (
    SELECT 'month' AS grain, system_tag, y AS start_year, m AS start_month, s FROM dated
    UNION ALL SELECT 'year', system_tag, y, NULL, s FROM dated
    UNION ALL SELECT 'system', system_tag, NULL, NULL, s FROM dated
    UNION ALL SELECT 'all', NULL, NULL, NULL, s FROM dated
), totals AS (
    SELECT * EXCLUDE (s), count(*) AS n_trips, count(DISTINCT s) AS n_stations FROM grains GROUP BY ALL
)
SELECT a.*, a.n_trips / b.n_trips AS growth
FROM totals a LEFT JOIN totals b ON a.grain = b.grain AND a.system_tag = b.system_tag
    AND a.start_year = b.start_year + 1 AND a.start_month IS NOT DISTINCT FROM b.start_month
"""

TRIPS_BY_HOUR_OF_WEEK = f"""{WITH_TYPED_TABLES}, marked AS (
    SELECT system_tag, holiday_name IS NOT NULL AS is_holiday, isodow(dt)::INT AS day_of_week,
        hour(start_ts)::INT AS start_hour,
        count(*) OVER (PARTITION BY system_tag, is_holiday) AS n_all,
        count(DISTINCT dt) OVER (PARTITION BY system_tag, is_holiday, day_of_week) AS n_days
    FROM rides LEFT JOIN system_holidays USING (system_tag, dt) WHERE dt IS NOT NULL
)
SELECT system_tag, is_holiday, day_of_week, start_hour, count(*) AS n_trips,
    count(*) / min(n_all) AS trip_share, count(*) / min(n_days) AS mean_trips
FROM marked GROUP BY ALL
"""

HOLIDAYS_VS_BASELINE = f"""{WITH_TYPED_TABLES}, comparisons AS (
    SELECT system_tag, dt AS holiday_date, dt + unnest([-14, -7, 7, 14]) AS dt FROM system_holidays
), baselines AS (
    SELECT system_tag, holiday_date AS dt, avg(coalesce(n_trips, 0)) AS baseline
    FROM comparisons ANTI JOIN system_holidays USING (system_tag, dt)
    LEFT JOIN service_days USING (system_tag, dt) GROUP BY system_tag, holiday_date
)
SELECT system_tag, dt AS holiday_date, holiday_name, coalesce(n_trips, 0) AS n_trips, baseline,
    coalesce(n_trips, 0) / nullif(baseline, 0) AS effect
FROM system_holidays LEFT JOIN service_days USING (system_tag, dt)
LEFT JOIN baselines USING (system_tag, dt)
"""

TRIPS_BY_HOLIDAY_OFFSET = f"""{WITH_TYPED_TABLES}
SELECT system_tag,
    CASE WHEN next_holiday IS NULL AND prev_holiday IS NULL THEN NULL
         WHEN next_holiday IS NULL THEN prev_delay
         WHEN prev_holiday IS NULL OR next_delay < prev_delay THEN -next_delay
         ELSE prev_delay END AS offset_days,
    count(*) AS n_days, sum(n_trips)::BIGINT AS n_trips, avg(n_trips) AS mean_trips
FROM service_days JOIN calendar USING (system_tag, dt) GROUP BY ALL
"""

DURATION_STATISTICS = f"""{WITH_TYPED_TABLES}, groups AS (
    SELECT system_tag, year(dt)::INT AS start_year,
        CASE WHEN rider IN ('member', 'casual') THEN rider ELSE 'unknown' END AS rider_type,
        count(*) AS n_trips, avg(elapsed_sec) AS mean_sec, list(elapsed_sec ORDER BY elapsed_sec) AS s
    FROM rides WHERE elapsed_sec >= 0 GROUP BY ALL
)
SELECT * EXCLUDE (s), s[(50 * n_trips + 99) // 100] AS p50_sec,
    s[(90 * n_trips + 99) // 100] AS p90_sec, s[(99 * n_trips + 99) // 100] AS p99_sec,
    s[-1] AS max_sec
FROM groups
"""

DAILY_TRIPS_VS_MEDIAN = f"""{WITH_TYPED_TABLES}, around AS (
    SELECT *, dt + unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS other FROM service_days
), medians AS (
    SELECT a.system_tag, a.dt, a.n_trips, median(coalesce(b.n_trips, 0)) AS expected
    FROM around a LEFT JOIN service_days b ON b.system_tag = a.system_tag AND b.dt = a.other
    GROUP BY ALL
)
SELECT *, CASE WHEN 2 * n_trips < expected THEN 'low' WHEN n_trips > 2 * expected THEN 'high'
               ELSE 'normal' END AS verdict
FROM medians
"""

DAILY_PEAKS = f"""{WITH_TYPED_TABLES}, events AS (
    SELECT system_tag, unnest([start_ts, end_ts, dt::TIMESTAMP]) AS moment, unnest([1, -1, 0]) AS step
    FROM rides WHERE elapsed_sec > 0
), levels AS (
    SELECT system_tag, moment::DATE AS dt, moment AS peak_at, step,
        (sum(step) OVER (PARTITION BY system_tag ORDER BY moment))::BIGINT AS peak_trips
    FROM events
)
SELECT system_tag, dt, peak_trips, peak_at FROM levels
WINDOW one_day AS (PARTITION BY system_tag, dt)
QUALIFY row_number() OVER (one_day ORDER BY peak_trips DESC, peak_at) = 1
    AND max(step) OVER one_day = 1
"""
