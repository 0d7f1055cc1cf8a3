"""DuckDB SQL equivalents of the queries in :mod:`spokeline.queries.publishing`."""

from spokeline.queries.common_sql import WITH_TYPED_TABLES, holiday_calendar_sql
from spokeline.queries.enrichment_sql import ENRICHED_TRIPS, RECURRING_HOLIDAYS

_TEXT_COLUMNS = (
    "ride_id start_station_code name_trip end_station_code end_name user_type name name_end "
    "next_holiday prev_holiday"
).split()

ROUND_TRIPPED_TRIPS = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)})
FROM ({ENRICHED_TRIPS})
"""

MONTHLY_PARTITIONS = f"""
SELECT system_tag, start_year, start_month, count(*) AS n_rows,
    count(DISTINCT row_id) AS n_trips, count(DISTINCT source_id) AS n_sources
FROM ({ENRICHED_TRIPS}) GROUP BY ALL
"""

CURRENT_STATIONS = f"""{WITH_TYPED_TABLES}
SELECT system_tag, code, source_id, name, latitude, longitude,
    min(landed_at) OVER station AS first_landed_at, max(landed_at) OVER station AS last_landed_at
FROM station_rows WHERE code IS NOT NULL
WINDOW station AS (PARTITION BY system_tag, code)
QUALIFY row_number() OVER (station ORDER BY landed_at DESC, source_id DESC, name, latitude, longitude) = 1
"""

STATION_VERSIONS = f"""{WITH_TYPED_TABLES}, per_source AS (
    FROM station_rows WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY system_tag, code, source_id
                               ORDER BY name, latitude, longitude, landed_at) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY system_tag, code ORDER BY landed_at, source_id) AS place,
        row_number() OVER (PARTITION BY system_tag, code, name, latitude, longitude
                           ORDER BY landed_at, source_id) AS place_among_equals
    FROM per_source
), versions AS (
    SELECT system_tag, code, name, latitude, longitude, min(landed_at) AS valid_from,
        count(*) AS n_sources, min(place) AS first_place
    FROM runs GROUP BY system_tag, code, name, latitude, longitude, place - place_among_equals
)
SELECT system_tag, code, (row_number() OVER station)::INT AS version_no, name, latitude, longitude,
    valid_from, lead(valid_from) OVER station AS valid_to, n_sources
FROM versions WINDOW station AS (PARTITION BY system_tag, code ORDER BY first_place)
"""

LATEST_RIDES = """
SELECT row_id, system_tag, source_id, landed_at, ride_id, start_date, end_date, start_station_code,
    end_station_code
FROM trips
QUALIFY row_number() OVER (PARTITION BY system_tag, ride_id ORDER BY landed_at DESC, row_id DESC) = 1
    OR ride_id IS NULL
"""

CHANGED_HOLIDAY_COLUMNS = f"""{WITH_TYPED_TABLES}, recurring AS ({RECURRING_HOLIDAYS}), extended AS (
    SELECT region, holiday_date, coalesce(h.holiday_name, r.holiday_name) AS holiday_name
    FROM holiday_dates h FULL JOIN recurring r USING (region, holiday_date)
), changed AS (FROM {holiday_calendar_sql("extended")} EXCEPT FROM calendar)
SELECT row_id, system_tag, dt AS start_dt, next_delay, next_holiday, prev_delay, prev_holiday
FROM rides JOIN changed USING (system_tag, dt)
"""

RECORD_VALIDATION_RESULTS = f"""{WITH_TYPED_TABLES}, compared AS (
    SELECT *,
        first(row_id) OVER (PARTITION BY system_tag, ride_id ORDER BY landed_at DESC, row_id DESC) AS latest,
        first(row_id) OVER (PARTITION BY system_tag, ride_id, start_date, end_date, start_station_code,
                            end_station_code, bike_id ORDER BY landed_at, row_id) AS earliest
    FROM rides
)
SELECT row_id, system_tag, source_id,
    CASE WHEN ride_id IS NOT NULL AND latest != row_id THEN 'superseded'
         WHEN ride_id IS NULL AND earliest != row_id THEN 'copy'
         WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_time'
         WHEN elapsed_sec < 0 OR elapsed_sec > 86400 THEN 'bad_duration' ELSE 'kept' END AS verdict,
    CASE verdict WHEN 'superseded' THEN latest WHEN 'copy' THEN earliest END AS replaced_by,
    start_ts, end_ts, start_code, end_code, elapsed_sec,
    CASE WHEN rider IN ('member', 'casual') THEN rider END AS rider_type, next_delay, prev_delay
FROM compared LEFT JOIN calendar USING (system_tag, dt)
"""
