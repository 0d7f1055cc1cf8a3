"""DuckDB SQL that reproduces the final results of :mod:`spokeline.queries.streams`."""

from spokeline.queries.common_sql import WITH_TYPED_TABLES

DAILY_DEPARTURES = f"""{WITH_TYPED_TABLES}
SELECT system_tag, start_code AS code, dt, count(*) AS n_departures,
    min(start_ts) AS first_start, max(start_ts) AS last_start
FROM rides WHERE dt IS NOT NULL AND start_code IS NOT NULL GROUP BY ALL
"""

LAST_BIKE_POSITIONS = f"""{WITH_TYPED_TABLES}
SELECT system_tag, bike_id, row_id AS last_row_id, end_code AS last_code, end_ts AS last_end,
    count(*) OVER bike AS n_trips
FROM rides WHERE bike_id IS NOT NULL AND end_ts IS NOT NULL AND end_code IS NOT NULL
WINDOW bike AS (PARTITION BY system_tag, bike_id)
QUALIFY row_number() OVER (bike ORDER BY end_ts DESC, row_id DESC) = 1
"""
