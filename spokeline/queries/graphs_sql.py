"""DuckDB reference SQL for the queries in :mod:`spokeline.queries.graphs` that have exact results."""

from spokeline.queries.common_sql import WITH_TYPED_TABLES

CODE_GROUPS = f"""{WITH_TYPED_TABLES}, sightings AS (
    SELECT DISTINCT system_tag, code, nullif(lower(trim(name, ' ')), '') AS name
    FROM (SELECT system_tag, start_code AS code, name FROM rides
          UNION ALL SELECT system_tag, end_code, end_name FROM rides
          UNION ALL SELECT system_tag, code, name FROM station_rows)
    WHERE code IS NOT NULL
), reached(system_tag, code, other) AS (
    SELECT system_tag, code, code FROM sightings
    UNION
    SELECT r.system_tag, r.code, b.code
    FROM reached r JOIN sightings a ON a.system_tag = r.system_tag AND a.code = r.other
    JOIN sightings b ON b.system_tag = a.system_tag AND b.name = a.name
)
SELECT system_tag, code, min(other) AS group_code, count(*) AS n_codes FROM reached GROUP BY ALL
"""
