"""DuckDB reference SQL for the queries in :mod:`spokeline.queries.files` that need no CSV parser."""

FILES_WITH_ROLES = """
SELECT system_tag, source_id, file_path, strlen(body) AS n_bytes,
    trip_token IS NULL OR contains(base_name, lower(trip_token)) AS is_trip,
    station_token IS NOT NULL AND contains(base_name, lower(station_token)) AS is_station
FROM (SELECT *, lower(split_part(file_path, '/', -1)) AS base_name FROM source_files)
JOIN systems USING (system_tag)
WHERE NOT contains(file_path, '__MACOSX/')
"""
