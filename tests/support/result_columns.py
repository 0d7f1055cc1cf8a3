"""Expected schemas for queries that have no reference SQL to compare against."""

_SOURCE_SCHEMA = "system_tag string, source_id string"
_STATIONS_SCHEMA = """name string, latitude double, longitude double, name_end string, latitude_end double,
    longitude_end double"""
_FEATURES_SCHEMA = """start_dt date, start_year int, start_month int, start_day int, start_hour int,
    start_minute int, start_second int, start_time_ratio double, start_day_of_week int, end_dt date,
    end_year int, end_month int, end_day int, end_hour int, end_minute int, end_second int,
    end_time_ratio double, end_day_of_week int, next_delay int, next_holiday string, prev_delay int,
    prev_holiday string"""
