"""Column-level helpers built only from Spark's built-in expressions."""

from martworks.functions.columns import (
    TIMESTAMP_TEXT,
    all_present,
    any_null,
    day_id,
    decimal_comma,
    full_days_between,
    json_array_elements,
    local_time,
    month_start,
    null_columns,
    parse_timestamp,
    seconds_between,
    split_part,
    time_of_day,
    to_json_row,
    week_start,
)
from martworks.functions.geo import EARTH_RADIUS_KM, haversine_km, sphere_xyz
from martworks.functions.keys import hash_key, uuid3

__all__ = [
    "TIMESTAMP_TEXT", "all_present", "any_null", "day_id", "decimal_comma", "full_days_between",
    "json_array_elements", "local_time", "month_start", "null_columns", "parse_timestamp",
    "seconds_between", "split_part", "time_of_day", "to_json_row", "week_start",
    "EARTH_RADIUS_KM", "haversine_km", "sphere_xyz", "hash_key", "uuid3",
]
