"""Column functions built from Spark's built-in expressions (no Python UDFs)."""

from encore.functions.json import JSON_OPTIONS, ends_with_its_value, has_key, is_nonempty_object, json_keys, once
from encore.functions.text import listening_time_text
from encore.functions.time import epoch_ms, iso_week_label, parse_played_at, utc_date
from encore.functions.ordering import least_row, nulls_last_key

__all__ = [
    "JSON_OPTIONS",
    "ends_with_its_value",
    "epoch_ms",
    "has_key",
    "is_nonempty_object",
    "iso_week_label",
    "json_keys",
    "least_row",
    "listening_time_text",
    "nulls_last_key",
    "once",
    "parse_played_at",
    "utc_date",
]
