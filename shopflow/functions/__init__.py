"""Column expressions shared by the pipelines."""

from shopflow.functions.dates import (
    DEFAULT_TZ,
    as_date,
    in_local_days,
    local_day,
    utc_start_of,
    yyyymmdd,
)
from shopflow.functions.jsontext import json_string_member, json_scalar_text, json_top_keys

__all__ = [
    "DEFAULT_TZ",
    "as_date",
    "in_local_days",
    "local_day",
    "utc_start_of",
    "yyyymmdd",
    "json_string_member",
    "json_scalar_text",
    "json_top_keys",
]
