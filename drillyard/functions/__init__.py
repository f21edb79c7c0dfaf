"""Column-level cleaning rules built from Spark's built-in functions."""

from drillyard.functions.dates import (
    age_in_years,
    calendar_attributes,
    date_key,
    date_shape,
    parse_date,
    sunday_week,
)
from drillyard.functions.text import (
    indicator_flag,
    map_closed,
    map_prefix,
    map_synonyms,
    normalize_email,
    normalize_phone,
    normalized,
    ordinal_level,
    trimmed,
    yes_no,
)

__all__ = [
    "age_in_years",
    "calendar_attributes",
    "date_key",
    "date_shape",
    "indicator_flag",
    "map_closed",
    "map_prefix",
    "map_synonyms",
    "normalize_email",
    "normalize_phone",
    "normalized",
    "ordinal_level",
    "parse_date",
    "sunday_week",
    "trimmed",
    "yes_no",
]
