"""Column expressions shared by the jobs: JSON fields, names, flags, bands."""

from trustmark.functions.json import (
    first_field,
    is_json_object,
    is_valid_json,
    json_kind,
    truthy,
    variant_field,
    with_fields,
)
from trustmark.functions.text import (
    name_key,
    normalize_status,
    parse_bool,
    score_band,
    strip_all,
)
from trustmark.functions.time import day_start, end_of, utc_date

__all__ = [
    "day_start",
    "end_of",
    "first_field",
    "is_json_object",
    "is_valid_json",
    "json_kind",
    "name_key",
    "normalize_status",
    "parse_bool",
    "score_band",
    "strip_all",
    "truthy",
    "utc_date",
    "variant_field",
    "with_fields",
]
