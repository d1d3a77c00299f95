"""Column-level functions: every one maps Columns to a Column and stays JVM-side."""

from lakelayers.functions.scalars import (
    coordinates_valid,
    date_path,
    digits_only,
    great_circle_km,
    http_url_or_null,
    json_number_text,
    trim_spaces,
    url_host,
)

__all__ = [
    "coordinates_valid",
    "date_path",
    "digits_only",
    "great_circle_km",
    "http_url_or_null",
    "json_number_text",
    "trim_spaces",
    "url_host",
]
