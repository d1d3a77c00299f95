"""Scalar cleaning and derivation rules as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088

# JSON number syntax: optional minus, integer part, optional fraction and exponent.
JSON_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: Column | str) -> Column:
    """Keep the ASCII digits 0-9 and nothing else; NULL stays NULL."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def trim_spaces(c: Column | str) -> Column:
    """Strip U+0020 from both ends; tabs, no-break spaces and inner spaces stay."""
    return F.btrim(_col(c), F.lit(" "))


def http_url_or_null(c: Column | str) -> Column:
    """Keep a web address only when it starts with lower-case http:// or https://."""
    col = _col(c)
    return F.when(col.startswith("http://") | col.startswith("https://"), col)


def date_path(c: Column | str) -> Column:
    """The dated folder of a day: zero-padded year/month/day."""
    return F.date_format(_col(c), "yyyy/MM/dd")


def url_host(c: Column | str) -> Column:
    """Host of a web address: text after '://' up to '/', '?', '#' or ':', lower-cased.

    NULL when the value has no '://'.
    """
    col = _col(c)
    at = F.instr(col, "://")
    rest = col.substr(at + 3, F.lit(1 << 30))
    host = F.regexp_extract(rest, r"^([^/?#:]*)", 1)
    return F.when(at > 0, F.lower(host))


def json_number_text(c: Column | str) -> Column:
    """True when the text is a number in JSON syntax, with no spaces."""
    return F.coalesce(_col(c).rlike(JSON_NUMBER_PATTERN), F.lit(False))


def coordinates_valid(lat: Column | str, lon: Column | str) -> Column:
    """Both texts are JSON numbers and lie within |lat| <= 90 and |lon| <= 180."""
    la, lo = _col(lat), _col(lon)
    syntax = json_number_text(la) & json_number_text(lo)
    in_range = (F.abs(la.try_cast("double")) <= 90) & (F.abs(lo.try_cast("double")) <= 180)
    return syntax & F.coalesce(in_range, F.lit(False))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371.0088 km; inputs in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
