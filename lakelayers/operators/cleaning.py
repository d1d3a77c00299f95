"""Silver cleaning: parse landed lines, set bad ones aside, deduplicate, require, normalise.

The order follows the published silver rules: duplicates are removed on the raw
values, then rows missing a required field are dropped, then three columns are
normalised. Rows that only become equal after normalising are all kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.records import CORRUPT_FIELD, line_problem, parse_record
from lakelayers.functions.scalars import digits_only, http_url_or_null, trim_spaces
from lakelayers.schema import RECORD_FIELDS, REQUIRED_FIELDS

_PARSED = "_parsed"
PROBLEM = "problem"


def classify_lines(lines: DataFrame, line_col: str = "record") -> DataFrame:
    """Add the parsed record struct and the line's problem (NULL when it parses)."""
    parsed = lines.withColumn(_PARSED, parse_record(line_col))
    return parsed.withColumn(PROBLEM, line_problem(line_col, F.col(_PARSED)))


def typed_records(lines: DataFrame, keep: Iterable[str] = (), line_col: str = "record") -> DataFrame:
    """Good lines as `keep` columns followed by the 16 record fields; bad lines dropped."""
    c = classify_lines(lines, line_col)
    fields = [F.col(f"{_PARSED}.{f}").alias(f) for f in RECORD_FIELDS]
    return c.where(F.col(PROBLEM).isNull()).select(*[F.col(k) for k in keep], *fields)


def bad_lines(lines: DataFrame, keep: Iterable[str] = (), line_col: str = "record") -> DataFrame:
    """Lines that are not one JSON object, with `keep` columns and the reason."""
    c = classify_lines(lines, line_col)
    return c.where(F.col(PROBLEM).isNotNull()).select(
        *[F.col(k) for k in keep], F.col(PROBLEM).alias("reason")
    )


def dedup(df: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Remove rows equal in `by` plus all 16 fields, NULL equal to NULL.

    Planned as a partial and a final hash aggregate, so a heavily repeated row
    collapses on the map side before the shuffle.
    """
    return df.dropDuplicates([*by, *RECORD_FIELDS])


def require(df: DataFrame, fields: Iterable[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows where any of `fields` is NULL; empty strings pass."""
    cond: Column | None = None
    for f in fields:
        term = F.col(f).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def normalize(df: DataFrame) -> DataFrame:
    """Phone to ASCII digits, postal code without edge spaces, web address only if HTTP(S)."""
    return df.withColumns(
        {
            "phone": digits_only("phone"),
            "postal_code": trim_spaces("postal_code"),
            "website_url": http_url_or_null("website_url"),
        }
    )


def clean(records: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Deduplicate (within each `by` group), require name/type/country, normalise."""
    by = list(by)
    return normalize(require(dedup(records, by))).select(*by, *RECORD_FIELDS)


def candidates(lines: DataFrame, keep: Iterable[str] = ("line_id", "ingest_date")) -> DataFrame:
    """Parsed, required, id-bearing and normalised records: the inputs of versioning.

    No duplicate removal here; versioning picks one line per (day, id).
    """
    recs = typed_records(lines, keep)
    return normalize(require(recs, (*REQUIRED_FIELDS, "id")))


__all__ = [
    "CORRUPT_FIELD",
    "PROBLEM",
    "bad_lines",
    "candidates",
    "classify_lines",
    "clean",
    "dedup",
    "normalize",
    "require",
    "typed_records",
]
