"""Brewery history queries: current directory, day-over-day changes, validity intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.operators.versions import (
    current_versions,
    day_versions,
    merge_by_id,
    type_changes,
    validity_intervals,
    version_changes,
)
from lakelayers.plans.snapshots import day_lines
from lakelayers.schema import RECORD_FIELDS, VERSION_FIELDS
from lakelayers.sources.tables import silver_breweries, snapshot_lines


def current_directory(spark: SparkSession, base: str) -> DataFrame:
    """One current cleaned record per id: its latest version, with first and last day seen."""
    return current_versions(snapshot_lines(spark, base))


def snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Ids added, removed or changed between each day and the previous one."""
    return version_changes(snapshot_lines(spark, base))


def brewery_history(spark: SparkSession, base: str) -> DataFrame:
    """Validity intervals: spans of consecutive days over which an id's version stayed the same."""
    return validity_intervals(snapshot_lines(spark, base))


def type_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How often ids switched from one type to another between consecutive days."""
    t = type_changes(snapshot_lines(spark, base))
    return t.groupBy(F.col("prev_brewery_type").alias("from_type"), F.col("brewery_type").alias("to_type")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def closures_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Ids that became 'closed' on each day, per country and state."""
    t = type_changes(snapshot_lines(spark, base))
    closed = t.where((F.col("brewery_type") == "closed") & (F.col("prev_brewery_type") != "closed"))
    return closed.groupBy("ingest_date", "country", "state").agg(F.count(F.lit(1)).alias("closures"))


def silver_upsert_by_id(spark: SparkSession, base: str, run_date: str | dt.date | None = None) -> DataFrame:
    """The silver table with one day's versions merged in by id (the latest day by default)."""
    lines = day_lines(snapshot_lines(spark, base), run_date)
    versions = day_versions(lines)
    return merge_by_id(silver_breweries(spark, base).select(*RECORD_FIELDS), versions)


# DuckDB: cleaned, complete, id-bearing candidates of every good line.
_CANDIDATES_SQL = """
good_lines AS MATERIALIZED (SELECT * FROM snapshot_lines
  WHERE CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END),
raw AS (SELECT line_id, ingest_date, {fields} FROM good_lines),
cand AS (SELECT line_id, ingest_date, {clean} FROM raw
  WHERE name IS NOT NULL AND brewery_type IS NOT NULL AND country IS NOT NULL AND id IS NOT NULL),
ver AS (SELECT * EXCLUDE (line_id) FROM cand
  QUALIFY row_number() OVER (PARTITION BY ingest_date, id ORDER BY line_id DESC) = 1),
days AS (SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS day_no
  FROM (SELECT DISTINCT ingest_date FROM snapshot_lines))
""".format(
    fields=", ".join(f"record->>'$.{f}' AS {f}" for f in RECORD_FIELDS),
    clean=", ".join(
        {
            "phone": "regexp_replace(phone, '[^0-9]', '', 'g') AS phone",
            "postal_code": "trim(postal_code, ' ') AS postal_code",
            "website_url": "CASE WHEN starts_with(website_url, 'http://') OR starts_with(website_url, "
            "'https://') THEN website_url END AS website_url",
        }.get(f, f)
        for f in RECORD_FIELDS
    ),
)

_SAME_SQL = " AND ".join(f"v.{f} IS NOT DISTINCT FROM p.{f}" for f in VERSION_FIELDS)

CURRENT_DIRECTORY_SQL = f"""
WITH {_CANDIDATES_SQL},
latest AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, line_id DESC) = 1),
span AS (SELECT id, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen FROM cand GROUP BY id)
SELECT {", ".join("latest." + f for f in RECORD_FIELDS)}, first_seen, last_seen FROM latest JOIN span USING (id)
"""

SNAPSHOT_DIFF_SQL = f"""
WITH {_CANDIDATES_SQL},
vd AS (SELECT ver.*, day_no FROM ver JOIN days USING (ingest_date)),
cmp AS (
  SELECT coalesce(v.day_no, p.day_no + 1) AS day_no, coalesce(v.id, p.id) AS id,
         p.id IS NULL AS is_new, v.id IS NULL AS is_gone,
         v.id IS NOT NULL AND p.id IS NOT NULL AND NOT ({_SAME_SQL}) AS is_changed
  FROM vd v FULL JOIN vd p ON p.id = v.id AND p.day_no = v.day_no - 1)
SELECT days.ingest_date, id,
  CASE WHEN is_new THEN 'added' WHEN is_gone THEN 'removed' ELSE 'changed' END AS change
FROM cmp JOIN days USING (day_no) WHERE day_no > 1 AND (is_new OR is_gone OR is_changed)
"""

TYPE_TRANSITIONS_SQL = f"""
WITH {_CANDIDATES_SQL},
vd AS (SELECT ver.*, day_no FROM ver JOIN days USING (ingest_date))
SELECT p.brewery_type AS from_type, v.brewery_type AS to_type, count(*) AS transitions
FROM vd v JOIN vd p ON p.id = v.id AND p.day_no = v.day_no - 1
WHERE v.brewery_type <> p.brewery_type GROUP BY 1, 2
"""

CLOSURES_BY_STATE_SQL = f"""
WITH {_CANDIDATES_SQL},
vd AS (SELECT ver.*, day_no FROM ver JOIN days USING (ingest_date))
SELECT v.ingest_date, v.country, v.state, count(*) AS closures
FROM vd v JOIN vd p ON p.id = v.id AND p.day_no = v.day_no - 1
WHERE v.brewery_type = 'closed' AND p.brewery_type <> 'closed' GROUP BY 1, 2, 3
"""

BREWERY_HISTORY_SQL = f"""
WITH {_CANDIDATES_SQL},
vd AS (SELECT ver.*, day_no FROM ver JOIN days USING (ingest_date)),
flag AS (SELECT v.*, CASE WHEN p.id IS NOT NULL AND {_SAME_SQL} THEN 0 ELSE 1 END AS starts
         FROM vd v LEFT JOIN vd p ON p.id = v.id AND p.day_no = v.day_no - 1),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY day_no) AS run FROM flag)
SELECT id, {", ".join(f"first({f} ORDER BY day_no) AS {f}" for f in VERSION_FIELDS)},
       min(ingest_date) AS valid_from, max(ingest_date) AS valid_to,
       max(ingest_date) = (SELECT max(ingest_date) FROM snapshot_lines) AS is_current
FROM runs GROUP BY id, run
"""

SILVER_UPSERT_BY_ID_SQL = f"""
WITH {_CANDIDATES_SQL},
v AS (SELECT * EXCLUDE (ingest_date) FROM ver WHERE ingest_date = (SELECT max(ingest_date) FROM snapshot_lines))
SELECT {", ".join(RECORD_FIELDS)} FROM silver_breweries WHERE id IS NULL OR id NOT IN (SELECT id FROM v)
UNION ALL SELECT {", ".join(RECORD_FIELDS)} FROM v
"""
