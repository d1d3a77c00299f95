"""Queries over the recorded API responses: fetch outcomes, page counts and landing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.operators import paging
from lakelayers.sources.tables import brewery_pages


def _run_day(pages: DataFrame, run_date: str | dt.date | None) -> DataFrame:
    if run_date is None:
        run_date = pages.select(F.max("run_date")).first()[0]
    return pages.where(F.col("run_date") == F.lit(run_date).cast("date"))


def fetch_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and run date: success, ending or failing page, reason, records and retried pages."""
    return paging.fetch_outcomes(brewery_pages(spark, base))


def page_count_discovery(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and run date: how many data pages precede the ending empty page."""
    return paging.data_pages(brewery_pages(spark, base))


def bronze_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The records of every successful fetch of every run date, one row per record."""
    return paging.land_records(brewery_pages(spark, base))


def bronze_ingest(spark: SparkSession, base: str, run_date: str | dt.date | None = None) -> DataFrame:
    """The records of one run date's successful fetches (the latest run date by default)."""
    return paging.land_records(_run_day(brewery_pages(spark, base), run_date))


# DuckDB: the chosen response per page, its kind and size.
_CHOSEN_SQL = """
resp AS (
  SELECT DISTINCT response_id, feed, run_date, page, requested_at, status, body FROM brewery_pages),
kinded AS (
  SELECT *, CASE WHEN status <> 200 THEN 'status'
    WHEN NOT json_valid(body) THEN 'malformed'
    WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
    WHEN json_array_length(body) = 0 THEN 'empty'
    WHEN list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT'))
      THEN 'data' ELSE 'not_array' END AS kind
  FROM resp),
chosen AS (
  SELECT feed, run_date, page, arg_max(kind, (requested_at, response_id)) AS kind,
         arg_max(CASE WHEN kind = 'data' THEN json_array_length(body) ELSE 0 END, (requested_at, response_id)) AS n,
         count(DISTINCT response_id) AS responses
  FROM (SELECT * EXCLUDE (kind), CASE WHEN status = 200 AND json_valid(body) THEN kind
                                      WHEN status <> 200 THEN 'status' ELSE 'malformed' END AS kind FROM kinded)
  GROUP BY ALL),
fetches AS (SELECT DISTINCT feed, run_date FROM brewery_pages),
holes AS (
  SELECT feed, run_date, min(p) AS first_missing FROM (
    SELECT feed, run_date, page + 1 AS p FROM chosen UNION ALL SELECT feed, run_date, 1 FROM fetches) h
  WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.feed = h.feed AND c.run_date = h.run_date AND c.page = h.p)
  GROUP BY ALL),
stops AS (SELECT feed, run_date, min(page) AS sp FROM chosen WHERE kind <> 'data' GROUP BY ALL),
walk AS (
  SELECT f.feed, f.run_date,
    CASE WHEN sp IS NULL OR first_missing < sp THEN first_missing ELSE sp END AS stop,
    CASE WHEN sp IS NULL OR first_missing < sp THEN 'missing'
         ELSE (SELECT kind FROM chosen c WHERE c.feed = f.feed AND c.run_date = f.run_date AND c.page = sp) END AS stop_kind
  FROM fetches f JOIN holes USING (feed, run_date) LEFT JOIN stops USING (feed, run_date))
"""

FETCH_OUTCOMES_SQL = f"""
WITH {_CHOSEN_SQL}
SELECT w.feed, w.run_date, stop_kind = 'empty' AS ok,
  CAST(CASE WHEN stop_kind = 'empty' THEN stop END AS INTEGER) AS end_page,
  CAST(CASE WHEN stop_kind <> 'empty' THEN stop END AS INTEGER) AS bad_page,
  CASE WHEN stop_kind <> 'empty' THEN stop_kind END AS reason,
  CAST(CASE WHEN stop_kind = 'empty' THEN coalesce(sum(c.n) FILTER (WHERE c.page < stop), 0) ELSE 0 END AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE c.responses > 1 AND c.page <= stop) AS INTEGER) AS retried_pages
FROM walk w LEFT JOIN chosen c ON c.feed = w.feed AND c.run_date = w.run_date
GROUP BY w.feed, w.run_date, stop, stop_kind
"""

PAGE_COUNT_DISCOVERY_SQL = f"""
WITH {_CHOSEN_SQL}
SELECT feed, run_date, CAST(CASE WHEN stop_kind = 'empty' THEN stop - 1 END AS INTEGER) AS data_pages FROM walk
"""
