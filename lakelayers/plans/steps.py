"""Single-operator queries: each runs one step of the layers over the given tables.

They expose the building blocks (scans, sinks, filters, scalar rules,
aggregates, unions) on their own, so each can be checked and timed apart from
the jobs that chain them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.records import array_elements
from lakelayers.functions.scalars import date_path, digits_only, http_url_or_null, trim_spaces
from lakelayers.operators.aggregates import count_by, distinct_keys as keys_of, gold_counts, union_all
from lakelayers.operators.cleaning import dedup, normalize, require, typed_records
from lakelayers.plans.layers import run_bronze, run_gold
from lakelayers.plans.snapshots import clean_by_day, clean_day, day_lines
from lakelayers.schema import GOLD_KEYS, RECORD_FIELDS
from lakelayers.sinks import storage
from lakelayers.sources.tables import brewery_pages, silver_breweries, snapshot_lines


def _records(spark: SparkSession, base: str) -> DataFrame:
    return typed_records(snapshot_lines(spark, base), ["line_id"])


def snapshot_scan(spark: SparkSession, base: str) -> DataFrame:
    """Store the landed lines as dated raw snapshots, then read the latest day back."""
    lines = snapshot_lines(spark, base)
    root = storage.work_dir(spark, "snapshot_scan")
    landed = lines.select("feed", F.col("ingest_date").alias("run_date"), F.shiftright("line_id", 31).cast("int").alias("page"),
                          F.col("line_id").bitwiseAND(2**31 - 1).cast("int").alias("pos"), "record")
    storage.write_snapshot(landed, root)
    day = lines.select(F.max("ingest_date")).first()[0]
    return storage.read_snapshot(spark, root, day).select("ingest_date", "feed", "record")


def apply_schema(spark: SparkSession, base: str) -> DataFrame:
    """Every good landed line bound to the 16-field schema (repeats kept)."""
    return _records(spark, base)


def parquet_scan(spark: SparkSession, base: str) -> DataFrame:
    """Store the silver table split by country, then read it back with the fixed schema."""
    root = storage.work_dir(spark, "parquet_scan")
    storage.load_silver(silver_breweries(spark, base), root)
    return storage.read_silver(spark, root)


def snapshot_sink(spark: SparkSession, base: str) -> DataFrame:
    """Land every successful fetch and read the stored raw snapshot back."""
    root = storage.work_dir(spark, "snapshot_sink")
    run_bronze(brewery_pages(spark, base), root)
    return storage.read_snapshot(spark, root).select("feed", F.col("ingest_date").alias("run_date"), "page", "pos", "record")


def partitioned_sink(spark: SparkSession, base: str) -> DataFrame:
    """Publish the latest day's cleaned rows into a country-split table and read it back."""
    root = storage.work_dir(spark, "partitioned_sink")
    storage.publish_silver(clean_day(day_lines(snapshot_lines(spark, base), None)), root)
    return storage.read_silver(spark, root)


def aggregate_sink(spark: SparkSession, base: str) -> DataFrame:
    """Store the gold counts of the silver table as a new version and read the current one."""
    root = storage.work_dir(spark, "aggregate_sink")
    storage.load_silver(silver_breweries(spark, base), root)
    run_gold(spark, root)
    return storage.read_gold(spark, root)


def require_name(spark: SparkSession, base: str) -> DataFrame:
    """Parsed records with a name ('' passes)."""
    return require(_records(spark, base), ["name"])


def require_type(spark: SparkSession, base: str) -> DataFrame:
    """Parsed records with a brewery type (any value, 'closed' included)."""
    return require(_records(spark, base), ["brewery_type"])


def partition_slice(spark: SparkSession, base: str) -> DataFrame:
    """The stored rows of the busiest country, read from its directory alone."""
    silver = silver_breweries(spark, base)
    busiest = silver.groupBy("country").count().orderBy(F.col("count").desc(), "country").first()["country"]
    root = storage.work_dir(spark, "partition_slice")
    storage.load_silver(silver, root)
    return storage.slice_silver(spark, root, busiest)


def normalize_columns(spark: SparkSession, base: str) -> DataFrame:
    """Parsed records with phone, postal code and web address normalised, other columns as they are."""
    return normalize(_records(spark, base))


def project_columns(spark: SparkSession, base: str) -> DataFrame:
    """The partition key of every parsed record."""
    return _records(spark, base).select("line_id", "country")


def digits_only_phones(spark: SparkSession, base: str) -> DataFrame:
    """Each parsed record's phone and its ASCII digits."""
    return _records(spark, base).select("line_id", "phone", digits_only("phone").alias("digits"))


def trimmed_postal_codes(spark: SparkSession, base: str) -> DataFrame:
    """Each parsed record's postal code without edge U+0020."""
    return _records(spark, base).select("line_id", "postal_code", trim_spaces("postal_code").alias("trimmed"))


def http_urls(spark: SparkSession, base: str) -> DataFrame:
    """Each parsed record's web address, kept only when it is http:// or https://."""
    return _records(spark, base).select("line_id", "website_url", http_url_or_null("website_url").alias("kept"))


def date_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Each snapshot day and its dated folder."""
    days = snapshot_lines(spark, base).select("ingest_date").distinct()
    return days.select("ingest_date", date_path("ingest_date").alias("path"))


def json_records(spark: SparkSession, base: str) -> DataFrame:
    """Every element of every status-200 JSON-array page body, as JSON text with its place."""
    pages = brewery_pages(spark, base).where(F.col("status") == 200).dropDuplicates(["response_id"])
    return pages.select(
        "response_id", F.posexplode(array_elements(F.col("body"))).alias("pos", "record")
    ).select("response_id", (F.col("pos") + 1).alias("pos"), "record")


def dedup_rows(spark: SparkSession, base: str) -> DataFrame:
    """Parsed records with exact 16-field copies removed (NULL equals NULL)."""
    return dedup(_records(spark, base).select(*RECORD_FIELDS))


def distinct_countries(spark: SparkSession, base: str) -> DataFrame:
    """The countries left after cleaning the latest day (NULL included before the sink drops it)."""
    lines = day_lines(snapshot_lines(spark, base), None)
    recs = typed_records(lines).select(*RECORD_FIELDS)
    return keys_of(normalize(require(dedup(recs), ["name", "brewery_type"])), "country")


def count_by_location(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows per (country, state, city, brewery_type), unordered."""
    return count_by(silver_breweries(spark, base), GOLD_KEYS)


def order_by_count(spark: SparkSession, base: str) -> DataFrame:
    """The location counts in a total order: count descending, keys ascending, NULLs last."""
    return gold_counts(silver_breweries(spark, base).select(*RECORD_FIELDS))


def union_pages(spark: SparkSession, base: str) -> DataFrame:
    """The records of every successful fetch's pages appended, repeats kept: landed once, then read as one table."""
    root = storage.work_dir(spark, "union_pages")
    run_bronze(brewery_pages(spark, base), root)
    return storage.read_snapshot(spark, root).select("feed", F.col("ingest_date").alias("run_date"), "page", "pos", "record")


def union_by_name(spark: SparkSession, base: str) -> DataFrame:
    """The stored silver rows followed by every day's cleaned rows, columns aligned by name."""
    cleaned = clean_by_day(snapshot_lines(spark, base)).select(*reversed(RECORD_FIELDS))
    return union_all(silver_breweries(spark, base).select(*RECORD_FIELDS), cleaned)


def repartition_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows clustered by country (rebalanced, so a dominant country spans several tasks)."""
    return silver_breweries(spark, base).select(*RECORD_FIELDS).hint("rebalance", "country")


# Reference SQL (DuckDB) ---------------------------------------------------------------------

_GOOD = "CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END"
_FIELDS = ", ".join(f"record->>'$.{f}' AS {f}" for f in RECORD_FIELDS)
_RECORDS = f"good AS MATERIALIZED (SELECT * FROM snapshot_lines WHERE {_GOOD}), recs AS (SELECT line_id, {_FIELDS} FROM good)"
_COLS = ", ".join(RECORD_FIELDS)

APPLY_SCHEMA_SQL = f"WITH {_RECORDS} SELECT * FROM recs"
PARQUET_SCAN_SQL = f"SELECT {_COLS} FROM silver_breweries"
REQUIRE_NAME_SQL = f"WITH {_RECORDS} SELECT * FROM recs WHERE name IS NOT NULL"
REQUIRE_TYPE_SQL = f"WITH {_RECORDS} SELECT * FROM recs WHERE brewery_type IS NOT NULL"
PARTITION_SLICE_SQL = f"""SELECT {_COLS} FROM silver_breweries WHERE country = (
  SELECT country FROM silver_breweries GROUP BY country ORDER BY count(*) DESC, country LIMIT 1)"""
NORMALIZE_COLUMNS_SQL = f"""WITH {_RECORDS}
SELECT * REPLACE (regexp_replace(phone, '[^0-9]', '', 'g') AS phone, trim(postal_code, ' ') AS postal_code,
  CASE WHEN starts_with(website_url, 'http://') OR starts_with(website_url, 'https://') THEN website_url END AS website_url)
FROM recs"""
PROJECT_COLUMNS_SQL = f"WITH {_RECORDS} SELECT line_id, country FROM recs"
DIGITS_ONLY_PHONES_SQL = f"WITH {_RECORDS} SELECT line_id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM recs"
TRIMMED_POSTAL_CODES_SQL = f"WITH {_RECORDS} SELECT line_id, postal_code, trim(postal_code, ' ') AS trimmed FROM recs"
HTTP_URLS_SQL = f"""WITH {_RECORDS} SELECT line_id, website_url,
  CASE WHEN starts_with(website_url, 'http://') OR starts_with(website_url, 'https://') THEN website_url END AS kept FROM recs"""
DATE_PARTITIONS_SQL = "SELECT DISTINCT ingest_date, strftime(ingest_date, '%Y/%m/%d') AS path FROM snapshot_lines"
DEDUP_ROWS_SQL = f"WITH {_RECORDS} SELECT DISTINCT {_COLS} FROM recs"
COUNT_BY_LOCATION_SQL = """SELECT country, state, city, brewery_type, count(*) AS brewery_count
FROM silver_breweries GROUP BY ALL"""
ORDER_BY_COUNT_SQL = """SELECT country, state, city, brewery_type, count(*) AS brewery_count
FROM silver_breweries GROUP BY ALL
ORDER BY brewery_count DESC, country NULLS LAST, state NULLS LAST, city NULLS LAST, brewery_type NULLS LAST"""
REPARTITION_BY_KEY_SQL = f"SELECT {_COLS} FROM silver_breweries"

_LATEST = "(SELECT max(ingest_date) FROM snapshot_lines)"
_CLEAN_LATEST = f"""
good_day AS MATERIALIZED (SELECT * FROM snapshot_lines WHERE {_GOOD}),
raw_day AS (SELECT DISTINCT {_FIELDS} FROM good_day WHERE ingest_date = {_LATEST}),
kept_day AS (SELECT * REPLACE (regexp_replace(phone, '[^0-9]', '', 'g') AS phone, trim(postal_code, ' ') AS postal_code,
  CASE WHEN starts_with(website_url, 'http://') OR starts_with(website_url, 'https://') THEN website_url END AS website_url)
  FROM raw_day WHERE name IS NOT NULL AND brewery_type IS NOT NULL)
"""

SNAPSHOT_SCAN_SQL = f"SELECT ingest_date, feed, record FROM snapshot_lines WHERE ingest_date = {_LATEST}"
AGGREGATE_SINK_SQL = COUNT_BY_LOCATION_SQL
PARTITIONED_SINK_SQL = f"WITH {_CLEAN_LATEST} SELECT {_COLS} FROM kept_day WHERE country IS NOT NULL"
DISTINCT_COUNTRIES_SQL = f"WITH {_CLEAN_LATEST} SELECT DISTINCT country FROM kept_day"
UNION_BY_NAME_SQL = f"""WITH good AS MATERIALIZED (SELECT * FROM snapshot_lines WHERE {_GOOD}),
raw AS (SELECT DISTINCT ingest_date, {_FIELDS} FROM good),
kept AS (SELECT * REPLACE (regexp_replace(phone, '[^0-9]', '', 'g') AS phone, trim(postal_code, ' ') AS postal_code,
  CASE WHEN starts_with(website_url, 'http://') OR starts_with(website_url, 'https://') THEN website_url END AS website_url)
  FROM raw WHERE name IS NOT NULL AND brewery_type IS NOT NULL AND country IS NOT NULL)
SELECT {_COLS} FROM silver_breweries UNION ALL SELECT {_COLS} FROM kept"""
