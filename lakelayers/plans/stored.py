"""Queries that run a stored job over the given tables and return what it stored.

Each call works in a new folder below the session's checkpoint folder.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.operators.aggregates import order_by_count
from lakelayers.operators.cleaning import classify_lines
from lakelayers.operators.versions import day_versions, merge_by_id, version_candidates
from lakelayers.plans import layers
from lakelayers.plans.snapshots import day_lines
from lakelayers.schema import GOLD_KEYS, RECORD_FIELDS, record_schema
from lakelayers.sinks import storage
from lakelayers.sources.tables import brewery_pages, silver_breweries, snapshot_lines, table_path


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_snapshot(spark, root).select("feed", F.col("ingest_date").alias("run_date"), "page", "pos", "record")


def land_day(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    """Land one run date's successful fetches (the latest by default) as its raw snapshot."""
    pages = brewery_pages(spark, base)
    root = storage.work_dir(spark, "land-day")
    layers.run_bronze(pages, root, run_date or pages.select(F.max("run_date")).first()[0])
    return _landed(spark, root)


def land_history(spark: SparkSession, base: str) -> DataFrame:
    """Land the successful fetches of every run date, one raw snapshot per date."""
    root = storage.work_dir(spark, "land-history")
    layers.run_bronze(brewery_pages(spark, base), root)
    return _landed(spark, root)


def clean_day(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    """Clean one day's lines (the latest by default) into an empty silver table, bad lines apart.

    Warns about rows dropped for want of a country; fails if the day has no lines.
    """
    lines = snapshot_lines(spark, base)
    run_date = run_date or lines.select(F.max("ingest_date")).first()[0]
    root = storage.work_dir(spark, "clean-day")
    report = layers.run_silver(spark, root, run_date, lines)
    if report.null_country:
        warnings.warn(f"{report.null_country} rows of {run_date} have no country and were dropped", stacklevel=2)
    return storage.read_silver(spark, root)


def quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Store every landed line that is not one JSON object, split by day, with the reason."""
    lines = snapshot_lines(spark, base)
    path = storage.work_dir(spark, "quarantine")
    # Lines are judged before copies are removed, so good ones never cross the shuffle.
    bad = layers.quarantined(classify_lines(lines), "ingest_date")
    bad.write.partitionBy("ingest_date").parquet(path)
    return spark.read.schema(bad.schema).parquet(path).select("line_id", "ingest_date", "feed", "landed_at", "record", "reason")


def replay(spark: SparkSession, base: str) -> DataFrame:
    """Publish every snapshot day, oldest first, onto the stored silver table."""
    root = storage.work_dir(spark, "replay")
    storage.load_silver(silver_breweries(spark, base), root)
    layers.replay_history(spark, snapshot_lines(spark, base), root)
    return storage.read_silver(spark, root)


def count_locations(spark: SparkSession, base: str) -> DataFrame:
    """Store the silver table's counts by location and type as the gold table, and rank them.

    A missing silver table gives an empty gold table and a warning.
    """
    root = storage.work_dir(spark, "count-locations")
    path = table_path(base, "silver_breweries")
    if storage._exists(spark, path):
        silver = silver_breweries(spark, base)
    else:
        warnings.warn(f"silver table {path} is missing; counting it as empty", stacklevel=2)
        silver = spark.createDataFrame([], record_schema())
    storage.write_gold(layers.count_by(silver, GOLD_KEYS), root)
    return order_by_count(storage.read_gold(spark, root), "brewery_count", GOLD_KEYS)


def country_slice(spark: SparkSession, base: str, country: str | None = None) -> DataFrame:
    """Store silver split by country and read one country's files (by default the country with most rows)."""
    silver = silver_breweries(spark, base)
    if country is None:
        country = silver.groupBy("country").count().orderBy(F.col("count").desc(), "country").first()["country"]
    root = storage.work_dir(spark, "country-slice")
    storage.load_silver(silver, root)
    return storage.slice_silver(spark, root, country)


def current_directory(spark: SparkSession, base: str) -> DataFrame:
    """Load every day's versions into the table keyed by id; later days are added with `layers.run_current`."""
    root = storage.work_dir(spark, "current-directory")
    storage.upsert_current(version_candidates(snapshot_lines(spark, base)), root)
    return storage.read_current(spark, root)


def upsert_by_id(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    """Merge one day's versions (the latest day by default) into the stored silver table by id."""
    path = storage.work_dir(spark, "upsert-by-id")
    storage.write_version(silver_breweries(spark, base).select(*RECORD_FIELDS), path)
    merge_day(spark, path, day_lines(snapshot_lines(spark, base), run_date))
    return storage.read_version(spark, path, record_schema())


def merge_day(spark: SparkSession, path: str, day: DataFrame) -> None:
    """Replace the rows of all ids that a day's lines carry; merging a day again gives the same table."""
    storage.write_version(merge_by_id(storage.read_version(spark, path, record_schema()), day_versions(day)), path)
