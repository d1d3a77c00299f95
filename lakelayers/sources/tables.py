"""Reading the directory's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One named table under `base`; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(table_path(base, name))


def brewery_pages(spark: SparkSession, base: str) -> DataFrame:
    """Recorded responses of the paged directory API."""
    return read_table(spark, base, "brewery_pages")


def snapshot_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw JSON lines landed by the daily runs."""
    return read_table(spark, base, "snapshot_lines")


def silver_breweries(spark: SparkSession, base: str) -> DataFrame:
    """The stored cleaned table, 16 string columns."""
    return read_table(spark, base, "silver_breweries")
