"""Taking over an archive of dated JSON-array snapshots (YYYY/MM/DD/breweries_data.json)."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.operators.cleaning import clean, typed_records
from lakelayers.schema import RECORD_FIELDS
from lakelayers.sources.json_arrays import read_arrays

FILE = "breweries_data.json"

# Each day is cleaned and stored in this many shares, so that no task holds a whole day.
SHARES = 16


def _day_of(path: Column) -> Column:
    """The date of the folders that a file lies in, from its path alone; NULL if they name none."""
    return F.try_to_date(F.regexp_extract(path, r"(\d{4}/\d{2}/\d{2})/[^/]+$", 1), "yyyy/MM/dd")


def empty_files(spark: SparkSession, archive: str, name: str = FILE) -> list[str]:
    """Paths of files without a byte, which Spark's scans pass over. There is one file a day at most."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{archive}/*/*/*/{name}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [f.getPath().toString() for f in found or [] if f.getLen() == 0]


def import_archive(spark: SparkSession, archive: str, root: str) -> DataFrame:
    """Clean every day of an archive and store the rows by day; returns them.

    Files that can't be read, or lie in no dated folder, are stored below
    `unreadable` and counted in a warning; the other days keep their rows.
    """
    records, broken = read_arrays(spark, archive, FILE)
    empty = spark.createDataFrame([(p,) for p in empty_files(spark, archive)], "path STRING")
    undated = records.where(_day_of(F.col("path")).isNull()).select("path")
    broken.union(undated).union(empty).distinct().write.parquet(f"{root}/unreadable")
    bad = spark.read.schema("path STRING").parquet(f"{root}/unreadable")
    if n := bad.count():
        warnings.warn(f"{n} archive files are unreadable, such as {bad.first()['path']}; all are listed in {root}/unreadable", stacklevel=2)
    lines = records.select(_day_of(F.col("path")).alias("ingest_date"), "record").where("ingest_date IS NOT NULL")
    # Equal records of a day fall into one share, so a single shuffle serves their removal and the files by day.
    share = F.pmod(F.xxhash64(*RECORD_FIELDS), F.lit(SHARES)).alias("_share")
    rows = typed_records(lines, ["ingest_date"]).select("*", share).repartition("ingest_date", "_share")
    rows = clean(rows, by=["ingest_date", "_share"]).drop("_share")
    rows.write.partitionBy("ingest_date").parquet(f"{root}/days")
    return spark.read.schema(rows.schema).parquet(f"{root}/days").select(*rows.columns)
