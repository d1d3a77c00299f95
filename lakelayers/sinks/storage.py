"""Stored layout of the three layers, and the writes that keep it safe to rerun.

- Bronze: raw lines in parts by `ingest_date` and `feed`, with one list of current
  parts a day. A landing replaces the feeds that it carries, and a day switches at
  once; a failed feed keeps its earlier landing.
- Silver: cleaned rows in parts by `country`. A run replaces the countries that it
  carries, all at once. An empty country is stored in Spark's default partition and
  read back as '' (a NULL country is never stored).
- Gold: each run writes a new version folder; readers take the newest complete
  one, so a failed run leaves the previous table in place.

Parts and their lists are described in `parts`.
"""

from __future__ import annotations

import datetime as dt
import uuid
import warnings
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakelayers.schema import RECORD_FIELDS, gold_schema, record_schema
from lakelayers.sinks import parts

_LINES = "page INT, pos INT, record STRING, ingest_date DATE, feed STRING"


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run under the session's shared checkpoint folder.

    Uses `spark.checkpoint.dir`; only a local session without one gets a fresh
    local folder (and has it set as its checkpoint folder).
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored runs")
        import tempfile

        base = tempfile.mkdtemp(prefix="lakelayers-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/lakelayers/{name}-{uuid.uuid4().hex}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a stored path is a folder of files rather than one file."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def _complete(spark: SparkSession, path: str) -> list[str]:
    """Folders directly below `path` whose write was committed, oldest first."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    folders = [s.getPath() for s in fs.listStatus(base) if s.isDirectory()]
    return sorted(p.toString() for p in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


# --- bronze -----------------------------------------------------------------


def write_snapshot(landed: DataFrame, root: str, fetches: DataFrame | None = None) -> None:
    """Store landed records (feed, run_date, page, pos, record) as raw snapshot lines.

    Only the feeds present in `landed` are replaced, day by day, and those of
    `fetches` (feed, run_date), which may have no records left. A row without a
    record stands for each of them, so that an emptied feed loses its earlier
    lines; readers skip it.
    """
    out = landed.select(
        F.col("run_date").alias("ingest_date"), "feed", F.col("page").cast("int"), F.col("pos").cast("int"), "record"
    )
    if fetches is not None:
        none = [F.lit(None).cast(t).alias(c) for c, t in (("page", "int"), ("pos", "int"), ("record", "string"))]
        out = out.unionByName(fetches.select(F.col("run_date").alias("ingest_date"), "feed", *none).distinct())
    for day, found in parts.write_parts(out, f"{root}/bronze", "ingest_date", "feed").items():
        parts.commit(landed.sparkSession, f"{root}/bronze", found, scope=day)


def read_snapshot(spark: SparkSession, root: str, run_date: str | dt.date | None = None) -> DataFrame:
    """Stored raw lines: ingest_date, feed, page, pos, record (one day when given)."""
    path = f"{root}/bronze"
    days = parts.scopes(spark, path) if run_date is None else [f"ingest_date={run_date}"]
    lines = parts.read_parts(spark, path, _LINES, [parts.current(spark, path, day) for day in days])
    return lines.where(F.col("record").isNotNull()).select("ingest_date", "feed", "page", "pos", "record")


def _latest_parts(spark: SparkSession, root: str, until: dt.date) -> dict[str, tuple[str, parts.Commit]]:
    """By feed folder, the newest day up to `until` on which the feed landed, and that day's commit."""
    found = {}
    for day in parts.scopes(spark, f"{root}/bronze"):  # in order
        if day <= f"ingest_date={until}":
            listed = parts.current(spark, f"{root}/bronze", day)
            found |= {feed: (day, listed) for feed in listed.parts}
    return found


def latest_snapshots(spark: SparkSession, root: str, until: dt.date) -> dict[str, dt.date]:
    """The date of each feed's latest landed snapshot up to `until`, from the lists of parts alone."""
    unescape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    latest = _latest_parts(spark, root, until)
    return {unescape(feed.split("=", 1)[1]): dt.date.fromisoformat(day.split("=", 1)[1]) for feed, (day, _) in latest.items()}


def read_latest_snapshots(spark: SparkSession, root: str, until: dt.date) -> DataFrame:
    """The raw lines of each feed's latest landed snapshot up to `until`; no other files are opened."""
    chosen: dict[str, parts.Commit] = {}
    for feed, (day, listed) in _latest_parts(spark, root, until).items():
        mine = chosen.setdefault(day, parts.Commit({}, listed.sizes, {}))
        mine.parts[feed] = listed.parts[feed]
    lines = parts.read_parts(spark, f"{root}/bronze", _LINES, list(chosen.values()))
    return lines.where(F.col("record").isNotNull()).select("ingest_date", "feed", "page", "pos", "record")


# --- silver -----------------------------------------------------------------


def write_silver(rows: DataFrame, root: str, key: str = "country", run: str | None = None) -> dict[str, dict[str, str]]:
    """Store cleaned rows without publishing them yet; rows with a NULL key are left out.

    The column `run` tells runs apart that are stored together. Returns the parts
    of each, under `run_of=<value>`, for `commit_silver`.
    """
    of = F.lit("one") if run is None else F.col(run).cast("string")
    rows = rows.where(F.col(key).isNotNull()).select(*RECORD_FIELDS, of.alias("run_of"))
    return parts.write_parts(rows, f"{root}/silver", "run_of", key)


def commit_silver(spark: SparkSession, root: str, found: dict[str, str], **facts: Any) -> None:
    """Publish stored parts, noting facts about the run."""
    parts.commit(spark, f"{root}/silver", found, **facts)


def silver_facts(spark: SparkSession, root: str) -> dict[str, Any]:
    """What the runs that made the current silver table noted."""
    found = parts.current(spark, f"{root}/silver")
    return found.facts if found else {}


def publish_silver(cleaned: DataFrame, root: str, key: str = "country") -> None:
    """Replace the rows of every `key` value present in `cleaned`; others stay.

    All keys of a run switch together, and a failed run changes nothing. Rows with
    a NULL key are not stored.
    """
    commit_silver(cleaned.sparkSession, root, write_silver(cleaned, root, key).get("run_of=one", {}))


def read_silver(spark: SparkSession, root: str, key: str = "country") -> DataFrame:
    """The stored silver table in field order; '' keys restored; empty with a warning if missing."""
    found = parts.current(spark, f"{root}/silver")
    if found is None:
        warnings.warn(f"silver table at {root}/silver is missing; reading it as empty", stacklevel=2)
    stored = parts.read_parts(spark, f"{root}/silver", record_schema(), [found])
    # '' lives in the default partition, which is read back as NULL.
    return stored.withColumn(key, F.coalesce(F.col(key), F.lit(""))).select(*RECORD_FIELDS)


def slice_silver(spark: SparkSession, root: str, value: str, key: str = "country") -> DataFrame:
    """The stored rows of one key value, reading only that value's folders."""
    stored = parts.read_parts(spark, f"{root}/silver", record_schema(), [parts.current(spark, f"{root}/silver")])
    stored = stored.where(F.col(key).isNull() if value == "" else F.col(key) == F.lit(value))
    return stored.withColumn(key, F.lit(value)).select(*RECORD_FIELDS)


def load_silver(table: DataFrame, root: str, key: str = "country") -> None:
    """Store a whole table as the initial silver table (every key partition written)."""
    publish_silver(table, root, key)


def compact_silver(spark: SparkSession, root: str, key: str = "country") -> None:
    """Store the current table anew in one run folder, so that all earlier ones can be removed."""
    load_silver(read_silver(spark, root, key), root, key)


# --- gold -------------------------------------------------------------------


def write_version(table: DataFrame, path: str) -> str:
    """Store a whole table as a new version below `path`; it becomes current only once complete."""
    version = f"{path}/version={parts.version()}"
    table.write.parquet(version)
    return version


def read_version(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest complete version below `path` (empty when none exists)."""
    done = _complete(spark, path)
    return spark.read.schema(schema).parquet(done[-1]) if done else spark.createDataFrame([], schema)


def write_gold(counts: DataFrame, root: str) -> str:
    """Store counts as the new gold table."""
    return write_version(counts, f"{root}/gold")


def read_gold(spark: SparkSession, root: str) -> DataFrame:
    """The current gold table."""
    return read_version(spark, f"{root}/gold", gold_schema())


def split_for_gold(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, dict[str, str]]:
    """The counts that still hold, the silver rows of all countries replaced since, and the silver parts that both cover."""
    silver, basis = parts.current(spark, f"{root}/silver"), parts.current(spark, f"{root}/gold_basis")
    none = spark.createDataFrame([], gold_schema())
    if not silver:
        return none, read_silver(spark, root), {}
    same = {name for name, place in basis.facts["silver"].items() if silver.parts.get(name) == place} if basis else set()
    unescape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    values = [unescape(name.split("=", 1)[1]) for name in same]
    values = ["" if v == "__HIVE_DEFAULT_PARTITION__" else v for v in values]
    # The counts are those that were noted, even if a later count stopped before its note.
    kept = spark.read.schema(gold_schema()).parquet(f"{root}/gold/{basis.facts['gold']}").where(F.col("country").isin(values)) if same else none
    changed = parts.read_parts(spark, f"{root}/silver", record_schema(), [silver], set(silver.parts) - same)
    return kept, changed.withColumn("country", F.coalesce("country", F.lit(""))).select(*RECORD_FIELDS), silver.parts


def note_gold(spark: SparkSession, root: str, version: str, counted: dict[str, str]) -> None:
    """Note which silver parts a gold version counts."""
    if counted:
        parts.commit(spark, f"{root}/gold_basis", {}, silver=counted, gold=version.rsplit("/", 1)[1])


# --- current directory (upsert by id) ------------------------------------------


def _merge_versions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("bucket", "id").agg(
        F.max_by("v", "k").alias("v"),
        F.max("k").alias("k"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def upsert_current(versions: DataFrame, root: str, buckets: int = 64) -> None:
    """Merge per-id versions into the current table, rewriting only the buckets they touch.

    `versions` holds id, v (the version struct), k (struct of ingest_date and
    line_id ordering versions), first_seen and last_seen. The table is split by a
    hash of id into `buckets`; an existing table keeps the number it began with.
    The version with the largest k wins and the seen-span widens. Merging is a
    maximum, so applying the same versions again, or days out of order, gives the
    same table.
    """
    spark, path = versions.sparkSession, f"{root}/current"
    before = parts.current(spark, path)
    buckets = before.facts["buckets"] if before else buckets
    rows = incoming = versions.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))
    if before:
        touched = {f"bucket={r[0]}" for r in incoming.select("bucket").distinct().collect()}
        rows = parts.read_parts(spark, path, incoming.schema, [before], touched).select(*incoming.columns).unionByName(incoming)
    found = parts.write_parts(_merge_versions(rows).withColumn("run_of", F.lit("one")), path, "run_of", "bucket")
    parts.commit(spark, path, found.get("run_of=one", {}), buckets=buckets)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current table: one row per id with its version and first/last day seen."""
    from lakelayers.schema import VERSION_FIELDS

    version = ", ".join(f"{f}: STRING" for f in VERSION_FIELDS)
    t = parts.read_parts(spark, f"{root}/current", f"id STRING, v STRUCT<{version}>, first_seen DATE, last_seen DATE", [parts.current(spark, f"{root}/current")])
    return t.select("id", *[F.col(f"v.{f}").alias(f) for f in VERSION_FIELDS], "first_seen", "last_seen")
