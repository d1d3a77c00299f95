"""The stored bronze, silver and gold jobs, and the queries that run them.

Each job reads its input from storage and writes its output to storage, so a
rerun of any stage starts from what the previous stage committed:

- `run_bronze` lands one run date's successful fetches as raw snapshot lines.
- `resume_bronze` does the same in feed batches, keeping staged pages, so an
  interrupted landing restarts where it stopped.
- `run_silver` quarantines bad lines, cleans one day and publishes its countries.
- `replay_history` publishes every day in date order, restartable.
- `run_current` upserts one day's versions into the id-keyed current table.
- `run_gold` recounts the stored silver table into a new gold version.
"""

from __future__ import annotations

import datetime as dt
import warnings
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.functions.records import record_to_json
from lakelayers.functions.scalars import date_path
from lakelayers.operators import paging
from lakelayers.operators.aggregates import count_by, gold_counts, order_by_count
from lakelayers.operators.cleaning import PROBLEM, classify_lines, clean, typed_records
from lakelayers.plans.snapshots import clean_by_day
from lakelayers.schema import GOLD_KEYS, LANDING_COLUMNS, RECORD_FIELDS
from lakelayers.sinks import storage
from lakelayers.sources.tables import brewery_pages, silver_breweries, snapshot_lines


#: Staged pages; feed and page name folders, whose types would be guessed otherwise.
_STAGED = "run_date DATE, pos INT, record STRING, response_id BIGINT, feed STRING, page INT"


@dataclass
class BronzeReport:
    run_date: dt.date | str | None
    failed: list[tuple[str, int | None, str | None]] = field(default_factory=list)


@dataclass
class SilverReport:
    run_date: dt.date | str
    bad_lines: int = 0
    null_country: int = 0
    published: bool = False


def _day(pages: DataFrame, run_date) -> DataFrame:
    return pages.where(F.col("run_date") == F.lit(run_date).cast("date"))


def _failed(outcomes: DataFrame) -> list[tuple[str, int | None, str | None]]:
    """Failed fetches of a run: one small row per feed."""
    rows = outcomes.where(~F.col("ok")).select("feed", "bad_page", "reason").collect()
    return [(r.feed, r.bad_page, r.reason) for r in rows]


def run_bronze(pages: DataFrame, root: str, run_date=None) -> BronzeReport:
    """Land one run date, or all: every successful fetch replaces its feed's lines of that day.

    Failed fetches are stored below `failed_fetches`; those of a single day are
    also reported and warned about.
    """
    day = pages if run_date is None else _day(pages, run_date)
    report = BronzeReport(run_date)
    # Small facts per page, so that bodies are read twice only: to judge and to land them.
    chosen = paging.choose_responses(paging.classify_responses(day)).persist()
    outcomes = paging.fetch_outcomes(day, chosen).persist()
    try:
        failed = outcomes.where(~F.col("ok")).select("run_date", "feed", "bad_page", "reason")
        failed.write.mode("overwrite").parquet(f"{root}/failed_fetches/of={run_date or 'all'}")
        if run_date is not None:
            report.failed = _failed(outcomes)
        landed = paging.land_records(day, paging.landed_pages(day, outcomes, chosen))
        storage.write_snapshot(landed, root, outcomes.where("ok"))
    finally:
        outcomes.unpersist()
        chosen.unpersist()
    for feed, page, reason in report.failed:
        warnings.warn(f"fetch of {feed} on {run_date} failed at page {page}: {reason}", stacklevel=2)
    return report


def resume_bronze(pages: DataFrame, root: str, run_date, feeds_per_batch: int = 64) -> BronzeReport:
    """Land one run date in feed batches, skipping pages already staged by an earlier try.

    Pages are staged per (feed, page) under the run's staging folder, with the
    response they came from; each batch commits on its own, so a restart lands
    only what is missing or was answered anew. The day's snapshot is replaced from the staging folder once every batch is in, so the
    previous snapshot stays visible until then.
    """
    spark = pages.sparkSession
    day = _day(pages, run_date)
    staging = f"{root}/_staging/run_date={run_date}"
    outcomes = paging.fetch_outcomes(day).persist()
    try:
        report = BronzeReport(run_date, _failed(outcomes))
        chosen = todo = paging.landed_pages(day, outcomes).persist()
        if storage._exists(spark, staging):
            staged = spark.read.schema(_STAGED).parquet(staging).select("feed", "page", "response_id").distinct()
            todo = todo.join(staged, ["feed", "page", "response_id"], "left_anti")
        todo = todo.persist()
        feeds = sorted(r.feed for r in todo.select("feed").distinct().collect())
        for i in range(0, len(feeds), feeds_per_batch):
            batch = todo.where(F.col("feed").isin(feeds[i : i + feeds_per_batch]))
            landed = paging.land_records(day, batch).join(batch.select("feed", "page", "response_id"), ["feed", "page"])
            landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "feed", "page"
            ).parquet(staging)
        todo.unpersist()
        if storage._exists(spark, staging):
            staged = spark.read.schema(_STAGED).parquet(staging).join(chosen, ["feed", "page", "response_id"], "left_semi")
            storage.write_snapshot(staged.select(*LANDING_COLUMNS), root, outcomes.where("ok"))
        chosen.unpersist()
    finally:
        outcomes.unpersist()
    return report


def run_silver(spark: SparkSession, root: str, run_date, lines: DataFrame | None = None) -> SilverReport:
    """Clean one day's stored raw lines and publish the countries they carry.

    Bad lines go to the quarantine table. The report counts them and the rows
    dropped for a NULL country.
    """
    if lines is None:
        lines = storage.read_snapshot(spark, root, run_date)
    day = lines.where(F.col("ingest_date") == F.lit(run_date).cast("date"))
    if day.isEmpty():
        raise FileNotFoundError(f"no raw snapshot lines for {run_date}")
    report = SilverReport(run_date)
    # The day is parsed once and reused by the quarantine, the publish and the report.
    c = classify_lines(day).persist()
    try:
        # The whole day is replaced, so lines that were corrected since leave the quarantine.
        quarantined(c).write.mode("overwrite").parquet(f"{root}/quarantine/ingest_date={run_date}")
        typed = c.where(F.col(PROBLEM).isNull()).select(*[F.col(f"_parsed.{f}").alias(f) for f in RECORD_FIELDS])
        storage.publish_silver(clean(typed), root)
        # Counts for the run report: two small aggregates over the day's lines.
        report.bad_lines = c.where(F.col(PROBLEM).isNotNull()).count()
        placeless = F.col("country").isNull() & F.col("name").isNotNull() & F.col("brewery_type").isNotNull()
        report.null_country = typed.where(placeless).distinct().count()
        report.published = True
    finally:
        c.unpersist()
    return report


def quarantined(classified: DataFrame, *keep: str) -> DataFrame:
    """Bad lines with `keep`, what identifies them and the reason; copies of one line_id count once."""
    known = [x for x in (*keep, "line_id", "feed", "page", "pos", "landed_at") if x in classified.columns]
    bad = classified.where(F.col(PROBLEM).isNotNull()).select(*known, "record", F.col(PROBLEM).alias("reason"))
    return bad.dropDuplicates(["line_id"]) if "line_id" in known else bad


def run_current(lines: DataFrame, root: str, run_date) -> None:
    """Upsert one day's versions into the id-keyed current table (reapplying a day changes nothing)."""
    from lakelayers.operators.versions import version_candidates

    day = lines.where(F.col("ingest_date") == F.lit(run_date).cast("date"))
    storage.upsert_current(version_candidates(day), root)


def run_gold(spark: SparkSession, root: str) -> str:
    """Bring the counts up to the stored silver table, as a new gold version (empty silver gives empty gold).

    Countries that no run has replaced since the last count keep their counts, and
    their rows aren't read. The first count, or one after a compaction, covers all.
    """
    kept, changed, counted = storage.split_for_gold(spark, root)
    version = storage.write_gold(gold_counts(changed).unionByName(kept), root)
    storage.note_gold(spark, root, version, counted)
    return version


def replay_history(spark: SparkSession, lines: DataFrame, root: str) -> list[dt.date]:
    """Publish every snapshot day in ascending order onto the stored silver table.

    All outstanding days are cleaned and stored in one job, then published one
    after another. Each publish notes its day, so that a restart continues with the
    first day that isn't published. Returns the days published by this call.
    """
    done = storage.silver_facts(spark, root).get("days", [])
    days = sorted(r[0] for r in lines.select("ingest_date").distinct().collect())
    days = [d for d in days if str(d) not in done]
    if not days:
        return []
    stored = storage.write_silver(clean_by_day(lines.where(F.col("ingest_date").isin(days))), root, run="ingest_date")
    for d in days:
        done = [*done, str(d)]
        storage.commit_silver(spark, root, stored.get(f"run_of={d}", {}), days=done)
    return days


def write_day_arrays(rows: DataFrame, days: DataFrame, root: str) -> None:
    """Write each day's records (ingest_date, record) as one JSON array at YYYY/MM/DD/breweries_data.json.

    Rows are streamed into one file per day: a day's rows meet in one task after
    a shuffle on the day and are written line by line ('[', records separated by
    commas, ']'), never gathered into one value. The staged file is then moved
    over the day's file. `days` without records get an empty array.
    """
    spark = rows.sparkSession
    edges = days.select("ingest_date", F.explode(F.array(F.lit(0), F.lit(2))).alias("part"), F.lit(None).cast("string").alias("record"))
    out = rows.select("ingest_date", F.lit(1).alias("part"), "record").unionByName(edges).withColumn("day", F.date_format("ingest_date", "yyyy-MM-dd"))
    follows = F.lag("part").over(Window.partitionBy("day").orderBy("part", "record")) == 1
    line = F.when(F.col("part") == 0, "[").when(F.col("part") == 2, "]").when(follows, F.concat(F.lit(","), "record")).otherwise(F.col("record"))
    staging = f"{root}/_export_staging"
    out.select("day", line.alias("line")).write.mode("overwrite").partitionBy("day").text(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(Path(root).toUri(), conf)
    fs = Path(staging).getFileSystem(conf)
    rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    for d in sorted(r[0] for r in days.collect()):
        parts = [s.getPath() for s in fs.listStatus(Path(f"{staging}/day={d:%Y-%m-%d}")) if s.getPath().getName().startswith("part-")]
        target = Path(f"{root}/{d:%Y/%m/%d}/breweries_data.json")
        fs.mkdirs(target.getParent())
        fc.rename(parts[0], target, rename_opts)


def export_legacy_layout(lines: DataFrame, root: str) -> DataFrame:
    """Write each day's cleaned records as JSON arrays; returns ingest_date, path and records per day."""
    spark = lines.sparkSession
    days = lines.select("ingest_date").distinct()
    write_day_arrays(clean_by_day(lines).select("ingest_date", record_to_json().alias("record")), days, root)
    files = spark.read.text(f"{root}/*/*/*/breweries_data.json").select(
        F.input_file_name().alias("f"), "value"
    )
    found = files.groupBy("f").agg(F.count_if(~F.col("value").isin("[", "]")).alias("records"))
    path = F.regexp_extract("f", r"(\d{4}/\d{2}/\d{2}/breweries_data\.json)$", 1)
    counted = found.select(path.alias("path"), "records")
    return days.select("ingest_date", date_path("ingest_date").alias("_p")).select(
        "ingest_date", F.concat("_p", F.lit("/breweries_data.json")).alias("path")
    ).join(counted, "path", "left").select("ingest_date", "path", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


# DuckDB: each day's cleaned rows, as the silver rules define them.
_CLEAN_BY_DAY_SQL = """
good_lines AS MATERIALIZED (SELECT * FROM snapshot_lines
  WHERE CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END),
raw AS (SELECT DISTINCT ingest_date, {fields} FROM good_lines),
cleaned AS (SELECT ingest_date, {clean} FROM raw
  WHERE name IS NOT NULL AND brewery_type IS NOT NULL AND country IS NOT NULL)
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
_COLS = ", ".join(RECORD_FIELDS)

SILVER_PUBLISH_SQL = f"""
WITH {_CLEAN_BY_DAY_SQL},
run AS (SELECT {_COLS} FROM cleaned WHERE ingest_date = (SELECT max(ingest_date) FROM snapshot_lines))
SELECT {_COLS} FROM silver_breweries WHERE country NOT IN (SELECT country FROM run)
UNION ALL SELECT * FROM run
"""

GOLD_AFTER_PUBLISH_SQL = f"""
WITH {_CLEAN_BY_DAY_SQL},
run AS (SELECT {_COLS} FROM cleaned WHERE ingest_date = (SELECT max(ingest_date) FROM snapshot_lines)),
t AS (SELECT {_COLS} FROM silver_breweries WHERE country NOT IN (SELECT country FROM run)
      UNION ALL SELECT * FROM run)
SELECT country, state, city, brewery_type, count(*) AS brewery_count FROM t GROUP BY ALL
"""

SILVER_REPLAY_HISTORY_SQL = f"""
WITH {_CLEAN_BY_DAY_SQL},
latest AS (SELECT country, max(ingest_date) AS d FROM cleaned GROUP BY country)
SELECT {_COLS} FROM silver_breweries WHERE country NOT IN (SELECT country FROM latest)
UNION ALL
SELECT {", ".join("c." + f for f in RECORD_FIELDS)} FROM cleaned c JOIN latest l ON c.country = l.country AND c.ingest_date = l.d
"""

STALE_COUNTRIES_SQL = f"""
WITH {_CLEAN_BY_DAY_SQL},
latest AS (SELECT country, max(ingest_date) AS d FROM cleaned GROUP BY country),
final AS (
  SELECT country FROM silver_breweries WHERE country NOT IN (SELECT country FROM latest)
  UNION ALL
  SELECT c.country FROM cleaned c JOIN latest l ON c.country = l.country AND c.ingest_date = l.d)
SELECT f.country, l.d AS last_refreshed,
       l.d IS NULL OR l.d < (SELECT max(ingest_date) FROM snapshot_lines) AS stale, count(*) AS rows
FROM final f LEFT JOIN latest l USING (country) GROUP BY f.country, l.d
"""


# --- queries that run the stored jobs ----------------------------------------------------


def _latest_run(pages: DataFrame):
    return pages.select(F.max("run_date")).first()[0]


def _latest_day(lines: DataFrame):
    return lines.select(F.max("ingest_date")).first()[0]


def silver_publish(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    """Publish one day's cleaned rows over the stored silver table; returns the new table."""
    lines = snapshot_lines(spark, base)
    run_date = run_date or _latest_day(lines)
    root = storage.work_dir(spark, "silver_publish")
    storage.load_silver(silver_breweries(spark, base), root)
    run_silver(spark, root, run_date, lines)
    return storage.read_silver(spark, root)


def gold_after_publish(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    """Publish one day into silver, then recount the whole silver table into gold."""
    lines = snapshot_lines(spark, base)
    run_date = run_date or _latest_day(lines)
    root = storage.work_dir(spark, "gold_after_publish")
    storage.load_silver(silver_breweries(spark, base), root)
    run_silver(spark, root, run_date, lines)
    run_gold(spark, root)
    return order_by_count(storage.read_gold(spark, root), "brewery_count", GOLD_KEYS)


def end_to_end(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    """Land one run date's pages, clean and publish them into silver, and recount gold.

    Every stage reads what the previous one stored. If nothing lands, silver is
    left as it was and gold is recounted from it.
    """
    pages = brewery_pages(spark, base)
    run_date = run_date or _latest_run(pages)
    root = storage.work_dir(spark, "end_to_end")
    storage.load_silver(silver_breweries(spark, base), root)
    run_bronze(pages, root, run_date)
    landed = storage.read_snapshot(spark, root, run_date)
    if not landed.isEmpty():
        run_silver(spark, root, run_date, landed)
    run_gold(spark, root)
    return order_by_count(storage.read_gold(spark, root), "brewery_count", GOLD_KEYS)


def bronze_resume(spark: SparkSession, base: str, run_date=None) -> DataFrame:
    """Land one run date through the restartable landing and return the stored snapshot."""
    pages = brewery_pages(spark, base)
    run_date = run_date or _latest_run(pages)
    root = storage.work_dir(spark, "bronze_resume")
    resume_bronze(pages, root, run_date)
    snap = storage.read_snapshot(spark, root, run_date)
    return snap.select("feed", F.col("ingest_date").alias("run_date"), "page", "pos", "record")


def replay_final_table(lines: DataFrame, silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The silver table after publishing every day in order, without replaying day by day.

    Each country ends with the cleaned rows of the latest day that carries it;
    other countries keep their stored rows. Also returns (country, last_refreshed).
    The join keys include the day, so a country holding most rows is spread
    over its days rather than sent to one task.
    """
    cleaned = clean_by_day(lines)
    latest = cleaned.groupBy("country").agg(F.max("ingest_date").alias("last_refreshed"))
    fresh = cleaned.join(
        latest.select("country", F.col("last_refreshed").alias("ingest_date")), ["country", "ingest_date"], "left_semi"
    ).select(*RECORD_FIELDS)
    kept = silver.join(latest.select("country"), "country", "left_anti").select(*RECORD_FIELDS)
    return kept.unionByName(fresh), latest


def silver_replay_history(spark: SparkSession, base: str) -> DataFrame:
    """The silver table after publishing every snapshot day in ascending order."""
    final, _ = replay_final_table(snapshot_lines(spark, base), silver_breweries(spark, base).select(*RECORD_FIELDS))
    return final


def stale_countries(spark: SparkSession, base: str) -> DataFrame:
    """Per country of the replayed table: when it was last refreshed, whether it is stale, its rows."""
    lines = snapshot_lines(spark, base)
    final, latest = replay_final_table(lines, silver_breweries(spark, base).select(*RECORD_FIELDS))
    last_day = F.lit(lines.select(F.max("ingest_date")).first()[0])
    rows = count_by(final, ["country"], "rows")
    out = rows.join(latest, "country", "left")
    stale = F.col("last_refreshed").isNull() | (F.col("last_refreshed") < last_day)
    return out.select("country", "last_refreshed", stale.alias("stale"), "rows")


def legacy_layout_export(spark: SparkSession, base: str) -> DataFrame:
    """Write every day's cleaned records in the dated-folder JSON array layout; report each file."""
    root = storage.work_dir(spark, "legacy_layout_export")
    return export_legacy_layout(snapshot_lines(spark, base), root)


__all__ = [
    "BronzeReport",
    "SilverReport",
    "bronze_resume",
    "end_to_end",
    "export_legacy_layout",
    "gold_after_publish",
    "legacy_layout_export",
    "replay_final_table",
    "replay_history",
    "resume_bronze",
    "run_bronze",
    "run_current",
    "run_gold",
    "run_silver",
    "silver_publish",
    "silver_replay_history",
    "stale_countries",
    "write_day_arrays",
]
