"""From API addresses to gold counts in one call, and runs that outlast a failed fetch."""

from __future__ import annotations

import datetime as dt
import warnings
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.plans import layers
from lakelayers.plans.fetching import _CHOSEN_SQL
from lakelayers.schema import RECORD_FIELDS
from lakelayers.sinks import storage
from lakelayers.sources.paged_api import read_responses
from lakelayers.sources.tables import brewery_pages, silver_breweries, snapshot_lines


@dataclass
class LiveReport:
    run_date: dt.date
    #: Feeds that landed nothing, with their first bad page and the reason.
    failed: list[tuple[str, int | None, str | None]] = field(default_factory=list)
    #: Feeds taken from an older snapshot, with its date.
    fallen_back: dict[str, dt.date] = field(default_factory=dict)


def fetch_feeds(spark: SparkSession, feeds: dict[str, str], root: str, run_date: dt.date, **settings) -> DataFrame:
    """Fetch every page of the feeds once and store the responses below `responses`; settings as for `read_responses`."""
    fetched = read_responses(spark, feeds, **settings).withColumns({"response_id": F.monotonically_increasing_id(), "run_date": F.lit(run_date)})
    fetched = fetched.hint("rebalance")  # many small answers, few files
    return storage.read_version(spark, storage.write_version(fetched, f"{root}/responses/run_date={run_date}").rsplit("/", 1)[0], fetched.schema)


def run_live(spark: SparkSession, feeds: dict[str, str], root: str, run_date: dt.date | None = None, **settings) -> LiveReport:
    """Fetch, land, clean, publish and count in one call, today by default.

    `feeds` maps the names of endpoints to their addresses. A failed feed lands
    nothing and is reported and warned about; the others go on. The day's raw
    records are also written as one JSON array at YYYY/MM/DD/breweries_data.json.
    If nothing lands, silver stays as it was and gold is counted from it.
    """
    run_date = run_date or dt.date.today()
    report = layers.run_bronze(fetch_feeds(spark, feeds, root, run_date, **settings), root, run_date)
    landed = storage.read_snapshot(spark, root, run_date)
    layers.write_day_arrays(landed.select("ingest_date", "record"), spark.createDataFrame([(run_date,)], "ingest_date DATE"), root)
    _publish(spark, root, run_date, landed)
    return LiveReport(run_date, report.failed)


def run_carried(pages: DataFrame, root: str, run_date: dt.date) -> LiveReport:
    """Land one day's recorded pages, then publish and count every feed's latest complete snapshot.

    A feed whose fetch fails, or that wasn't fetched, keeps its newest landed
    snapshot up to `run_date`, so its breweries stay in silver and gold. Such feeds
    are reported with that snapshot's date.
    """
    spark = pages.sparkSession
    report = LiveReport(run_date, layers.run_bronze(pages, root, run_date).failed)
    days = storage.latest_snapshots(spark, root, run_date)
    report.fallen_back = {feed: day for feed, day in days.items() if day < run_date}
    if report.fallen_back:
        oldest = min(report.fallen_back, key=report.fallen_back.get)
        warnings.warn(f"{len(report.fallen_back)} feeds of {run_date} fall back on older snapshots, {oldest} on that of {report.fallen_back[oldest]}", stacklevel=2)
    lines = storage.read_latest_snapshots(spark, root, run_date)
    _publish(spark, root, run_date, lines.withColumn("ingest_date", F.lit(run_date)))
    return report


def _publish(spark: SparkSession, root: str, run_date: dt.date, lines: DataFrame) -> None:
    if not lines.isEmpty():
        layers.run_silver(spark, root, run_date, lines)
    layers.run_gold(spark, root)


def carry_forward_runs(spark: SparkSession, base: str) -> DataFrame:
    """The gold counts after each recorded day, run from every feed's latest complete snapshot.

    Earlier snapshots are the landed lines; the first run starts from the stored silver table.
    """
    pages, lines = brewery_pages(spark, base), snapshot_lines(spark, base)
    root = storage.work_dir(spark, "carry-forward-runs")
    storage.load_silver(silver_breweries(spark, base), root)
    none = F.lit(None).cast("int")
    storage.write_snapshot(lines.select("feed", F.col("ingest_date").alias("run_date"), none.alias("page"), none.alias("pos"), "record"), root)
    counts = [storage.read_gold(spark, root).select(F.lit(None).cast("date").alias("run_date"), "*")]
    for (day,) in pages.select("run_date").distinct().orderBy("run_date").collect():
        run_carried(pages, root, day)
        counts.append(storage.read_gold(spark, root).select(F.lit(day).alias("run_date"), "*"))
    return reduce(DataFrame.unionByName, counts)


CARRY_FORWARD_RUNS_SQL = f"""
WITH {_CHOSEN_SQL},
last_body AS (SELECT feed, run_date, page, arg_max(body, (requested_at, response_id)) AS body FROM brewery_pages GROUP BY ALL),
fetched AS (SELECT feed, run_date, stop FROM walk WHERE stop_kind = 'empty'),
landed AS (
  SELECT feed, run_date AS day, CAST(unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS VARCHAR) AS line
  FROM last_body JOIN fetched USING (feed, run_date) WHERE page < stop
  UNION ALL
  SELECT feed, ingest_date, record FROM snapshot_lines l
  WHERE NOT EXISTS (SELECT 1 FROM fetched f WHERE f.feed = l.feed AND f.run_date = l.ingest_date)),
snapshots AS (SELECT feed, run_date AS day FROM fetched UNION SELECT feed, ingest_date FROM snapshot_lines),
runs AS (SELECT DISTINCT run_date FROM brewery_pages),
newest AS (SELECT run_date, feed, max(day) AS day FROM runs JOIN snapshots ON day <= run_date GROUP BY ALL),
good AS MATERIALIZED (
  SELECT run_date, line FROM newest JOIN landed USING (feed, day)
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END),
raw AS (SELECT DISTINCT run_date, {", ".join(f"line->>'$.{f}' AS {f}" for f in RECORD_FIELDS)} FROM good),
cleaned AS (SELECT * FROM raw WHERE name IS NOT NULL AND brewery_type IS NOT NULL AND country IS NOT NULL),
latest AS (SELECT r.run_date, country, max(c.run_date) AS day FROM runs r JOIN cleaned c ON c.run_date <= r.run_date GROUP BY ALL),
stored AS (
  SELECT run_date, country, state, city, brewery_type FROM runs CROSS JOIN silver_breweries s
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.run_date = runs.run_date AND l.country = s.country)
  UNION ALL
  SELECT l.run_date, c.country, state, city, brewery_type FROM latest l JOIN cleaned c ON c.country = l.country AND c.run_date = l.day)
SELECT run_date, country, state, city, brewery_type, count(*) AS brewery_count FROM stored GROUP BY ALL
"""
