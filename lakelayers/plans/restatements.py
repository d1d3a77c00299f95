"""Keeping snapshot days right when lines of theirs land late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.operators.aggregates import count_by
from lakelayers.operators.cleaning import normalize, require, typed_records
from lakelayers.schema import GOLD_KEYS, RECORD_FIELDS
from lakelayers.sinks import storage
from lakelayers.sources.tables import snapshot_lines

_REPLACE = {"partitionOverwriteMode": "dynamic"}


def restate(lines: DataFrame, root: str, since: dt.date | None = None) -> DataFrame:
    """Restate the snapshot days reached by lines that landed on or after `since` (default: all lines).

    Below `root`, `days` holds each snapshot day's cleaned rows with the date they
    first landed, `day_counts` its counts by location and type, and `restatements`
    one row per date of arrival and snapshot day. Only days that the new lines
    reach are rewritten, whole, from all their lines; so doing it again changes
    nothing. Returns the stored restatements.
    """
    spark = lines.sparkSession
    landed = lines.withColumn("processed_on", F.to_date("landed_at"))
    if since is not None:
        reached = landed.where(F.col("processed_on") >= F.lit(since)).select("ingest_date").distinct()
        landed = landed.join(reached, "ingest_date", "left_semi")

    records = typed_records(landed, ["ingest_date", "processed_on"])
    first = records.groupBy("ingest_date", *RECORD_FIELDS).agg(F.min("processed_on").alias("first_landed"))
    rows = normalize(require(first)).hint("rebalance", "ingest_date")
    rows.write.mode("overwrite").options(**_REPLACE).partitionBy("ingest_date").parquet(f"{root}/days")

    days = landed.select("ingest_date").distinct()
    stored = spark.read.schema(rows.schema).parquet(f"{root}/days").join(days, "ingest_date", "left_semi")
    counts = count_by(stored, ["ingest_date", *GOLD_KEYS], "brewery_count").hint("rebalance", "ingest_date")
    counts.write.mode("overwrite").options(**_REPLACE).partitionBy("ingest_date").parquet(f"{root}/day_counts")

    arrived = landed.groupBy("processed_on", "ingest_date").agg(F.count_distinct("line_id").alias("new_lines"))
    added = stored.groupBy(F.col("first_landed").alias("processed_on"), "ingest_date").agg(F.count(F.lit(1)).alias("added"))
    so_far = Window.partitionBy("ingest_date").orderBy("processed_on")
    log = arrived.join(added, ["processed_on", "ingest_date"], "left").withColumn("added", F.coalesce("added", F.lit(0)))
    log = log.withColumn("rows_after", F.sum("added").over(so_far))
    log = log.select("processed_on", "ingest_date", "new_lines", (F.col("rows_after") - F.col("added")).alias("rows_before"), "rows_after")
    log.write.mode("overwrite").options(**_REPLACE).partitionBy("ingest_date").parquet(f"{root}/restatements")
    return spark.read.schema(log.schema).parquet(f"{root}/restatements").select(*log.columns)


def late_restatements(spark: SparkSession, base: str) -> DataFrame:
    """How the rows of each snapshot day grew with each date on which lines of it landed."""
    return restate(snapshot_lines(spark, base), storage.work_dir(spark, "restatements"))


LATE_RESTATEMENTS_SQL = """
WITH good AS MATERIALIZED (SELECT * FROM snapshot_lines WHERE CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END),
records AS (SELECT ingest_date, min(CAST(landed_at AS DATE)) AS first_landed, {fields} FROM good GROUP BY ALL),
kept AS (SELECT * FROM records WHERE name IS NOT NULL AND brewery_type IS NOT NULL AND country IS NOT NULL),
arrived AS (SELECT CAST(landed_at AS DATE) AS processed_on, ingest_date, count(DISTINCT line_id) AS new_lines FROM snapshot_lines GROUP BY ALL)
SELECT processed_on, a.ingest_date, new_lines,
  count(*) FILTER (WHERE first_landed < processed_on) AS rows_before,
  count(*) FILTER (WHERE first_landed <= processed_on) AS rows_after
FROM arrived a LEFT JOIN kept k ON k.ingest_date = a.ingest_date
GROUP BY ALL
""".format(fields=", ".join(f"record->>'$.{f}' AS {f}" for f in RECORD_FIELDS))
