"""How many breweries a state gained or lost between two spans of days, from small daily summaries.

Each day, country and state has one Theta sketch of its brewery ids. Sketches of a
span are united, and spans subtracted from one another, so any two spans can be
compared without reading a raw line again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.operators.cleaning import typed_records
from lakelayers.schema import RECORD_FIELDS
from lakelayers.sinks import parts, storage
from lakelayers.sources.tables import snapshot_lines

#: Sketches hold up to 2^17 ids exactly; beyond, counts are within 1% of all ids in the two spans.
SIZE = 17
_SUMMARY = "country STRING, state STRING, ids BINARY, ingest_date DATE"

Span = tuple[dt.date, dt.date]


def add_days(lines: DataFrame, root: str) -> None:
    """Store the summaries of the days that `lines` carry; those of other days stay as they are.

    A day that is already there is replaced, so pass all of its lines.
    """
    ids = typed_records(lines, ["ingest_date"]).where("id IS NOT NULL")
    found = ids.groupBy("ingest_date", "country", "state").agg(F.theta_sketch_agg("id", SIZE).alias("ids"))
    stored = parts.write_parts(found.withColumn("run_of", F.lit("one")), f"{root}/daily_ids", "run_of", "ingest_date")
    parts.commit(lines.sparkSession, f"{root}/daily_ids", stored.get("run_of=one", {}))


def _days(span: Span) -> list[dt.date]:
    return [span[0] + dt.timedelta(n) for n in range((span[1] - span[0]).days + 1)]


def turnover(spark: SparkSession, root: str, a: Span, b: Span) -> DataFrame:
    """Estimated ids per country and state in two spans, inclusive, and those lost and gained from `a` to `b`.

    Only the summaries of days in either span are read. Spans may overlap, and days
    without a summary have no ids.
    """
    names = {f"ingest_date={d}" for span in (a, b) for d in _days(span)}
    daily = parts.read_parts(spark, f"{root}/daily_ids", _SUMMARY, [parts.current(spark, f"{root}/daily_ids")], names)
    within = lambda span: F.theta_union_agg(F.when(F.col("ingest_date").between(*span), F.col("ids")), SIZE)
    both = daily.groupBy("country", "state").agg(within(a).alias("a"), within(b).alias("b"))

    def count(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return both.select(
        "country", "state", count(F.col("a")).alias("ids_a"), count(F.col("b")).alias("ids_b"),
        count(F.theta_difference("a", "b")).alias("lost"), count(F.theta_difference("b", "a")).alias("gained"),
    )


def id_turnover(spark: SparkSession, base: str, a: Span | None = None, b: Span | None = None) -> DataFrame:
    """Breweries that each state gained and lost, by default from the first seven days to the last seven."""
    lines = snapshot_lines(spark, base)
    first, last = lines.agg(F.min("ingest_date"), F.max("ingest_date")).first()
    root = storage.work_dir(spark, "id-turnover")
    add_days(lines, root)
    today, week = dt.date.today(), dt.timedelta(6)
    first, last = first or today, last or today
    return turnover(spark, root, a or (first, first + week), b or (last - week, last))


#: The exact numbers that the estimates stand for.
EXACT_TURNOVER_SQL = """
WITH days AS (SELECT min(ingest_date) AS lo, max(ingest_date) AS hi FROM snapshot_lines),
good AS MATERIALIZED (SELECT * FROM snapshot_lines WHERE CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END),
ids AS (
  SELECT {fields}, bool_or(ingest_date <= lo + 6) AS a, bool_or(ingest_date >= hi - 6) AS b FROM good, days
  WHERE (ingest_date <= lo + 6 OR ingest_date >= hi - 6) AND record->>'$.id' IS NOT NULL GROUP BY ALL)
SELECT country, state, CAST(count(*) FILTER (WHERE a) AS DOUBLE) AS ids_a, CAST(count(*) FILTER (WHERE b) AS DOUBLE) AS ids_b,
  CAST(count(*) FILTER (WHERE a AND NOT b) AS DOUBLE) AS lost, CAST(count(*) FILTER (WHERE b AND NOT a) AS DOUBLE) AS gained
FROM ids GROUP BY ALL
""".format(fields=", ".join(f"record->>'$.{f}' AS {f}" for f in RECORD_FIELDS if f in ("id", "country", "state")))
