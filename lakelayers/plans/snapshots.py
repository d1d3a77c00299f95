"""Queries over the landed raw lines: cleaning, validation, drift and per-day history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.functions.records import json_kind
from lakelayers.operators.aggregates import count_by
from lakelayers.operators.cleaning import PROBLEM, classify_lines, clean, dedup, typed_records
from lakelayers.schema import GOLD_KEYS, RECORD_FIELDS
from lakelayers.sources.tables import snapshot_lines

LINE_KEYS = ("line_id", "ingest_date", "feed", "landed_at")


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_lines(spark, base)


def _day(lines: DataFrame, run_date: str | dt.date | None) -> Column:
    """The given day, or the latest one resolved by a small aggregate over the date column.

    Resolving it up front turns it into a literal, which reaches the Parquet scan
    as a pushed filter.
    """
    if run_date is None:
        run_date = lines.select(F.max("ingest_date")).first()[0]
    return F.lit(run_date).cast("date")


def day_lines(lines: DataFrame, run_date: str | dt.date | None) -> DataFrame:
    """Lines of one ingest_date (the latest when None); the filter reaches the scan."""
    return lines.where(F.col("ingest_date") == _day(lines, run_date))


def clean_day(lines: DataFrame) -> DataFrame:
    """Cleaned rows of the given lines (one day): parse, drop bad lines, dedup, require, normalise."""
    return clean(typed_records(lines))


def clean_by_day(lines: DataFrame) -> DataFrame:
    """Cleaned rows of every day at once, duplicates removed within each day."""
    return clean(typed_records(lines, ["ingest_date"]), by=["ingest_date"])


def silver_clean(spark: SparkSession, base: str, run_date: str | dt.date | None = None) -> DataFrame:
    """One day's raw lines turned into cleaned 16-column rows (the latest day by default).

    Fails when no line carries that day, as a missing snapshot must not publish
    an empty result.
    """
    lines = _lines(spark, base)
    day = day_lines(lines, run_date)
    if day.isEmpty():
        raise FileNotFoundError(f"no landed lines for ingest date {run_date or 'latest'}")
    return clean_day(day)


# DuckDB fragments: the 16 fields bound by name from a JSON object line.
_FIELDS_SQL = ", ".join(f"record->>'$.{f}' AS {f}" for f in RECORD_FIELDS)
_GOOD_SQL = "CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END"
_CLEAN_COLS_SQL = ", ".join(
    {
        "phone": "regexp_replace(phone, '[^0-9]', '', 'g') AS phone",
        "postal_code": "trim(postal_code, ' ') AS postal_code",
        "website_url": "CASE WHEN starts_with(website_url, 'http://') OR starts_with(website_url, "
        "'https://') THEN website_url END AS website_url",
    }.get(f, f)
    for f in RECORD_FIELDS
)
_REQUIRED_SQL = "name IS NOT NULL AND brewery_type IS NOT NULL AND country IS NOT NULL"
# Good lines are materialised first so no field is read from a malformed line.
_GOOD_LINES_SQL = f"good_lines AS MATERIALIZED (SELECT * FROM snapshot_lines WHERE {_GOOD_SQL})"

SILVER_CLEAN_SQL = f"""
WITH {_GOOD_LINES_SQL}, d AS (
  SELECT DISTINCT {_FIELDS_SQL} FROM good_lines
  WHERE ingest_date = (SELECT max(ingest_date) FROM snapshot_lines))
SELECT {_CLEAN_COLS_SQL} FROM d WHERE {_REQUIRED_SQL}
"""

_CLEAN_BY_DAY_SQL = f"""
  SELECT ingest_date, {_CLEAN_COLS_SQL} FROM (
    SELECT DISTINCT ingest_date, {_FIELDS_SQL} FROM good_lines)
  WHERE {_REQUIRED_SQL}
"""


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct landed line that is not one JSON object, with why."""
    c = classify_lines(_lines(spark, base).dropDuplicates(["line_id"]))
    return c.where(F.col(PROBLEM).isNotNull()).select(*LINE_KEYS, "record", F.col(PROBLEM).alias("reason"))


QUARANTINE_BAD_LINES_SQL = """
SELECT DISTINCT line_id, ingest_date, feed, landed_at, record,
  CASE WHEN trim(record, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'blank'
       WHEN NOT json_valid(record) THEN 'malformed' ELSE 'not_object' END AS reason
FROM snapshot_lines WHERE NOT (CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END)
   OR trim(record, ' ' || chr(9) || chr(10) || chr(13)) = ''
"""


def typed_raw_records(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct good line bound to the 16 fields, keeping line identity."""
    lines = _lines(spark, base).dropDuplicates(["line_id"])
    return typed_records(lines, ["line_id", "ingest_date", "feed"])


TYPED_RAW_RECORDS_SQL = f"""
WITH {_GOOD_LINES_SQL}
SELECT DISTINCT line_id, ingest_date, feed, {_FIELDS_SQL} FROM good_lines
"""


def validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Per day: lines read, bad lines, duplicates removed, rows dropped per required field, rows kept."""
    c = classify_lines(_lines(spark, base))
    read = c.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_id").alias("distinct_lines"),
        F.count_if(F.col(PROBLEM).isNotNull()).alias("bad_lines"),
        F.count_if(F.col(PROBLEM).isNull()).alias("parsed"),
    )
    fields = [F.col(f"_parsed.{f}").alias(f) for f in RECORD_FIELDS]
    good = c.where(F.col(PROBLEM).isNull()).select("ingest_date", *fields)
    name, kind, country = (F.col(x).isNull() for x in ("name", "brewery_type", "country"))
    left = dedup(good, ["ingest_date"]).groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("_left"),
        F.count_if(name).alias("null_name"),
        F.count_if(~name & kind).alias("null_type"),
        F.count_if(~name & ~kind & country).alias("null_country"),
        F.count_if(~name & ~kind & ~country).alias("kept"),
    )
    out = read.join(left, "ingest_date", "left").fillna(0, ["_left", "null_name", "null_type", "null_country", "kept"])
    return out.select(
        "ingest_date", "lines", "distinct_lines", "bad_lines", "parsed",
        (F.col("parsed") - F.col("_left")).alias("duplicates"),
        "null_name", "null_type", "null_country", "kept",
    ).orderBy("ingest_date")


VALIDATION_REPORT_SQL = f"""
WITH r AS (
  SELECT ingest_date, count(*) AS lines, count(DISTINCT line_id) AS distinct_lines,
         count(*) FILTER (WHERE NOT ({_GOOD_SQL})) AS bad_lines,
         count(*) FILTER (WHERE {_GOOD_SQL}) AS parsed
  FROM snapshot_lines GROUP BY ingest_date),
{_GOOD_LINES_SQL},
d AS (SELECT DISTINCT ingest_date, {_FIELDS_SQL} FROM good_lines),
k AS (
  SELECT ingest_date, count(*) AS left_rows,
    count(*) FILTER (WHERE name IS NULL) AS null_name,
    count(*) FILTER (WHERE name IS NOT NULL AND brewery_type IS NULL) AS null_type,
    count(*) FILTER (WHERE name IS NOT NULL AND brewery_type IS NOT NULL AND country IS NULL) AS null_country,
    count(*) FILTER (WHERE {_REQUIRED_SQL}) AS kept
  FROM d GROUP BY ingest_date)
SELECT r.ingest_date, lines, distinct_lines, bad_lines, parsed,
       parsed - coalesce(left_rows, 0) AS duplicates, coalesce(null_name, 0) AS null_name,
       coalesce(null_type, 0) AS null_type, coalesce(null_country, 0) AS null_country,
       coalesce(kept, 0) AS kept
FROM r LEFT JOIN k USING (ingest_date)
"""


def _good_once(lines: DataFrame, extra: dict[str, Column]) -> DataFrame:
    """Per distinct line_id of good lines: ingest_date plus small derived columns.

    The derived columns are computed before the de-duplication so only they,
    not the raw text, cross the shuffle.
    """
    c = classify_lines(lines).where(F.col(PROBLEM).isNull())
    return c.select("line_id", "ingest_date", *[v.alias(k) for k, v in extra.items()]).dropDuplicates(["line_id"])


def schema_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Per day: keys outside the schema (and how many records carry them) and fields records omit."""
    keys = _good_once(_lines(spark, base), {"keys": F.array_distinct(F.json_object_keys("record"))})
    fields = F.array(*[F.lit(f) for f in RECORD_FIELDS])
    unknown = F.transform(F.array_except("keys", fields), lambda k: F.struct(k.alias("field"), F.lit("unknown").alias("kind")))
    missing = F.transform(F.array_except(fields, "keys"), lambda k: F.struct(k.alias("field"), F.lit("missing").alias("kind")))
    drift = keys.select("ingest_date", F.explode(F.concat(unknown, missing)).alias("d"))
    return drift.groupBy("ingest_date", "d.field", "d.kind").agg(F.count(F.lit(1)).alias("records"))


def type_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Schema fields that arrive as JSON numbers, booleans, arrays or objects, with record counts.

    Only lines whose text could hold such a value (a schema key followed by a
    value that starts like a number, boolean, array or object, or any \\u
    escape that could spell a key) are parsed into variants; the others cannot
    contribute, so the prefilter never changes the counts.
    """
    keys = "|".join(RECORD_FIELDS)
    maybe = F.col("record").rlike(f'"(?:{keys})"[ \\t\\r\\n]*:[ \\t\\r\\n]*[-0-9tf\\[{{]') | F.col(
        "record"
    ).contains("\\u")
    v = F.from_json("record", ", ".join(f"{f} VARIANT" for f in RECORD_FIELDS))
    kinds = F.array(*[F.struct(F.lit(f).alias("field"), json_kind(v[f]).alias("json_kind")) for f in RECORD_FIELDS])
    lines = _lines(spark, base)
    per_line = _good_once(lines.where(maybe), {"kinds": kinds})
    k = per_line.select(F.explode("kinds").alias("k")).where(F.col("k.json_kind").isin("number", "boolean", "array", "object"))
    return k.groupBy("k.field", "k.json_kind").agg(F.count(F.lit(1)).alias("records"))


def late_lines_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines per day and delay in whole days between the day's midnight and landing."""
    lines = _lines(spark, base)
    delay = F.datediff(F.to_date("landed_at"), F.col("ingest_date")).cast("int")
    return lines.groupBy("ingest_date", delay.alias("delay_days")).agg(
        F.count_distinct("line_id").alias("lines")
    )


LATE_LINES_REPORT_SQL = """
SELECT ingest_date, CAST(floor(date_diff('second', CAST(ingest_date AS TIMESTAMP), landed_at) / 86400.0) AS INTEGER)
       AS delay_days, count(DISTINCT line_id) AS lines
FROM snapshot_lines GROUP BY 1, 2
"""


def daily_gold_history(spark: SparkSession, base: str) -> DataFrame:
    """Each day's cleaned rows counted by location and type."""
    keys = ["ingest_date", *GOLD_KEYS]
    return count_by(clean_by_day(_lines(spark, base)), keys)


DAILY_GOLD_HISTORY_SQL = f"""
WITH {_GOOD_LINES_SQL}
SELECT ingest_date, country, state, city, brewery_type, count(*) AS brewery_count
FROM ({_CLEAN_BY_DAY_SQL}) GROUP BY ALL
"""


def distinct_days(lines: DataFrame) -> DataFrame:
    """Each distinct ingest_date with the previous one (NULL for the first).

    One row per day, so the un-partitioned window only ever sees the day list.
    """
    days = lines.select("ingest_date").distinct()
    return days.withColumn("prev_date", F.lag("ingest_date").over(Window.orderBy("ingest_date")))


def daily_type_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per day and type: cleaned rows and the change from the previous day."""
    lines = _lines(spark, base)
    counts = count_by(clean_by_day(lines), ["ingest_date", "brewery_type"], "n")
    days = distinct_days(lines)
    cur = counts.join(days, "ingest_date")
    prev = counts.join(
        days.select(F.col("ingest_date").alias("_d"), F.col("prev_date").alias("ingest_date")), "ingest_date"
    ).select(F.col("_d").alias("ingest_date"), "brewery_type", F.col("n").alias("n_prev"))
    both = cur.join(prev, ["ingest_date", "brewery_type"], "full")
    n = F.coalesce("n", F.lit(0))
    change = F.when(F.col("prev_date").isNull() & F.col("n_prev").isNull(), None).otherwise(n - F.coalesce("n_prev", F.lit(0)))
    # Rows of the first day have no previous day; rows carried forward always have one.
    return both.select("ingest_date", "brewery_type", n.alias("brewery_count"), change.cast("bigint").alias("change"))


DAILY_TYPE_TREND_SQL = f"""
WITH {_GOOD_LINES_SQL}, c AS (SELECT ingest_date, brewery_type, count(*) AS n FROM ({_CLEAN_BY_DAY_SQL}) GROUP BY ALL),
days AS (SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS prev_date
         FROM (SELECT DISTINCT ingest_date FROM snapshot_lines)),
cur AS (SELECT c.ingest_date, brewery_type, n, prev_date FROM c JOIN days USING (ingest_date)),
prv AS (SELECT days.ingest_date, brewery_type, n AS n_prev FROM c JOIN days ON c.ingest_date = days.prev_date),
j AS (SELECT coalesce(cur.ingest_date, prv.ingest_date) AS ingest_date,
             coalesce(cur.brewery_type, prv.brewery_type) AS brewery_type, n, n_prev, cur.prev_date
      FROM cur FULL JOIN prv ON cur.ingest_date = prv.ingest_date AND cur.brewery_type = prv.brewery_type)
SELECT j.ingest_date, brewery_type, coalesce(n, 0) AS brewery_count,
       CASE WHEN d.prev_date IS NULL THEN NULL ELSE coalesce(n, 0) - coalesce(n_prev, 0) END AS change
FROM j JOIN days d USING (ingest_date)
"""


def feed_day_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and day: lines, bad lines, distinct ids and change in lines from the feed's previous day."""
    c = classify_lines(_lines(spark, base))
    per_line = c.select(
        "line_id", "feed", "ingest_date", F.col(PROBLEM).isNotNull().alias("bad"), F.col("_parsed.id").alias("id")
    ).dropDuplicates(["line_id"])
    vol = per_line.groupBy("feed", "ingest_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("bad").alias("bad_lines"),
        F.count_distinct(F.when(~F.col("bad"), F.col("id"))).alias("ids"),
    )
    # One row per (feed, day) reaches the window, so a feed's partition is its day list.
    w = Window.partitionBy("feed").orderBy("ingest_date")
    return vol.withColumn("change", F.col("lines") - F.lag("lines").over(w))


FEED_DAY_VOLUME_SQL = f"""
WITH {_GOOD_LINES_SQL},
l AS (SELECT DISTINCT s.line_id, s.feed, s.ingest_date, g.line_id IS NULL AS bad, g.record->>'$.id' AS id
      FROM snapshot_lines s LEFT JOIN (SELECT DISTINCT line_id, record FROM good_lines) g USING (line_id)),
v AS (SELECT feed, ingest_date, count(*) AS lines, count(*) FILTER (WHERE bad) AS bad_lines,
             count(DISTINCT id) AS ids FROM l GROUP BY ALL)
SELECT *, lines - lag(lines) OVER (PARTITION BY feed ORDER BY ingest_date) AS change FROM v
"""


def duplicate_id_report(spark: SparkSession, base: str) -> DataFrame:
    """Ids carrying more than one distinct cleaned record within a day."""
    rows = clean_by_day(_lines(spark, base)).where(F.col("id").isNotNull())
    return (
        rows.groupBy("ingest_date", "id")
        .agg(F.count_distinct(F.struct(*RECORD_FIELDS)).alias("versions"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("versions") >= 2)
    )


DUPLICATE_ID_REPORT_SQL = f"""
WITH {_GOOD_LINES_SQL}
SELECT ingest_date, id, count(DISTINCT ({", ".join(RECORD_FIELDS)})) AS versions, count(*) AS rows
FROM ({_CLEAN_BY_DAY_SQL}) WHERE id IS NOT NULL GROUP BY ingest_date, id
HAVING count(DISTINCT ({", ".join(RECORD_FIELDS)})) >= 2
"""


def gold_delta(
    spark: SparkSession, base: str, date_a: str | dt.date | None = None, date_b: str | dt.date | None = None
) -> DataFrame:
    """Location-and-type counts of two days side by side (by default the last day and the one before).

    Missing days are resolved first with one small aggregate over the date column,
    so both days reach the scan as literal filters.
    """
    lines = _lines(spark, base)
    if date_b is None:
        date_b = lines.select(F.max("ingest_date")).first()[0]
    if date_a is None:
        date_a = lines.where(F.col("ingest_date") < F.lit(date_b).cast("date")).select(F.max("ingest_date")).first()[0]
    a, b = F.lit(date_a).cast("date"), F.lit(date_b).cast("date")
    two = lines.where(F.col("ingest_date").isin(a, b))
    counts = count_by(clean_by_day(two), ["ingest_date", *GOLD_KEYS], "n")
    wide = counts.groupBy(*GOLD_KEYS).agg(
        F.sum(F.when(F.col("ingest_date") == a, F.col("n")).otherwise(0)).alias("count_a"),
        F.sum(F.when(F.col("ingest_date") == b, F.col("n")).otherwise(0)).alias("count_b"),
    )
    return wide.withColumn("delta", F.col("count_b") - F.col("count_a"))


GOLD_DELTA_SQL = f"""
WITH {_GOOD_LINES_SQL}, b AS (SELECT max(ingest_date) AS d FROM snapshot_lines),
a AS (SELECT max(ingest_date) AS d FROM snapshot_lines WHERE ingest_date < (SELECT d FROM b)),
c AS (SELECT * FROM ({_CLEAN_BY_DAY_SQL}) WHERE ingest_date IN ((SELECT d FROM a), (SELECT d FROM b)))
SELECT country, state, city, brewery_type,
  count(*) FILTER (WHERE ingest_date = (SELECT d FROM a)) AS count_a,
  count(*) FILTER (WHERE ingest_date = (SELECT d FROM b)) AS count_b,
  count(*) FILTER (WHERE ingest_date = (SELECT d FROM b)) - count(*) FILTER (WHERE ingest_date = (SELECT d FROM a)) AS delta
FROM c GROUP BY ALL
"""


def approx_distinct_ids_by_state(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per (country, state) over the whole history."""
    recs = typed_records(_lines(spark, base)).where(F.col("id").isNotNull())
    return recs.groupBy("country", "state").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids")
    )


def approx_distinct_phones_by_day(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cleaned phones per day; 0 for a day without phones or good lines."""
    lines = _lines(spark, base)
    phone = F.when(F.col("phone") != "", F.col("phone"))
    counts = clean_by_day(lines).groupBy("ingest_date").agg(F.approx_count_distinct(phone, rsd).cast("double").alias("approx_phones"))
    return lines.select("ingest_date").distinct().join(counts, "ingest_date", "left").na.fill(0.0)


def heavy_hitter_cities(spark: SparkSession, base: str, threshold: float = 0.01) -> DataFrame:
    """Cities holding at least `threshold` of all parsed records, with their share.

    The counts are exact: a partial aggregate per triple, and the total summed
    from those counts (one row, broadcast) rather than a window over every group.
    """
    c = classify_lines(_lines(spark, base)).where(F.col(PROBLEM).isNull())
    per_line = c.select(
        "line_id", *[F.col(f"_parsed.{k}").alias(k) for k in ("country", "state", "city")]
    ).dropDuplicates(["line_id"])
    counts = count_by(per_line, ["country", "state", "city"], "n")
    total = counts.agg(F.sum("n").alias("total"))
    # One row, joined by broadcast: the total reuses the counts' shuffle instead of rescanning.
    share = F.col("n") / F.col("total")
    return (
        counts.join(F.broadcast(total), how="inner", on=F.lit(True))
        .where(share >= threshold)
        .select("country", "state", "city", share.alias("share"))
    )


HEAVY_HITTER_CITIES_SQL = f"""
WITH {_GOOD_LINES_SQL},
p AS (SELECT DISTINCT line_id, record->>'$.country' AS country, record->>'$.state' AS state,
             record->>'$.city' AS city FROM good_lines)
SELECT country, state, city, count(*) / (SELECT count(*) FROM p) AS share
FROM p GROUP BY ALL HAVING count(*) / (SELECT count(*) FROM p) >= 0.01
"""



def type_spellings(spark: SparkSession, base: str) -> DataFrame:
    """Raw brewery-type spellings per case-folded key, with records and distinct ids.

    Silver keeps types exactly as they arrive ('micro', 'Micro', 'MICRO'); this
    shows how many records each spelling carries, the evidence a type
    normalisation rule would need. Each line_id counts once.
    """
    recs = typed_records(_lines(spark, base).dropDuplicates(["line_id"]), ["line_id"])
    typed = recs.where(F.col("brewery_type").isNotNull())
    key = F.lower(F.btrim("brewery_type", F.lit(" ")))
    return typed.groupBy(key.alias("type_key"), "brewery_type").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("ids")
    )


TYPE_SPELLINGS_SQL = f"""
WITH {_GOOD_LINES_SQL},
r AS (SELECT DISTINCT line_id, record->>'$.brewery_type' AS brewery_type, record->>'$.id' AS id FROM good_lines)
SELECT lower(trim(brewery_type, ' ')) AS type_key, brewery_type, count(*) AS records, count(DISTINCT id) AS ids
FROM r WHERE brewery_type IS NOT NULL GROUP BY 1, 2
"""


_FIELD_LIST_SQL = ", ".join(f"'{f}'" for f in RECORD_FIELDS)

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH {_GOOD_LINES_SQL},
once AS (SELECT DISTINCT line_id, ingest_date, list_distinct(json_keys(record)) AS keys FROM good_lines),
fields AS (SELECT unnest([{_FIELD_LIST_SQL}]) AS field)
SELECT ingest_date, k AS field, 'unknown' AS kind, count(*) AS records
FROM (SELECT ingest_date, unnest(keys) AS k FROM once) WHERE k NOT IN ({_FIELD_LIST_SQL}) GROUP BY ALL
UNION ALL
SELECT ingest_date, field, 'missing' AS kind, count(*) AS records
FROM once, fields WHERE NOT list_contains(keys, field) GROUP BY ALL
"""

TYPE_DRIFT_REPORT_SQL = f"""
WITH {_GOOD_LINES_SQL},
once AS (SELECT DISTINCT line_id, record FROM good_lines),
kinds AS (
  SELECT field, CASE json_type(record, '$.' || field)
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
      WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
      ELSE NULL END AS json_kind
  FROM once, (SELECT unnest([{_FIELD_LIST_SQL}]) AS field))
SELECT field, json_kind, count(*) AS records FROM kinds WHERE json_kind IS NOT NULL GROUP BY ALL
"""
