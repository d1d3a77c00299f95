"""Brewery versions over the snapshot history.

A version is the cleaned record an id carries on one snapshot day: among that
day's good, complete lines for the id, the one with the largest line_id. All
history operators work on one row per (day, id), so a window partitioned by id
holds at most one row per day, however hot the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.operators.cleaning import candidates
from lakelayers.schema import RECORD_FIELDS, VERSION_FIELDS


def day_versions(lines: DataFrame, facts: dict[str, Column] | None = None) -> DataFrame:
    """One row per (ingest_date, id): the cleaned version from that day's largest line_id.

    With `facts`, only these columns of it, computed from its fields before any are moved.
    """
    facts = facts or {f: F.col(f) for f in VERSION_FIELDS}
    cands = candidates(lines, ["line_id", "ingest_date"])
    cands = cands.select("ingest_date", "id", "line_id", F.struct(*[c.alias(f) for f, c in facts.items()]).alias("v"))
    return cands.groupBy("ingest_date", "id").agg(F.max_by("v", "line_id").alias("v")).select("ingest_date", "id", *[F.col(f"v.{f}").alias(f) for f in facts])


def numbered_days(lines: DataFrame) -> DataFrame:
    """Each distinct ingest_date with its position 1, 2, ... (one row per day)."""
    days = lines.select("ingest_date").distinct()
    return days.withColumn("day_no", F.row_number().over(Window.orderBy("ingest_date")))


def same_version(prefix: str = "prev_") -> Column:
    """All 15 version fields equal to their `prefix` twins, NULL equal to NULL."""
    cond = F.lit(True)
    for f in VERSION_FIELDS:
        cond = cond & F.col(f).eqNullSafe(F.col(prefix + f))
    return cond


def with_neighbours(lines: DataFrame) -> DataFrame:
    """Versions with their day number and the id's previous and next version."""
    days = numbered_days(lines)
    v = day_versions(lines).join(days, "ingest_date")
    w = Window.partitionBy("id").orderBy("day_no")
    prev = {f"prev_{f}": F.lag(f).over(w) for f in VERSION_FIELDS}
    return v.withColumns(
        {"prev_day_no": F.lag("day_no").over(w), "next_day_no": F.lead("day_no").over(w), **prev}
    )


def version_candidates(lines: DataFrame) -> DataFrame:
    """Per id over the given lines: best version struct `v`, its order key `k` and seen span.

    The input of `storage.upsert_current`.
    """
    cands = candidates(lines, ["line_id", "ingest_date"])
    return cands.groupBy("id").agg(
        F.max_by(F.struct(*VERSION_FIELDS), F.struct("ingest_date", "line_id")).alias("v"),
        F.max(F.struct("ingest_date", "line_id")).alias("k"),
        F.min("ingest_date").alias("first_seen"),
        F.max("ingest_date").alias("last_seen"),
    )


def current_versions(lines: DataFrame) -> DataFrame:
    """Per id: the version of its latest day, with the first and last day it had one."""
    cands = candidates(lines, ["line_id", "ingest_date"])
    return (
        cands.groupBy("id")
        .agg(
            F.max_by(F.struct(*VERSION_FIELDS), F.struct("ingest_date", "line_id")).alias("v"),
            F.min("ingest_date").alias("first_seen"),
            F.max("ingest_date").alias("last_seen"),
        )
        .select("id", *[F.col(f"v.{f}").alias(f) for f in VERSION_FIELDS], "first_seen", "last_seen")
    )


def version_changes(lines: DataFrame) -> DataFrame:
    """Ids added, removed or changed between each day and the previous one."""
    days = numbered_days(lines)
    n = with_neighbours(lines)
    consecutive = F.col("prev_day_no") == F.col("day_no") - 1
    added_or_changed = n.where(F.col("day_no") > 1).select(
        "ingest_date",
        "id",
        F.when(~F.coalesce(consecutive, F.lit(False)), "added")
        .when(~same_version(), "changed")
        .alias("change"),
    )
    gone = n.where(F.col("next_day_no").isNull() | (F.col("next_day_no") != F.col("day_no") + 1))
    removed = (
        gone.select("id", (F.col("day_no") + 1).alias("day_no"))
        .join(days, "day_no")
        .select("ingest_date", "id", F.lit("removed").alias("change"))
    )
    return added_or_changed.where(F.col("change").isNotNull()).unionByName(removed)


def validity_intervals(lines: DataFrame) -> DataFrame:
    """Per id, maximal runs of consecutive days with an unchanged version."""
    days = numbered_days(lines)
    last_day = F.lit(days.select(F.max("ingest_date")).first()[0])
    n = with_neighbours(lines)
    starts = ~F.coalesce((F.col("prev_day_no") == F.col("day_no") - 1) & same_version(), F.lit(False))
    w = Window.partitionBy("id").orderBy("day_no").rowsBetween(Window.unboundedPreceding, 0)
    runs = n.withColumn("run", F.sum(starts.cast("int")).over(w))
    return (
        runs.groupBy("id", "run")
        .agg(
            F.min("ingest_date").alias("valid_from"),
            F.max("ingest_date").alias("valid_to"),
            F.min_by(F.struct(*VERSION_FIELDS), "day_no").alias("v"),
        )
        .select(
            "id",
            *[F.col(f"v.{f}").alias(f) for f in VERSION_FIELDS],
            "valid_from",
            "valid_to",
            (F.col("valid_to") == last_day).alias("is_current"),
        )
    )


def type_changes(lines: DataFrame) -> DataFrame:
    """Versions whose type differs from the id's version on the previous day."""
    n = with_neighbours(lines)
    return n.where(
        (F.col("prev_day_no") == F.col("day_no") - 1) & (F.col("brewery_type") != F.col("prev_brewery_type"))
    )


def merge_by_id(table: DataFrame, versions: DataFrame) -> DataFrame:
    """Replace every row of `table` whose id has a new version; rows with a NULL id stay."""
    kept = table.join(versions.select("id"), "id", "left_anti")
    return kept.select(*RECORD_FIELDS).unionByName(versions.select(*RECORD_FIELDS))
