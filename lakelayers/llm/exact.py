"""Exact duplicates by full content, combined in stages that no hot text can overload."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.llm.stored import store

#: ASCII white space: tab to carriage return, and space.
_SPACE = "[\\x09-\\x0D\\x20]+"


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Find rows whose texts are equal apart from ASCII white space.

    Returns one row per input row: id, digest, keep_id, group_size, kept. The
    longest original text stays (in code points), then the smallest id.

    Copies are combined within each task, then per salt, then over all salts,
    so a text that a third of all rows carry reaches a task at most once per
    salt. Every stage groups by digest and full content; texts that share a
    digest but differ stay apart, down to the final lookup.

    A null text counts as empty. A null id loses to any other; rows that repeat
    the winning id together with its text are all marked as kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.length(text).alias("chars"), F.regexp_replace(text, _SPACE, "").alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content")))
    best = F.max(F.struct("chars", (-F.col("id")).alias("neg"))).alias("best")
    salted = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "content", "salt")
        .agg(best, F.count(F.lit(1)).alias("n"))
    )
    whole = salted.repartition("digest").groupBy("digest", "content").agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
    several = F.count(F.lit(1)).over(Window.partitionBy("digest")) > 1
    groups = store(
        whole.select(
            F.col("digest").alias("group_digest"),
            F.when(several, F.col("content")).alias("told_by"),
            (-F.col("best.neg")).alias("keep_id"),
            "group_size",
        ),
        "exact-groups",
    )
    on = F.col("digest") == F.col("group_digest")
    if groups.where("told_by IS NOT NULL").isEmpty():
        members = store(rows.select("id", "digest"), "exact-members")
    else:
        members = rows
        on = on & (F.col("told_by").isNull() | (F.col("told_by") == F.col("content")))
    return members.join(groups, on).select(
        F.col("id").alias(id_col), "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    )
