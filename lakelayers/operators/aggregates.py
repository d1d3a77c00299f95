"""Counting, ranking and roll-up operators of the gold layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.schema import BREWERY_TYPES, GOLD_KEYS


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "brewery_count") -> DataFrame:
    """Rows per group; NULL is a group value and values compare exactly.

    A partial count runs before the shuffle, so a hot key sends one row per map
    task rather than its rows.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def ranking(count_col: str, keys: Sequence[str]) -> list[Column]:
    """Count descending, then keys ascending by code point with NULLs last."""
    return [F.col(count_col).desc(), *[F.col(k).asc_nulls_last() for k in keys]]


def order_by_count(df: DataFrame, count_col: str, keys: Sequence[str]) -> DataFrame:
    """A total order on groups: ties in the count are broken on the keys."""
    return df.orderBy(*ranking(count_col, keys))


def top_k(df: DataFrame, count_col: str, keys: Sequence[str], k: int = 5) -> DataFrame:
    """The k largest groups with their rank 1..k (planned as a take-ordered)."""
    head = df.orderBy(*ranking(count_col, keys)).limit(k)
    rank = F.row_number().over(Window.orderBy(*ranking(count_col, keys)))
    return head.select(rank.cast("int").alias("rank"), *keys, count_col)


def gold_counts(silver: DataFrame, alias: str = "brewery_count") -> DataFrame:
    """Silver rows per (country, state, city, brewery_type), ranked from the largest."""
    return order_by_count(count_by(silver, GOLD_KEYS, alias), alias, GOLD_KEYS)


def type_pivot(df: DataFrame, keys: Sequence[str], types: Sequence[str] = BREWERY_TYPES) -> DataFrame:
    """One count column per known type, an `other` column and a `total`.

    Written as conditional counts in one aggregate, so no value list has to be
    collected first.
    """
    t = F.col("brewery_type")
    known = F.coalesce(t.isin(*types), F.lit(False))
    aggs = [F.count_if(F.coalesce(t == name, F.lit(False))).alias(name) for name in types]
    aggs += [F.count_if(~known).alias("other"), F.count(F.lit(1)).alias("total")]
    return df.groupBy(*keys).agg(*aggs)


def location_rollup(df: DataFrame, alias: str = "brewery_count") -> DataFrame:
    """Counts at the levels all, country, state (within country) and city (within state)."""
    gid = F.col("_gid")
    level = (
        F.when(gid == 7, "all").when(gid == 3, "country").when(gid == 1, "state").otherwise("city")
    )
    return (
        df.rollup("country", "state", "city")
        .agg(F.count(F.lit(1)).alias(alias), F.grouping_id("country", "state", "city").alias("_gid"))
        .select(level.alias("level"), "country", "state", "city", alias)
    )


def top_per_group(
    counts: DataFrame, group: Sequence[str], item: str, count_col: str, k: int
) -> DataFrame:
    """Rank items inside each group by count (ties on the item, NULL last); keep k."""
    w = Window.partitionBy(*group).orderBy(F.col(count_col).desc(), F.col(item).asc_nulls_last())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(*group, "rank", item, count_col)
    )


def share_within(counts: DataFrame, group: Sequence[str], count_col: str, alias: str = "share") -> DataFrame:
    """Each row's count as a fraction of its group's total."""
    total = F.sum(count_col).over(Window.partitionBy(*group))
    return counts.withColumn(alias, F.col(count_col) / total)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct values of a key (NULL included), left distributed."""
    return df.select(key).distinct()


def union_all(*frames: DataFrame) -> DataFrame:
    """Append frames aligned by column name, keeping duplicates; missing columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
