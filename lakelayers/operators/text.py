"""Name similarity: character 3-gram sets and exact Jaccard pairs via prefix filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def name_key(c: Column) -> Column:
    """Lower-cased, white-space runs as one space, edge spaces removed."""
    return F.trim(F.regexp_replace(F.lower(F.translate(c, "İΣ", "iσ")), r"(?U)\s+", " "))


def trigram_set(c: Column) -> Column:
    """Distinct character 3-grams of a string (empty for strings under 3 characters)."""
    n = F.char_length(c)
    idx = F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1)))
    grams = F.transform(idx, lambda i: F.substring(c, i, 3))
    return F.when(n >= 3, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def similar_pairs(items: DataFrame, block: Sequence[str], threshold: float = 0.8) -> DataFrame:
    """Pairs (id_a < id_b) within the same block whose gram sets have Jaccard >= threshold.

    `items` holds id, the block columns and `grams` (a set). The similarity join
    runs over distinct gram sets, not ids, so a chain name held by many ids is
    compared once. It is exact: two sets with Jaccard >= t share a gram among the
    first |s| - ceil(t*|s|) + 1 grams of each, when grams are ordered the same
    way everywhere (rarest first), so only those prefix grams are joined. At the
    first gram that two sets share, what follows in each limits what else they can
    share; pairs that can still reach t are compared whole. Until then a short key
    stands for each set. Matching sets are then expanded to their ids; with several
    names per id the highest similarity wins.
    """
    block = list(block)
    key = F.unhex(F.md5(F.to_json(F.struct(*block, "grams"))))
    ids = items.where(F.size("grams") > 0).dropna(subset=block).withColumn("sid", key)
    sets = ids.select("sid", *block, "grams").dropDuplicates(["sid"])
    grams = sets.select("sid", *block, F.size("grams").alias("n"), F.explode("grams").alias("g"))
    freq = grams.groupBy("g").agg(F.count(F.lit(1)).alias("df"))
    ranked = grams.join(freq, "g").withColumn("r", F.row_number().over(Window.partitionBy("sid").orderBy("df", "g")))
    pre = ranked.where(F.col("r") <= F.col("n") - F.ceil(F.lit(threshold) * F.col("n") - F.lit(1e-9)) + 1)
    a, b = (pre.select(*block, "g", *[F.col(c).alias(c + side) for c in ("sid", "n", "r")]) for side in "ab")
    most = 1 + F.least(F.col("na") - F.col("ra"), F.col("nb") - F.col("rb"))
    needed = F.lit(threshold / (1 + threshold)) * (F.col("na") + F.col("nb")) - F.lit(1e-9)
    cand = a.join(b, [*block, "g"]).where((F.col("sida") < F.col("sidb")) & (most >= needed)).select("sida", "sidb")
    for side in "ab":
        cand = cand.join(sets.select(F.col("sid").alias("sid" + side), F.col("grams").alias("g" + side)), "sid" + side)
    sim = F.size(F.array_intersect("ga", "gb")) / F.size(F.array_union("ga", "gb"))
    close = cand.select("sida", "sidb", sim.alias("similarity")).where(F.col("similarity") >= F.lit(threshold - 1e-12)).distinct()
    close = close.unionByName(sets.select(F.col("sid").alias("sida"), F.col("sid").alias("sidb"), F.lit(1.0).alias("similarity")))
    for side in "ab":
        close = close.join(ids.select(F.col("id").alias("id" + side), F.col("sid").alias("sid" + side)).distinct(), "sid" + side)
    pairs = close.where("ida <> idb").select(F.least("ida", "idb").alias("id_a"), F.greatest("ida", "idb").alias("id_b"), "similarity")
    return pairs.groupBy("id_a", "id_b").agg(F.max("similarity").alias("similarity"))
