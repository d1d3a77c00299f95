"""Balanced shards through fixed virtual slots.

Rows hash into a fixed number of slots. Only the slot-to-shard map changes when
bytes drift or shards are added, so a row moves only when its slot moves. Maps
are stored as versions; a rebalance edits the latest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def slot_of(key: Column, slots: int = 4096) -> Column:
    """The virtual slot of a key. Null keys share one slot."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_weights(rows: DataFrame, slots: int = 4096) -> DataFrame:
    """Bytes and rows per slot (slot, bytes, rows), one line for every slot.

    `rows` has the columns slot and size. Sums are combined before the shuffle.
    """
    every = rows.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    sums = rows.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    return every.join(sums, "slot", "left").select("slot", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("bytes", "rows")])


def first_map(spark: SparkSession, shards: int, slots: int = 4096) -> DataFrame:
    """A map to start from (slot, shard): slots dealt in turn, before any sizes are known."""
    return spark.range(slots).select(F.col("id").cast("int").alias("slot"), (F.col("id") % shards).cast("int").alias("shard"))


def rebalance(slot_map: DataFrame, weights: DataFrame, shards: int, slack: float = 0.005) -> DataFrame:
    """Edit a map so that shards hold nearly equal bytes (slot, shard).

    Slots are visited from the heaviest to the lightest. A slot stays where it
    is unless its shard is ahead of the lightest one by more than `slack` of a
    mean shard; then it goes to the lightest. Shards that no longer exist lose
    their slots, new ones start empty. The fold runs over the fixed number of
    slots, never over rows.
    """
    target = f"(aggregate(items, 0D, (a, x) -> a + x.bytes) / {shards})"
    lightest = "array_min(transform(s.loads, (l, i) -> struct(l AS load, i AS shard)))"
    stays = f"x.shard < {shards} AND s.loads[least(x.shard, {shards - 1})] - {lightest}.load <= {slack} * s.target"
    place = f"CASE WHEN {stays} THEN x.shard ELSE {lightest}.shard END"
    step = f"""transform(array({place}), p -> named_struct(
        'target', s.target,
        'loads', transform(s.loads, (l, i) -> l + IF(i = p, x.bytes, 0D)),
        'placed', concat(s.placed, array(named_struct('slot', x.slot, 'shard', p)))))[0]"""
    start = f"""named_struct('target', {target}, 'loads', array_repeat(0D, {shards}),
        'placed', CAST(array() AS array<struct<slot:int,shard:int>>))"""
    items = (
        slot_map.join(weights, "slot")
        .select(F.struct((-F.col("bytes")).cast("double").alias("order"), "slot", F.col("bytes").cast("double").alias("bytes"), "shard").alias("x"))
        .agg(F.array_sort(F.collect_list("x")).alias("items"))
    )
    placed = items.select(F.expr(f"aggregate(items, {start}, (s, x) -> {step}, s -> s.placed)").alias("placed"))
    return placed.select(F.inline("placed"))


def save_map(slot_map: DataFrame, root: str, version: int) -> None:
    """Store a map as a new version; an existing version is never overwritten."""
    slot_map.coalesce(1).write.parquet(f"{root}/version={version}")


def load_map(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.schema("slot INT, shard INT").parquet(f"{root}/version={version}")


def assign(rows: DataFrame, slot_map: DataFrame, weights: DataFrame, order: Column) -> DataFrame:
    """Add shard and position (gapless from 0 within the shard) to rows that have a slot.

    A row's position is its rank within its slot plus the rows of the shard's
    earlier slots, so no task ever orders a whole shard. The joined map has one
    line per slot and is therefore broadcast.
    """
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.join(weights, "slot").select("slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    ranked = rows.select(F.struct(*rows.columns).alias("row"), "slot", F.row_number().over(Window.partitionBy("slot").orderBy(order)).alias("rank"))
    return ranked.join(F.broadcast(offsets), "slot").select(
        *[F.col(f"row.{c}") for c in rows.columns if c not in ("shard", "position")], "shard", (F.col("first") + F.col("rank") - 1).cast("long").alias("position")
    )
