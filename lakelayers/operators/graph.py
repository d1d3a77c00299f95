"""Connected components of ids linked through shared attribute values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def star_edges(rows: DataFrame, key: Column, node: str = "id") -> DataFrame:
    """Link every node holding a key value to the smallest node holding it.

    One edge per (node, value) instead of all pairs, so a value shared by a
    third of all rows costs a third of the rows, not their square.
    """
    keyed = rows.select(F.col(node).alias("n"), key.alias("k")).where(F.col("k").isNotNull() & F.col("n").isNotNull())
    hub = keyed.groupBy("k").agg(F.min("n").alias("hub"))
    return keyed.join(hub, "k").where(F.col("n") != F.col("hub")).select(F.col("n").alias("a"), F.col("hub").alias("b"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component (node, label).

    Each round maps every node to the smallest label among itself and its
    neighbours, follows that label one more hop, and contracts the edges onto
    the new labels. Contracted self-loops vanish, so the edge set shrinks until
    it is empty. Labels and edges are checkpointed every round.
    """
    spark = nodes.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        from lakelayers.sinks.storage import work_dir

        spark.sparkContext.setCheckpointDir(work_dir(spark, "checkpoints"))
    labels = nodes.select(F.col(nodes.columns[0]).alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    e = both.where(F.col("a") != F.col("b")).distinct().checkpoint()
    while not e.isEmpty():
        hop = e.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("l"))
        jump = hop.alias("x").join(hop.alias("y"), F.col("x.l") == F.col("y.a"), "left").select(
            F.col("x.a").alias("a"), F.least(F.col("x.l"), F.coalesce(F.col("y.l"), F.col("x.l"))).alias("l")
        )
        labels = (
            labels.join(jump, labels.label == jump.a, "left")
            .select("node", F.coalesce("l", "label").alias("label"))
            .checkpoint()
        )
        ea = e.join(jump.withColumnRenamed("a", "a0"), F.col("a") == F.col("a0"), "left").select(
            F.coalesce("l", "a").alias("a"), "b"
        )
        e = (
            ea.join(jump.select(F.col("a").alias("b0"), F.col("l").alias("lb")), F.col("b") == F.col("b0"), "left")
            .select("a", F.coalesce("lb", "b").alias("b"))
            .where(F.col("a") != F.col("b"))
            .distinct()
            .checkpoint()
        )
    return labels


def component_sizes(labels: DataFrame, names: Sequence[str] = ("id", "group_id", "group_size")) -> DataFrame:
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    node, group, gsize = names
    return labels.join(size, "label").select(
        F.col("node").alias(node), F.col("label").alias(group), F.col("size").alias(gsize)
    )
