"""From raw documents to packed training sequences.

`run(spark, folder)` applies the stages in order to the folder's documents. Each
stage's result is stored as Parquet and read again by the next, so a failed
stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm import contamination, line_dedup, packing, quality, simhash
from lakelayers.llm.queries import held_out, tokenizer_file
from lakelayers.llm.stored import store
from lakelayers.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return quality.score_quality(docs, labels).where("score >= 0.5").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of long passages; those with nothing else to say go."""
    cut = line_dedup.drop_repeated_passages(docs, min_words=50)
    left = cut.where(F.col("removed_runs").isNull() | (F.trim("text") != ""))
    chars = F.when(F.col("removed_runs").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast("long")
    return left.withColumn("n_chars", chars).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, or any of those if it is repeated.

    Rows are told apart by a stored key, as ids may be null or repeated.
    """
    keyed = store(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("key")), "keyed-documents")
    place = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "key")
    groups = simhash.near_duplicates(keyed.select(place.alias("place"), "row.text"), "place", shingle=4, max_bits=4)
    copies = store(groups.where("place != component_id").select("place.key"), "copies")
    return keyed.join(copies, "key", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark passage of 10 words occurs."""
    return contamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens."""
    return packing.sequences(docs, tokenizer_file(), capacity=2048, end_id=0)


STAGES = [
    ("quality", keep_good),
    ("repeated passages", cut_repeated_passages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
