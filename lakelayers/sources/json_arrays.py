"""Reading JSON arrays of any size with many tasks, although an array has no line ends to split at.

Spark's text source cuts the files behind every closing brace. Whether such a brace
ends an element depends on all text before it: on the quotes seen so far, and on how
many braces and brackets are open. A first pass sums both for each file block; with
the sums of the blocks before it, a second pass finds the elements of each block where
they lie. Only what reaches over a block's edge is moved, to be joined with its other part.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.functions.records import object_array
from lakelayers.sinks import storage

_STEPS = np.zeros(256, np.int8)
_STEPS[list(b"{[")], _STEPS[list(b"}]")] = 1, -1

# Where a piece of a block stands: up to its first end of an element, a whole element, or behind its last end.
_HEAD, _WHOLE, _TAIL = range(3)


def _marks(pieces: Iterable[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per byte of the pieces, each with its closing brace: is it that brace, the quotes so far (odd or even), and +1 or -1 for what it opens or closes."""
    text = "".join(f"{p}}}" for p in pieces).encode()
    if b"\\" in text:  # an escape never reaches over a brace
        text = re.sub(rb"\\[^}]", b"  ", text)
    found = np.frombuffer(text, np.uint8)
    return found == ord("}"), np.cumsum(found == ord('"'), dtype=np.uint8) & 1, _STEPS[found]


def _block_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums over parts of a block: its quotes (odd or even), and what it leaves open if it starts outside or inside a string."""
    key, sums = None, [0, 0, 0]
    row = lambda: pd.DataFrame([(*key, *sums)], columns=["path", "block", "quotes", "if_outside", "if_inside"])
    for batch in batches:
        for k, rows in batch.groupby(["path", "block"], sort=False):
            if k != key:
                if key:
                    yield row()
                key, sums = k, [0, 0, 0]
            _, odd, steps = _marks(rows["value"])
            opened = int(steps[odd == 0].sum(dtype=np.int64)), int(steps[odd == 1].sum(dtype=np.int64))
            at = sums[0]
            sums = [at ^ int(odd[-1]), sums[1] + opened[at], sums[2] + opened[1 - at]]
    if key:
        yield row()


def _block_elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The texts between ends of elements, in each block; the last closing brace of each is left out."""
    key, held, place, inside, depth = None, [], _HEAD, 0, 0
    for batch in batches:
        out = []
        for k, rows in batch.groupby(["path", "block"], sort=False):
            if k != key:
                if held:
                    out.append((*key, _TAIL, "}".join(held)))
                key, held, place, inside, depth = k, [], _HEAD, int(rows["inside"].iat[0]), int(rows["open"].iat[0])
            braces, odd, steps = _marks(rows["value"])
            outside = odd == inside
            opened = depth + np.cumsum(np.where(outside, steps, 0), dtype=np.int64)
            for piece, ends in zip(rows["value"], (outside & (opened == 1))[braces], strict=True):
                held.append(piece)
                if ends:
                    out.append((*key, place, "}".join(held)))
                    held, place = [], _WHOLE
            inside, depth = inside ^ int(odd[-1]), int(opened[-1])
        yield pd.DataFrame(out, columns=["path", "block", "place", "text"])
    if held:
        yield pd.DataFrame([(*key, _TAIL, "}".join(held))], columns=["path", "block", "place", "text"])


def _checked(found: DataFrame, lead: str) -> DataFrame:
    """Elements (path, record) without the `lead` before them, and whether each is one object behind such a lead."""
    text = F.concat("text", F.lit("}"))
    record = F.regexp_replace(text, lead, F.lit(""))
    good = (F.length(record) < F.length(text)) & object_array(F.concat(F.lit("["), record, F.lit("]"))).isNotNull() & record.startswith("{")
    return found.withColumns({"record": record, "good": F.coalesce(good, F.lit(False))})


def read_arrays(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Elements (path, record) of every file of that name that is one JSON array of objects, and the other files (path).

    Elements keep their JSON text. Files without a byte are in neither table, as
    Spark's scans pass over them.
    """
    cut = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", name).option("lineSep", "}").text(folder)
    cut = cut.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")
    work = storage.work_dir(spark, "json-arrays")
    sums = _stored(cut.mapInPandas(_block_sums, "path STRING, block LONG, quotes INT, if_outside LONG, if_inside LONG"), f"{work}/sums")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("inside", F.coalesce(F.sum("quotes").over(before) % 2, F.lit(0)))
    opened = F.when(F.col("inside") == 1, F.col("if_inside")).otherwise(F.col("if_outside"))
    starts = starts.select("path", "block", "inside", F.coalesce(F.sum(opened).over(before), F.lit(0)).alias("open"))

    # One row a file block, so sent to all tasks; the pieces stay in the order of their file.
    found = cut.join(F.broadcast(starts), ["path", "block"]).mapInPandas(_block_elements, "path STRING, block LONG, place INT, text STRING")
    comma = r"^[ \t\r\n]*,[ \t\r\n]*"
    found = _checked(found, comma).select(
        "path", "block", "place", "good", F.when(F.col("place") == _WHOLE, F.col("record")).otherwise(F.col("text")).alias("record")
    )
    found = _stored(found, f"{work}/found")

    # The parts at the edges of blocks: those up to an end make one element, what is left closes the array.
    edges = found.where(F.col("place") != _WHOLE).select("path", "block", "place", F.col("record").alias("text"))
    ends = F.count_if(F.col("place") == _HEAD)
    earlier = Window.partitionBy("path").orderBy("block", "place").rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.withColumns({"element": F.coalesce(ends.over(earlier), F.lit(0)), "elements": ends.over(Window.partitionBy("path"))})
    parts = F.transform(F.array_sort(F.collect_list(F.struct("block", "place", "text"))), lambda p: p.text)
    joined = edges.where("element < elements").groupBy("path", "element").agg(F.array_join(parts, "}").alias("text"))
    # The first element follows the opening bracket, the others a comma.
    first = _checked(joined.where("element = 0"), r"^[ \t\r\n]*\[[ \t\r\n]*")
    joined = _stored(first.unionByName(_checked(joined.where("element > 0"), comma)).select("path", "record", "good"), f"{work}/joined")
    closing = F.when(F.col("elements") == 0, r"^[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z").otherwise(r"^[ \t\r\n]*\][ \t\r\n]*\z")
    rest = edges.where("element = elements").groupBy("path").agg(F.count("*").alias("n"), F.every(F.regexp_like("text", closing)).alias("closed"))

    records = found.where(F.col("place") == _WHOLE).select("path", "record", "good").unionByName(joined)
    whole = rest.where("n = 1 AND closed").join(records.where("NOT good").select("path").distinct(), "path", "left_anti").select("path")
    whole = _stored(whole, f"{work}/whole")
    return records.join(whole, "path", "left_semi").select("path", "record"), sums.select("path").distinct().join(whole, "path", "left_anti")


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
