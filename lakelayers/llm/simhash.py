"""Near duplicates by SimHash: fingerprints within a few bits are linked exactly.

Fingerprints are cut into pieces. Two that differ in at most d bits agree on all
but d pieces, so each choice of the remaining pieces forms a block key, and close
pairs share at least one block. Blocks are joined and every pair is verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.stored import store
from lakelayers.operators.graph import connected_components

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: For each byte value, its eight bits from the lowest.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 when it has no words.

    Words are split at ASCII white space after lower-casing A-Z. Shingles hash
    with XXH64 (seed 42); a bit is set when more than half of the hashes set it.
    """
    from xxhash import xxh64_intdigest

    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(r), 42) for r in runs), dtype="<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = 4) -> DataFrame:
    """Add the column fingerprint (long)."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", of(F.col(text_col).cast("binary")))


def block_masks(count: int, max_bits: int) -> list[int]:
    """Signed masks, one per block key, for a number of distinct fingerprints.

    More fingerprints get more pieces, so that a block key covers enough bits
    for blocks to stay small. Any number of pieces finds every close pair.
    """
    pieces = max_bits + 1
    while pieces < 16 and count > 2 ** (64 * (pieces - max_bits) // pieces):
        pieces += 1
    edges = [64 * i // pieces for i in range(pieces + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(parts, pieces - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most `max_bits` bits.

    `prints` has one column, fingerprint, without repeats: copies are never paired.
    """
    masks = block_masks(prints.count(), max_bits)
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])
    blocks = prints.select("fingerprint", F.posexplode(keys).alias("block", "key"))
    a, b = blocks.alias("a"), blocks.alias("b")
    close = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    on = (F.col("a.block") == F.col("b.block")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & close
    return a.join(b, on).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group rows whose fingerprints are linked, directly or through others.

    Returns one row per input row: id, fingerprint (long) and component_id, the
    smallest id in the group. Texts without words, null ones included, have
    fingerprint 0 and are linked like any other. Null ids never name a group
    unless it has no other.
    """
    rows = store(with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", shingle).drop("text"), "fingerprints")
    smallest = rows.groupBy("fingerprint").agg(F.min("id").alias("id"))
    prints = store(smallest, "distinct-fingerprints")
    pairs = store(close_pairs(prints.select("fingerprint"), max_bits).distinct(), "close-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    labels = connected_components(ends, pairs)
    named = prints.join(labels, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "id", F.coalesce("label", "fingerprint").alias("label"))
    named = store(named, "labelled-fingerprints")
    group = named.groupBy("label").agg(F.min("id").alias("component_id"))
    of_print = store(named.join(group, "label").select(F.col("fingerprint").alias("print"), "component_id"), "components")
    return rows.join(of_print, F.col("fingerprint") == F.col("print")).select(F.col("id").alias(id_col), "fingerprint", "component_id")
