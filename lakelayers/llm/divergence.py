"""How the sources of a language differ in wording: an audit of sources pair by pair and term by term.

Each source's smoothed share of every frequent term is compared with other sources
and with the whole language by the triangular divergence (p - q)^2 / (p + q). All
arithmetic is in whole numbers, so results do not depend on how rows are dealt out.

The terms that set a source apart come from a dominance skyband: a term can't be
among the first k if k others are at least as frequent in the source, at most as
frequent in the language and earlier in order. Each partition keeps the terms that
fewer than k others dominate; the kept ones are merged and ranked exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.llm.stored import store

#: Lower-cases A-Z and turns other ASCII into spaces.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 else 32 for b in range(128)) + bytes(range(128, 256))
_HELD = 500_000
_TILE = 64


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by lang and source, summed while they fit in memory."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def emit() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in found.items():
            term = pa.array(list(times), pa.binary()).cast(pa.string())
            same = [pa.repeat(pa.scalar(x, pa.string()), len(times)) for x in (lang, source)]
            yield pa.RecordBatch.from_arrays([*same, term, pa.array(times.values(), pa.int64()), pa.array([docs[t] for t in times], pa.int64())], ["lang", "source", "term", "n", "docs"])
        found.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            times, docs = found.setdefault((lang, source), (Counter(), Counter()))
            terms = text.translate(_TERM_BYTES).split()
            times.update(terms)
            docs.update(set(terms))
        if sum(len(times) for times, _ in found.values()) > _HELD:
            yield from emit()
    yield from emit()


def term_counts(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """lang, source, term, n and lang_n of the terms in at least `min_docs` documents of their language.

    `docs` has lang, source and text without nulls. The column `first` is true in one row per lang and term.
    """
    counted = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    # Dealt out by term first, so that one shuffle serves the sums by source and those by language.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    sums = by_source.select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("docs"), (F.min("source").over(term) == F.col("source")).alias("first")
    )
    return sums.where(F.col("docs") >= min_docs).drop("docs")


def skyband(n: np.ndarray, lang_n: np.ndarray, term: np.ndarray, k: int) -> np.ndarray:
    """Places of the rows that fewer than k others dominate: those with no smaller n, no larger lang_n and an earlier term."""
    order = np.lexsort((term, lang_n, -n))
    kept = order[:0]
    for i in range(0, len(order), 512):
        block = order[i : i + 512]
        # Dominated rows needn't be compared with: whatever they dominate, k kept rows dominate too.
        pool = np.concatenate([kept, block])
        over = (n[pool] >= n[block, None]) & (lang_n[pool] <= lang_n[block, None]) & (term[pool] < term[block, None])
        kept = np.concatenate([kept, block[over.sum(axis=1) < k]])
    return kept


def _keep_skybands(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def narrow(rows: pd.DataFrame) -> pd.DataFrame:
        place = np.empty(len(rows), np.int64)
        place[np.argsort(rows.term.str.encode("utf-8").to_numpy(object), kind="stable")] = np.arange(len(rows))
        return rows.iloc[skyband(rows.n.to_numpy(), rows.lang_n.to_numpy(), place, k)]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, key = None, None
        for frame in frames:  # sorted by lang and source
            for mine, rows in frame.groupby(["lang", "source"], sort=False):
                if key is not None and mine != key:
                    yield held
                    held = None
                held, key = narrow(rows if held is None else pd.concat([held, rows])), mine
        if held is not None:
            yield held

    return run


def _share(n: str, total: str) -> Column:
    """1 + floor(10^9 (n + 2) / (total + 2 terms)), in decimals, as counts may be large."""
    return F.expr(f"1 + (1000000000 * cast({n} + 2 as decimal(20, 0))) div cast({total} + 2 * terms as decimal(20, 0))")


def _pair_sums(unused: dict[str, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Divergence of every two sources, summed over terms; `unused` has each source's share of a term it lacks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}

        def emit() -> Iterator[pa.RecordBatch]:
            for (lang, tile), total in sums.items():
                a, b = np.nonzero(total)
                columns = [pa.array(x, pa.int64()) for x in (a + tile * _TILE, b, total[a, b])]
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(a)), *columns], ["lang", "a", "b", "value"])
            sums.clear()

        for batch in batches:
            keys = pd.DataFrame({c: batch.column(c).to_pandas() for c in ("lang", "tile")})
            for (lang, tile), at in keys.groupby(["lang", "tile"]).indices.items():
                base = unused[lang]
                total = sums.setdefault((lang, tile), np.zeros((min(_TILE, len(base) - tile * _TILE), len(base)), np.int64))
                step = max(1, (1 << 19) // len(base))
                for rows in (at[i : i + step] for i in range(0, len(at), step)):
                    part = batch.take(pa.array(rows))
                    row = np.repeat(np.arange(len(rows)), part.column("places").value_lengths().to_numpy())
                    shares = np.tile(base, (len(rows), 1))
                    shares[row, part.column("places").flatten().to_numpy()] = part.column("shares").flatten().to_numpy()
                    for i in range(len(total)):
                        a = tile * _TILE + i
                        p, q = shares[:, a : a + 1], shares[:, a + 1 :]
                        total[i, a + 1 :] += ((p - q) ** 2 // (p + q)).sum(axis=0)
            if sum(x.size for x in sums.values()) > 1 << 23:
                yield from emit()
        yield from emit()

    return run


def source_divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", min_docs: int = 10, top: int = 10
) -> DataFrame:
    """Rank, for each source of a language, the other sources and the terms by how far they diverge.

    Returns lang, source, part, item, value and rank. Part `pair` has every other
    source of the language, with the divergence summed over all terms; part `term`
    the first `top` terms that the source uses more than its language does. Terms are
    runs of a-z and characters beyond ASCII, lower-cased in ASCII only, in at least
    `min_docs` documents of the language. Equal values rank by item.

    Null languages, sources and texts count as ''. Repeated rows count each time,
    extra columns are ignored, and an empty table gives no rows. The report has a row
    for every two sources of a language, so the mere list of sources is small beside
    it: that list, and nothing else, is sent to all tasks.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = store(term_counts(docs, min_docs), "term-counts")
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("terms"))
    lang = Window.partitionBy("lang")
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").na.fill(0)
    groups = groups.select(
        "lang", "source", "total", F.sum("total").over(lang).alias("lang_total"), F.sum("terms").over(lang).alias("terms"),
        (F.row_number().over(lang.orderBy("source")) - 1).alias("place"), F.count("*").over(lang).alias("sources"),
    )
    groups = store(groups, "source-totals")
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total"))

    telling = shares.withColumn("q", _share("lang_n", "lang_total")).where("p > q")
    telling = telling.select("lang", "source", "term", "n", "lang_n", F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    merged = telling.sortWithinPartitions("lang", "source").mapInPandas(_keep_skybands(top), telling.schema)
    terms = merged.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    by_term = shares.groupBy("lang", "term", "sources").agg(F.collect_list(F.struct("place", "p")).alias("found"))
    tiles = F.sequence(F.lit(0), F.expr(f"cast((sources - 1) div {_TILE} as int)"))
    by_term = by_term.select("lang", F.explode(tiles).alias("tile"), F.col("found.place").alias("places"), F.col("found.p").alias("shares"))
    summed = by_term.mapInArrow(_pair_sums(_unused(groups)), "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    one, other = groups.select("lang", "source", "place"), groups.select("lang", F.col("source").alias("item"), F.col("place").alias("their_place"))
    pairs = one.join(other, "lang").where("place <> their_place").withColumns({"a": F.least("place", "their_place"), "b": F.greatest("place", "their_place")})
    pairs = pairs.join(summed, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def _unused(groups: DataFrame) -> dict[str, np.ndarray]:
    """By language, each source's share of a term that it never uses."""
    rows = groups.where("terms > 0").select("lang", "place", _share("0", "total").alias("p")).orderBy("lang", "place").toPandas()
    return {lang: mine.p.to_numpy(np.int64) for lang, mine in rows.groupby("lang")}
