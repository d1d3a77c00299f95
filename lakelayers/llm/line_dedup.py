"""Removing passages that repeat across documents, word by word.

Only DataFrame functions are used. Texts are winnowed: a window is a run of
`min_words` words, its fingerprint the smallest hash in it, and equal windows so
have equal fingerprints, wherever in a line or text they stand. Fingerprints that
occur once are dropped. The places of the others are joined, and each match is
extended both ways over all windows that share the fingerprint, its span: equal
spans are compared whole, and only where spans differ are their windows compared
one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.llm.stored import store

_DOC = ("id", "text_key")
_AT = ("id", "text_key", "first", "last")
_SPACE = " \t\n\x0b\f\r"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then(value)`, with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _words(text: Column) -> Column:
    # Spark splits at a plain blank much faster than by a pattern, which is left to the fewer other spaces.
    parts = F.flatten(F.transform(F.split(text, r"[\t\n\x0b\f\r]+"), lambda line: F.split(line, " ")))
    return F.transform(F.array_remove(parts, ""), lambda w: F.xxhash64(w))


def _spans(docs: DataFrame, min_words: int) -> DataFrame:
    """Spans of windows: first and last (words where windows begin), mark and run (hashes).

    `docs` has id, text_key and words (hashes). A window's fingerprint is the first of
    the smallest words in it that begin a short run of words. Neighbouring windows
    mostly share theirs. Each window is a row, which keeps the loops over its words
    in generated code; only windows whose fingerprint differs from the last one's stay.
    """
    gram = max(1, min_words // 6)
    width = min_words - gram + 1
    words, first, place, after = F.col("words"), F.col("first"), F.col("place"), F.col("after")
    begins = F.when(F.size(words) >= min_words, F.sequence(F.lit(0), F.size(words) - min_words))
    spans = docs.select(*_DOC, "words", F.explode(begins).alias("first"))

    # A smaller word takes over where it enters the window, a larger one when the last has left.
    left, entered = F.get(words, first - 1), F.get(words, first + width - 1)
    if width > 1:
        changed = F.least(left, F.try_add(entered, F.lit(1))) <= F.array_min(F.slice(words, first + 1, width - 1))
        spans = spans.where((first == 0) | changed)
    seen = F.slice(words, first + 1, width)
    spans = spans.select(*_DOC, "words", "first", (first + F.array_position(seen, F.array_min(seen)).cast("int") - 1).alias("place"))

    # The next smaller word, if it enters before this one leaves: by halves, as the smallest of many is found at once.
    spans = spans.withColumn("after", first + width)
    for step in (1 << n for n in reversed(range(width.bit_length()))):
        smaller = F.array_min(F.slice(words, after + 1, step)) < F.get(words, place)
        spans = spans.withColumn("after", F.when(smaller, after).otherwise(after + step))
    spans = spans.withColumn("last", F.least(place, after - width, F.size(words) - min_words))
    run = F.slice(words, first + 1, F.col("last") - first + min_words)
    return spans.select(*_DOC, "first", "last", F.xxhash64(F.slice(words, place + 1, gram)).alias("mark"), F.xxhash64(run).alias("run"))


def _copies(places: DataFrame, firsts: DataFrame, keys: list[str], min_words: int) -> DataFrame:
    """The places after the first one of their key; `near` if they overlap that."""
    later = places.join(firsts.where("places > 1"), keys).where(F.struct(*_AT) > F.col("place"))
    same = F.struct(*_DOC) == F.struct("place.id", "place.text_key")
    return later.select(*keys, *_DOC, "first", "last", (same & (F.col("first") < F.col("place.first") + min_words)).alias("near"))


def _firsts(places: DataFrame, keys: list[str]) -> DataFrame:
    return places.groupBy(*keys).agg(F.min(F.struct(*_AT)).alias("place"), F.count(F.lit(1)).alias("places"))


def _by_doc(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*_DOC).agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("runs")).select(F.struct(*_DOC).alias("of"), "runs")


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of words that also stand earlier: id, text_key, first, last (words from 0).

    `docs` has id, text_key and text. Earlier means a smaller id, then an earlier
    word. A word is in a run if any `min_words` words around it stand earlier,
    without overlap.
    """
    spans = store(_spans(docs.select(*_DOC, _words(F.col("text")).alias("words")), min_words), "spans")
    shared = store(spans.groupBy("mark").count().where("count > 1").select("mark"), "shared-marks")
    matched = store(spans.join(shared, "mark", "left_semi"), "matched-spans")

    firsts = store(_firsts(matched, ["mark", "run"]), "first-spans")
    copies = store(_copies(matched, firsts, ["mark", "run"], min_words), "copied-spans")

    # The first of equal spans, and copies too near to it, may have windows in other spans of the mark.
    mixed = store(firsts.groupBy("mark").count().where("count > 1").select("mark"), "mixed-marks")
    alone = firsts.select("mark", "place.*").union(copies.where("near").select("mark", *_DOC, "first", "last"))
    edges = store(_by_doc(alone.join(mixed, "mark", "left_semi")), "differing-spans")
    texts = docs.select(F.struct(*_DOC).alias("doc"), "text").join(edges.hint("merge"), F.col("doc") == F.col("of"))
    texts = texts.select("doc.*", _words(F.col("text")).alias("words"), "runs").select(*_DOC, "words", F.explode("runs").alias("span"))
    single = texts.select(*_DOC, "words", F.explode(F.sequence("span.first", "span.last")).alias("first"))
    window = F.slice("words", F.col("first") + 1, min_words)
    single = single.select(*_DOC, "first", F.col("first").alias("last"), F.xxhash64(window).alias("run"), F.hash(window).alias("check"))
    single = store(single, "windows")
    again = _copies(single, store(_firsts(single, ["run", "check"]).where("places > 1"), "first-windows"), ["run", "check"], min_words)
    later = copies.drop("mark", "run").union(again.drop("run", "check")).where("NOT near")
    later = later.select(*_DOC, "first", (F.col("last") + min_words - 1).alias("last"))

    doc = Window.partitionBy(*_DOC).orderBy("first", "last")
    reached = F.max("last").over(doc.rowsBetween(Window.unboundedPreceding, -1))
    later = later.withColumn("opens", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
    return (
        later.withColumn("passage", F.sum("opens").over(doc.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*_DOC, "passage")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("passage")
    )


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Delete every later copy of passages of at least `min_words` words, also within lines.

    Returns all rows and columns, with the text cut and `removed_runs` added
    (array of first and last word, from 0; null where nothing was removed). Words
    are what stands between white space, and the white space after a removed word
    goes with it. The first copy of a passage, by id and word, always stays;
    a copy that overlaps it in the same text counts as part of it.
    Shorter repeats, such as licence notes, stay too. A text that was said before
    in full becomes empty; null texts stay null. Rows that repeat both id and text
    count as one.
    """
    key = F.xxhash64(F.col(text_col))
    runs = repeated_runs(docs.select(F.col(id_col).alias("id"), key.alias("text_key"), F.col(text_col).alias("text")), min_words)
    runs = store(_by_doc(runs), "removed-runs")
    row = docs.select(F.struct(*docs.columns).alias("row"), F.struct(F.col(id_col).alias("id"), key.alias("text_key")).alias("doc"))
    # A merge join at every size: the list of removed runs grows with the documents.
    joined = row.join(runs.hint("merge"), F.col("doc") == F.col("of"), "left")

    def kept(words: Column) -> Column:
        def between(i: Column) -> Column:
            begin = F.coalesce(F.get("runs", i - 1)["last"] + 1, F.lit(0))
            return F.slice(words, begin + 1, F.coalesce(F.get("runs", i)["first"], F.size(words)) - begin)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("runs")), between)), "")

    old = F.col(f"row.{text_col}")
    lead = F.regexp_extract(old, r"^\s*", 0)
    # Words with the white space after them; what stands before the first word is put back, unless nothing is left.
    words = F.split(F.ltrim(old, F.lit(_SPACE)), r"(?<=\s)(?=\S)", -1)
    text = F.when(F.col("runs").isNull(), old).otherwise(_let(_let(words, kept), lambda k: F.when(k == "", k).otherwise(F.concat(lead, k)))).alias(text_col)
    others = [text if c == text_col else F.col(f"row.{c}") for c in docs.columns if c != "removed_runs"]
    return joined.select(*others, F.col("runs").alias("removed_runs"))
