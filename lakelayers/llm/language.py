"""Language identification by spans: script, then word scores, then Viterbi.

A word's script leaves only the languages written in it. Among these, known words
score by how often each language uses them, others by their three-letter parts.
The best path through a text's words, with a price on every change of language,
labels its spans, so that a quotation doesn't decide the language of a whole text.

Words and parts are kept as hashes, so that whole batches of text are read with
array operations instead of word by word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.stored import store

UNKNOWN = "und"
SCRIPT, PART, WHOLE = range(3)
_BUCKETS = 1 << 18

#: First code points of letter ranges and the script that each begins, after the Unicode blocks.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0700, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "other"),
    (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"),
    (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "burmese"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"),
    (0x13A0, "other"), (0x1780, "khmer"), (0x1800, "mongolian"), (0x18B0, "other"), (0x1D00, "latin"), (0x1F00, "greek"), (0x2000, "latin"),
    (0x3040, "kana"), (0x3100, "other"), (0x3130, "hangul"), (0x3190, "other"), (0x31F0, "kana"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB50, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"),
    (0x10000, "other"), (0x20000, "han"),
]
_NAMES = sorted({name for _, name in SCRIPTS})


@cache
def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point: 1 for letters and 2 for marks, the lower-case form, and the script's place in _NAMES. The last entry stands for all beyond."""
    last = 0x33480
    kind = np.array([{"L": 1, "M": 2}.get(unicodedata.category(chr(i))[0], 0) for i in range(last)] + [0], np.uint8)
    lower = np.arange(last + 1, dtype=np.uint32)
    for i in np.flatnonzero(kind == 1):
        small = chr(i).lower()
        if len(small) == 1:
            lower[i] = ord(small)
    starts = [start for start, _ in SCRIPTS]
    script = np.array([_NAMES.index(name) for _, name in SCRIPTS], np.uint8)[np.searchsorted(starts, np.arange(last + 1), side="right") - 1]
    return kind, lower, script


class Words(NamedTuple):
    """All words of some texts, in order. A word is a run of letters and marks."""

    text: np.ndarray  #: the text that each word is in
    start: np.ndarray  #: its first character there
    letters: np.ndarray  #: how many letters it has
    script: np.ndarray
    whole: np.ndarray  #: hash of the lower-case word
    first: np.ndarray  #: where its parts begin in `parts`
    parts: np.ndarray  #: a bucket for every letter with its two neighbours


def read_words(texts: list[str]) -> Words:
    kind, lower, script = _letters()
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    codes = np.minimum(codes, len(kind) - 1)
    inside = kind[codes] > 0
    at = np.flatnonzero(inside)
    small = np.where(inside, lower[codes], np.uint32(0))
    begins = ~inside[at - 1]
    start, first = at[begins], np.flatnonzero(begins)
    # Odd constants spread letters over 32 bits; the highest bits name the bucket.
    mixed = small[:-2] * np.uint32(0x9E3779B1) + small[1:-1] * np.uint32(0x85EBCA77) + small[2:] * np.uint32(0xC2B2AE3D)
    parts = mixed[at - 1] >> np.uint32(32 - 18)
    place = at - np.repeat(start, np.diff([*first, len(at)]))
    powers = np.cumprod(np.full(place.max(initial=0) + 1, 0x100000001B3, np.uint64))
    edges = np.cumsum([1, *(len(t) + 1 for t in texts)])
    text = np.searchsorted(edges, start, side="right") - 1
    if not len(first):
        none = np.empty(0, np.int64)
        return Words(none, none, none, none, none, none, none)
    whole = np.add.reduceat(small[at] * powers[place], first) * np.uint64(0x9E3779B97F4A7C15)
    letters = np.add.reduceat((kind[codes[at]] == 1).astype(np.int64), first)
    return Words(text, start - edges[text], letters, script[codes[start]], whole.view(np.int64), first, parts)


class LanguageModel:
    """Scores words in every language, from counts of scripts, word parts and whole words."""

    def __init__(self, counts: pd.DataFrame) -> None:
        """`counts` has lang, kind, part and n; whole words should be frequent ones only."""
        self.languages = sorted(counts.lang.unique())
        by = {kind: counts[counts.kind == kind].pivot_table("n", "part", "lang", "sum", 0).reindex(columns=self.languages, fill_value=0) for kind in range(3)}
        letters = by[SCRIPT].reindex(range(len(_NAMES)), fill_value=0).to_numpy(float)
        self.written = letters >= 0.01 * letters.sum(axis=0).clip(1)
        parts = by[PART].reindex(range(_BUCKETS), fill_value=0).to_numpy(float) if self.languages else np.zeros((_BUCKETS, 0))
        self.parts = np.log((parts + 0.5) / (parts.sum(axis=0) + 1)).astype(np.float32)
        words = by[WHOLE].to_numpy(float)
        self.words = np.log((words + 0.1) / (parts.sum(axis=0) + 1)).astype(np.float32)
        # One word a slot, the most frequent; a word is known if its slot holds its hash.
        self.keys, self.slots = np.append(by[WHOLE].index.to_numpy(np.int64), 0), np.full(_BUCKETS, len(words))
        order = np.argsort(words.sum(axis=1), kind="stable")
        self.slots[self.keys[order] & (_BUCKETS - 1)] = order

    def score(self, words: Words) -> np.ndarray:
        """Log-likelihood of each word by language: 0 for the best, at least -12, and -20 in languages not written in its script.

        A word in a script of no known language says nothing: all its scores are 0.
        """
        score = np.add.reduceat(self.parts[words.parts], words.first)
        slot = self.slots[words.whole & (_BUCKETS - 1)]
        known = (self.keys[slot] == words.whole) & (slot < len(self.words))
        score[known] = self.words[slot[known]]
        written = self.written[words.script]
        best = np.where(written, score, -np.inf).max(axis=1, keepdims=True)
        score = np.where(written, np.maximum(score - np.where(np.isfinite(best), best, 0), -12), -20)
        return np.where(np.isfinite(best), score, 0).astype(np.float32)


def best_paths(scores: np.ndarray, sizes: np.ndarray, price: float) -> np.ndarray:
    """The best language of every word of many texts, where each change of language costs `price`.

    `scores` has a row per word, text after text; `sizes` counts each text's words.
    Where no stretch of a text favours another language by half the price, the best
    path never changes. The other texts advance together, one word a step.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    main = np.zeros(len(sizes), np.int64)
    main[sizes > 0] = np.add.reduceat(scores, starts).argmax(axis=1) if len(starts) else 0
    path = main[text]
    lead = np.cumsum(scores - scores[np.arange(len(scores)), path][:, None], axis=0, dtype=np.float64)
    before = np.concatenate([np.zeros((1, lead.shape[1])), lead[:-1]])
    # Each text is set below all earlier ones, so that the lowest point so far is one of its own.
    drop = (text * (2 * np.abs(lead).max(initial=0) + 1))[:, None]
    gain = lead - drop - np.minimum.accumulate(before - drop)
    mixed = np.zeros(len(sizes), bool)
    mixed[text[(gain > price / 2).any(axis=1)]] = True
    path[mixed[text]] = _viterbi(scores[mixed[text]], sizes[mixed], price)
    return path


def _viterbi(scores: np.ndarray, sizes: np.ndarray, price: float) -> np.ndarray:
    order = np.argsort(-sizes, kind="stable")
    rank = np.empty(len(sizes), np.int64)
    rank[order] = np.arange(len(sizes))
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(scores)) - np.repeat(starts, sizes)
    active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
    edges = np.concatenate([[0], np.cumsum(active)])
    at = edges[place] + np.repeat(rank, sizes)
    stepped = np.empty_like(scores)
    stepped[at] = scores
    came = np.empty(scores.shape, np.int32)
    here = np.arange(scores.shape[1])
    total = np.zeros((len(sizes), scores.shape[1]))
    for a, b in zip(edges, edges[1:]):
        total_now = total[: b - a]
        top = total_now.argmax(axis=1)[:, None]
        moved = np.take_along_axis(total_now, top, 1) - price
        came[a:b] = np.where(moved > total_now, top, here)
        np.maximum(total_now, moved, out=total_now)
        total_now += stepped[a:b]
    path = np.empty(len(scores), np.int64)
    state = total.argmax(axis=1)
    for a, b in zip(edges[-2::-1], edges[:0:-1]):
        path[a:b] = state[: b - a]
        state[: b - a] = came[np.arange(a, b), state[: b - a]]
    return path[at]


def _count_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each language uses scripts (by letters), word parts and whole words, batch by batch."""
    for frame in frames:
        for lang, texts in frame.groupby("lang").text:
            words = read_words(list(texts))
            for kind, found in ((SCRIPT, np.repeat(words.script, words.letters)), (PART, words.parts), (WHOLE, words.whole)):
                part, n = np.unique(found, return_counts=True)
                yield pd.DataFrame({"lang": lang, "kind": kind, "part": part.astype(np.int64), "n": n})


def fit_languages(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", max_texts: int = 4000, max_words: int = 50_000
) -> LanguageModel:
    """Learn from about `max_texts` texts of each language, drawn by a hash of id and text, or all if there are fewer.

    Rows with a null language or text are left out. The model holds the `max_words`
    most frequent words and a fixed number of word parts, so it fits in every task.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    known = known.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col).cast("string"), text_col).alias("draw"))
    sizes = known.groupBy("lang").count().collect()
    # A draw is uniform, so a share of its range holds about that share of the texts; texts are never shuffled.
    chosen = [(F.col("lang") == r["lang"]) & (F.col("draw") / 2.0**64 + 0.5 <= max_texts / r["count"]) for r in sizes]
    sample = known.where(reduce(or_, chosen, F.lit(False))).select("lang", "text")
    counts = sample.mapInPandas(_count_parts, "lang string, kind int, part long, n long").groupBy("lang", "kind", "part").agg(F.sum("n").alias("n"))
    counts = store(counts, "language-counts")
    frequent = counts.where(F.col("kind") == WHOLE).groupBy("part").agg(F.sum("n").alias("all")).where("all >= 3").orderBy(F.desc("all"), "part").limit(max_words)
    words = counts.where(F.col("kind") == WHOLE).join(frequent.select("part"), "part", "left_semi").select(counts.columns)
    return LanguageModel(counts.where(F.col("kind") != WHOLE).unionByName(words).toPandas())


def _blocks(texts: pd.Series, characters: int) -> Iterator[list[str]]:
    """Texts in order, in lists of about so many characters; a longer text stands alone."""
    held: list[str] = []
    size = 0
    for text in texts:
        if held and size + len(text or "") > characters:
            yield held
            held, size = [], 0
        held.append(text or "")
        size += len(text or "")
    if held:
        yield held


def label_texts(texts: list[str], model: LanguageModel, price: float) -> list[tuple[str, float, list[dict]]]:
    """Language, score and spans of each text."""
    words = read_words(texts)
    sizes = np.bincount(words.text, minlength=len(texts))
    letters = np.bincount(words.text, words.letters, len(texts))
    found: list[tuple[str, float, list[dict]]] = [(UNKNOWN, 0.0, [])] * len(texts)
    if not len(words.text) or not model.languages:
        return found
    scores = model.score(words)
    path = best_paths(scores, sizes, price)
    share = np.bincount(words.text * len(model.languages) + path, words.letters, len(texts) * len(model.languages)).reshape(len(texts), -1)
    main = share.argmax(axis=1)
    odds = np.exp(scores)
    belongs = np.bincount(words.text, odds[np.arange(len(odds)), main[words.text]] / odds.sum(axis=1), len(texts)) / sizes.clip(1)
    turns = np.flatnonzero(np.append(True, (np.diff(words.text) != 0) | (np.diff(path) != 0)))
    spans: list[list[dict]] = [[] for _ in texts]
    for text, start, lang in zip(words.text[turns].tolist(), words.start[turns].tolist(), path[turns].tolist()):
        if spans[text]:
            spans[text][-1]["end"] = start
        spans[text].append({"lang": model.languages[lang], "start": start if spans[text] else 0, "end": len(texts[text])})
    for i in np.flatnonzero(letters):
        found[i] = model.languages[main[i]], float(min(belongs[i], 1)), spans[i]
    return found


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", price: float = 8.0, block_characters: int = 1 << 21) -> DataFrame:
    """Add the column language: lang, score and spans (in place of one of that name).

    `lang` is the language of most letters, of equals the first by name, and `und`
    for null texts and texts without a letter. `score`, from 0 to 1, is the mean
    probability that the text's words belong to it. `spans` lists (lang, start, end)
    in characters and covers a text without gaps; texts without a letter have none.
    A model fitted on no texts finds only `und`.
    """

    @F.pandas_udf("lang string, score double, spans array<struct<lang:string,start:int,end:int>>")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [row for block in _blocks(texts, block_characters) for row in label_texts(block, model, price)]
        return pd.DataFrame(found, columns=["lang", "score", "spans"])

    return docs.withColumn("language", identify(text_col))
