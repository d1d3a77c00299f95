"""Finding benchmark passages in training texts with suffix arrays.

Each batch of training texts is a shard with a suffix array of its own, in which
every suffix of the test texts is looked up by binary search. Shards are
independent, so training texts are never shuffled or gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns ASCII other than letters and digits into spaces.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_MATCH = "array<struct<item_id:string, item_word:int, word:int, words:int>>"


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of letters a-z, digits and anything beyond ASCII, lower-cased."""
    return (text or b"").translate(_WORD_BYTES).split()


class TestTexts:
    """Suffixes of a block of test texts, cut at the shortest match that counts.

    A match counts from `window` words on, or from a whole text that is shorter.
    """

    __test__ = False

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int) -> None:
        self.names = [name for name, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        found: dict[int, list[tuple[bytes, int, int]]] = {}
        for item, (_, text) in enumerate(items):
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)], ">u4")
            size = min(window, len(ids))
            for at in range(len(ids) - size + 1 if size else 0):
                found.setdefault(size, []).append((ids[at : at + size].tobytes(), item, at))
        self.suffixes = {
            size: (np.array([k for k, _, _ in rows], f"S{4 * size}"), np.array([r[1:] for r in rows], np.int64)) for size, rows in found.items()
        }

    def matches(self, texts: list[list[bytes]]) -> np.ndarray:
        """Longest verbatim matches in a shard of texts: rows of (text, item, item_word, word, words), sorted."""
        get = self.vocabulary.get
        ids = np.fromiter((get(w, 0) for t in texts for w in (*t, b"")), np.int64)  # 0 ends a text and stands for words of no test text
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        found = [np.empty((0, 5), np.int64)]
        for size, (keys, owners) in self.suffixes.items():
            # Suffixes that begin with a word of no test text can't match, so they are left out of the array.
            at = np.flatnonzero(known[size:] - known[:-size] == size)
            prefixes = np.ascontiguousarray(ids[at[:, None] + np.arange(size)].astype(">u4")).view(f"S{4 * size}").ravel()
            order = np.argsort(prefixes, kind="stable")
            suffix_array, prefixes = at[order], prefixes[order]
            low, high = np.searchsorted(prefixes, keys, "left"), np.searchsorted(prefixes, keys, "right")
            n = high - low
            owner = np.repeat(np.arange(len(keys)), n)
            place = suffix_array[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            item, item_word = owners[owner].T if len(owner) else np.empty((2, 0), np.int64)
            # Neighbouring suffixes that match at neighbouring places are one longer match.
            sort = np.lexsort((place, place - item_word, item))
            item, item_word, place = item[sort], item_word[sort], place[sort]
            new = np.ones(len(place), bool)
            new[1:] = (np.diff(item) != 0) | (np.diff(place) != 1) | (np.diff(item_word) != 1)
            first = np.flatnonzero(new)
            length = np.diff(np.append(first, len(place))) + size - 1
            text = np.searchsorted(starts, place[first], "right") - 1
            found.append(np.column_stack([text, item[first], item_word[first], place[first] - starts[text], length]))
        rows = np.concatenate(found)
        return rows[np.lexsort((rows[:, 3], rows[:, 0]))]


def _shards(texts: pd.Series, most: int = 1 << 20) -> Iterator[list[list[bytes]]]:
    """Runs of texts of up to `most` words; a longer text is a shard of its own."""
    shard: list[list[bytes]] = []
    held = 0
    for text in texts:
        words = words_of(text)
        if shard and held + len(words) > most:
            yield shard
            shard, held = [], 0
        shard.append(words)
        held += len(words)
    if shard:
        yield shard


def test_blocks(tests: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str | None, bytes | None]]]:
    """The test texts in blocks of about `block_bytes`, each small enough to send to every executor."""
    rows = tests.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for block in range(blocks):
        yield [(r["id"], r["text"] and bytes(r["text"])) for r in rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()]


test_blocks.__test__ = False


def _search(tests: TestTexts) -> Callable[[Column], Column]:
    @F.pandas_udf(f"n_words long, matches {_MATCH}")
    def search(texts: pd.Series) -> pd.DataFrame:
        sizes: list[int] = []
        lists: list[list[dict]] = []
        for shard in _shards(texts):
            base = len(lists)
            sizes += map(len, shard)
            lists += [[] for _ in shard]
            for text, item, item_word, word, words in tests.matches(shard).tolist():
                lists[base + text].append({"item_id": tests.names[item], "item_word": item_word, "word": word, "words": words})
        return pd.DataFrame({"n_words": sizes, "matches": lists})

    return search


def find_passages(
    docs: DataFrame, tests: DataFrame, window: int = 10, test_id: str = "item_id", text_col: str = "text", block_bytes: int = 8 << 20
) -> DataFrame:
    """Add n_words, matches and n_hit to training texts.

    `matches` lists longest verbatim matches with test texts, of at least `window`
    words or a whole shorter text: item_id, item_word, word (where they begin, in
    words from 0) and words. `n_hit` counts the words that lie in any of them.

    Test texts are taken block by block, so any number of them works. Null and
    empty texts have no words and match nothing.
    """
    found = [_search(TestTexts(items, window))(F.col(text_col).cast("binary")) for items in test_blocks(tests, test_id, "text", block_bytes)]
    columns = [c for c in docs.columns if c not in ("n_words", "matches", "n_hit")]
    searched = docs.select(*columns, F.array(*found).alias("_found"))
    covered = """aggregate(array_sort(transform(matches, m -> struct(m.word AS first, m.word + m.words AS stop))),
        named_struct('hit', 0L, 'stop', 0),
        (s, m) -> named_struct('hit', s.hit + greatest(0, m.stop - greatest(s.stop, m.first)), 'stop', greatest(s.stop, m.stop)),
        s -> s.hit)"""
    return searched.select(*columns, F.expr("_found[0].n_words AS n_words"), F.expr("flatten(_found.matches) AS matches")).withColumn("n_hit", F.expr(covered))


def decontaminate(docs: DataFrame, tests: DataFrame, window: int = 10, test_id: str = "item_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` in which no test passage occurs, with their own columns."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    return find_passages(rows, tests, window, test_id, "text").where("n_hit = 0").select("row.*")
