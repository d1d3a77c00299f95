"""The source audit against plain Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakelayers.llm import divergence


def slow(rows, min_docs, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs.keys() | {lang for lang, _ in groups}:
        kept = {t for t, n in docs[lang].items() if n >= min_docs}
        mine = {s: c for (x, s), c in groups.items() if x == lang}
        mine["*whole"] = sum(mine.values(), Counter())
        total = {s: sum(c[t] for t in kept) for s, c in mine.items()}
        share = lambda s, t: 1 + 10**9 * (mine[s][t] + 2) // (total[s] + 2 * len(kept))
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for s in mine.keys() - {"*whole"}:
            pairs = [(-sum(far(share(s, t), share(o, t)) for t in kept), o.encode()) for o in mine.keys() - {"*whole", s}]
            terms = [(-far(share(s, t), share("*whole", t)), t.encode()) for t in kept if mine[s][t] and share(s, t) > share("*whole", t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


def audit(spark, rows, **settings):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n int, term string").repartition(5)
    return sorted(tuple(r) for r in divergence.source_divergence(docs, **settings).collect())


@pytest.mark.parametrize("tile", [64, 2])
def test_audit_matches_plain_python(spark, monkeypatch, tile):
    monkeypatch.setattr(divergence, "_TILE", tile)
    draw = random.Random(8)
    words = [f"w{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"] + ["É", "ß漢", "🍺", "it's", "MIX", "x1y"]
    rows = []
    for lang, sources in (("en", 5), ("fr", 2), (None, 3), ("one", 1)):
        for _ in range(60):
            source = draw.choice([None, *"abcdefgh"][:sources])
            weights = [1 + 5 * (hash((source, i)) % 7 == 0) for i in range(len(words))]
            rows.append((lang, source, " ".join(draw.choices(words, weights, k=draw.randint(0, 40)))))
    rows += [("rare", s, "only here") for s in "pqr"] + [("en", "empty", None), ("en", "empty", ""), rows[0], rows[0], ("en", "long", "wak " * 50_000)]
    want = slow(rows, 4, 6)
    assert {r[2] for r in want} == {"pair", "term"} and audit(spark, rows, min_docs=4, top=6) == want


def test_audit_of_an_empty_table(spark):
    assert audit(spark, []) == [] and audit(spark, [(None, None, None)]) == []


def test_skyband_keeps_what_few_dominate():
    draw = np.random.default_rng(2)
    n, lang_n, term = draw.integers(1, 30, 3000), draw.integers(1, 90, 3000), draw.permutation(3000)
    over = (n >= n[:, None]) & (lang_n <= lang_n[:, None]) & (term < term[:, None])
    assert set(divergence.skyband(n, lang_n, term, 10)) == set(np.flatnonzero(over.sum(axis=1) < 10))
