"""Exact and near duplicates and repeated passages against plain Python, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakelayers.llm import exact, line_dedup, simhash

SCHEMA = "doc_id long, text string, id int, fingerprint string, runs string"


def table(spark, rows):
    """Rows of (doc_id, text) with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 7, "x", "y") for i, t in rows], SCHEMA)


def odd_texts():
    return ["", None, " \t\n", "one", "ONE", "é ß 漢字 🍺 ö", "same words here again and again", "a b", "word " * 30_000]


def test_exact_duplicates_match_grouping(spark):
    texts = [*odd_texts(), "a b", "ab", "a\tb ", "a  b", " ab", "x", "x"]
    rows = list(enumerate(texts * 2))
    got = {r.doc_id: r for r in exact.exact_duplicates(table(spark, rows)).collect()}
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    assert len(got) == len(rows)
    for members in groups.values():
        keep = min(members)[1]
        for _, i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(members), i == keep)


def test_exact_duplicates_tell_colliding_digests_apart(spark):
    rows = [(i, str(i % 5) * 3) for i in range(40)]
    got = exact.exact_duplicates(table(spark, rows), digest=lambda c: F.lit("all alike")).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {(i, i % 5, 8) for i in range(40)}


def test_exact_duplicates_with_null_and_repeated_ids(spark):
    got = exact.exact_duplicates(table(spark, [(None, "a"), (3, "a"), (3, "a"), (None, "b")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [(0, 0, 1, True), (0, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True)]


def slow_fingerprint(text, n):
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    base = [draw.choices(words, k=draw.randint(40, 400)) for _ in range(30)]
    texts = [*odd_texts()]
    for text in base:
        texts += [" ".join(w if draw.random() > 0.01 else "new" for w in text) for _ in range(4)]
    rows = [(i + 5, t) for i, t in enumerate(texts)]
    prints = {i: slow_fingerprint(t, 4) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(table(spark, rows)).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    assert len(set(group.values())) < len(group) - 20


@pytest.mark.parametrize("count", [1, 10**5, 10**8, 10**11])
def test_blocks_never_miss_a_close_pair(count):
    draw = random.Random(count)
    masks = simhash.block_masks(count, 4)
    for _ in range(300):
        a = draw.getrandbits(64)
        b = a
        for bit in draw.sample(range(64), 4):
            b ^= 1 << bit
        assert any(a & m % 2**64 == b & m % 2**64 for m in masks)


def slow_repeats(rows, least):
    """Words of each text that lie in a run of `least` words standing earlier, without overlap."""
    seen, cut = {}, defaultdict(set)
    for i, text in sorted(rows):
        words = (text or "").split()
        for a in range(len(words) - least + 1):
            of, at = seen.setdefault(tuple(words[a : a + least]), (i, a))
            if of != i or at + least <= a:
                cut[i] |= set(range(a, a + least))
    return cut


def test_repeated_passages_match_every_run(spark):
    draw = random.Random(3)
    lines = [" ".join(f"l{k}" for _ in range(draw.randint(0, 6))) for k in range(12)]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(1, 14)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, rows[0][1])]
    check_runs(spark, rows, 10)


@pytest.mark.parametrize("least", [1, 10, 50])
def test_repeated_passages_are_found_at_any_word(spark, least):
    draw = random.Random(least)
    words = [f"w{k}" for k in range(400)]
    source = draw.choices(words, k=900)
    rows = []
    for i in range(80):
        text = []
        for _ in range(draw.randint(1, 4)):
            at, size = draw.randrange(800), draw.randint(1, 3 * least)
            text += [*draw.choices(words, k=draw.randint(0, 90)), *source[at : at + size]]
        rows.append((i, "".join(w + draw.choice([" ", " ", "  ", "\n"]) for w in text)))
    check_runs(spark, [*rows, (90, " x " * 130), (91, "\ty " * 130), (92, "p q r " * 60)], least)


def check_runs(spark, rows, least):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_passages(table(spark, rows), min_words=least).collect()}
    cut = slow_repeats(rows, least)
    assert len(got) == len(rows) and sum(map(len, cut.values())) > 50
    for i, text in rows:
        assert (got[i].text or "").split() == [w for n, w in enumerate((text or "").split()) if n not in cut[i]]
        assert (got[i].removed_runs is None) == (not cut[i]) and (cut[i] or got[i].text == text)


def test_windows_are_compared_in_compiled_code(spark, monkeypatch, capsys):
    """Interpreted loops over all words take most of the time; Java never compiles methods over 8000 bytes."""
    plans, store = {}, line_dedup.store

    def explained(df, name):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            df.explain("codegen")
        finally:
            spark.conf.unset("spark.sql.adaptive.enabled")
        plans[name] = capsys.readouterr().out
        return store(df, name)

    monkeypatch.setattr(line_dedup, "store", explained)
    line_dedup.drop_repeated_passages(table(spark, [(1, "a b")]))
    for name in ("spans", "windows"):
        assert re.search(r"\*\(\d+\) Generate explode", plans[name]), name
        assert max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plans[name])) < 8000, name


def test_a_passage_inside_a_line_is_cut(spark):
    passage = " ".join(f"word{n}" for n in range(51))
    rows = [(1, f"before {passage} after"), (2, f"other\nstart {passage} other end\nlast")]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(table(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "other\nstart other end\nlast"}


def test_passages_keep_short_lines_first_copies_and_null_ids(spark):
    long, note = "many words " * 30, "licensed to all"
    rows = [(None, f"a\n{long}\nb"), (1, f"{note}\n{long}\nc"), (2, f"{note}\nd"), (2, f"{note}\nd")]
    got = sorted(r.text for r in line_dedup.drop_repeated_passages(table(spark, rows)).collect())
    assert got == sorted([f"a\n{long}\nb", f"{note}\nc", f"{note}\nd", f"{note}\nd"])


def test_no_rows(spark):
    none = table(spark, [])
    assert not exact.exact_duplicates(none).count() + simhash.near_duplicates(none).count() + line_dedup.drop_repeated_passages(none).count()
