"""Hard negatives against a brute-force search, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from lakelayers.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, score string, win int, rank int"


def slow(rows, step):
    good = [(i, [math.floor(256 * x) for x in v], l) for i, v, l in rows if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, mine, label in good:
        if a % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(mine, v)), i, l) for i, v, l in good)
        for s, p, _ in [x for x in scored if x[2] == label and x[1] != a][:5]:
            near = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            found += [(a, p, k + 1, n, -s, -t) for k, (t, n, _) in enumerate(near)]
    return sorted(found)


def mine(spark, rows, step=10, **settings):
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in hn.hard_negatives(df, F.col("vec_id") % step == 0, **settings).collect())


def test_negatives_match_brute_force(spark):
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    near = lambda: [x + draw.gauss(0, 0.05) for x in draw.choice(centres)]
    rows = [(i, near() if i % 3 else [draw.gauss(0, 1) for _ in range(6)], draw.randrange(3)) for i in range(300)]
    rows += [(300 + i, rows[10][1], i % 3) for i in range(30)]  # ties
    rows += [(400, None, 1), (410, [1.0, None], 1), (420, [float("nan")], 0), (430, [float("inf")], 2), (440, [1.0], None), (450, [], 1), (460, [0.5, 2.0], 1), (470, [0.0] * 6, 9)]
    want = slow(rows, 10)
    assert len(want) > 300
    assert mine(spark, rows) == want
    assert mine(spark, rows, group_size=7) == want


def test_bounds_leave_far_rows_unscored(monkeypatch):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(1, 16)) * 300
    points = np.floor(base + draw.normal(size=(20, 16)))
    rows = np.floor(draw.normal(size=(4000, 16)) * 300)
    scored = []
    plain = hn.inner_products
    monkeypatch.setattr(hn, "inner_products", lambda v, a: scored.append(len(v)) or plain(v, a))
    group = hn.Group([(-1 - i, "a", p, [(hn._LEAST, hn._MOST)]) for i, p in enumerate(points)], True, 5)
    labels = np.full(2000, "a", object)
    found = group.search(iter([(np.arange(k, k + 2000), labels, rows[k : k + 2000]) for k in (0, 2000)]))
    assert sum(scored[20:]) < 2000 * 3  # of 20 anchors in the second block, all but the root score few rows
    for i, p in enumerate(points):
        assert list(found[i, 0][0]) == sorted((rows @ p).astype(int), reverse=True)[:5]


def test_odd_vectors_and_tables(spark):
    assert mine(spark, []) == [] and mine(spark, [(0, [1.0], 1)]) == [] and mine(spark, [(0, [], 1), (1, [], 1), (2, [], 2)]) == [(0, 1, 1, 2, 0, 0)]
    huge = [(0, [1e15, 1.0], 1), (1, [1e15, 1.0], 1), (2, [1e15, 2.0], 2), (3, [30.0, 3.0], 1), (4, [28.0, 3.0], 2)]
    assert (0, 1, 1, 2, 2**63 - 1, 2**63 - 1) in mine(spark, huge)
    twice = [(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (5, [1.0], 2), (5, [1.0], 2)]
    assert mine(spark, twice) == [(0, 1, 1, 5, 65536, 65536), (0, 1, 2, 5, 65536, 65536)]
