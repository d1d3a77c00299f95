"""Benchmark passages against plain Python, and classifiers by held-out accuracy."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakelayers.llm import contamination, quality, toxicity


def slow_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_passages_match_every_window(spark, block_bytes):
    draw = random.Random(5)
    words = [*"abcdefgh", "É", "7", "ß", "x y"]
    tests = [(i % 18, " ".join(draw.choices(words, k=draw.choice([0, 1, 3, 5, 12, 30])))) for i in range(20)] + [(None, "a b c d e f"), (99, None)]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 60))).upper() for _ in range(60)] + [None, "", f"so - {tests[-2][1]}!", *(t for _, t in tests)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, matches string")
    bench = spark.createDataFrame(tests, "item_id long, text string")
    got = {r.doc_id: r for r in contamination.find_passages(docs, bench, window=6, block_bytes=block_bytes).collect()}
    dirty = 0
    for i, text in enumerate(texts):
        mine, hit, items = slow_words(text), set(), set()
        for item, test in tests:
            theirs = slow_words(test)
            n = min(6, len(theirs))
            windows = {tuple(theirs[k : k + n]) for k in range(len(theirs) - n + 1)} if n else ()
            for k in range(len(mine) - n + 1):
                if windows and tuple(mine[k : k + n]) in windows:
                    hit |= {*range(k, k + n)}
                    items.add(item)
        dirty += bool(hit)
        assert (got[i].n_words, got[i].n_hit, {m.item_id for m in got[i].matches}) == (len(mine), len(hit), {None if x is None else str(x) for x in items})
        for m in got[i].matches:
            assert any(slow_words(t)[m.item_word : m.item_word + m.words] == mine[m.word : m.word + m.words] for x, t in tests if m.item_id == (None if x is None else str(x)))
    clean = contamination.decontaminate(docs, bench, window=6)
    assert clean.columns == docs.columns and clean.count() == len(texts) - dirty and {r.matches for r in clean.collect()} <= {"mine"}


def test_passages_without_tests_or_texts(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.matches) for r in contamination.find_passages(docs, none).collect()] == [(3, 0, [])]
    assert contamination.find_passages(docs.limit(0), none).count() == 0


def labelled(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
    return read("documents").select("doc_id", "text"), read("labels")


def test_quality_holds_on_unseen_labels(spark, data_dir):
    docs, labels = labelled(spark, data_dir)
    unseen = F.col("doc_id") % 3 == 1
    scored = quality.score_quality(docs, labels.where(~unseen)).join(labels.where(unseen), "doc_id").toPandas()
    assert ((scored.score >= 0.5) == (scored.quality == 1)).mean() > 0.95
    assert scored.score.between(0, 1).all()


def test_toxicity_holds_on_unseen_labels(spark, data_dir):
    docs, labels = labelled(spark, data_dir)
    labels = labels.withColumn("toxic_junk", F.col("toxic") * (1 - F.col("quality")))
    unseen = F.col("doc_id") % 4 == 1
    scored = toxicity.score_toxicity(docs, labels.where(~unseen), ["toxic", "toxic_junk"]).withColumnRenamed("toxic", "p")
    scored = scored.join(labels.where(unseen).select("doc_id", "toxic"), "doc_id").toPandas()
    assert ((scored.p >= 0.5) == (scored.toxic == 1)).mean() > 0.92
    assert scored[scored.toxic == 0].p.lt(0.5).mean() > 0.97


def test_later_categories_learn_from_earlier_ones():
    draw = np.random.default_rng(0)
    x = draw.normal(size=(3000, 3))
    first = x[:, 0] + 0.1 * draw.normal(size=3000) > 0
    chain = toxicity.fit_chain(x[:2000], np.column_stack([first, first])[:2000].astype(float))
    assert chain[1][-2] > 0.5 and ((toxicity.predict_chain(x[2000:], chain)[:, 1] > 0.5) == first[2000:]).mean() > 0.95


def test_scores_with_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None, 3), (2, "", 4), (None, "a " * 50_000, 5), (2, "", 4)], "doc_id long, text string, score int")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.score for r in quality.score_quality(docs, none).collect()] == [0.5] * 4
    assert [r.toxic for r in toxicity.score_toxicity(docs, none, ["toxic"]).collect()] == [0.5] * 4
    one = spark.createDataFrame([(1, 1, None), (2, None, 1)], "doc_id long, quality int, toxic int")
    assert quality.score_quality(docs, one).count() == 4 and quality.score_quality(docs.limit(0), one).count() == 0
