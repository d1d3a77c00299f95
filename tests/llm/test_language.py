"""Language identification by held-out accuracy, and the best path against trying every path."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from lakelayers.llm import language


def test_languages_hold_on_unseen_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    unseen = F.col("doc_id") % 4 == 2
    model = language.fit_languages(docs.where(~unseen))
    found = language.identify_languages(docs.where(unseen), model).select("lang", "text", F.col("language.lang").alias("found"), "language.score", "language.spans").toPandas()
    assert (found.lang == found.found).mean() > 0.98 and found.score.between(0, 1).all()
    for text, spans in zip(found.text, found.spans):
        assert [s.start for s in spans] == [0, *(s.end for s in spans[:-1])] and spans[-1].end == len(text)


def test_best_path_matches_every_path():
    draw = np.random.default_rng(4)
    sizes = np.array([0, 5, 1, 7, 0, 3, 6, 2] * 6)
    scores = -draw.exponential(3, size=(sizes.sum(), 3))
    got = language.best_paths(scores, sizes, 2.5)
    at = 0
    for n in sizes:
        mine = scores[at : at + n]
        worth = lambda path: mine[range(n), path].sum() - 2.5 * sum(a != b for a, b in zip(path, path[1:]))
        if n:
            assert np.isclose(worth(list(got[at : at + n])), max(worth(list(p)) for p in product(range(3), repeat=int(n))))
        at += n


SAMPLES = {
    "en": "the cat and the dog went to the house with all of their friends in the morning",
    "fr": "le chat et le chien sont dans la maison avec tous les amis de la famille ce matin",
    "ru": "кошка и собака пришли в дом со всеми своими друзьями рано утром",
    "el": "η γάτα και ο σκύλος πήγαν στο σπίτι με όλους τους φίλους τους το πρωί",
}


def small_model(spark):
    rows = [(i, text, lang) for i, (lang, text) in enumerate(SAMPLES.items())] * 3 + [(9, None, "en"), (10, "x", None)]
    return language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_scripts_and_spans_of_mixed_text(spark):
    mixed = f"{SAMPLES['en'].upper()}: «{SAMPLES['fr']}» — {SAMPLES['ru']}."
    texts = [mixed, "всеми", "the кошка dog", "漢字 and the house"]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.language for r in language.identify_languages(docs, small_model(spark)).collect()}
    assert [s.lang for s in found[0].spans] == ["en", "fr", "ru"]
    assert mixed[found[0].spans[1].start :].startswith("le chat") and mixed[found[0].spans[2].start :].startswith("кошка")
    assert found[1].lang == "ru" and found[2].lang == "en" and found[3].lang == "en"


def test_odd_texts_and_tables(spark):
    model = small_model(spark)
    texts = [None, "", "12 - 34 !", "²³ ́", "the", "house " * 400_000]
    docs = spark.createDataFrame([(None, t, "x", 1) for t in texts * 2], "doc_id long, text string, language string, score int")
    rows = language.identify_languages(docs, model).collect()
    assert [r.language.lang for r in rows] == ["und", "und", "und", "und", "en", "en"] * 2
    assert all(r.score == 1 and (r.language.score == 0) == (r.language.lang == "und") == (not r.language.spans) for r in rows)
    assert language.identify_languages(docs.limit(0), model).count() == 0
    none = language.fit_languages(docs.limit(0).withColumn("lang", F.lit("x")))
    assert {r.language.lang for r in language.identify_languages(docs, none).collect()} == {"und"}
