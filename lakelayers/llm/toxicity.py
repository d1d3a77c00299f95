"""Toxicity categories from a chain of linear classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.features import describe, feature_matrix, fit_logistic, sample_labelled, telling_terms, text_bytes, with_one
from lakelayers.llm.stored import store


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(with_one(x) @ weights, -30, 30)))


def fit_chain(x: np.ndarray, y: np.ndarray, folds: int = 3, seed: int = 7) -> list[np.ndarray]:
    """One weight vector per category. Each model also sees the probabilities of the categories before it.

    For training, those come from models that did not see the row, so that later
    models learn from probabilities as uncertain as the ones they will get.
    """
    fold = np.random.default_rng(seed).integers(0, folds, len(x))
    chain = []
    for category in y.T:
        unseen = np.zeros(len(x))
        for f in range(folds):
            unseen[fold == f] = probability(x[fold == f], fit_logistic(with_one(x[fold != f]), category[fold != f]))
        chain.append(fit_logistic(with_one(x), category))
        x = np.column_stack([x, unseen])
    return chain


def predict_chain(x: np.ndarray, chain: list[np.ndarray]) -> np.ndarray:
    """Probabilities, one column per category."""
    n = x.shape[1]
    for weights in chain:
        x = np.column_stack([x, probability(x, weights)])
    return x[:, n:]


def score_toxicity(
    docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id", text_col: str = "text", max_labelled: int = 20_000, terms: int = 300
) -> DataFrame:
    """Add a double column per category with its probability, in the order of the chain.

    `labels` holds ids with a 0/1 column per category; at most `max_labelled` rows
    are used, chosen by a hash of the id. Null and empty texts are scored like any
    other. Without labels every probability is 0.5.
    """
    sample = store(sample_labelled(docs, labels.select(id_col, *categories), max_labelled, id_col, text_col), "labelled-texts")
    vocabulary: dict[bytes, int] = {}
    for category in categories:
        for term in telling_terms(sample, category, terms // len(categories)):
            vocabulary.setdefault(term, len(vocabulary))
    chain = fit_chain(*feature_matrix(sample, vocabulary, categories))

    @F.pandas_udf(", ".join(f"p{i} double" for i in range(len(categories))))
    def predict(texts: pd.Series) -> pd.DataFrame:
        x = np.array([describe(t, vocabulary) for t in texts], np.float64).reshape(len(texts), 9 + len(vocabulary))
        return pd.DataFrame(predict_chain(x, chain), columns=[f"p{i}" for i in range(len(categories))])

    columns = [c for c in docs.columns if c not in categories]
    scored = docs.select(*columns, predict(text_bytes(text_col)).alias("_p"))
    return scored.select(*columns, *[F.col(f"_p.p{i}").alias(c) for i, c in enumerate(categories)])
