"""Document quality from preference pairs (Bradley-Terry)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.features import describe, feature_matrix, fit_logistic, sample_labelled, telling_terms, text_bytes
from lakelayers.llm.stored import store


def preference_weights(x: np.ndarray, good: np.ndarray, pairs: int = 60_000, seed: int = 7) -> np.ndarray:
    """Weights under which good texts beat bad ones: logistic loss on feature differences of drawn pairs."""
    ones, zeros = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(ones) or not len(zeros):
        return np.zeros(x.shape[1])
    draw = np.random.default_rng(seed)
    return fit_logistic(x[draw.choice(ones, pairs)] - x[draw.choice(zeros, pairs)], np.ones(pairs))


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "quality", max_labelled: int = 20_000, terms: int = 40
) -> DataFrame:
    """Add a quality score from 0 to 1 to every row; 0.5 and more means good.

    `labels` holds ids with a 0/1 label; at most `max_labelled` of them are used,
    chosen by a hash of the id. The cut between bad and good is the quantile, over
    all scored rows, that equals the share of bad labels; it is moved to the widest
    gap between scores within one percent of the rows around it. Null and empty
    texts are scored like any other. With labels of one kind only, or none, every
    row scores 0.5.
    """
    sample = store(sample_labelled(docs, labels.select(id_col, label), max_labelled, id_col, text_col), "labelled-texts")
    vocabulary = telling_terms(sample, label, terms)
    x, y = feature_matrix(sample, vocabulary, [label])
    weights = preference_weights(x, y[:, 0] == 1)

    @F.pandas_udf("double")
    def strength(texts: pd.Series) -> pd.Series:
        return pd.Series([float(describe(t, vocabulary) @ weights) for t in texts], dtype="float64")

    columns = [c for c in docs.columns if c != "score"]
    scored = docs.select(*columns, strength(text_bytes(text_col)).alias("_strength"))
    if not weights.any():
        return scored.select(*columns, F.lit(0.5).alias("score"))
    return scored.select(*columns, _to_score(F.col("_strength"), *_cut(docs.select(strength(text_bytes(text_col)).alias("s")), 1 - y[:, 0].mean())).alias("score"))


def _cut(strengths: DataFrame, bad: float) -> tuple[float, float]:
    """Where good begins, and the spread of the scores around it."""
    levels = np.clip(np.linspace(bad - 0.01, bad + 0.01, 41), 0, 1)
    values = strengths.agg(F.percentile_approx("s", [*map(float, levels), 0.5], 20_000)).first()[0] or [0.0] * 42
    gaps = np.diff(values[:-1])
    at = int(np.argmax(gaps))
    cut = (values[at] + values[at + 1]) / 2
    return cut, max(abs(values[-1] - cut), 1e-9)


def _to_score(strength: Column, cut: float, spread: float) -> Column:
    return 1 / (1 + F.exp((F.lit(cut) - strength) * F.lit(4 / spread)))
