"""Text features and small linear models, shared by the classifiers.

Models are fitted on a bounded sample of labelled rows; features and scores are
computed for all rows on the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.contamination import words_of

_LETTERS = bytes(b for b in range(256) if b > 127 or chr(b).isalpha())
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SPACES = b" \t\n\v\f\r"
_STOPS = b".,;:!?'\"()-"


def terms(words: list[bytes]) -> set[bytes]:
    """Distinct words and the beginnings of longer ones, so that unseen compounds of a telling stem count too."""
    distinct = set(words)
    return distinct.union(*({w[:size] + b"-" for w in distinct if len(w) > size} for size in (5, 6, 7, 8)))


def describe(text: bytes | None, vocabulary: dict[bytes, int]) -> np.ndarray:
    """Shape of a text, then presence of each term of the vocabulary. An empty or null text is all zeros."""
    text = text or b""
    words = words_of(text)
    row = np.zeros(9 + len(vocabulary), np.float32)
    if not text:
        return row
    n, size = max(len(words), 1), len(text)
    letters, digits, stops = (size - len(text.translate(None, x)) for x in (_LETTERS, _DIGITS, _STOPS))
    spaces = size - len(text.translate(None, _SPACES))
    row[:9] = (
        np.log1p(len(words)),
        letters / n / 10,
        digits / size,
        stops / size,
        (size - letters - digits - stops - spaces) / size,
        (size - len(text.translate(None, _UPPER))) / size,
        text.count(b"\n") / n,
        len(set(words)) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
    )
    row[[9 + vocabulary[w] for w in terms(words) & vocabulary.keys()]] = 1
    return row


def sample_labelled(docs: DataFrame, labels: DataFrame, most: int, id_col: str, text_col: str) -> DataFrame:
    """Texts of up to `most` labelled rows, chosen by a hash of the id, with the label columns."""
    chosen = labels.dropna().orderBy(F.xxhash64(id_col), id_col).limit(most)
    return docs.select(id_col, F.col(text_col).cast("binary").alias("_text")).join(F.broadcast(chosen), id_col)


def telling_terms(sample: DataFrame, label: str, most: int) -> dict[bytes, int]:
    """Up to `most` words and beginnings whose presence says most about a 0/1 label.

    Ranked by chi-square with one degree of freedom. Below 20, a term among a
    million may well stand out by chance, so it is left out.
    """

    @F.pandas_udf("array<binary>")
    def distinct(texts: pd.Series) -> pd.Series:
        return pd.Series([list(terms(words_of(t))) for t in texts])

    n, ones = sample.agg(F.count(F.lit(1)), F.sum(label)).first()
    if not n or not ones or ones == n:
        return {}
    share = ones / n
    counts = sample.select(label, F.explode(distinct("_text")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("ones"))
    surprise = (F.col("ones") - share * F.col("n")) ** 2 / (F.col("n") * share * (1 - share))
    best = counts.where((F.col("n") >= 5) & (surprise >= 20)).orderBy(surprise.desc(), "term").limit(most).collect()
    return {bytes(r["term"]): i for i, r in enumerate(best)}


def feature_matrix(sample: DataFrame, vocabulary: dict[bytes, int], labels: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a bounded sample, on the driver."""

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([describe(t, vocabulary).tobytes() for t in texts], dtype=object)

    rows = sample.select(features("_text").alias("x"), *labels).collect()
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float32).reshape(len(rows), 9 + len(vocabulary))
    return x.astype(np.float64), np.array([[r[c] for c in labels] for r in rows], np.float64).reshape(len(rows), len(labels))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights that minimise the logistic loss plus a ridge penalty, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def with_one(x: np.ndarray) -> np.ndarray:
    """Add a constant column, for an intercept."""
    return np.column_stack([x, np.ones(len(x))])


def text_bytes(text_col: str) -> Column:
    return F.col(text_col).cast("binary")
