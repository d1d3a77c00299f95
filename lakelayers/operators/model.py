"""A multinomial naive Bayes type predictor built from group-by counts.

Score of type t for a name: ln(n_t / N) + sum over the name's tokens seen in
training (with repetition) of ln((c_tw + 1) / (C_t + V)), where n_t counts
training rows of type t, N all training rows, c_tw the occurrences of token w in
type-t names, C_t all token occurrences of type t and V the distinct training
tokens. The highest score wins; ties go to the earlier type in the type list.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.schema import BREWERY_TYPES

# Maximal runs of Unicode letters or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def tokens(name: Column) -> Column:
    """Tokens of a name after Unicode lower-casing."""
    return F.regexp_extract_all(F.lower(name), F.lit(TOKEN_PATTERN), 0)


@dataclass
class NameTypeModel:
    """Fitted counts: per-type priors and token totals (small), and per-(token, type) counts (a DataFrame)."""

    types: tuple[str, ...]
    log_prior: dict[str, float]
    log_denominator: dict[str, float]
    token_counts: DataFrame  # token, brewery_type, c
    vocabulary: DataFrame  # token


def fit(training: DataFrame, types: Sequence[str] = BREWERY_TYPES) -> NameTypeModel:
    """Fit on rows with name and brewery_type; only rows of the known types count."""
    rows = training.where(F.col("brewery_type").isin(*types)).select("name", "brewery_type")
    occ = rows.select("brewery_type", F.explode(tokens(F.col("name"))).alias("token"))
    token_counts = occ.groupBy("token", "brewery_type").agg(F.count(F.lit(1)).alias("c"))
    vocabulary = token_counts.select("token").distinct()
    # One row per known type: a bounded result, collected as model parameters.
    per_type = {
        r["brewery_type"]: (r["n"], r["tokens"])
        for r in rows.groupBy("brewery_type")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.size(tokens(F.col("name"))).cast("long")).alias("tokens"))
        .collect()
    }
    n_all = sum(n for n, _ in per_type.values())
    v = vocabulary.count()
    log_prior, log_den = {}, {}
    for t in types:
        n_t, c_t = per_type.get(t, (0, 0))
        log_prior[t] = math.log(n_t / n_all) if n_t else float("-inf")
        log_den[t] = math.log((c_t or 0) + v) if (c_t or 0) + v else 0.0
    return NameTypeModel(tuple(types), log_prior, log_den, token_counts, vocabulary)


def predict(model: NameTypeModel, names: DataFrame, name_col: str = "name") -> DataFrame:
    """Per distinct name: predicted_type and its score."""
    distinct = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    occ = distinct.select("name", F.explode(tokens(F.col("name"))).alias("token"))
    seen = occ.join(model.vocabulary, "token", "left_semi")
    k = seen.groupBy("name").agg(F.count(F.lit(1)).alias("k"))
    hits = (
        seen.join(model.token_counts, "token")
        .groupBy("name", "brewery_type")
        .agg(F.sum(F.log1p(F.col("c").cast("double"))).alias("s"))
    )
    hit_map = hits.groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("brewery_type", "s"))).alias("hit"))
    base = distinct.join(k, "name", "left").join(hit_map, "name", "left")
    kk = F.coalesce(F.col("k"), F.lit(0)).cast("double")
    scores = [
        F.struct(
            (
                F.lit(model.log_prior[t])
                - kk * F.lit(model.log_denominator[t])
                + F.coalesce(F.col("hit")[t], F.lit(0.0))
            ).alias("score"),
            F.lit(-i).alias("order"),
            F.lit(t).alias("predicted_type"),
        )
        for i, t in enumerate(model.types)
    ]
    best = F.greatest(*scores)
    return base.select("name", best.predicted_type.alias("predicted_type"), best.score.alias("score"))
