"""Property tests: the scalar rules agree with plain definitions on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakelayers.functions.scalars import digits_only, http_url_or_null, trim_spaces, url_host
from lakelayers.operators.aggregates import gold_counts
from lakelayers.schema import RECORD_FIELDS, record_schema

# Text mixing ASCII, digits, spaces, tabs, no-break spaces, non-ASCII digits and URL pieces.
ALPHABET = st.sampled_from(list("0123456789 ()+-.x/\t ٣éA:?#") + ["http://", "https://", "HTTP://", "www."])
TEXT = st.one_of(st.none(), st.lists(ALPHABET, max_size=12).map("".join))

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _digits(s):
    return None if s is None else "".join(ch for ch in s if ch in "0123456789")


def _trim(s):
    return None if s is None else s.strip(" ")


def _http(s):
    return s if s is not None and (s.startswith("http://") or s.startswith("https://")) else None


def _host(s):
    if s is None or "://" not in s:
        return None
    return re.match(r"^([^/?#:]*)", s.split("://", 1)[1]).group(1).lower()


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_scalar_rules_match_definitions(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    out = df.select(
        "i", digits_only("v").alias("d"), trim_spaces("v").alias("t"), http_url_or_null("v").alias("h"),
        url_host("v").alias("host"),
        digits_only(digits_only("v")).alias("dd"), trim_spaces(trim_spaces("v")).alias("tt"),
        http_url_or_null(http_url_or_null("v")).alias("hh"),
    ).orderBy("i").collect()
    for v, r in zip(values, out):
        assert r.d == _digits(v) and r.dd == r.d
        assert r.t == _trim(v) and r.tt == r.t
        assert r.h == _http(v) and r.hh == r.h
        assert r.host == _host(v)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["X", "Y", "", None]), st.sampled_from(["S", "s", None]),
                          st.sampled_from(["c", "C ", None]), st.sampled_from(["micro", "Micro", "bar"])),
                min_size=0, max_size=30))
def test_gold_counts_sum_to_rows_and_are_ordered(spark, rows):
    data = [tuple({"country": c, "state": s, "city": ci, "brewery_type": t}.get(f) for f in RECORD_FIELDS)
            for c, s, ci, t in rows]
    gold = gold_counts(spark.createDataFrame(data, record_schema())).collect()
    assert sum(r.brewery_count for r in gold) == len(rows)
    counts = [r.brewery_count for r in gold]
    assert counts == sorted(counts, reverse=True)
    assert len({(r.country, r.state, r.city, r.brewery_type) for r in gold}) == len(gold)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/snapshot_lines.parquet")
    from lakelayers.plans.snapshots import clean_by_day

    a = clean_by_day(lines).groupBy("ingest_date").count()
    b = clean_by_day(lines.repartition(13, F.col("feed"))).groupBy("ingest_date").count()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
