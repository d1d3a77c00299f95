"""Reports without reference SQL, checked against plain Python over the same rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakelayers.plans import analytics, directory, snapshots
from lakelayers.schema import RECORD_FIELDS

KINDS = {bool: "boolean", int: "number", float: "number", list: "array", dict: "object"}


def _objects(rows):
    """line_id -> parsed object for lines holding one JSON object."""
    out = {}
    for r in rows:
        try:
            v = json.loads(r.record)
        except (ValueError, TypeError):
            continue
        if isinstance(v, dict):
            out[r.line_id] = (r.ingest_date, v)
    return out


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/snapshot_lines.parquet").collect()


def test_schema_drift_report(spark, data_dir, lines):
    want = Counter()
    for day, obj in _objects(lines).values():
        for k in obj:
            if k not in RECORD_FIELDS:
                want[(day, k, "unknown")] += 1
        for f in RECORD_FIELDS:
            if f not in obj:
                want[(day, f, "missing")] += 1
    got = {(r.ingest_date, r.field, r.kind): r.records for r in snapshots.schema_drift_report(spark, f"{data_dir}/sf0.01").collect()}
    assert got == dict(want)


def test_type_drift_report(spark, data_dir, lines):
    want = Counter()
    for _, obj in _objects(lines).values():
        for f in RECORD_FIELDS:
            if f in obj and obj[f] is not None and not isinstance(obj[f], str):
                want[(f, KINDS[type(obj[f])])] += 1
    got = {(r.field, r.json_kind): r.records for r in snapshots.type_drift_report(spark, f"{data_dir}/sf0.01").collect()}
    assert got == dict(want)


def test_export_round_trip(spark, data_dir):
    base = f"{data_dir}/odd"
    silver = spark.read.parquet(f"{base}/silver_breweries.parquet").select(*RECORD_FIELDS)
    exported = [json.loads(r.record) for r in directory.export_json_records(spark, base).collect()]
    assert all(list(o) == list(RECORD_FIELDS) for o in exported)
    assert Counter(tuple(o[f] for f in RECORD_FIELDS) for o in exported) == Counter(map(tuple, silver.collect()))


def test_near_duplicate_names_on_the_table(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    rows = spark.read.parquet(f"{base}/silver_breweries.parquet").where("id IS NOT NULL AND name IS NOT NULL").collect()
    by_block = defaultdict(set)
    for r in rows:
        by_block[(r.country, r.state)].add((r.id, r.name))

    def grams(s):
        s = " ".join(s.lower().split())
        return {s[i:i + 3] for i in range(len(s) - 2)} if len(s) >= 3 else set()

    want = {}
    for items in by_block.values():
        items = sorted(items)
        for i, (a, na) in enumerate(items):
            ga = grams(na)
            for b, nb in items[i + 1:]:
                if a == b:
                    continue
                gb = grams(nb)
                if ga and gb:
                    j = len(ga & gb) / len(ga | gb)
                    key = (min(a, b), max(a, b))
                    if j >= 0.8:
                        want[key] = max(want.get(key, 0), j)
    got = {(r.id_a, r.id_b): r.similarity for r in analytics.near_duplicate_names(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v) for k, v in want.items())


def test_approx_distinct_phones_within_five_percent(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    cleaned = snapshots.clean_by_day(spark.read.parquet(f"{base}/snapshot_lines.parquet"))
    exact = {r.ingest_date: r.n for r in cleaned.where("phone IS NOT NULL AND phone <> ''")
             .groupBy("ingest_date").agg(F.count_distinct("phone").alias("n")).collect()}
    got = {r.ingest_date: r.approx_phones for r in snapshots.approx_distinct_phones_by_day(spark, base).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())
