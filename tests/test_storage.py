"""Stored layers: reruns, partial replacement, versioned gold, restartable landing and replay."""

from __future__ import annotations

import datetime as dt
import json
import os
import warnings
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakelayers.operators import paging
from lakelayers.operators.cleaning import clean
from lakelayers.plans import layers
from lakelayers.plans.snapshots import clean_day
from lakelayers.schema import RECORD_FIELDS, record_schema
from lakelayers.sinks import storage
from lakelayers.sources.tables import brewery_pages, silver_breweries, snapshot_lines


def _rows(spark, *spec):
    data = [tuple({"id": i, "name": f"n{i}", "brewery_type": "micro", "country": c, "state": "s", "city": "c"}.get(f)
                  for f in RECORD_FIELDS) for i, c in spec]
    return spark.createDataFrame(data, record_schema())


def _multiset(df):
    return sorted(map(tuple, df.select(*RECORD_FIELDS).collect()), key=repr)


def test_publish_replaces_only_present_countries(spark, tmp_path):
    root = str(tmp_path)
    storage.publish_silver(_rows(spark, ("1", "X"), ("2", "Y"), ("3", "Y")), root)
    storage.publish_silver(_rows(spark, ("4", "X")), root)
    got = {(r.id, r.country) for r in storage.read_silver(spark, root).collect()}
    assert got == {("4", "X"), ("2", "Y"), ("3", "Y")}
    storage.publish_silver(_rows(spark, ("4", "X")), root)
    assert storage.read_silver(spark, root).count() == 3
    storage.publish_silver(_rows(spark, ("4", "X")).limit(0), root)
    assert storage.read_silver(spark, root).count() == 3


def test_gold_versions_and_empty_silver(spark, tmp_path):
    root = str(tmp_path)
    with pytest.warns(UserWarning):
        layers.run_gold(spark, root)
    assert storage.read_gold(spark, root).count() == 0
    storage.publish_silver(_rows(spark, ("1", "X"), ("2", "X")), root)
    layers.run_gold(spark, root)
    assert [tuple(r) for r in storage.read_gold(spark, root).collect()] == [("X", "s", "c", "micro", 2)]
    # A version folder without its commit marker is never read.
    os.makedirs(f"{root}/gold/version=99999999T999999999999-broken")
    assert storage.read_gold(spark, root).count() == 1


def test_silver_job_quarantines_and_fails_without_lines(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    lines = snapshot_lines(spark, base)
    day = lines.select(F.max("ingest_date")).first()[0]
    root = str(tmp_path)
    storage.load_silver(silver_breweries(spark, base), root)
    report = layers.run_silver(spark, root, day, lines)
    assert report.published
    quarantine = spark.read.schema("line_id BIGINT, reason STRING, ingest_date DATE").parquet(f"{root}/quarantine")
    assert report.bad_lines == quarantine.count()
    assert report.bad_lines == lines.where(F.col("ingest_date") == day).join(
        quarantine.select("line_id").distinct(), "line_id", "left_semi"
    ).count()
    with pytest.raises(FileNotFoundError):
        layers.run_silver(spark, root, dt.date(1999, 1, 1), lines)
    before = _multiset(storage.read_silver(spark, root))
    layers.run_silver(spark, root, day, lines)
    assert _multiset(storage.read_silver(spark, root)) == before


def test_replay_job_equals_declarative_table_and_restarts(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    lines = snapshot_lines(spark, base)
    silver = silver_breweries(spark, base).select(*RECORD_FIELDS)
    days = sorted(r[0] for r in lines.select("ingest_date").distinct().collect())
    root = str(tmp_path)
    storage.load_silver(silver, root)
    # Stop after the first three days, then restart.
    layers.replay_history(spark, lines.where(F.col("ingest_date") <= days[2]), root)
    done = layers.replay_history(spark, lines, root)
    assert done == days[3:]
    expected, _ = layers.replay_final_table(lines, silver)
    assert _multiset(storage.read_silver(spark, root)) == _multiset(expected)
    assert layers.replay_history(spark, lines, root) == []


def test_resumed_landing_equals_uninterrupted(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.1"
    pages = brewery_pages(spark, base)
    day = pages.select(F.max("run_date")).first()[0]
    whole = str(tmp_path / "whole")
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        layers.run_bronze(pages, whole, day)
    expected = sorted(map(tuple, storage.read_snapshot(spark, whole, day).select("feed", "page", "pos", "record").collect()))
    # Interrupted: one feed's first page was staged before the stop.
    part = str(tmp_path / "part")
    todo = paging.landed_pages(pages.where(F.col("run_date") == day))
    first = todo.orderBy("feed", "page").limit(1)
    staged = paging.land_records(pages.where(F.col("run_date") == day), first).join(first.select("response_id"))
    staged.write.partitionBy("feed", "page").parquet(f"{part}/_staging/run_date={day}")
    layers.resume_bronze(pages, part, day, feeds_per_batch=1)
    got = sorted(map(tuple, storage.read_snapshot(spark, part, day).select("feed", "page", "pos", "record").collect()))
    assert got == expected and len(got) > 0
    layers.resume_bronze(pages, part, day)
    again = sorted(map(tuple, storage.read_snapshot(spark, part, day).select("feed", "page", "pos", "record").collect()))
    assert again == expected


def test_failed_feed_keeps_earlier_landing(spark, tmp_path):
    t = dt.datetime(2026, 3, 29, 2, 0)
    day = dt.date(2026, 3, 29)
    schema = ("response_id BIGINT, feed STRING, run_date DATE, page INT, per_page INT, requested_at TIMESTAMP_NTZ, "
              "status INT, body STRING")
    good = [(1, "a", day, 1, 200, t, 200, '[{"id":"1"}]'), (2, "a", day, 2, 200, t, 200, "[]"),
            (3, "b", day, 1, 200, t, 200, '[{"id":"2"}]'), (4, "b", day, 2, 200, t, 200, "[]")]
    root = str(tmp_path)
    layers.run_bronze(spark.createDataFrame(good, schema), root, day)
    later = dt.datetime(2026, 3, 29, 3, 0)
    retry = good + [(5, "b", day, 1, 200, later, 500, "oops"), (6, "a", day, 1, 200, later, 200, '[{"id":"3"}]')]
    with pytest.warns(UserWarning, match="b on 2026-03-29 failed at page 1: status"):
        report = layers.run_bronze(spark.createDataFrame(retry, schema), root, day)
    assert report.failed == [("b", 1, "status")]
    got = {(r.feed, json.loads(r.record)["id"]) for r in storage.read_snapshot(spark, root, day).collect()}
    assert got == {("a", "3"), ("b", "2")}


def test_legacy_export_writes_json_arrays(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    lines = snapshot_lines(spark, base)
    root = str(tmp_path)
    report = {r.ingest_date: (r.path, r.records) for r in layers.export_legacy_layout(lines, root).collect()}
    for day, (path, n) in report.items():
        with open(f"{root}/{path}", encoding="utf-8") as fh:
            records = json.load(fh)
        assert path == f"{day:%Y/%m/%d}/breweries_data.json"
        assert len(records) == n == clean_day(lines.where(F.col("ingest_date") == day)).count()
        assert all(set(r) == set(RECORD_FIELDS) for r in records)
    # Rewriting replaces the files rather than adding to them.
    again = {r.ingest_date: r.records for r in layers.export_legacy_layout(lines, root).collect()}
    assert again == {d: n for d, (_, n) in report.items()}


def test_clean_keeps_rows_equal_only_after_normalising(spark):
    rows = _rows(spark, ("1", "X"), ("1", "X"))
    a = rows.limit(1).withColumn("phone", F.lit("(555) 1"))
    b = rows.limit(1).withColumn("phone", F.lit("555-1"))
    assert clean(a.unionByName(b)).count() == 2


def test_end_to_end_twice_equals_once(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.1"
    pages = brewery_pages(spark, base)
    day = pages.select(F.max("run_date")).first()[0]

    def run(root):
        storage.load_silver(silver_breweries(spark, base), root)
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            layers.run_bronze(pages, root, day)
        layers.run_silver(spark, root, day, storage.read_snapshot(spark, root, day))
        layers.run_gold(spark, root)

    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    run(once)
    run(twice)
    layers.run_bronze(pages, twice, day)
    layers.run_silver(spark, twice, day, storage.read_snapshot(spark, twice, day))
    layers.run_gold(spark, twice)
    assert _multiset(storage.read_silver(spark, once)) == _multiset(storage.read_silver(spark, twice))

    def gold(root):
        return Counter(map(tuple, storage.read_gold(spark, root).collect()))

    assert gold(once) == gold(twice)
    assert storage.read_snapshot(spark, once).count() == storage.read_snapshot(spark, twice).count()


def test_current_table_upserts_by_id(spark, data_dir, tmp_path):
    from lakelayers.operators.versions import current_versions, version_candidates

    lines = snapshot_lines(spark, f"{data_dir}/sf0.01")
    days = sorted(r[0] for r in lines.select("ingest_date").distinct().collect())
    root = str(tmp_path)
    # Days applied out of order, and one day applied twice.
    for d in days[::-1][:5] + days[5::-1] + days[6:] + [days[3]]:
        storage.upsert_current(version_candidates(lines.where(F.col("ingest_date") == d)), root, buckets=8)
    got = storage.read_current(spark, root)
    assert _multiset_cols(got) == _multiset_cols(current_versions(lines))


def _multiset_cols(df):
    return Counter(map(tuple, df.collect()))


def test_interrupted_publish_changes_nothing(spark, tmp_path):
    root = str(tmp_path)
    storage.publish_silver(_rows(spark, ("1", "X"), ("2", "Y"), ("3", "")), root)
    # A run that stopped after one of its countries: files, but no commit marker.
    _rows(spark, ("9", "X")).write.partitionBy("country").parquet(f"{root}/silver/run=99999999T999999999999-stopped")
    os.remove(f"{root}/silver/run=99999999T999999999999-stopped/_SUCCESS")
    assert {r.id for r in storage.read_silver(spark, root).collect()} == {"1", "2", "3"}
    storage.publish_silver(_rows(spark, ("4", "X"), ("5", "")), root)
    assert {(r.id, r.country) for r in storage.read_silver(spark, root).collect()} == {("4", "X"), ("2", "Y"), ("5", "")}
    assert [r.id for r in storage.slice_silver(spark, root, "").collect()] == ["5"]
    assert [r.id for r in storage.slice_silver(spark, root, "X").collect()] == ["4"]


def test_corrected_lines_leave_the_quarantine(spark, tmp_path):
    day, root = dt.date(2026, 3, 29), str(tmp_path)
    good = '{"id":"1","name":"n","brewery_type":"micro","country":"X"}'

    def run(*records):
        lines = spark.createDataFrame([(day, i, r) for i, r in enumerate(records)], "ingest_date DATE, line_id BIGINT, record STRING")
        return layers.run_silver(spark, root, day, lines).bad_lines

    assert run(good, "broken") == 1
    assert run(good, good) == 0
    assert spark.read.schema("line_id BIGINT, reason STRING, ingest_date DATE").parquet(f"{root}/quarantine").count() == 0
