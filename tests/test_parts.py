"""Tables in parts: what a read opens, what stops leave behind, and days published together."""

from __future__ import annotations

import datetime as dt

import pytest

from lakelayers.plans import layers
from lakelayers.schema import RECORD_FIELDS, record_schema
from lakelayers.sinks import parts, storage


def rows(spark, **ids):
    """Made-up breweries, one for each country=id."""
    return spark.createDataFrame([tuple({"id": i, "country": c}.get(f) for f in RECORD_FIELDS) for c, i in ids.items()], record_schema())


def opened(df):
    return {f.split("/silver/")[1].rsplit("/", 1)[0] for f in df.inputFiles()}


def test_reads_open_current_files_only(spark, tmp_path):
    root = str(tmp_path)
    storage.load_silver(rows(spark, X="0", Y="0", Z="0"), root)
    for i in range(1, 12):
        storage.publish_silver(rows(spark, **{"XY"[i % 2]: str(i)}), root)
    table = storage.read_silver(spark, root)
    assert {(r.country, r.id) for r in table.collect()} == {("X", "10"), ("Y", "11"), ("Z", "0")}
    assert len(opened(table)) == 3
    storage.compact_silver(spark, root)
    again = storage.read_silver(spark, root)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, table.collect()), key=str)
    assert len({f.split("/")[0] for f in opened(again)}) == 1


def test_a_stopped_commit_leaves_the_day_whole(spark, tmp_path, monkeypatch):
    root, day = str(tmp_path), dt.date(2026, 3, 29)
    lines = lambda text: spark.createDataFrame([(f, day, 1, 1, text) for f in ("a?x=1", "b")], "feed STRING, run_date DATE, page INT, pos INT, record STRING")
    held = lambda: {(r.feed, r.record) for r in storage.read_snapshot(spark, root, day).collect()}
    storage.write_snapshot(lines("old"), root)
    monkeypatch.setattr(parts, "commit", lambda *a, **b: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        storage.write_snapshot(lines("new"), root)
    assert held() == {("a?x=1", "old"), ("b", "old")}
    monkeypatch.undo()
    # A half-written list has a hidden name until it is complete.
    (tmp_path / "bronze/_commits/ingest_date=2026-03-29/_99999999.json").write_text('{"parts"')
    assert held() == {("a?x=1", "old"), ("b", "old")}
    storage.write_snapshot(lines("new"), root)
    assert held() == {("a?x=1", "new"), ("b", "new")}


def test_current_table_keeps_its_number_of_buckets(spark, tmp_path):
    from lakelayers.operators.versions import version_candidates

    def day(n):
        record = '{"id":"%d","name":"n%d","brewery_type":"micro","country":"X"}'
        data = [(dt.date(2026, 3, n), n * 100 + i, record % (i, n)) for i in range(20)]
        return version_candidates(spark.createDataFrame(data, "ingest_date DATE, line_id BIGINT, record STRING"))

    storage.upsert_current(day(1), str(tmp_path), buckets=4)
    storage.upsert_current(day(2), str(tmp_path), buckets=7)
    found = storage.read_current(spark, str(tmp_path)).collect()
    assert len(found) == 20 and {(r.name, r.first_seen.day, r.last_seen.day) for r in found} == {("n2", 1, 2)}


def test_gold_recounts_changed_countries_only(spark, tmp_path):
    root = str(tmp_path)
    gold = lambda: {(r.country, r.brewery_count) for r in storage.read_gold(spark, root).collect()}
    storage.load_silver(rows(spark, X="1", Y="2", **{"a/b": "3", "": "4"}).union(rows(spark, Y="5")), root)
    layers.run_gold(spark, root)
    assert gold() == {("X", 1), ("Y", 2), ("a/b", 1), ("", 1)}
    # Without their files, countries that haven't changed can't be counted again.
    for file in tmp_path.glob("silver/run=*/*/country=[!X]*/*.parquet"):
        file.write_text("unreadable")
    storage.publish_silver(rows(spark, X="6", Z="7").union(rows(spark, X="8")), root)
    layers.run_gold(spark, root)
    assert gold() == {("X", 2), ("Y", 2), ("Z", 1), ("a/b", 1), ("", 1)}
    layers.run_gold(spark, root)
    assert gold() == {("X", 2), ("Y", 2), ("Z", 1), ("a/b", 1), ("", 1)}
