"""What the stored jobs leave behind, on hand-made inputs and the small tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from lakelayers.operators import paging
from lakelayers.plans import archive, fetching, restatements, steps, stored
from lakelayers.sinks import storage
from lakelayers.sources.tables import brewery_pages, silver_breweries, snapshot_lines
from lakelayers.testing import multiset


def _file(root, day: str, content: str) -> None:
    os.makedirs(f"{root}/{day}")
    with open(f"{root}/{day}/breweries_data.json", "w", encoding="utf-8") as f:
        f.write(content)


def test_archive_layout_is_free_and_bad_files_are_reported(spark, tmp_path):
    beer = {"id": "a", "name": "Café", "brewery_type": "micro", "country": "X", "phone": "1-2"}
    source = tmp_path / "source"
    _file(source, "2026/03/01", json.dumps([beer, dict(reversed(beer.items()))], indent=2))
    _file(source, "2026/03/02", json.dumps([beer], ensure_ascii=False))
    _file(source, "2026/03/03", "[]")
    for day, content in enumerate(['[{"id": "a"}', '{"id": "a"}', '[{"id": "a"}, 3]', '[{"id": "a"}] []', "[null]", ""], start=4):
        _file(source, f"2026/03/{day:02}", content)
    with pytest.warns(UserWarning, match="6 archive files"):
        rows = archive.import_archive(spark, str(source), str(tmp_path / "out")).collect()
    assert sorted((r.ingest_date.day, r.name, r.phone) for r in rows) == [(1, "Café", "12"), (2, "Café", "12")]
    listed = {r.path.split("/")[-2] for r in spark.read.parquet(str(tmp_path / "out/unreadable")).collect()}
    assert listed == {"04", "05", "06", "07", "08", "09"}


def test_late_lines_rewrite_only_the_days_they_reach(spark, tmp_path):
    root = str(tmp_path)
    day = [dt.date(2026, 3, d) for d in range(1, 6)]

    def line(i, ingest, landed, name):
        record = json.dumps({"id": name, "name": name, "brewery_type": "micro", "country": "X"}) if name else "{"
        return (i, ingest, dt.datetime.combine(landed, dt.time(9)), record)

    schema = "line_id LONG, ingest_date DATE, landed_at TIMESTAMP_NTZ, record STRING"
    early = [line(1, day[0], day[0], "a"), line(2, day[1], day[1], "b")]
    restatements.restate(spark.createDataFrame(early, schema), root)
    before = {p for p in os.listdir(f"{root}/days/ingest_date=2026-03-01") if p.endswith(".parquet")}
    late = spark.createDataFrame([*early, line(3, day[1], day[3], "c"), line(4, day[1], day[3], "b"), line(5, day[1], day[3], None)], schema)
    want = [(day[0], day[0], 1, 0, 1), (day[1], day[1], 1, 0, 1), (day[3], day[1], 3, 1, 2)]
    for _ in range(2):
        assert sorted(map(tuple, restatements.restate(late, root, since=day[3]).collect())) == want
    assert before == {p for p in os.listdir(f"{root}/days/ingest_date=2026-03-01") if p.endswith(".parquet")}
    counts = spark.read.parquet(f"{root}/day_counts").groupBy("ingest_date").sum("brewery_count").collect()
    assert sorted(map(tuple, counts)) == [(day[0], 1), (day[1], 2)]


def test_landing_stores_the_successful_fetches(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    for job, rows in ((stored.land_day, fetching.bronze_ingest), (stored.land_history, fetching.bronze_backfill)):
        found, want = job(spark, base), rows(spark, base)
        assert found.columns == want.columns
        assert multiset(found.collect()) == multiset(want.collect())


def test_merging_a_day_again_changes_nothing(spark, data_dir, tmp_path):
    base, path = f"{data_dir}/sf0.001", str(tmp_path)
    silver = silver_breweries(spark, base)
    day = snapshot_lines(spark, base).where("ingest_date = DATE'2026-03-05'")
    storage.write_version(silver, path)
    seen = []
    for _ in range(2):
        stored.merge_day(spark, path, day)
        seen.append(multiset(storage.read_version(spark, path, silver.schema).collect()))
    assert seen[0] == seen[1] and seen[0]


def test_bodies_must_be_one_array_of_objects(spark):
    bodies = {
        '[{"a": 1, "a": 2}]': "data", " [ ] ": "empty", '[{"a": 1}] x': "malformed", "[{'a': 1}]": "malformed", '[{"a": NaN}]': "malformed",
        "": "malformed", '[{"a": 1}, "{"]': "not_array", "[null]": "not_array", '{"a": 1}': "not_array", "3": "not_array",
    }
    rows = [("f", dt.date(2026, 3, 1), i, str(i), dt.datetime(2026, 3, 1), 200, b) for i, b in enumerate(bodies, start=1)]
    pages = spark.createDataFrame(rows, "feed STRING, run_date DATE, page INT, response_id STRING, requested_at TIMESTAMP, status INT, body STRING")
    kinds = {r.page: r.kind for r in paging.classify_responses(pages).collect()}
    assert [kinds[i] for i in sorted(kinds)] == list(bodies.values())


def test_json_records_are_the_elements_of_each_body(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    want = set()
    for r in brewery_pages(spark, base).where("status = 200").collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(body, list):
            want |= {(r.response_id, i, json.dumps(x, sort_keys=True)) for i, x in enumerate(body, start=1)}
    found = [(r.response_id, r.pos, json.dumps(json.loads(r.record), sort_keys=True)) for r in steps.json_records(spark, base).collect()]
    assert len(found) == len(want) and set(found) == want


def test_rows_are_clustered_by_country(spark, data_dir):
    plan = steps.repartition_by_key(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(country" in plan
