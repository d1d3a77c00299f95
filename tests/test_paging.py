"""The paged fetch walk: stop rule, retries, failures and landing."""

from __future__ import annotations

import datetime as dt
import json

from lakelayers.operators import paging

DAY = dt.date(2026, 3, 29)


def _body(n, start=0):
    return json.dumps([{"id": f"r{start + i}", "name": f"n{start + i}"} for i in range(n)])


def _pages(spark, rows):
    """rows: (response_id, feed, page, status, body, second offset)."""
    t0 = dt.datetime(2026, 3, 29, 2, 0, 0)
    data = [(rid, feed, DAY, page, 200, t0 + dt.timedelta(seconds=s), status, body) for rid, feed, page, status, body, s in rows]
    return spark.createDataFrame(
        data,
        "response_id BIGINT, feed STRING, run_date DATE, page INT, per_page INT, requested_at TIMESTAMP_NTZ, "
        "status INT, body STRING",
    )


def _outcome(spark, rows):
    return {r.feed: r.asDict() for r in paging.fetch_outcomes(_pages(spark, rows)).collect()}


def test_full_and_short_pages(spark):
    rows = [
        (1, "a", 1, 200, _body(200), 0), (2, "a", 2, 200, _body(200, 200), 1), (3, "a", 3, 200, _body(50, 400), 2),
        (4, "a", 4, 200, "[]", 3),
        (5, "b", 1, 200, _body(200), 0), (6, "b", 2, 200, _body(3, 200), 1), (7, "b", 3, 200, _body(200, 203), 2),
        (8, "b", 4, 200, "[]", 3), (9, "b", 5, 200, _body(9, 900), 4),
    ]
    out = _outcome(spark, rows)
    assert out["a"]["ok"] and out["a"]["records"] == 450 and out["a"]["end_page"] == 4
    assert out["b"]["ok"] and out["b"]["records"] == 403 and out["b"]["end_page"] == 4
    landed = paging.land_records(_pages(spark, rows))
    assert landed.where("feed = 'a'").count() == 450
    assert landed.where("feed = 'b'").count() == 403
    assert landed.where("feed = 'b' AND page = 5").count() == 0
    first = landed.where("feed = 'a' AND page = 1 AND pos = 1").first()
    assert json.loads(first.record) == {"id": "r0", "name": "n0"}


def test_retries_take_the_latest_response(spark):
    rows = [
        (1, "a", 1, 500, "<html>busy</html>", 0), (2, "a", 1, 200, _body(2), 5), (2, "a", 1, 200, _body(2), 5),
        (3, "a", 2, 200, _body(7), 6), (4, "a", 2, 200, _body(1), 9), (5, "a", 3, 200, "[]", 10),
    ]
    out = _outcome(spark, rows)["a"]
    assert out["ok"] and out["records"] == 3 and out["retried_pages"] == 2


def test_failures(spark):
    rows = [
        (1, "missing", 1, 200, _body(2), 0), (2, "missing", 3, 200, "[]", 1),
        (3, "status", 1, 503, "busy", 0), (4, "status", 2, 200, "[]", 1),
        (5, "cut", 1, 200, _body(2)[:-5], 0), (6, "cut", 2, 200, "[]", 1),
        (7, "object", 1, 200, '{"breweries": []}', 0), (8, "object", 2, 200, "[]", 1),
        (9, "scalars", 1, 200, "[1, 2]", 0), (10, "scalars", 2, 200, "[]", 1),
        (11, "noend", 1, 200, _body(2), 0),
        (12, "empty", 1, 200, "[]", 0),
    ]
    out = _outcome(spark, rows)
    assert (out["missing"]["ok"], out["missing"]["bad_page"], out["missing"]["reason"]) == (False, 2, "missing")
    assert (out["status"]["bad_page"], out["status"]["reason"]) == (1, "status")
    assert (out["cut"]["bad_page"], out["cut"]["reason"]) == (1, "malformed")
    assert (out["object"]["bad_page"], out["object"]["reason"]) == (1, "not_array")
    assert (out["scalars"]["bad_page"], out["scalars"]["reason"]) == (1, "not_array")
    assert (out["noend"]["bad_page"], out["noend"]["reason"]) == (2, "missing")
    assert out["empty"]["ok"] and out["empty"]["records"] == 0 and out["empty"]["end_page"] == 1
    assert all(o["records"] == 0 for f, o in out.items() if not o["ok"])
    landed = paging.land_records(_pages(spark, rows))
    assert landed.count() == 0
    pages = {r.feed: r.data_pages for r in paging.data_pages(_pages(spark, rows)).collect()}
    assert pages["empty"] == 0 and pages["cut"] is None


def test_record_on_two_pages_is_kept_twice(spark):
    rows = [(1, "a", 1, 200, _body(3), 0), (2, "a", 2, 200, _body(2, 2), 1), (3, "a", 3, 200, "[]", 2)]
    landed = paging.land_records(_pages(spark, rows))
    ids = [json.loads(r.record)["id"] for r in landed.collect()]
    assert sorted(ids) == ["r0", "r1", "r2", "r2", "r3"]


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(i, f"f{i % 3}", 1 + i // 3, 200, _body(4, i * 10), i) for i in range(12)]
    rows += [(100 + f, f"f{f}", 5, 200, "[]", 100) for f in range(3)]
    pages = _pages(spark, rows)
    a = sorted(map(tuple, paging.land_records(pages).collect()))
    b = sorted(map(tuple, paging.land_records(pages.repartition(7)).collect()))
    assert a == b and len(a) == 48


def test_page_ranges_cover_the_data_pages(spark):
    counts = spark.createDataFrame(
        [("a", DAY, 17), ("b", DAY, 0), ("c", DAY, None), ("d", DAY, 8)], "feed STRING, run_date DATE, data_pages INT"
    )
    ranges = {(r.feed, r.first_page, r.last_page) for r in paging.page_ranges(counts, 8).collect()}
    assert ranges == {("a", 1, 8), ("a", 9, 16), ("a", 17, 17), ("d", 1, 8)}
