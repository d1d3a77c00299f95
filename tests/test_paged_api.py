"""The paged API reader over made-up pages served from files, and live runs on top of it."""

from __future__ import annotations

import datetime as dt
import io
import json
import urllib.error
import urllib.request
from email.message import Message

import pytest
from pyspark.sql import functions as F

from lakelayers.operators import paging
from lakelayers.plans import live
from lakelayers.sinks import storage
from lakelayers.sources import paged_api
from lakelayers.sources.paged_api import read_responses

DAY = dt.date(2026, 3, 29)


def serve(folder, *bodies):
    """Write pages 1, 2, ... as files; None leaves a page out. Returns the endpoint's address."""
    folder.mkdir(parents=True, exist_ok=True)
    for page, body in enumerate(bodies, start=1):
        if body is not None:
            (folder / f"page-{page}.json").write_text(body, encoding="utf-8")
    return f"file://{folder}/page-{{page}}.json"


def records(*names, country="X"):
    return json.dumps([{"id": n, "name": n, "brewery_type": "micro", "country": country} for n in names])


def landed(spark, feeds, **settings):
    pages = read_responses(spark, feeds, pause=0, **settings).withColumns({"response_id": F.monotonically_increasing_id(), "run_date": F.lit(DAY)})
    pages = spark.createDataFrame(pages.collect(), pages.schema)
    found = sorted((r.feed, r.page, r.pos, json.loads(r.record)["id"]) for r in paging.land_records(pages).collect())
    return found, {r.feed: (r.end_page, r.bad_page, r.reason) for r in paging.fetch_outcomes(pages).collect()}


@pytest.mark.parametrize("lanes", [1, 3, 8])
def test_many_feeds_end_and_fail_on_their_own(spark, tmp_path, lanes):
    long = [records(f"a{i}", f"b{i}") if i % 4 else records(f"a{i}") for i in range(9)]
    feeds = {
        "long": serve(tmp_path / "long", *long, "[]", records("late")),
        "none": serve(tmp_path / "none", "[]"),
        "object": serve(tmp_path / "object", records("x"), '{"breweries": []}', "[]"),
        "numbers": serve(tmp_path / "numbers", records("x"), "[1, 2]", "[]"),
        "cut": serve(tmp_path / "cut", records("x"), '[{"id": "x"', "[]"),
        "gap": serve(tmp_path / "gap", records("x"), None, records("y"), "[]"),
    }
    found, outcomes = landed(spark, feeds, lanes=lanes)
    assert found == sorted(("long", page, pos, r["id"]) for page, body in enumerate(long, 1) for pos, r in enumerate(json.loads(body), 1))
    assert outcomes == {
        "long": (10, None, None), "none": (1, None, None), "object": (None, 2, "not_array"), "numbers": (None, 2, "not_array"),
        "cut": (None, 2, "malformed"), "gap": (None, 2, "status"),
    }


def test_requests_carry_headers_and_are_tried_again(monkeypatch):
    asked = []

    def answer(request, timeout):
        asked.append((request.full_url, dict(request.header_items())))
        if len(asked) == 1:
            raise urllib.error.HTTPError(request.full_url, 503, "busy", Message(), io.BytesIO(b"busy"))
        if len(asked) == 2:
            raise urllib.error.URLError("no route")
        return urllib.request.addinfourl(io.BytesIO(b"[]"), Message(), request.full_url, 200)

    monkeypatch.setattr(paged_api.urllib.request, "urlopen", answer)
    address = paged_api.address_of("https://api.example/v1/breweries?by=x")
    options = {"feeds": json.dumps({"f": address}), "headers": json.dumps(paged_api.HEADERS), "per_page": "200", "lanes": "1", "retries": "2", "pause": "0"}
    reader = paged_api.PagedApiReader(options)
    rows = [(r[0], r[1], r[4], r[5]) for lane in reader.partitions() for r in reader.read(lane)]
    assert rows == [("f", 1, 200, "[]")]
    assert asked == [("https://api.example/v1/breweries?by=x&page=1&per_page=200", {"Content-type": "application/json"})] * 3
    assert paged_api.fetch_page("https://api.example", {"Accept": "text/plain"})[0] == 200 and asked[-1][1] == {"Accept": "text/plain"}


def test_live_run_goes_from_addresses_to_gold(spark, tmp_path):
    root = str(tmp_path / "lake")
    feeds = {"a": serve(tmp_path / "a", records("1", "2"), "[]"), "b": serve(tmp_path / "b", records("3", country="Y"), "oops")}
    with pytest.warns(UserWarning, match="b on 2026-03-29 failed at page 2: malformed"):
        report = live.run_live(spark, feeds, root, DAY, pause=0)
    assert report.failed == [("b", 2, "malformed")]
    assert {r["id"] for r in json.loads((tmp_path / "lake/2026/03/29/breweries_data.json").read_text())} == {"1", "2"}
    gold = lambda: {(r.country, r.brewery_count) for r in storage.read_gold(spark, root).collect()}
    assert gold() == {("X", 2)}
    feeds["b"] = serve(tmp_path / "b", records("3", country="Y"), "[]")
    assert live.run_live(spark, feeds, root, DAY + dt.timedelta(1), pause=0).failed == [] and gold() == {("X", 2), ("Y", 1)}
    # A day on which nothing lands repeats the counts.
    with pytest.warns(UserWarning):
        live.run_live(spark, {"a": serve(tmp_path / "gone")}, root, DAY + dt.timedelta(2), pause=0)
    assert gold() == {("X", 2), ("Y", 1)}


def test_failed_feeds_fall_back_on_their_latest_snapshot(spark, tmp_path):
    root, schema = str(tmp_path), "response_id BIGINT, feed STRING, run_date DATE, page INT, per_page INT, requested_at TIMESTAMP_NTZ, status INT, body STRING"
    at = dt.datetime(2026, 3, 29)

    def run(day, **bodies):
        rows = [(day * 10 + i, f"f?{feed}/1", DAY + dt.timedelta(day), page, 200, at, 200, body) for i, (feed, pages) in enumerate(bodies.items()) for page, body in enumerate(pages, 1)]
        rows = [(n, *r[1:]) for n, r in enumerate(rows)]
        return live.run_carried(spark.createDataFrame(rows, schema), root, DAY + dt.timedelta(day))

    names = lambda: {r.id for r in storage.read_silver(spark, root).collect()}
    assert run(0, a=[records("1"), "[]"], b=[records("2"), "[]"]).fallen_back == {} and names() == {"1", "2"}
    with pytest.warns(UserWarning, match="1 feeds of 2026-03-30 fall back"):
        report = run(1, a=[records("3"), "[]"], b=[records("9"), "oops"])
    assert report.fallen_back == {"f?b/1": DAY} and names() == {"3", "2"}
    assert run(2, a=["[]"], b=[records("4"), "[]"]).fallen_back == {} and names() == {"4"}
