"""Cleaning rules on hand-made rows, including every kind of dirt they must survive."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from lakelayers.operators.aggregates import gold_counts
from lakelayers.operators.cleaning import bad_lines, clean, dedup, require, typed_records
from lakelayers.schema import RECORD_FIELDS, record_schema
from lakelayers.sinks import storage


def _row(**kw):
    return tuple(kw.get(f) for f in RECORD_FIELDS)


EDGE_ROWS = [
    _row(id="1", name="A", brewery_type="micro", country="X", state="S1", city="C1", phone="(555) 010-1",
         postal_code=" 01234 ", website_url="http://a.example"),
    _row(id="1", name="A", brewery_type="micro", country="X", state="S1", city="C1", phone="(555) 010-1",
         postal_code=" 01234 ", website_url="http://a.example"),
    _row(id="1", name="A", brewery_type="micro", country="X", state="S1", city="C1", phone="555.0101",
         postal_code=" 01234 ", website_url="http://a.example"),
    _row(id="2", name=None, brewery_type="micro", country="X", state="S1", city="C1"),
    _row(id="3", name="C", brewery_type=None, country="X", state="S1", city="C1"),
    _row(id="4", name="", brewery_type="closed", country="X", state="S1", city="C1", phone="n/a",
         postal_code="\t9", website_url="HTTP://d.example"),
    _row(id="5", name="E", brewery_type="micro", country=None, state="S1", city="C1"),
    _row(id="6", name="F", brewery_type="micro", country="Y/Z", website_url="www.f.example"),
    _row(id="7", name="G", brewery_type="micro", country="X", state="S1", city="c1", phone="1 x2",
         postal_code="A1 B2", website_url="https://"),
    _row(id="8", name="H", brewery_type="micro", country="", state="S2", city="C2", postal_code="  ",
         website_url=" http://h.example"),
]


def test_edge_rows_clean(spark):
    raw = spark.createDataFrame(EDGE_ROWS, record_schema())
    silver = clean(raw).where(F.col("country").isNotNull())
    rows = {(r.id, r.phone, r.postal_code, r.website_url) for r in silver.collect()}
    assert silver.count() == 6
    assert rows == {
        ("1", "5550101", "01234", "http://a.example"),
        ("4", "", "\t9", None),
        ("6", None, None, None),
        ("7", "12", "A1 B2", "https://"),
        ("8", None, "", None),
    }
    assert dedup(raw).count() == 9
    assert require(dedup(raw), ["name", "brewery_type"]).count() == 7


def test_edge_rows_gold_through_storage(spark, tmp_path):
    raw = spark.createDataFrame(EDGE_ROWS, record_schema())
    root = str(tmp_path)
    storage.publish_silver(clean(raw), root)
    silver = storage.read_silver(spark, root)
    assert sorted(r.country for r in silver.select("country").distinct().collect()) == ["", "X", "Y/Z"]
    got = [tuple(r) for r in gold_counts(silver).collect()]
    assert got == [
        ("X", "S1", "C1", "micro", 2),
        ("", "S2", "C2", "micro", 1),
        ("X", "S1", "C1", "closed", 1),
        ("X", "S1", "c1", "micro", 1),
        ("Y/Z", None, None, "micro", 1),
    ]
    only_x = storage.slice_silver(spark, root, "X")
    plan = only_x._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country" in plan
    assert only_x.count() == 4
    empty = storage.slice_silver(spark, root, "")
    assert [(r.id, r.country) for r in empty.collect()] == [("8", "")]


def test_line_classification(spark):
    # Made-up landed lines covering each way a line can be good or bad.
    lines = [
        (1, '{"id":"a","name":"x","zip":1}'),
        (2, '  {"id":"b","latitude":1.50,"longitude":-3,"tags":["t"],"meta":{"k":1}}\r'),
        (3, ""),
        (4, "   \t"),
        (5, '{"id":"c","name":"cut'),
        (6, '[{"id":"d"}]'),
        (7, '"text"'),
        (8, "42"),
        (9, "null"),
        (10, '{"id":"\\u00e9t\\u00e9","name":null}'),
        (11, '{"name":{"first":"a"},"phone":true,"address_2":[1,2]}'),
    ]
    df = spark.createDataFrame(lines, "line_id INT, record STRING")
    bad = {r.line_id: r.reason for r in bad_lines(df, ["line_id"]).collect()}
    assert bad == {3: "blank", 4: "blank", 5: "malformed", 6: "not_object", 7: "not_object", 8: "not_object",
                   9: "not_object"}
    good = {r.line_id: r for r in typed_records(df, ["line_id"]).collect()}
    assert set(good) == {1, 2, 10, 11}
    assert good[1].id == "a" and good[1].name == "x"
    assert float(good[2].latitude) == 1.5 and float(good[2].longitude) == -3
    assert good[10].id == "été" and good[10].name is None
    assert json.loads(good[11].name) == {"first": "a"}
    assert good[11].phone == "true" and json.loads(good[11].address_2) == [1, 2]


def test_cleaning_is_idempotent_on_normalised_columns(spark):
    raw = spark.createDataFrame(EDGE_ROWS, record_schema())
    once = clean(raw)
    twice = clean(once)
    cols = ["phone", "postal_code", "website_url"]
    assert sorted(map(tuple, once.select(cols).distinct().collect()), key=str) == sorted(
        map(tuple, twice.select(cols).distinct().collect()), key=str
    )
