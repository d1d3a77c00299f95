"""Stored landings follow the current responses, and streams take tables of many files in any order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakelayers.functions.records import line_problem, parse_record
from lakelayers.operators.cleaning import typed_records
from lakelayers.plans import layers
from lakelayers.sinks import storage
from lakelayers.testing import diff

DAY = dt.date(2026, 3, 29)
PAGES = "response_id BIGINT, feed STRING, run_date DATE, page INT, per_page INT, requested_at TIMESTAMP_NTZ, status INT, body STRING"


def pages(spark, *rows):
    """Made-up responses of one feed: (response_id, page, status, body), each requested a second after the one before."""
    start = dt.datetime(2026, 3, 29, 2)
    return spark.createDataFrame([(i, "a", DAY, p, 200, start + dt.timedelta(seconds=i), s, b) for i, p, s, b in rows], PAGES)


def landed(spark, root):
    return [r.record for r in storage.read_snapshot(spark, root, DAY).collect()]


FULL = [(1, 1, 200, '[{"id":"1"}]'), (2, 2, 200, "[]")]


def test_emptied_feed_loses_its_earlier_lines(spark, tmp_path):
    layers.run_bronze(pages(spark, *FULL), str(tmp_path), DAY)
    assert landed(spark, str(tmp_path)) == ['{"id":"1"}']
    layers.run_bronze(pages(spark, (3, 1, 200, "[]")), str(tmp_path), DAY)
    assert landed(spark, str(tmp_path)) == []


def test_resumed_landing_takes_newer_responses(spark, tmp_path):
    layers.resume_bronze(pages(spark, *FULL), str(tmp_path), DAY)
    layers.resume_bronze(pages(spark, *FULL, (3, 1, 200, '[{"id":"2"}]')), str(tmp_path), DAY)
    assert landed(spark, str(tmp_path)) == ['{"id":"2"}']


@pytest.mark.parametrize("line, problem", [
    (' {"id":"a"}\r', None), ('{"id":"a","meta":{"x":"}"}}', None), ('{"id":"a"} trailing', "malformed"), ('{"id":"a"}{"id":"b"}', "malformed"),
    ('{"id":"a"},{"id":"b"}', "malformed"), ("{'id':'a'}", "malformed"), ('{"id": NaN}', "malformed"), ('{"id":"a"', "malformed"),
    ('[{"id":"a"}]', "not_object"), ("5", "not_object"), (" \t", "blank"),
])
def test_a_line_is_one_json_object(spark, line, problem):
    df = spark.createDataFrame([(line,)], "record string").withColumn("p", parse_record("record"))
    assert df.select(line_problem("record", F.col("p"))).first()[0] == problem
