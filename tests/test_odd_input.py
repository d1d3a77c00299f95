"""Legal but unusual lines and responses, made up for the tests, through reports, landings and streams."""

from __future__ import annotations

import datetime as dt

import pytest

from lakelayers.plans import snapshots

DAY, AT = dt.date(2026, 3, 29), dt.datetime(2026, 3, 29, 2, 4)
PAGES = "response_id BIGINT, feed STRING, run_date DATE, page INT, per_page INT, requested_at TIMESTAMP_NTZ, status INT, body STRING"
LINES = "line_id BIGINT, ingest_date DATE, feed STRING, landed_at TIMESTAMP_NTZ, record STRING"


@pytest.fixture
def tables(spark, tmp_path):
    """Store tables of responses (feed, page, body) and of lines (day, record); returns their folder."""

    def store(pages=(), lines=()):
        rows = [(i, f, DAY, p, 200, AT, 200, b) for i, (f, p, b) in enumerate(pages)]
        spark.createDataFrame(rows, PAGES).coalesce(1).write.parquet(f"{tmp_path}/brewery_pages.parquet")
        rows = [(i, DAY + dt.timedelta(d), "f", AT + dt.timedelta(d), r) for i, (d, r) in enumerate(lines)]
        spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(f"{tmp_path}/snapshot_lines.parquet")
        return str(tmp_path)

    return store


def test_reports_count_odd_lines(spark, tables):
    base = tables(lines=[(0, '{"latitude":1.5,"x":1,"x":2}'), (0, '{"id":[1],"city":true,"name":null}'), (1, "broken")])
    assert {tuple(r) for r in snapshots.type_drift_report(spark, base).collect()} == {("latitude", "number", 1), ("id", "array", 1), ("city", "boolean", 1)}
    assert {tuple(r) for r in snapshots.approx_distinct_phones_by_day(spark, base).collect()} == {(DAY, 0.0), (DAY + dt.timedelta(1), 0.0)}
