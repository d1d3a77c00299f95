"""Physical plans: filters and column pruning reach the scan, no Python in query paths."""

from __future__ import annotations

import json

import pytest

from lakelayers.operators import paging
from lakelayers.plans import directory, fetching, snapshots, versions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [directory.gold_aggregate, directory.state_type_pivot, snapshots.silver_clean, snapshots.validation_report,
     versions.snapshot_diff, fetching.fetch_outcomes, fetching.bronze_backfill],
)
def test_no_python_evaluation(spark, data_dir, query):
    plan = _plan(query(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_gold_reads_only_its_four_columns(spark, data_dir):
    plan = _plan(directory.gold_aggregate(spark, f"{data_dir}/sf0.001"))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert schema.startswith("ReadSchema: struct<city:string,state:string,country:string,brewery_type:string>") or (
        all(c in schema for c in ("country", "state", "city", "brewery_type")) and "phone" not in schema
    )


def test_day_filter_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(snapshots.silver_clean(spark, f"{data_dir}/sf0.001", "2026-03-05"))
    pushed = plan[plan.index("PushedFilters: ") :].split("]")[0]
    assert "EqualTo(ingest_date,2026-03-05)" in pushed
    assert "ReadSchema: struct<ingest_date:date,record:string>" in plan
    plan = _plan(fetching.bronze_ingest(spark, f"{data_dir}/sf0.001", "2026-03-30"))
    assert "EqualTo(run_date,2026-03-30)" in plan


def test_landing_matches_a_plain_python_walk(spark, data_dir):
    """Brute force: walk each fetch's pages in Python and compare the landed records."""
    base = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{base}/brewery_pages.parquet").collect()
    latest = {}
    for r in {r.response_id: r for r in rows}.values():
        k = (r.feed, r.run_date, r.page)
        if k not in latest or (r.requested_at, r.response_id) > (latest[k].requested_at, latest[k].response_id):
            latest[k] = r
    want = []
    for feed, day in {(f, d) for f, d, _ in latest}:
        page, out = 1, []
        while True:
            r = latest.get((feed, day, page))
            if r is None or r.status != 200:
                out = None
                break
            try:
                body = json.loads(r.body)
            except ValueError:
                out = None
                break
            if not isinstance(body, list) or not all(isinstance(x, dict) for x in body):
                out = None
                break
            if not body:
                break
            out += [(feed, day, page, i + 1, json.dumps(x, sort_keys=True)) for i, x in enumerate(body)]
            page += 1
        want += out or []
    got = [(r.feed, r.run_date, r.page, r.pos, json.dumps(json.loads(r.record), sort_keys=True))
           for r in paging.land_records(spark.read.parquet(f"{base}/brewery_pages.parquet")).collect()]
    assert sorted(got) == sorted(want)
