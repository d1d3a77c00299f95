"""Turnover from stored sketches and windows of the stored map, against exact answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakelayers.plans import maps, turnover
from lakelayers.plans.directory import map_positions
from lakelayers.testing import diff, duckdb_rows

DAY = dt.date(2026, 3, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_turnover_of_small_states_is_exact(spark, data_dir, scale):
    got = turnover.id_turnover(spark, f"{data_dir}/{scale}")
    columns, want = duckdb_rows(f"{data_dir}/{scale}", turnover.EXACT_TURNOVER_SQL)
    assert got.columns == columns and diff([tuple(r) for r in got.collect()], want) == ({}, {})


def test_turnover_of_a_large_state_is_within_one_percent(spark, tmp_path):
    def day(n, first, last):
        ids = spark.range(first, last).select(F.lit(DAY + dt.timedelta(n)).alias("ingest_date"), F.to_json(F.struct(F.col("id").cast("string").alias("id"), F.lit("X").alias("country"))).alias("record"))
        turnover.add_days(ids, str(tmp_path))

    day(0, 0, 400_000)
    day(1, 100_000, 500_000)  # a day is added without touching the one before
    a, b = (DAY, DAY), (DAY + dt.timedelta(1), DAY + dt.timedelta(3))
    [row], [back] = (turnover.turnover(spark, str(tmp_path), *spans).collect() for spans in ((a, b), (b, a)))
    assert (row.country, row.state) == ("X", None)
    for value, exact in ((row.ids_a, 400_000), (row.ids_b, 400_000), (row.lost, 100_000), (row.gained, 100_000), (back.lost, row.gained)):
        assert abs(value - exact) <= 5_000
    assert turnover.turnover(spark, str(tmp_path), (dt.date(1999, 1, 1),) * 2, (dt.date(1999, 1, 2),) * 2).count() == 0


WINDOWS = [(0, 60, -120, 0), (-90, 90, -180, 180), (10, -10, -180, 180), (-60, 60, 170, -100), (41, 42, -90, -88), (90, 90, 0, 0)]


def test_windows_read_few_files_and_every_row(spark, data_dir, tmp_path):
    placed = map_positions(spark, f"{data_dir}/sf0.1").persist()
    maps.store_map(placed, str(tmp_path), files=16)
    rows = [tuple(r) for r in placed.where("lat IS NOT NULL").collect()]
    for south, north, west, east in WINDOWS:
        got = maps.read_window(spark, str(tmp_path), placed.schema, south, north, west, east)
        over = lambda lon: west <= lon <= east if west <= east else lon >= west or lon <= east
        want = [r for r in rows if south <= r[6] <= north and over(r[7])]
        assert diff([tuple(r) for r in got.collect()], want) == ({}, {})
    lat, lon = rows[0][6:8]
    near = maps.read_window(spark, str(tmp_path), placed.schema, lat - 0.1, lat + 0.1, lon - 0.1, lon + 0.1)
    assert near.count() >= 1 and len(near.inputFiles()) <= 4
    placed.unpersist()


def test_map_without_positions(spark, tmp_path):
    maps.store_map(spark.createDataFrame([("1", None, None)], "id STRING, lat DOUBLE, lon DOUBLE"), str(tmp_path))
    assert maps.read_window(spark, str(tmp_path), "id STRING, lat DOUBLE, lon DOUBLE", -90, 90, -180, 180).count() == 0
