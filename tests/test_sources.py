"""Readers of stored layers when nothing, or something unexpected, is stored."""

from __future__ import annotations

import pytest

from lakelayers.schema import RECORD_FIELDS
from lakelayers.sinks import storage


def test_missing_layers_read_as_empty_tables(spark, tmp_path):
    root = str(tmp_path / "nothing-here")
    with pytest.warns(UserWarning, match="missing"):
        silver = storage.read_silver(spark, root)
    assert silver.columns == list(RECORD_FIELDS) and silver.count() == 0
    assert storage.read_snapshot(spark, root).count() == 0
    assert storage.read_snapshot(spark, root, "2026-03-01").columns == ["ingest_date", "feed", "page", "pos", "record"]
    assert storage.slice_silver(spark, root, "X").count() == 0
    assert storage.read_gold(spark, root).count() == 0
    assert storage.read_current(spark, root).count() == 0


def test_stray_files_are_ignored_by_the_silver_reader(spark, tmp_path):
    root = str(tmp_path)
    rows = spark.createDataFrame([tuple("1" if f == "id" else "X" if f == "country" else "n" for f in RECORD_FIELDS)],
                                 ", ".join(f"{f} STRING" for f in RECORD_FIELDS))
    storage.publish_silver(rows, root)
    [folder] = (tmp_path / "silver").glob("run=*/*/country=X")
    (folder / "notes.txt").write_text("not a table", encoding="utf-8")
    assert storage.read_silver(spark, root).count() == 1
