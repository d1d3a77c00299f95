"""JSON arrays read in many small blocks equal those that a JSON parser reads whole; texts are made up for the test."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from lakelayers.sources.json_arrays import read_arrays

NASTY = [{"a": '}"{['}, {"b": {"c": [1, {"d": "\\"}], "e": "é漢\\\\"}}, {}, {"f": "],[", "g": '\\"}'}, {"h": "x" * 900, "i": None}, {"j": "line\nend\t}"}]
GOOD = {
    "lines": "[\n" + ",\n".join(json.dumps(r) for r in NASTY * 60) + "\n]\n",
    "dense": json.dumps(NASTY * 60, ensure_ascii=False, separators=(",", ":")),
    "one": ' [ {"a" : 1 } ] ',
    "none": "[ ]",
}
BAD = ['{"a":1}', '[{"a":1}', '[{"a":1}] x', '[{"a":1},]', '[1,{"a":1}]', '[{"a":1},2]', '[{"a":1}{"b":2}]', '[{"a":"}]', '[{"a":1}]]', '[[{"a":1}]]', "  ", '[,{"a":1}]', "[{'a':1}]"]


@pytest.mark.parametrize("block", ["700", "128m"])
def test_arrays_are_read_in_blocks(spark, tmp_path, block):
    for name, text in [*GOOD.items(), *((f"bad{i}", t) for i, t in enumerate(BAD))]:
        (tmp_path / name).mkdir()
        (tmp_path / name / "data.json").write_text(text, encoding="utf-8")
    held = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        records, broken = read_arrays(spark, str(tmp_path), "data.json")
    finally:
        for k, v in held.items():
            spark.conf.set(k, v)
    got = Counter((r.path.split("/")[-2], json.dumps(json.loads(r.record), sort_keys=True)) for r in records.collect())
    assert got == Counter((name, json.dumps(r, sort_keys=True)) for name, text in GOOD.items() for r in json.loads(text))
    assert {r.path.split("/")[-2] for r in broken.collect()} == {f"bad{i}" for i in range(len(BAD))}


def test_texts_are_stored_once(spark, tmp_path, monkeypatch):
    made_up, file = random.Random(5), tmp_path / "in" / "data.json"
    file.parent.mkdir()
    file.write_text(json.dumps([{"a": f"{made_up.getrandbits(4000):x}"} for _ in range(2000)]))
    monkeypatch.setattr("lakelayers.sinks.storage.work_dir", lambda _, name: str(tmp_path / name))
    records, _ = read_arrays(spark, str(file.parent), "data.json")
    assert records.count() == 2000
    assert sum(f.stat().st_size for f in (tmp_path / "json-arrays").rglob("*.parquet")) < 1.2 * file.stat().st_size
