"""Analytics jobs checked against brute-force computations on the same small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakelayers.operators import geo, graph, model, text
from lakelayers.plans import analytics, directory, snapshots
from lakelayers.schema import BREWERY_TYPES, RECORD_FIELDS, record_schema

R = 6371.0088
NUM = re.compile(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def _points(rows):
    pts = set()
    for r in rows:
        lat, lon = r.latitude, r.longitude
        if r.id is None or lat is None or lon is None or not NUM.match(lat) or not NUM.match(lon):
            continue
        if abs(float(lat)) <= 90 and abs(float(lon)) <= 180:
            pts.add((r.id, lat, lon))
    return sorted(pts)


def _dist(a, b):
    p1, p2 = math.radians(float(a[1])), math.radians(float(b[1]))
    dl = math.radians(float(b[2])) - math.radians(float(a[2]))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


@pytest.fixture(scope="module")
def silver_rows(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/silver_breweries.parquet").collect()


def test_nearest_and_radius_match_brute_force(spark, data_dir, silver_rows):
    pts = _points(silver_rows)
    best, within = {}, {}
    for p in pts:
        cands = [(_dist(p, q), q[0]) for q in pts if q[0] != p[0]]
        if cands:
            best[p] = min(cands)
        within[p] = len({q[0] for q in pts if q[0] != p[0] and _dist(p, q) <= 25.0})
    got = {(r.id, r.latitude, r.longitude): (r.distance_km, r.neighbor_id)
           for r in analytics.nearest_brewery(spark, f"{data_dir}/sf0.01").collect()}
    assert set(got) == set(best)
    for k, (d, n) in best.items():
        assert got[k][1] == n and got[k][0] == pytest.approx(d, abs=1e-9)
    counts = {(r.id, r.latitude, r.longitude): r.neighbors
              for r in analytics.radius_neighbor_counts(spark, f"{data_dir}/sf0.01").collect()}
    assert counts == within


def test_dense_points_and_duplicates(spark):
    # Made-up points: a tight cluster, exact duplicates of one spot under two ids, and a loner.
    rows = [("a", "10.0", "20.0"), ("b", "10.0", "20.0"), ("c", "10.001", "20.001"), ("d", "-45.5", "170.25"),
            ("a", "10.0005", "20.0")]
    df = spark.createDataFrame([(i, la, lo) for i, la, lo in rows], "id STRING, latitude STRING, longitude STRING")
    full = df.select(*[F.col(f) if f in df.columns else F.lit(None).cast("string").alias(f) for f in RECORD_FIELDS])
    pts = geo.located_points(full)
    near = {(r.id, r.latitude): (r.neighbor_id, r.distance_km) for r in geo.nearest_neighbours(pts).collect()}
    assert near[("a", "10.0")] == ("b", 0.0)
    assert near[("b", "10.0")][0] == "a"
    assert near[("d", "-45.5")][0] in {"a", "b", "c"} and near[("d", "-45.5")][1] > 5000
    cnt = {(r.id, r.latitude): r.neighbors for r in geo.neighbour_counts(pts, 25.0).collect()}
    assert cnt[("a", "10.0")] == 2 and cnt[("d", "-45.5")] == 0


def test_business_groups_match_union_find(spark, data_dir, silver_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = defaultdict(set)
    for r in silver_rows:
        if r.id is None:
            continue
        parent.setdefault(r.id, r.id)
        if r.phone is not None and len(r.phone) >= 7:
            by_key[("p", r.phone)].add(r.id)
        if r.website_url is not None and "://" in r.website_url:
            host = re.match(r"^([^/?#:]*)", r.website_url.split("://", 1)[1]).group(1).lower()
            if host:
                by_key[("h", host)].add(r.id)
    for ids in by_key.values():
        ids = sorted(ids)
        for other in ids[1:]:
            union(ids[0], other)
    roots = {i: find(i) for i in parent}
    sizes = Counter(roots.values())
    got = {r.id: (r.group_id, r.group_size) for r in analytics.business_groups(spark, f"{data_dir}/sf0.01").collect()}
    assert got == {i: (g, sizes[g]) for i, g in roots.items()}


def test_components_on_a_long_chain(spark):
    n = 40
    nodes = spark.createDataFrame([(f"{i:03d}",) for i in range(n)], "id STRING")
    edges = spark.createDataFrame([(f"{i:03d}", f"{i + 1:03d}") for i in range(n - 1) if i != 19], "a STRING, b STRING")
    got = {r.node: r.label for r in graph.connected_components(nodes, edges).collect()}
    assert all(got[f"{i:03d}"] == ("000" if i < 20 else "020") for i in range(n))


def test_near_duplicate_names_match_brute_force(spark):
    # Made-up names: near copies, case and spacing variants, a short name and other states.
    names = [("1", "Hill Top Brewing", "X", "S"), ("2", "hill  top brewing", "X", "S"), ("3", "Hill Top Brewing Co", "X", "S"),
             ("4", "Hilltop Brewing", "X", "S"), ("5", "Hill Top Brewing", "X", "T"), ("6", "Ab", "X", "S"),
             ("7", "Ab", "X", "S"), ("8", "Rivers End Ales", "X", "S"), ("9", "Rivers End Ale", "X", "S"),
             ("1", "Totally Different", "X", "S")]
    rows = [tuple({"id": i, "name": n, "country": c, "state": s, "brewery_type": "micro"}.get(f) for f in RECORD_FIELDS)
            for i, n, c, s in names]
    df = spark.createDataFrame(rows, record_schema())
    items = df.select("id", "country", "state", text.trigram_set(text.name_key(F.col("name"))).alias("grams")).distinct()
    got = {(r.id_a, r.id_b): r.similarity for r in text.similar_pairs(items, ["country", "state"], 0.8).collect()}

    def grams(s):
        s = " ".join(s.lower().split())
        return {s[i:i + 3] for i in range(len(s) - 2)} if len(s) >= 3 else set()

    want = {}
    for a in names:
        for b in names:
            if a[0] < b[0] and a[2:] == b[2:]:
                ga, gb = grams(a[1]), grams(b[1])
                if ga and gb and len(ga & gb) / len(ga | gb) >= 0.8:
                    want[(a[0], b[0])] = max(want.get((a[0], b[0]), 0), len(ga & gb) / len(ga | gb))
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(v) for k, v in want.items())


def test_type_model_matches_formula(spark, data_dir, silver_rows):
    train = [r for r in silver_rows if r.brewery_type in BREWERY_TYPES]

    def tok(s):
        return re.findall(r"[^\W_]+", s.lower())

    n_t = Counter(r.brewery_type for r in train)
    c_tw = Counter((w, r.brewery_type) for r in train for w in tok(r.name))
    c_t = Counter(r.brewery_type for r in train for _ in tok(r.name))
    vocab = {w for w, _ in c_tw}
    total = len(train)

    def score(name, t):
        s = math.log(n_t[t] / total) if n_t[t] else -math.inf
        return s + sum(math.log((c_tw[(w, t)] + 1) / (c_t[t] + len(vocab))) for w in tok(name) if w in vocab)

    fitted = model.fit(spark.read.parquet(f"{data_dir}/sf0.01/silver_breweries.parquet"))
    names = sorted({r.name for r in silver_rows})[:60] + ["Zzz Unknown", "micro brewing brewing"]
    got = {r.name: (r.predicted_type, r.score) for r in
           model.predict(fitted, spark.createDataFrame([(n,) for n in names], "name STRING")).collect()}
    for n in names:
        scores = [(score(n, t), -i, t) for i, t in enumerate(BREWERY_TYPES)]
        s, _, t = max(scores)
        assert got[n][0] == t and got[n][1] == pytest.approx(s)


def test_type_model_evaluation_counts_are_consistent(spark, data_dir):
    rows = analytics.type_model_evaluation(spark, f"{data_dir}/sf0.01").collect()
    test_rows = snapshots.clean_day(
        snapshots.day_lines(spark.read.parquet(f"{data_dir}/sf0.01/snapshot_lines.parquet"), None)
    ).where(F.col("brewery_type").isin(*BREWERY_TYPES)).count()
    assert sum(r.rows for r in rows) == test_rows
    assert all(0 <= r.recall <= 1 and r.correct <= r.rows for r in rows)


def test_approximate_queries_within_bounds(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    lines = spark.read.parquet(f"{base}/snapshot_lines.parquet")
    recs = snapshots.typed_records(lines).where(F.col("id").isNotNull())
    exact = {(r.country, r.state): r.n for r in recs.groupBy("country", "state").agg(F.count_distinct("id").alias("n")).collect()}
    approx = {(r.country, r.state): r.approx_ids for r in snapshots.approx_distinct_ids_by_state(spark, base).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    sizes = spark.read.parquet(f"{base}/silver_breweries.parquet").groupBy("country", "state", "city").count().collect()
    per_country = defaultdict(list)
    for r in sizes:
        per_country[r.country].append(r["count"])
    for r in directory.approx_city_size_quantiles(spark, base).collect():
        v = sorted(per_country[r.country])
        n = len(v)
        assert r.cities == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_geo_clusters_assign_every_located_point(spark, data_dir, silver_rows):
    out = analytics.geo_clusters(spark, f"{data_dir}/sf0.01", k=4).collect()
    assert len(out) == len(_points(silver_rows))
    assert {r.cluster for r in out} <= set(range(4))
    centres = {r.cluster: (r.center_lat, r.center_lon) for r in out}
    for r in out:
        d = [np.nan_to_num(_dist((None, r.latitude, r.longitude), (None, *c))) for c in centres.values()]
        assert r.distance_km == pytest.approx(_dist((None, r.latitude, r.longitude), (None, *centres[r.cluster])), abs=1e-6)
        assert r.distance_km <= min(d) + 1e-6


def test_closure_prediction_scores_every_open_brewery(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    out = analytics.closure_prediction(spark, base).collect()
    lines = spark.read.parquet(f"{base}/snapshot_lines.parquet")
    last = lines.select(F.max("ingest_date")).first()[0]
    from lakelayers.operators.versions import day_versions

    open_ids = day_versions(lines.where(F.col("ingest_date") == last)).where("brewery_type <> 'closed'")
    assert {r.id for r in out} == {r.id for r in open_ids.collect()}
    assert all(0.0 <= r.probability <= 1.0 and r.as_of == last for r in out)
    auc = analytics.closure_holdout_auc(spark, base)
    assert auc is None or 0.0 <= auc <= 1.0


def test_closure_prediction_parses_the_history_once(spark, monkeypatch):
    rows = [  # breweries made up for the test; every third one closes on day 6
        (10 * day + i, dt.date(2026, 3, day), json.dumps({"id": f"b{i}", "name": f"Brewery {i}", "country": "X", "brewery_type": "closed" if i % 3 == 0 and day > 5 else "micro"}))
        for day in range(1, 13)
        for i in range(9)
    ]
    read = spark.sparkContext.accumulator(0)

    def seen(record):
        read.add(1)
        return record

    lines = spark.createDataFrame(rows, "line_id LONG, ingest_date DATE, record STRING")
    lines = lines.withColumn("record", F.udf(seen, "string").asNondeterministic()("record"))
    monkeypatch.setattr(analytics, "snapshot_lines", lambda *_: lines)
    assert {(r.id, r.name) for r in analytics.closure_prediction(spark, "").collect()} == {(f"b{i}", f"Brewery {i}") for i in range(9) if i % 3}
    assert len(rows) <= read.value <= 2 * len(rows)


def test_names_are_ranked_by_a_short_key(spark):
    items = spark.createDataFrame([("1", "X", ["abc", "bcd"]), ("2", "X", ["abc", "bcd"])], "id STRING, state STRING, grams ARRAY<STRING>")
    pairs = text.similar_pairs(items, ["state"])
    assert [tuple(r) for r in pairs.collect()] == [("1", "2", 1.0)]
    ranked = [line for line in pairs._jdf.queryExecution().optimizedPlan().toString().splitlines() if "row_number()" in line]
    assert ranked and not any("grams" in line for line in ranked)
