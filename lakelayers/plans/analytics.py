"""Geographic, linkage, text-similarity and model jobs over the directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.functions.scalars import url_host
from lakelayers.operators import geo, graph, model, text
from lakelayers.operators.cleaning import typed_records
from lakelayers.operators.versions import day_versions, numbered_days
from lakelayers.plans.snapshots import clean_day, day_lines
from lakelayers.schema import BREWERY_TYPES, RECORD_FIELDS
from lakelayers.sinks.storage import work_dir
from lakelayers.sources.tables import silver_breweries, snapshot_lines


def _silver(spark: SparkSession, base: str) -> DataFrame:
    return silver_breweries(spark, base).select(*RECORD_FIELDS)


def nearest_brewery(spark: SparkSession, base: str) -> DataFrame:
    """For every located brewery, the nearest brewery with another id and the distance in km."""
    return geo.nearest_neighbours(geo.located_points(_silver(spark, base)))


def radius_neighbor_counts(spark: SparkSession, base: str, radius_km: float = 25.0) -> DataFrame:
    """For every located brewery, the distinct other ids with a point within `radius_km`."""
    return geo.neighbour_counts(geo.located_points(_silver(spark, base)), radius_km)


def business_groups(spark: SparkSession, base: str) -> DataFrame:
    """Ids grouped into businesses linked, transitively, by a shared phone or website host."""
    silver = _silver(spark, base)
    phone = F.when(F.char_length("phone") >= 7, F.col("phone"))
    host = url_host("website_url")
    host = F.when(host != "", host)
    edges = graph.star_edges(silver, phone).unionByName(graph.star_edges(silver, host))
    nodes = silver.where(F.col("id").isNotNull()).select("id").distinct()
    return graph.component_sizes(graph.connected_components(nodes, edges))


def geo_clusters(spark: SparkSession, base: str, k: int = 8, seed: int = 7) -> DataFrame:
    """k-means on the sphere: located breweries grouped into k regions, centres refined to convergence.

    Points are unit vectors, so Euclidean k-means groups by great-circle
    closeness; each centre is reported as the latitude and longitude of its
    direction. Runs on MLlib's distributed k-means (k-means|| start).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = geo.located_points(_silver(spark, base))
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    fitted = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9, featuresCol="features", predictionCol="cluster").fit(vec)
    centres = [
        (i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(fitted.clusterCenters())
    ]
    cdf = spark.createDataFrame(centres, "cluster INT, cx DOUBLE, cy DOUBLE, cz DOUBLE").select(
        "cluster",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_lat"),
        F.degrees(F.atan2("cy", "cx")).alias("center_lon"),
    )
    out = fitted.transform(vec).select("id", "latitude", "longitude", "lat", "lon", F.col("cluster").cast("int"))
    out = out.join(F.broadcast(cdf), "cluster")
    from lakelayers.functions.scalars import great_circle_km

    return out.select(
        "id", "latitude", "longitude", "cluster", "center_lat", "center_lon",
        great_circle_km(F.col("lat"), F.col("lon"), F.col("center_lat"), F.col("center_lon")).alias("distance_km"),
    )


def near_duplicate_names(spark: SparkSession, base: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of ids in one state whose names have 3-gram Jaccard similarity >= threshold."""
    silver = _silver(spark, base).where(F.col("id").isNotNull() & F.col("name").isNotNull())
    items = silver.select("id", "country", "state", "name").distinct()
    items = items.select("id", "country", "state", text.trigram_set(text.name_key(F.col("name"))).alias("grams"))
    return text.similar_pairs(items.distinct(), ["country", "state"], threshold)


def type_from_name(spark: SparkSession, base: str) -> DataFrame:
    """Predicted type (and score) for each distinct name of raw records that arrive without a type."""
    fitted = model.fit(_silver(spark, base))
    recs = typed_records(snapshot_lines(spark, base))
    untyped = recs.where(F.col("brewery_type").isNull() & F.col("name").isNotNull()).select("name")
    return model.predict(fitted, untyped)


def type_model_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Recall and precision per true type of the name model on the latest day's cleaned rows."""
    fitted = model.fit(_silver(spark, base))
    test = clean_day(day_lines(snapshot_lines(spark, base), None)).where(F.col("brewery_type").isin(*BREWERY_TYPES))
    pred = model.predict(fitted, test.select("name"))
    scored = test.select("name", "brewery_type").join(pred, "name")
    per_true = scored.groupBy("brewery_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("predicted_type") == F.col("brewery_type")).alias("correct"),
    )
    per_pred = scored.groupBy(F.col("predicted_type").alias("brewery_type")).agg(F.count(F.lit(1)).alias("predicted"))
    out = per_true.join(per_pred, "brewery_type", "left").fillna(0, ["predicted"])
    return out.select(
        "brewery_type", "rows", "correct",
        (F.col("correct") / F.col("rows")).alias("recall"),
        "predicted",
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).alias("precision"),
    )


def closure_training_table(lines: DataFrame, horizon_days: int = 7) -> tuple[DataFrame, int]:
    """Open versions with history features and a label: the id turns 'closed' within `horizon_days` days.

    Features per (id, day): days seen, days since first seen, version changes so
    far, phone/web/coordinates present, and the type. Returns the table and the
    number of snapshot days. The table is stored, as models read it many times;
    names and places are left to the versions of the days that need them.
    """
    days = numbered_days(lines)
    sig = F.xxhash64(*[F.col(c) for c in ("name", "phone", "website_url", "address_1", "city", "postal_code")])
    facts = {
        "sig": sig,
        "has_phone": (F.coalesce(F.length("phone"), F.lit(0)) > 0).cast("double"),
        "has_web": F.col("website_url").isNotNull().cast("double"),
        "has_coords": F.col("latitude").isNotNull().cast("double"),
        "brewery_type": F.col("brewery_type"),
    }
    v = day_versions(lines, facts).join(days, "ingest_date")
    w = Window.partitionBy("id").orderBy("day_no")
    feats = v.withColumns(
        {
            "seen": F.row_number().over(w).cast("double"),
            "age": (F.col("day_no") - F.min("day_no").over(w)).cast("double"),
            "changed": F.coalesce((F.col("sig") != F.lag("sig").over(w)).cast("double"), F.lit(0.0)),
            "closed_on": F.min(F.when(F.col("brewery_type") == "closed", F.col("day_no"))).over(Window.partitionBy("id")),
        }
    ).withColumn("changes", F.sum("changed").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    label = (
        F.col("closed_on").isNotNull()
        & (F.col("closed_on") > F.col("day_no"))
        & (F.col("closed_on") <= F.col("day_no") + horizon_days)
    ).cast("double")
    table = feats.where("brewery_type <> 'closed'").drop("sig", "changed").withColumn("label", label)
    path = work_dir(lines.sparkSession, "closures")
    table.write.parquet(path)
    return lines.sparkSession.read.schema(table.schema).parquet(path), days.count()


def _closure_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    return Pipeline(
        stages=[
            StringIndexer(inputCol="brewery_type", outputCol="type_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["type_ix"], outputCols=["type_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["seen", "age", "changes", "has_phone", "has_web", "has_coords", "type_vec"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def closure_prediction(spark: SparkSession, base: str, horizon_days: int = 7) -> DataFrame:
    """Probability that each open brewery of the latest day turns 'closed' on a later day.

    A logistic regression (MLlib) is fitted on days whose full horizon is known
    and applied to the open versions of the latest day.
    """
    from pyspark.ml.functions import vector_to_array

    lines = snapshot_lines(spark, base)
    data, last = closure_training_table(lines, horizon_days)
    train = data.where(F.col("day_no") <= F.lit(last - horizon_days))
    shown = {c: F.col(c) for c in ("name", "country", "state")}
    latest = data.where(F.col("day_no") == F.lit(last)).join(day_versions(day_lines(lines, None), shown), ["ingest_date", "id"])
    fitted = _closure_pipeline().fit(train)
    p = vector_to_array("probability")[1]
    return fitted.transform(latest).select(
        "id", "name", "country", "state", "brewery_type", F.col("ingest_date").alias("as_of"),
        p.alias("probability"), (p >= 0.5).alias("predicted_closed"),
    )


def closure_holdout_auc(spark: SparkSession, base: str, horizon_days: int = 7) -> float | None:
    """Area under the ROC curve on held-out days: fit on days up to the last labelled
    horizon, score the next `horizon_days` labelled days. None when the held-out
    days have a single class."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data, last = closure_training_table(snapshot_lines(spark, base), horizon_days)
    labelled_until = last - horizon_days
    cut = labelled_until - horizon_days
    train = data.where(F.col("day_no") <= F.lit(cut))
    held = data.where((F.col("day_no") > F.lit(cut)) & (F.col("day_no") <= F.lit(labelled_until)))
    if train.select("label").distinct().count() < 2 or held.select("label").distinct().count() < 2:
        return None
    scored = _closure_pipeline().fit(train).transform(held)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


BUSINESS_GROUPS_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT id FROM silver_breweries WHERE id IS NOT NULL),
keyed AS (
  SELECT id, 'p:' || phone AS k FROM silver_breweries WHERE id IS NOT NULL AND length(phone) >= 7
  UNION
  SELECT id, 'h:' || host AS k FROM (
    SELECT id, lower(regexp_extract(substr(website_url, strpos(website_url, '://') + 3), '^[^/?#:]*')) AS host
    FROM silver_breweries WHERE id IS NOT NULL AND strpos(website_url, '://') > 0) WHERE host <> ''),
edges AS (SELECT DISTINCT a.id AS a, b.id AS b FROM keyed a JOIN keyed b USING (k) WHERE a.id <> b.id),
reach(node, r) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT reach.node, edges.b FROM reach JOIN edges ON reach.r = edges.a),
grp AS (SELECT node AS id, min(r) AS group_id FROM reach GROUP BY node)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grp
"""


NEAR_DUPLICATE_NAMES_SQL = """
WITH items AS (
  SELECT DISTINCT id, country, state, trim(regexp_replace(lower(name), '\\s+', ' ', 'g'), ' ') AS k
  FROM silver_breweries WHERE id IS NOT NULL AND name IS NOT NULL),
sets AS (
  SELECT id, country, state,
         list_distinct(list_transform(range(1, length(k) - 1), lambda i: substr(k, i, 3))) AS g
  FROM items WHERE length(k) >= 3),
pairs AS (
  SELECT a.id AS id_a, b.id AS id_b,
         len(list_intersect(a.g, b.g)) / len(list_distinct(list_concat(a.g, b.g))) AS similarity
  FROM sets a JOIN sets b ON a.country = b.country AND a.state = b.state AND a.id < b.id)
SELECT id_a, id_b, max(similarity) AS similarity FROM pairs GROUP BY id_a, id_b HAVING max(similarity) >= 0.8
"""


_POINTS_SQL = """
pts AS (
  SELECT DISTINCT id, latitude, longitude FROM silver_breweries
  WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND regexp_full_match(latitude, '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND regexp_full_match(longitude, '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND abs(CAST(latitude AS DOUBLE)) <= 90 AND abs(CAST(longitude AS DOUBLE)) <= 180),
p AS (SELECT *, radians(CAST(latitude AS DOUBLE)) AS phi, radians(CAST(longitude AS DOUBLE)) AS lam FROM pts),
d AS (
  SELECT a.id, a.latitude, a.longitude, b.id AS nid,
    2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((b.phi - a.phi) / 2), 2)
      + cos(a.phi) * cos(b.phi) * pow(sin((b.lam - a.lam) / 2), 2)))) AS dist
  FROM p a JOIN p b ON a.id <> b.id)
"""

NEAREST_BREWERY_SQL = f"""
WITH {_POINTS_SQL}
SELECT id, latitude, longitude, arg_min(nid, (dist, nid)) AS neighbor_id, min(dist) AS distance_km
FROM d GROUP BY id, latitude, longitude
"""

RADIUS_NEIGHBOR_COUNTS_SQL = f"""
WITH {_POINTS_SQL}
SELECT pts.id, pts.latitude, pts.longitude,
  coalesce((SELECT count(DISTINCT nid) FROM d WHERE d.id = pts.id AND d.latitude = pts.latitude
            AND d.longitude = pts.longitude AND dist <= 25.0), 0) AS neighbors
FROM pts
"""
