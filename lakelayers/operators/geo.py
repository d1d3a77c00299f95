"""Spatial operators: neighbours within a radius and nearest neighbours, as grid joins.

Points are placed on the unit sphere as 3-D vectors and bucketed into cubic
cells. A point only meets the points of the 27 cells around its own, so no pair
outside that block is ever formed; a dense cell is an ordinary skewed join key,
which adaptive execution splits across tasks. Distances are great-circle
distances on a sphere of radius 6371.0088 km.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.scalars import EARTH_RADIUS_KM, coordinates_valid, great_circle_km

_OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def chord(km: float) -> float:
    """Straight-line distance on the unit sphere of a great-circle distance in km."""
    return 2.0 * math.sin(min(km / (2.0 * EARTH_RADIUS_KM), math.pi / 2))


def located_points(silver: DataFrame) -> DataFrame:
    """Distinct (id, latitude, longitude) with a non-NULL id and valid coordinates, plus lat/lon/x/y/z."""
    pts = (
        silver.where(F.col("id").isNotNull() & coordinates_valid("latitude", "longitude"))
        .select("id", "latitude", "longitude")
        .distinct()
    )
    lat = F.radians(F.col("latitude").cast("double"))
    lon = F.radians(F.col("longitude").cast("double"))
    return pts.withColumns(
        {
            "lat": F.col("latitude").cast("double"),
            "lon": F.col("longitude").cast("double"),
            "x": F.cos(lat) * F.cos(lon),
            "y": F.cos(lat) * F.sin(lon),
            "z": F.sin(lat),
        }
    )


def _cell(size: float, prefix: str = "") -> list[Column]:
    return [F.floor(F.col(prefix + a) / F.lit(size)).alias("c" + a) for a in ("x", "y", "z")]


def _probe_cells(size: float) -> Column:
    """The 27 cells around a point's own cell, as an array of structs."""
    cx, cy, cz = (F.floor(F.col(a) / F.lit(size)) for a in ("x", "y", "z"))
    return F.array(
        *[F.struct((cx + i).alias("cx"), (cy + j).alias("cy"), (cz + k).alias("cz")) for i, j, k in _OFFSETS]
    )


def pairs_within_block(probe: DataFrame, build: DataFrame, size: float) -> DataFrame:
    """Probe points joined with build points of the 27 cells around them (different ids only)."""
    p = probe.select(
        F.col("id").alias("p_id"),
        F.col("latitude").alias("p_latitude"),
        F.col("longitude").alias("p_longitude"),
        F.col("lat").alias("p_lat"),
        F.col("lon").alias("p_lon"),
        F.explode(_probe_cells(size)).alias("cell"),
    ).select("*", "cell.cx", "cell.cy", "cell.cz")
    b = build.select(F.col("id").alias("b_id"), "lat", "lon", *_cell(size))
    joined = p.join(b, ["cx", "cy", "cz"]).where(F.col("p_id") != F.col("b_id"))
    return joined.withColumn(
        "distance_km", great_circle_km(F.col("p_lat"), F.col("p_lon"), F.col("lat"), F.col("lon"))
    )


def coordinate_pairs(coords: DataFrame, radius_km: float) -> DataFrame:
    """Pairs of distinct coordinates (itself included) within `radius_km`: p_/b_ latitude and longitude texts."""
    size = chord(radius_km)
    p = coords.select(
        F.col("latitude").alias("p_latitude"), F.col("longitude").alias("p_longitude"),
        F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), F.explode(_probe_cells(size)).alias("cell"),
    ).select("*", "cell.cx", "cell.cy", "cell.cz")
    b = coords.select(F.col("latitude").alias("b_latitude"), F.col("longitude").alias("b_longitude"), "lat", "lon", *_cell(size))
    d = great_circle_km(F.col("p_lat"), F.col("p_lon"), F.col("lat"), F.col("lon"))
    return p.join(b, ["cx", "cy", "cz"]).where(d <= radius_km).select("p_latitude", "p_longitude", "b_latitude", "b_longitude")


def neighbour_counts(points: DataFrame, radius_km: float) -> DataFrame:
    """Per point: distinct other ids with a point within `radius_km` (0 allowed).

    Points collapse to distinct coordinates first, so ids sharing one spot
    (a geocoded centroid, say) are counted, not paired. An id seen at a single
    coordinate adds to that coordinate's count, and those counts are summed
    over the coordinates in reach; only ids spread over several coordinates
    need a distinct count. The point's own id is in reach at distance 0, hence
    the minus one.
    """
    coords = points.select("latitude", "longitude", "lat", "lon", "x", "y", "z").distinct()
    spots = points.groupBy("id").agg(F.count(F.lit(1)).alias("spots"))
    placed = points.select("id", "latitude", "longitude").join(spots, "id")
    single = (
        placed.where(F.col("spots") == 1)
        .groupBy("latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("singles"))
        .select(F.col("latitude").alias("b_latitude"), F.col("longitude").alias("b_longitude"), "singles")
    )
    multi = placed.where(F.col("spots") > 1).select(
        "id", F.col("latitude").alias("b_latitude"), F.col("longitude").alias("b_longitude")
    )
    pairs = coordinate_pairs(coords, radius_km)
    keys = ["p_latitude", "p_longitude"]
    from_single = pairs.join(single, ["b_latitude", "b_longitude"]).groupBy(*keys).agg(F.sum("singles").alias("s"))
    from_multi = pairs.join(multi, ["b_latitude", "b_longitude"]).groupBy(*keys).agg(F.count_distinct("id").alias("m"))
    reach = from_single.join(from_multi, keys, "full").select(
        F.col("p_latitude").alias("latitude"),
        F.col("p_longitude").alias("longitude"),
        (F.coalesce("s", F.lit(0)) + F.coalesce("m", F.lit(0))).alias("n"),
    )
    return points.select("id", "latitude", "longitude").join(reach, ["latitude", "longitude"]).select(
        "id", "latitude", "longitude", (F.col("n") - 1).cast("bigint").alias("neighbors")
    )


def _two_smallest_ids(points: DataFrame) -> DataFrame:
    """Per coordinate: its two smallest ids (id2 NULL when it has one), via two partial aggregates."""
    keys = ["latitude", "longitude"]
    first = points.groupBy(*keys).agg(F.min("id").alias("id1"))
    second = (
        points.join(first, keys)
        .where(F.col("id") > F.col("id1"))
        .groupBy(*keys)
        .agg(F.min("id").alias("id2"))
    )
    coords = points.select(*keys, "lat", "lon", "x", "y", "z").distinct()
    return coords.join(first, keys).join(second, keys, "left")


def nearest_neighbours(points: DataFrame, start_km: float = 5.0, growth: int = 16) -> DataFrame:
    """Per point: the nearest point with another id (ties: smaller id) and its distance.

    Points collapse to distinct coordinates carrying their two smallest ids, so
    ids stacked on one spot are never paired with each other. For every
    coordinate the best and the second-best candidate (with different ids) are
    found; a point takes the best unless that is its own id.

    Rounds use ever coarser cells. A coordinate is settled once its second-best
    candidate is strictly closer than the cell size, since every point outside
    the 27-cell block is at least one cell size away in straight-line distance.
    Once a cell spans the whole sphere every coordinate is settled. With the
    default sizes there are at most four rounds (5, 80 and 1280 km, then the
    whole sphere); each round's candidates, settled coordinates and remaining
    work are checkpointed, which cuts the lineage between rounds.
    """
    spark = points.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        from lakelayers.sinks.storage import work_dir

        spark.sparkContext.setCheckpointDir(work_dir(spark, "checkpoints"))
    coords = _two_smallest_ids(points).checkpoint()
    keys = ["p_latitude", "p_longitude"]
    todo = coords
    settled: list[DataFrame] = []
    size = chord(start_km)
    while True:
        whole = size >= 2.0
        p = todo.select(
            F.col("latitude").alias("p_latitude"), F.col("longitude").alias("p_longitude"),
            F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), F.explode(_probe_cells(size)).alias("cell"),
        ).select("*", "cell.cx", "cell.cy", "cell.cz")
        b = coords.select("lat", "lon", F.array("id1", "id2").alias("ids"), *_cell(size))
        d = great_circle_km(F.col("p_lat"), F.col("p_lon"), F.col("lat"), F.col("lon"))
        cand = p.join(b, ["cx", "cy", "cz"]).select(*keys, d.alias("d"), F.explode("ids").alias("cid"))
        cand = cand.where(F.col("cid").isNotNull()).groupBy(*keys, "cid").agg(F.min("d").alias("d")).checkpoint()
        best1 = cand.groupBy(*keys).agg(F.min(F.struct("d", "cid")).alias("b1"))
        best2 = (
            cand.join(best1, keys)
            .where(F.col("cid") != F.col("b1.cid"))
            .groupBy(*keys)
            .agg(F.min(F.struct("d", "cid")).alias("b2"))
        )
        both = best1.join(best2, keys, "left")
        straight = 2.0 * F.sin(F.col("b2.d") / F.lit(2.0 * EARTH_RADIUS_KM))
        done = (both if whole else both.where(F.col("b2").isNotNull() & (straight < F.lit(size)))).checkpoint()
        settled.append(done)
        if whole:
            break
        todo = todo.join(
            done.select(F.col("p_latitude").alias("latitude"), F.col("p_longitude").alias("longitude")),
            ["latitude", "longitude"],
            "left_anti",
        ).checkpoint()
        if todo.isEmpty():
            break
        size = min(size * growth, 2.0)
    best = settled[0]
    for extra in settled[1:]:
        best = best.unionByName(extra)
    own = F.col("b1.cid") == F.col("id")
    out = points.select("id", "latitude", "longitude").join(
        best.select(F.col("p_latitude").alias("latitude"), F.col("p_longitude").alias("longitude"), "b1", "b2"),
        ["latitude", "longitude"],
    )
    out = out.select(
        "id", "latitude", "longitude",
        F.when(own, F.col("b2.cid")).otherwise(F.col("b1.cid")).alias("neighbor_id"),
        F.when(own, F.col("b2.d")).otherwise(F.col("b1.d")).alias("distance_km"),
    )
    return out.where(F.col("neighbor_id").isNotNull())
