"""Breweries on a map: rows stored along a curve over their positions, so that a window reads few files.

The curve keeps neighbours together: each file covers a small area. A list of the
files' bounds tells which ones a window can touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.plans.directory import MAP_POSITIONS_SQL, map_positions
from lakelayers.sinks import storage

_BOUNDS = "file STRING, south DOUBLE, north DOUBLE, west DOUBLE, east DOUBLE"


def _spread(value: Column) -> Column:
    """Put a free bit before each of the lowest 16 bits."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask).cast("long"))
    return value


def curve_place(lat: Column, lon: Column) -> Column:
    """Place on a Z-order curve over the globe, from the interleaved bits of both coordinates."""
    y, x = ((c / span * 65535).cast("long") for c, span in ((lat + 90, 180), (lon + 180, 360)))
    return _spread(x).bitwiseOR(F.shiftleft(_spread(y), 1))


def store_map(placed: DataFrame, root: str, files: int | None = None) -> None:
    """Store rows with lat and lon as the map table; those without a position are never in a window and are left out.

    Spark picks the number of files by size unless `files` is given. Rows at one
    point are dealt out by id as well, so a crowded point may fill several files.
    """
    spark = placed.sparkSession
    rows = placed.where("lat IS NOT NULL AND lon IS NOT NULL").withColumn("_place", curve_place(F.col("lat"), F.col("lon")))
    order = ("_place", "id")
    rows = rows.repartitionByRange(files, *order) if files else rows.repartitionByRange(*order)
    path = storage.write_version(rows.sortWithinPartitions(*order).drop("_place"), f"{root}/map")
    stored = spark.read.schema(placed.schema).parquet(path).select(F.lit(path).alias("folder"), F.col("_metadata.file_name").alias("name"), "lat", "lon")
    bounds = stored.groupBy(F.concat_ws("/", "folder", "name").alias("file")).agg(
        F.min("lat").alias("south"), F.max("lat").alias("north"), F.min("lon").alias("west"), F.max("lon").alias("east")
    )
    storage.write_version(bounds.coalesce(1), f"{root}/map_bounds")


def read_window(spark: SparkSession, root: str, schema, south: float, north: float, west: float, east: float) -> DataFrame:
    """Rows inside a window in degrees, edges included, opening only files that can hold some.

    With `west` beyond `east` the window crosses the 180th meridian.
    """

    def inside(low_lat: str, high_lat: str, low_lon: str, high_lon: str) -> Column:
        after, before = F.col(high_lon) >= west, F.col(low_lon) <= east
        return F.lit(south <= north) & (F.col(high_lat) >= south) & (F.col(low_lat) <= north) & (after & before if west <= east else after | before)

    bounds = storage.read_version(spark, f"{root}/map_bounds", _BOUNDS)
    files = [r.file for r in bounds.where(inside("south", "north", "west", "east")).select("file").collect()]
    rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return rows.where(inside("lat", "lat", "lon", "lon"))


def map_window(spark: SparkSession, base: str, south: float = 0, north: float = 60, west: float = -120, east: float = 0) -> DataFrame:
    """The breweries in a window of the map, from the stored map table."""
    placed, root = map_positions(spark, base), storage.work_dir(spark, "map-window")
    store_map(placed, root)
    return read_window(spark, root, placed.schema, south, north, west, east)


MAP_WINDOW_SQL = f"SELECT * FROM ({MAP_POSITIONS_SQL}) WHERE lat BETWEEN 0 AND 60 AND lon BETWEEN -120 AND 0"
