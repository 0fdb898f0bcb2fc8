"""Reports on where merchants are."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymart.functions.geohash import centre, is_geohash
from daymart.session import ensure_checkpoint_dir
from daymart.sources.warehouse import read_table

EARTH_RADIUS_M = 6371008.8
#: The first search looks at squares of 360 / 2**15 degrees (about 1.2 km); each further one at squares
#: four times as wide, up to half the world.
FINEST, COARSER = 15, 2


def great_circle_m(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Distance of two places, given in degrees, in metres."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    share = half(lat, to_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * half(lon, to_lon)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), share)))


def _square(lat: Column, lon: Column, size: float) -> tuple[Column, Column]:
    return F.floor((lat + 90) / size).cast("int"), F.floor((lon + 180) / size).cast("int")


def _safe_m(size: float) -> Column:
    """Metres around a place within which nothing lies outside its square and the eight around it.

    What is outside lies beyond a parallel or a meridian that borders them.
    """
    row, column = _square(F.col("lat"), F.col("lon"), size)
    south, north = (row - 1) * size - 90, (row + 2) * size - 90
    never = F.lit(math.inf)
    up = F.when(north >= 90, never).otherwise(F.radians(north - F.col("lat")))
    down = F.when(south <= -90, never).otherwise(F.radians(F.col("lat") - south))
    west, east = (column - 1) * size - 180, (column + 2) * size - 180
    turn = F.radians(F.least(F.col("lon") - west, east - F.col("lon"), F.lit(90.0)))
    aside = never if size * 3 >= 360 else F.asin(F.cos(F.radians("lat")) * F.sin(turn))
    return F.least(up, down, aside) * EARTH_RADIUS_M


def nearest_of_places(places: DataFrame, shops: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest ``shops`` (``poi_id, lat, lon``) of each of ``places`` (``place, lat, lon``).

    Returns ``place, neighbour_id, distance_m``. Looks at the squares around a place first. Where these
    hold too few shops, or where a nearer one could lie outside of them, it looks at larger squares.
    """
    ensure_checkpoint_dir(places.sparkSession)
    best = Window.partitionBy("place").orderBy("distance_m", "neighbour_id")
    found = []
    for level in range(FINEST, 0, -COARSER):
        size = 360 / 2**level
        row, column = _square(F.col("lat"), F.col("lon"), size)
        steps = F.sequence(F.lit(-1), F.lit(1))
        asked = (
            places.withColumn("safe", _safe_m(size)).withColumn("row", F.explode(F.transform(steps, lambda i: row + i)))
            .withColumn("col", F.explode(F.array_distinct(F.transform(steps, lambda i: F.pmod(column + i, F.lit(2**level))))))
        )
        there = shops.select(
            F.col("poi_id").alias("neighbour_id"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"),
            row.alias("row"), F.pmod(column, F.lit(2**level)).alias("col"),
        )
        metres = F.round(great_circle_m(*map(F.col, ("lat", "lon", "to_lat", "to_lon")))).cast("long")
        near = (
            asked.join(there, ["row", "col"]).withColumn("distance_m", metres)
            .withColumn("n", F.row_number().over(best)).where(F.col("n") <= count)
        )
        # Squares of half the world leave nothing out.
        last = level <= COARSER
        done = F.lit(True) if last else (F.max("n").over(whole := Window.partitionBy("place")) == count) & (
            F.max("distance_m").over(whole) < F.floor("safe")
        )
        near = near.withColumn("done", done).where("done").select("place", "neighbour_id", "distance_m").checkpoint()
        found.append(near)
        places = places.join(near.select("place").distinct(), "place", "left_anti").checkpoint()
        if places.isEmpty():
            break
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def nearest_merchants(poi_daily: DataFrame, day: str = "20231115", k: int = 10) -> DataFrame:
    """The ``k`` nearest other merchants of every merchant listed on ``day``: ``poi_id, position,
    neighbour_id, distance_m``.

    A merchant stands at the centre of its geohash cell. Those without a valid geohash are left out. All
    merchants of a cell have the same neighbours but for themselves, so each cell is searched once, and
    only its first ``k + 1`` merchants can be neighbours of others. Output and work grow with the merchants.
    """
    merchants = (
        poi_daily.where((F.col("dt") == day) & is_geohash(F.col("geohash")))
        .select("poi_id", F.lower("geohash").alias("place")).distinct()
    )
    first = Window.partitionBy("place").orderBy("poi_id")
    shops = (
        merchants.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
        .withColumn("at", centre(F.col("place"))).select("poi_id", "place", "n", "at.lat", "at.lon")
    )
    ensure_checkpoint_dir(poi_daily.sparkSession)
    shops = shops.checkpoint()
    near = nearest_of_places(shops.where("n = 1").select("place", "lat", "lon"), shops, k + 1)
    order = Window.partitionBy("poi_id").orderBy("distance_m", "neighbour_id")
    return (
        merchants.join(near, "place").where("poi_id <> neighbour_id")
        .withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
        .select("poi_id", "position", "neighbour_id", "distance_m")
    )


def run_nearest_merchants(spark: SparkSession, root: str) -> DataFrame:
    return nearest_merchants(read_table(spark, root, "poi_daily"))
