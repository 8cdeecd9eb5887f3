"""The nearest of many places on the globe, exactly and at any distance.

Positions are points on a unit sphere in space, so that nothing special happens
at the poles or at longitude 180.  Space is cut into cubes, each cube into
smaller ones, and so on; every cube knows the box around the places in it.  A
search goes down from the largest cubes and keeps those whose box could hold the
nearest place: none of the others is ever looked at, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapledger.operators.geography import great_circle_m, places
from mapledger.session import stored
from mapledger.sources.tables import Extracts

#: Levels of cubes, each cut in eight along every axis; the smallest have edges of 49 m.
LEVELS = 6
AXES = ["x", "y", "z"]
#: Millimetres on the globe, more than rounding can shift a bound.
SLACK = 1e-9


def in_space(lat: Column, lon: Column) -> list[Column]:
    lat, lon = F.radians(lat), F.radians(lon)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def cube(level: int) -> Column:
    """The cube of this level that holds the point x, y, z; level 0 has one, 0."""
    last = F.lit(8**level - 1).cast("bigint")
    x, y, z = (F.least(F.floor((F.col(a) + 1) / 2 * 8**level), last) for a in AXES)
    return (x * 2**20 + y) * 2**20 + z


def length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def nearest(points: DataFrame, targets: DataFrame) -> DataFrame:
    """kind, id, nearest (distance_m, kind, id) of each of ``points``.

    Both have kind, id, lat and lon, with usable positions.  Of targets at equal
    distance the first by kind and id is taken.  Without targets no rows return.
    """
    first = F.min(F.struct("kind", "id")).alias("target")
    targets = stored(targets.groupBy("lat", "lon").agg(first).select("*", *in_space(F.col("lat"), F.col("lon"))), "nearest")
    found = points.select("kind", "id", "lat", "lon", *in_space(F.col("lat"), F.col("lon")), F.lit(0).cast("bigint").alias("cube"))
    for level in range(1, LEVELS + 1):
        box = [f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]
        cubes = targets.groupBy(cube(level - 1).alias("cube"), cube(level).alias("inner")).agg(*box)
        # The first level has at most 8 x 8 x 8 cubes.
        met = found.join(F.broadcast(cubes) if level == 1 else cubes, "cube")
        least = length([F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) for a in AXES])
        most = length([F.greatest(F.col(a) - F.col(f"low_{a}"), F.col(f"high_{a}") - F.col(a)) for a in AXES])
        bounded = met.select("kind", "id", "lat", "lon", *AXES, F.col("inner").alias("cube"), least.alias("least"), most.alias("most"))
        reach = F.min("most").over(Window.partitionBy("kind", "id"))
        found = bounded.withColumn("reach", reach).where(F.col("least") <= F.col("reach") + SLACK).drop("least", "most", "reach")
    held = targets.select(cube(LEVELS).alias("cube"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), "target")
    metres = great_circle_m(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
    return found.join(held, "cube").groupBy("kind", "id").agg(F.min(F.struct(metres.alias("distance_m"), "target.kind", "target.id")).alias("nearest"))


def nearest_parking(ex: Extracts) -> DataFrame:
    """kind, id, parking_kind, parking_id, distance_m of every restaurant with a
    position; the last three are NULL if the map has no parking."""
    placed = places(ex).where("amenity IN ('restaurant', 'parking') AND lat IS NOT NULL")
    placed = stored(placed.select("kind", "id", "amenity", "lat", "lon"), "nearest")
    restaurants, parkings = (placed.where(F.col("amenity") == a).drop("amenity") for a in ("restaurant", "parking"))
    found = nearest(restaurants, parkings)
    return restaurants.select("kind", "id").join(found, ["kind", "id"], "left").select(
        "kind", "id", F.col("nearest.kind").alias("parking_kind"), F.col("nearest.id").alias("parking_id"), "nearest.distance_m"
    )
