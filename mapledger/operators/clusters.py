"""Groups of places that lie close together, whatever their shape and size.

A place with enough places around it is a core; cores near each other belong to
one group, and places at the edge join the group of their nearest core.

Space is cut into cubes so small that all places in one are near each other.  A
cube with enough places then needs no look at its places: all are cores of one
group.  Only the few places of the other cubes are compared one by one with
those around them.  Whether two full cubes touch is found from boxes around ever
smaller parts of them, so a crowded town never pairs its places with each other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapledger.operators.components import connected_components, join_split
from mapledger.operators.geography import EARTH_RADIUS_M, great_circle_m, places
from mapledger.operators.nearest import AXES, in_space, length
from mapledger.session import stored
from mapledger.sources.tables import Extracts

REACH_M = 250.0
CORE_PLACES = 5
#: Each look at two full cubes cuts their parts in so many along every axis.
CUTS = 4
#: Full cubes may touch over this much more than the distance, a tenth of a millimetre.
SLACK = 1e-4 / EARTH_RADIUS_M


def _box() -> list[Column]:
    return [f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]


def _cube(edge: float) -> Column:
    return F.struct(*(F.floor(F.col(a) / edge).alias(a) for a in AXES))


def _sided(rows: DataFrame, side: str) -> DataFrame:
    return rows.select(*(F.col(c).alias(f"{c}_{side}") for c in rows.columns))


def _least() -> Column:
    """The smallest distance that the boxes of both sides allow."""
    return length([F.greatest(F.col(f"low_{a}_a") - F.col(f"high_{a}_b"), F.col(f"low_{a}_b") - F.col(f"high_{a}_a"), F.lit(0.0)) for a in AXES])


def _most() -> Column:
    return length([F.greatest(F.col(f"high_{a}_a") - F.col(f"low_{a}_b"), F.col(f"high_{a}_b") - F.col(f"low_{a}_a")) for a in AXES])


def _touching(full: DataFrame, pairs: DataFrame, edge: float, reach: float) -> DataFrame:
    """cell_a, cell_b of those ``pairs`` of cubes that hold two spots of ``full``
    (cell, x, y, z) within ``reach`` of each other."""
    links = pairs.where(_most() <= reach).select("cell_a", "cell_b")
    part = F.struct(*(F.lit(0).cast("bigint").alias(a) for a in AXES))
    left = stored(pairs.where(_most() > reach).select("cell_a", "cell_b", part.alias("part_a"), part.alias("part_b")), "clusters")
    while not left.isEmpty():
        edge /= CUTS
        parts = full.groupBy("cell", part.alias("part"), _cube(edge).alias("inner")).agg(*_box())
        met = left.join(_sided(parts, "a"), ["cell_a", "part_a"]).join(_sided(parts, "b"), ["cell_b", "part_b"])
        met = stored(met.select("cell_a", "cell_b", "inner_a", "inner_b", _least().alias("least"), _most().alias("most")).where(F.col("least") <= reach), "clusters")
        found = met.where(F.col("most") <= reach + SLACK).select("cell_a", "cell_b").distinct()
        links = links.unionByName(found)
        left = stored(met.join(found, ["cell_a", "cell_b"], "left_anti").select("cell_a", "cell_b", F.col("inner_a").alias("part_a"), F.col("inner_b").alias("part_b")), "clusters")
        part = _cube(edge)
    return links


def clusters(placed: DataFrame, reach_m: float = REACH_M, core_places: int = CORE_PLACES) -> DataFrame:
    """kind, id, is_core, cluster_kind, cluster_id of the places in a group.

    ``placed`` has kind, id, lat and lon, with usable positions.  A core has
    ``core_places`` places within ``reach_m``, itself included; places at one
    position count singly.  A group is named after its first core by kind and id.
    Of cores at equal distance a place joins the first; far from any it has no row.
    """
    reach = 2 * math.sin(reach_m / EARTH_RADIUS_M / 2)
    edge = reach / math.sqrt(3) * (1 - 1e-6)
    at = F.struct(*(F.when(F.col(c) == 0, 0.0).otherwise(F.col(c)).alias(c) for c in ("lat", "lon")))
    placed = stored(placed.select("kind", "id", at.alias("at")), "clusters")
    spots = placed.groupBy("at").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("kind", "id")).alias("first"))
    spots = spots.select("*", *in_space(F.col("at.lat"), F.col("at.lon")))
    spots = stored(spots.withColumn("cell", _cube(edge)), "clusters")
    cells = stored(spots.groupBy("cell").agg((F.sum("n") >= core_places).alias("full"), F.min("first").alias("first"), *_box()), "clusters")

    # Each cube meets the later ones of those up to two steps away.
    steps = [(x, y, z) for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3) if (x, y, z) > (0, 0, 0)]
    around = F.array(*(F.struct(*((F.col(f"cell_a.{a}") + s).alias(a) for a, s in zip(AXES, step))) for step in steps))
    pairs = _sided(cells, "a").withColumn("cell_b", F.explode(around)).join(_sided(cells, "b"), "cell_b").where(_least() <= reach)
    pairs = stored(pairs, "clusters")

    # The places of the other cubes, one by one with all places near them.
    other = cells.where("NOT full").select("cell")
    looks = [pairs.where(f"NOT full_{a}").select(F.col(f"cell_{a}").alias("cell_a"), F.col(f"cell_{b}").alias("cell_b")) for a, b in ("ab", "ba")]
    looks.append(other.select(F.col("cell").alias("cell_a"), F.col("cell").alias("cell_b")))
    seen = looks[0].unionByName(looks[1]).unionByName(looks[2]).join(cells.select(F.col("cell").alias("cell_b"), "full"), "cell_b")
    own = spots.select("cell", "at", "n", "first")
    near = seen.join(_sided(own, "a"), "cell_a").join(_sided(own, "b"), "cell_b")
    near = near.withColumn("metres", great_circle_m(F.col("at_a.lat"), F.col("at_a.lon"), F.col("at_b.lat"), F.col("at_b.lon")))
    near = stored(near.where(F.col("metres") <= reach_m), "clusters")
    counted = near.groupBy("at_a", "cell_a", "first_a").agg((F.sum("n_b") >= core_places).alias("is_core"))
    counted = stored(counted.toDF("at", "cell", "first", "is_core"), "clusters")
    cores = counted.where("is_core")
    to_core = near.where("full").unionByName(near.where("NOT full").join(cores.select(F.col("at").alias("at_b")), "at_b", "left_semi"))

    full = spots.join(cells.where("full").select("cell"), "cell", "left_semi")
    links = to_core.join(cores.select(F.col("at").alias("at_a")), "at_a", "left_semi").select("cell_a", "cell_b")
    links = links.unionByName(_touching(full, pairs.where("full_a AND full_b"), edge, reach))
    groups = connected_components(links).withColumnRenamed("node", "cell")
    firsts = cells.where("full").select("cell", "first").unionByName(cores.groupBy("cell").agg(F.min("first").alias("first")))
    member = stored(firsts.join(groups, "cell", "left").withColumn("component", F.coalesce("component", "cell")), "clusters")
    names = member.groupBy("component").agg(F.min("first").alias("cluster"))
    named = stored(join_split(member.select("cell", "component"), names, "component").select("cell", "cluster"), "clusters")

    edges = to_core.join(counted.where("NOT is_core").select(F.col("at").alias("at_a")), "at_a", "left_semi")
    edges = edges.groupBy(F.col("at_a").alias("at")).agg(F.min(F.struct("metres", "first_b", "cell_b")).alias("core"))
    joined = full.select("at", "cell", F.lit(True).alias("is_core")).unionByName(cores.select("at", "cell", "is_core"))
    joined = joined.unionByName(edges.select("at", F.col("core.cell_b").alias("cell"), F.lit(False).alias("is_core")))
    joined = stored(joined.join(named, "cell").select("at", "is_core", "cluster"), "clusters")
    return placed.join(joined, "at").select("kind", "id", "is_core", F.col("cluster.kind").alias("cluster_kind"), F.col("cluster.id").alias("cluster_id"))


def amenity_clusters(ex: Extracts) -> DataFrame:
    """The centres of towns: groups of amenities with at least five within 250 m
    of each other.  See :func:`clusters`."""
    return clusters(places(ex).where("lat IS NOT NULL"))
