"""Places that were probably mapped twice: close together, of one kind and with similar names.

Space is cut into cubes somewhat larger than the distance asked for, and a place
near the side of its cube is also listed in the next one.  Two places meet only
in a cube they share and only over a rare part of both names, so a crowded spot
does not pair everything with everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapledger.functions import simple_lower, trim_spaces
from mapledger.operators.geography import EARTH_RADIUS_M, great_circle_m, places
from mapledger.operators.nearest import AXES, in_space
from mapledger.session import stored
from mapledger.sources.tables import Extracts

REACH_M = 100.0
#: Edge of a cube, as a multiple of the distance.
CUBE = 4


def name_pieces(name: Column) -> Column:
    """The distinct runs of three characters of a name, or the whole name if it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substr(name, at, F.lit(3))))


def similar_neighbours(placed: DataFrame, reach_m: float = REACH_M) -> DataFrame:
    """kind_a, id_a, kind_b, id_b, distance_m, similarity of the pairs of ``placed`` (kind, id,
    amenity, name, lat, lon) with equal amenity, at most ``reach_m`` apart and
    with at least half of all the pieces of their names in common."""
    reach = reach_m / EARTH_RADIUS_M
    edge, half = CUBE * reach, reach / 2 * (1 + 1e-6) + 1e-12
    rows = placed.withColumn("pieces", name_pieces(F.col("name"))).select("kind", "id", "amenity", "lat", "lon", "pieces", *in_space(F.col("lat"), F.col("lon")))
    # Names that share half of their pieces share one of the first half, in any fixed order.
    ordered = F.array_sort(F.transform("pieces", lambda piece: F.xxhash64(piece)))
    rows = rows.withColumn("first", F.slice(ordered, F.lit(1), F.floor(F.size("pieces") / 2).cast("int") + 1))
    for a in AXES:
        rows = rows.withColumn(f"cube_{a}", F.explode(F.sequence(F.floor((F.col(a) - half) / edge), F.floor((F.col(a) + half) / edge))))
    cubes = [f"cube_{a}" for a in AXES]
    rows = rows.withColumn("piece", F.explode(F.array_distinct("first")))
    own = ["kind", "id", "lat", "lon", "pieces", "first", *AXES]
    left, right = (rows.select("amenity", "piece", *cubes, *(F.col(c).alias(f"{c}_{side}") for c in own)) for side in "ab")
    pairs = left.join(right, ["amenity", "piece", *cubes]).where("struct(kind_a, id_a) < struct(kind_b, id_b)")

    # Each pair counts once: in the cube halfway between, over the first piece in common.
    for a in AXES:
        pairs = pairs.where(F.floor((F.col(f"{a}_a") + F.col(f"{a}_b")) / 2 / edge) == F.col(f"cube_{a}"))
    pairs = pairs.where(F.array_min(F.array_intersect("first_a", "first_b")) == F.col("piece"))
    shared = F.size(F.array_intersect("pieces_a", "pieces_b"))
    similarity = shared / (F.size("pieces_a") + F.size("pieces_b") - shared)
    metres = great_circle_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    found = pairs.select("kind_a", "id_a", "kind_b", "id_b", metres.alias("distance_m"), similarity.alias("similarity"))
    return found.where((F.col("distance_m") <= reach_m) & (F.col("similarity") >= 0.5))


def places_mapped_twice(ex: Extracts) -> DataFrame:
    """kind_a, id_a, kind_b, id_b, distance_m, similarity of amenities within 100 m of each
    other with the same amenity and similar names, whatever their case and outer spaces."""
    plain = {c: simple_lower(trim_spaces(c)) for c in ("amenity", "name")}
    placed = places(ex).where("lat IS NOT NULL").withColumns(plain).where("name <> ''")
    return similar_neighbours(stored(placed.select("kind", "id", "amenity", "name", "lat", "lon"), "repeats"))
