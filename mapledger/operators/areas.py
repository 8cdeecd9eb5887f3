"""Areas on the map: what lies inside them, and whether their outlines close.

A place is inside an outline if a line from it due north crosses the outline an
odd number of times.  Places that lie close together form blocks, and a whole
block meets an outline at once.  The task that brings them together also tests
them, so no pair of a place and an area is ever dealt out or kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapledger.functions import as_double
from mapledger.operators.components import connected_components
from mapledger.operators.current import current_node_rows, current_way_rows, newest_selector, pick_newest, with_row_hash
from mapledger.operators.geography import first_value, node_positions, usable
from mapledger.session import stored
from mapledger.sources.tables import Extracts

#: Edges of map squares are powers of two in degrees, from this exponent (1 m) up to 9 (the globe).
SMALLEST = -17
#: Points in a block, at most, and edges that they meet in one step.
BLOCK = 512
EDGES_AT_ONCE = 1024
#: So many tasks can share the blocks of a crowded square.
SHARES = 8


def outlines(ways: DataFrame, positions: DataFrame) -> DataFrame:
    """area, lat, lon, to_lat, to_lon: the edges of every way (id, nd) that is closed, has
    at least four entries and whose entries all have a position."""
    closed = ways.where((F.size("nd") >= 4) & (F.get("nd", F.lit(0)) == F.element_at("nd", -1)))
    entries = closed.select(F.col("id").alias("area"), F.size("nd").alias("entries"), F.posexplode("nd").alias("at", "node"))
    along = Window.partitionBy("area").orderBy("at")
    placed = entries.join(positions, "node").withColumns(
        {"known": F.count(F.lit(1)).over(Window.partitionBy("area")), "to_lat": F.lead("lat").over(along), "to_lon": F.lead("lon").over(along)}
    )
    return placed.where("known = entries AND to_lat IS NOT NULL").select("area", "lat", "lon", "to_lat", "to_lon")


def within(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """area and the points inside it, from rows of area, edges and a block of points."""
    for batch in batches:
        corners, blocks = batch.column("edges"), batch.column("block")
        edge_lat, edge_lon, to_lat, to_lon = (np.asarray(c) for c in corners.values.flatten())
        with np.errstate(divide="ignore", invalid="ignore"):
            slope = (to_lat - edge_lat) / (to_lon - edge_lon)
        lats, lons = (np.asarray(blocks.values.field(c)) for c in ("lat", "lon"))
        edges_at, points_at = np.asarray(corners.offsets), np.asarray(blocks.offsets)
        found = []
        for row in range(len(batch)):
            begin, end = points_at[row : row + 2]
            lat, lon = lats[begin:end], lons[begin:end]
            of_area = slice(*edges_at[row : row + 2])
            near = (np.minimum(edge_lon[of_area], to_lon[of_area]) <= lon.max()) & (np.maximum(edge_lon[of_area], to_lon[of_area]) >= lon.min())
            near = np.flatnonzero(near) + of_area.start
            odd = corner = np.zeros(len(lat), bool)
            for some in (near[k : k + EDGES_AT_ONCE, None] for k in range(0, len(near), EDGES_AT_ONCE)):
                spans = (edge_lon[some] > lon) != (to_lon[some] > lon)
                with np.errstate(invalid="ignore"):
                    crossed = spans & (edge_lat[some] + (lon - edge_lon[some]) * slope[some] > lat)
                odd = odd ^ np.logical_xor.reduce(crossed)
                corner = corner | ((edge_lat[some] == lat) & (edge_lon[some] == lon)).any(0)
            found.append(np.flatnonzero(odd | corner) + begin)
        areas = batch.column("area").take(pa.array(np.repeat(np.arange(len(batch)), list(map(len, found)))))
        held = pa.array(np.concatenate([np.zeros(0, np.int64), *found]))
        columns = [blocks.values.field(f.name).take(held) for f in blocks.type.value_type]
        yield pa.RecordBatch.from_arrays([areas, *columns], ["area", *(f.name for f in blocks.type.value_type)])


def inside(points: DataFrame, edges: DataFrame) -> DataFrame:
    """area and all columns of ``points`` (lat, lon and more), once for each area that holds the point.

    ``edges`` are those of :func:`outlines`.  A point at a corner is inside.
    """
    boxes = edges.groupBy("area").agg(
        F.min("lat").alias("south"), F.max("lat").alias("north"), F.min("lon").alias("west"), F.max("lon").alias("east"),
        F.collect_list(F.struct("lat", "lon", "to_lat", "to_lon")).alias("edges"),
    )
    size = F.greatest(F.col("north") - F.col("south"), F.col("east") - F.col("west"), F.lit(2.0**SMALLEST))
    boxes = stored(boxes.withColumn("level", F.ceil(F.log2(size)).cast("int")), "areas")

    # An area touches at most two squares of its own size each way.
    square = ["level", "row", "column", "share"]
    cell = lambda c: F.floor(F.col(c) / F.pow(F.lit(2.0), F.col("level")))
    squares = boxes.withColumn("row", F.explode(F.sequence(cell("south"), cell("north")))).withColumn("column", F.explode(F.sequence(cell("west"), cell("east"))))
    squares = squares.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    levels = [r.level for r in boxes.select("level").distinct().collect()]
    spread = points.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))).withColumns({"row": cell("lat"), "column": cell("lon")})
    order = [*square[:3], "lon", "lat"]
    nth = F.floor(F.monotonically_increasing_id() / BLOCK)
    numbered = spread.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("nth", nth).withColumn("share", F.col("nth") % SHARES)
    blocks = numbered.groupBy(*square, "nth").agg(
        F.min("lat").alias("lowest"), F.max("lat").alias("highest"), F.min("lon").alias("first"), F.max("lon").alias("last"),
        F.collect_list(F.struct(*points.columns)).alias("block"),
    )
    met = blocks.join(squares, square).where("highest >= south AND lowest <= north AND last >= west AND first <= east")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [edges.schema["area"], *points.schema])
    return met.select("area", "edges", "block").mapInArrow(within, schema)


def places_inside_areas(ex: Extracts) -> DataFrame:
    """area_id, area_amenity, amenity, num_places: how many amenities mapped as
    nodes lie inside each amenity mapped as an area."""
    amenity = first_value("amenity")
    sites = stored(current_way_rows(ex, ["tag", "nd"]).select("id", amenity.alias("area_amenity"), "nd").where("area_amenity IS NOT NULL"), "areas")
    edges = stored(outlines(sites, node_positions(ex)), "areas")
    points = current_node_rows(ex, ["lat", "lon", "tag"]).select(amenity.alias("amenity"), as_double("lat").alias("lat"), as_double("lon").alias("lon"))
    found = inside(points.where(F.col("amenity").isNotNull() & usable(F.col("lat"), F.col("lon"))), edges)
    counts = found.groupBy(F.col("area").alias("area_id"), "amenity").agg(F.count(F.lit(1)).alias("num_places"))
    named = sites.select(F.col("id").alias("area_id"), "area_amenity")
    return counts.join(named, "area_id").select("area_id", "area_amenity", "amenity", "num_places")


def relation_outlines(ex: Extracts) -> DataFrame:
    """relation_id, first_way_id, num_ways, num_open_ends of every outline of an area mapped as a relation.

    The ways of an area that meet at their ends form an outline, which is closed
    if an even number of ends meets everywhere (``num_open_ends`` is 0).  Ways
    that are not current, too short or without a known end are left out.
    """
    rows = pick_newest(with_row_hash(newest_selector(ex.files)(ex.relations)), ["version", "member", "tag"])
    is_area = F.exists("tag", lambda t: (t["k"] == "type") & t["v"].isin("multipolygon", "boundary"))
    members = rows.where(is_area).select(F.col("id").alias("relation"), F.explode("member").alias("m")).where("m.type = 'way'")
    ends = current_way_rows(ex, ["nd"]).where(F.size("nd") >= 2).select(F.col("id").alias("way"), F.get("nd", F.lit(0)).alias("start"), F.element_at("nd", -1).alias("end"))
    parts = members.select("relation", F.col("m.ref").alias("way")).distinct().join(ends.where("start IS NOT NULL AND end IS NOT NULL"), "way")
    corner = lambda node: F.struct("relation", F.col(node).alias("node"))
    parts = stored(parts.select("relation", "way", "start", "end", corner("start").alias("corner")), "outlines")

    joined = connected_components(parts.select("corner", corner("end").alias("other"))).withColumnsRenamed({"node": "corner", "component": "outline"})
    # A closed way that meets no other is an outline of its own.
    placed = parts.join(joined, "corner", "left").withColumn("outline", F.coalesce("outline", "corner"))
    meeting = placed.select("outline", "way", F.explode(F.array("start", "end")).alias("node")).groupBy("outline", "node").agg(F.count(F.lit(1)).alias("ends"), F.min("way").alias("way"))
    found = meeting.groupBy("outline").agg(F.min("way").alias("first_way_id"), (F.sum("ends") / 2).cast("bigint").alias("num_ways"), F.count_if(F.col("ends") % 2 == 1).alias("num_open_ends"))
    return found.select(F.col("outline.relation").alias("relation_id"), "first_way_id", "num_ways", "num_open_ends")
