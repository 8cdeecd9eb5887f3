"""GeoJSON files with one feature per line, for map viewers and other tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mapledger.functions import as_double
from mapledger.operators.current import current_node_rows, current_way_rows
from mapledger.operators.geography import node_positions, usable
from mapledger.session import stored
from mapledger.sources.tables import Extracts

FEATURE = "id string, geometry struct<type: string, coordinates: string>, properties map<string, string>"
LINES = "array<array<array<double>>>"


def with_properties(rows: DataFrame) -> DataFrame:
    """``tag`` replaced by ``properties``: each key once, with its first value, in
    the order of the keys.  Rows without a key are left out."""
    numbered = F.transform("tag", lambda t, at: F.struct(t["k"].alias("k"), at.alias("at"), F.coalesce(t["v"], F.lit("")).alias("v")))
    ordered = rows.withColumn("tag", F.array_sort(F.filter(numbered, lambda t: t["k"].isNotNull()))).where(F.size("tag") > 0)
    first = F.filter("tag", lambda t, at: (at == 0) | (F.get("tag", at - 1)["k"] != t["k"]))
    return ordered.withColumn("properties", F.map_from_entries(F.transform(first, lambda t: F.struct(t["k"], t["v"])))).drop("tag")


def way_lines(ways: DataFrame, positions: DataFrame) -> DataFrame:
    """id, lines: the positions of each way (id, nd) in order, as one line for
    every unbroken run of at least two entries with a known position."""
    entries = ways.select("id", F.posexplode("nd").alias("at", "node")).join(positions, "node")
    # Within a run, the place in the list and the number among known entries rise together.
    run = F.col("at") - F.row_number().over(Window.partitionBy("id").orderBy("at"))
    points = F.array_sort(F.collect_list(F.struct("at", F.array("lon", "lat").alias("point"))))
    runs = entries.withColumn("run", run).groupBy("id", "run").agg(points.alias("points")).where(F.size("points") >= 2)
    lines = F.array_sort(F.collect_list(F.struct("run", F.col("points.point").alias("line"))))
    return runs.groupBy("id").agg(lines.alias("lines")).select("id", F.col("lines.line").alias("lines"))


def feature(kind: str, geometry: str, coordinates: Column) -> Column:
    shape = F.when(coordinates.isNotNull(), F.struct(F.lit(geometry).alias("type"), coordinates.alias("coordinates")))
    name = F.concat(F.lit(f"{kind}/"), F.col("id"))
    return F.to_json(F.struct(F.lit("Feature").alias("type"), name.alias("id"), shape.alias("geometry"), "properties"), {"ignoreNullFields": "false"})


def write_geojson(ex: Extracts, folder: str) -> None:
    """Every current node and way with a tag, as a feature named ``node/<id>`` or ``way/<id>``."""
    lat, lon = as_double("lat"), as_double("lon")
    nodes = with_properties(current_node_rows(ex, ["lat", "lon", "tag"]))
    points = nodes.select(feature("node", "Point", F.when(usable(lat, lon), F.array(lon, lat))).alias("value"))
    ways = stored(with_properties(current_way_rows(ex, ["tag", "nd"])), "geojson")
    shaped = ways.drop("nd").join(way_lines(ways.select("id", "nd"), node_positions(ex)), "id", "left")
    points.unionByName(shaped.select(feature("way", "MultiLineString", F.col("lines")).alias("value"))).write.text(folder)


def read_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """kind, id, geometry, coordinates, tags of every feature; a point is one line with one position."""
    rows = spark.read.text(folder).select(F.from_json("value", FEATURE).alias("f")).select("f.*")
    name = F.split("id", "/")
    point = F.array(F.array(F.from_json("geometry.coordinates", "array<double>")))
    tags = F.transform(F.map_entries("properties"), lambda t: F.struct(t["key"].alias("k"), t["value"].alias("v")))
    return rows.select(
        name[0].alias("kind"),
        name[1].cast("bigint").alias("id"),
        F.col("geometry.type").alias("geometry"),
        F.when(F.col("geometry.type") == "Point", point).otherwise(F.from_json("geometry.coordinates", LINES)).alias("coordinates"),
        F.array_sort(tags).alias("tags"),
    )


def geojson_export(ex: Extracts, folder: str) -> DataFrame:
    """Writes everything tagged on the current map to ``folder`` and reads it back."""
    write_geojson(ex, folder)
    return read_geojson(ex.spark, folder)
