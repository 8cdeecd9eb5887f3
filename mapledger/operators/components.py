"""Connected components of a graph given as edges.

The edges are rewritten in two alternating steps until they form stars:

- a *large-star* step links every node's larger neighbours to the smallest
  node it knows;
- a *small-star* step links a node and all its smaller neighbours to the
  smallest of them.

Both keep the components unchanged and shorten long chains geometrically, so
the number of steps grows with the logarithm of the graph's size whatever the
order of the ids.  No step gathers a node's neighbours in one place: each is a
partial minimum and a join that Spark can split, so a node with very many
neighbours spreads over tasks.  Each pair of steps is written to the shared work folder, so a lost
executor repeats part of one step and not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mapledger.session import run_dir


def join_split(rows: DataFrame, grouped: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``grouped``, the result of an aggregation by ``key``.

    Spark joins aggregated rows where the aggregation left them, and can then not
    split a key that very many ``rows`` have.  A second key, which follows from
    the first, makes it deal both sides out anew, and adaptive execution splits
    what turns out large.
    """
    mixed = F.xxhash64(key).alias("_mixed")
    return rows.select("*", mixed).join(grouped.select("*", mixed), [key, "_mixed"], how).drop("_mixed")


def _large_star(edges: DataFrame) -> DataFrame:
    """Edges go from ``hi`` to a smaller ``lo``; each then goes to the smallest
    node that ``lo`` has an edge to, or stays."""
    least = edges.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("least"))
    return join_split(edges, least, "lo", "left").select("hi", F.coalesce("least", "lo").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours go to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = join_split(edges, least, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.unionByName(least.withColumnRenamed("least", "lo")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: for every node of an edge, the smallest node that can
    be reached from it.

    ``edges`` has two columns of one orderable type, in any direction; loops,
    repeated edges and NULL ends add nothing.  Nodes without an edge to another
    node are absent.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    a, b = (F.col(f"`{name}`") for name in edges.columns)
    stars = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    before, step = None, 0
    while True:
        seen = Observation(f"components-{step}")
        measured = stars.observe(seen, F.count(F.lit(1)).alias("edges"), F.bit_xor(F.xxhash64("hi", "lo")).alias("digest"))
        measured.write.parquet(f"{folder}/{step}")
        stars = spark.read.parquet(f"{folder}/{step}")
        now = seen.get
        if now == before or not now["edges"]:
            roots = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
        before, step = now, step + 1
        stars = _small_star(_large_star(stars))
