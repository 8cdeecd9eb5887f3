"""What relations contain, through nested relations.

Nested relations are followed in steps that double in reach: once everything
within n levels is known, the relations exactly n levels away lead to everything
within 2n.  So the steps grow with the logarithm of the nesting, and relations
that contain each other in circles end like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.operators.current import newest_selector, pick_newest, with_row_hash
from mapledger.session import stored
from mapledger.sources.tables import Extracts


def nested(edges: DataFrame) -> DataFrame:
    """outer, inner, depth: all that can be reached over ``edges`` (outer,
    inner), with the fewest edges that lead there."""
    known = stored(edges.distinct().withColumn("depth", F.lit(1).cast("bigint")), "relations")
    reach = 1
    while not (edge := known.where(F.col("depth") == reach)).isEmpty():
        onward = known.select(F.col("outer").alias("inner"), F.col("inner").alias("next"), F.col("depth").alias("more"))
        further = edge.join(onward, "inner").select("outer", F.col("next").alias("inner"), (F.col("depth") + F.col("more")).alias("depth"))
        known = stored(known.unionByName(further).groupBy("outer", "inner").agg(F.min("depth").alias("depth")), "relations")
        reach *= 2
    return known


def relation_contents(ex: Extracts) -> DataFrame:
    """id, kind, ref, depth: everything that each current relation contains.

    ``depth`` is 1 for its own members and one more for each relation in
    between, the smallest where several ways lead there.  Members without a type
    or ref are left out.
    """
    rows = pick_newest(with_row_hash(newest_selector(ex.files)(ex.relations)), ["version", "member"])
    members = rows.select("id", F.explode("member").alias("m")).select("id", F.col("m.type").alias("kind"), F.col("m.ref").alias("ref"))
    members = stored(members.where("kind IS NOT NULL AND ref IS NOT NULL").distinct(), "relations")
    current = members.select("id").distinct()
    edges = members.where("kind = 'relation'").select(F.col("id").alias("outer"), F.col("ref").alias("inner"))
    # A relation that is not current, or has no members, adds nothing.
    inner = nested(edges.join(current.withColumnRenamed("id", "inner"), "inner", "left_semi").select("outer", "inner"))
    holders = inner.unionByName(current.select(F.col("id").alias("outer"), F.col("id").alias("inner"), F.lit(0).cast("bigint").alias("depth")))
    found = holders.join(members.withColumnRenamed("id", "inner"), "inner")
    return found.groupBy(F.col("outer").alias("id"), "kind", "ref").agg((F.min("depth") + 1).alias("depth"))
