"""Assign documents to shards by weighted hash draws down a tree.

The tree has regions, racks in a region and shards in a rack.  Every unit of a
shard's weight draws a number for a document from a hash of the document's id
and the unit's place.  The draw of a rack or region is the least draw in it, so
each subtree wins in proportion to its weight, and the document descends into
the subtree with the least draw at each level.

Adding weight adds draws and changes none.  A document moves only if a new
draw is the least of all, so it moves into the subtree that grew, down to the
very shard that grew.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
SLOT_CELLS = 1024


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: int = 1


def even_tree(shards: int) -> list[Shard]:
    """Shards 0 to ``shards`` - 1 of weight one, filling racks and regions in order."""
    return [Shard(n // (SHARDS_PER_RACK * RACKS_PER_REGION), n // SHARDS_PER_RACK, n) for n in range(shards)]


def descend(key: Column, tree: Sequence[Shard]) -> Column:
    """struct(draw, region, rack, shard) that ``key`` reaches in the tree.

    Structs compare by their draw first, so the least struct is the least draw
    of the winning region, of its winning rack and of its winning shard.
    """
    draws = [
        F.struct(
            F.xxhash64(key, F.lit(s.region), F.lit(s.rack), F.lit(s.shard), F.lit(unit)).alias("draw"),
            F.lit(s.region).alias("region"),
            F.lit(s.rack).alias("rack"),
            F.lit(s.shard).alias("shard"),
        )
        for s in tree
        for unit in range(s.weight)
    ]
    return F.array_min(F.array(*draws))


def assign_shards(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard]) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, region, rack,
    shard, slot, grown_shard.

    The id alone decides the shard, so repeated ids share one; a NULL id is a
    value like any other.  ``size`` is the text's UTF-8 bytes plus 16 (a NULL
    text has none), ``grown_shard`` the shard in the tree ``grown``, and
    ``slot`` numbers a shard's rows from 0 without gaps.  No rows give no rows.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    place = docs.select("doc_id", F.octet_length(data).cast("bigint").alias("bytes"), F.crc32(data).alias("text_crc32"), descend(F.col("doc_id"), tree).alias("at"), descend(F.col("doc_id"), grown).alias("then"))
    # A shard can hold far more rows than one task should number, so each is
    # numbered in cells, which start where the cells before them end.
    cell = F.pmod(F.xxhash64("doc_id", F.lit("cell")), F.lit(SLOT_CELLS)).alias("cell")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    sizes = docs.select(descend(F.col("doc_id"), tree)["shard"].alias("shard"), cell).groupBy("shard", "cell").count()
    starts = sizes.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    rows = place.select("doc_id", (F.col("bytes") + 16).alias("size"), "text_crc32", "at.region", "at.rack", "at.shard", cell, F.col("then.shard").alias("grown_shard"))
    within = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.withColumn("place", F.row_number().over(within) - 1)
    # At most SLOT_CELLS rows per shard, whatever the size of the corpus.
    return numbered.join(F.broadcast(starts), ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", "region", "rack", "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard"
    )
