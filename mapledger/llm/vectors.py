"""Near-duplicate vectors by a forest of random-projection trees.

A tree splits the vectors again and again by their projection on a random
direction.  Vectors near a border go to both sides, so that few near pairs part,
and a pair that parts in one tree meets in another.  Within a leaf all vectors
are compared exactly.  Every vector knows all its leaves, so a pair that meets
several times is counted in the first leaf that both have.

The borders are fitted on a bounded sample; every vector is then sorted.  Equal
vectors are one vector with a number of copies.  A group of near copies cannot be
split, as nearly all of it lies at any border through it; it stays one leaf, and
a large leaf is compared block by block in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapledger.operators.components import connected_components, join_split
from mapledger.session import stored

SIMILARITY = 0.95
TREES = 6
#: Vectors that the borders are fitted on, vectors in a leaf, splits on the way
#: to a leaf, and vectors of a leaf that one task compares with as many others.
SAMPLE, LEAF, DEPTH, BLOCK = 32_768, 512, 24, 1024
#: How far beyond a border a vector still goes to both sides, as a share of the
#: usual distance from the middle; and the share of vectors there that rules a split out.
OVERLAP, CROWDED = 0.16, 0.3


class Tree(NamedTuple):
    """Vectors whose projection number ``level`` is at most ``border`` go to the
    node ``below``, others to the one after it; a leaf has level -1.  ``blocks``
    is how many blocks a leaf is dealt out to."""

    level: np.ndarray
    border: np.ndarray
    below: np.ndarray
    blocks: np.ndarray


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def projections(units: np.ndarray, tree: int) -> np.ndarray:
    """How far each vector lies along the tree's directions; about 1 on average."""
    return units @ np.random.default_rng(tree).standard_normal((units.shape[1], DEPTH))


def grow(along: np.ndarray, leaf: float, times: float) -> Tree:
    """A tree whose leaves hold about ``leaf`` of the sample's vectors, each of
    which stands for ``times`` vectors."""
    nodes, todo = [[-1, 0.0, 0, 1]], [(0, 0, np.arange(len(along)))]
    while todo:
        node, level, own = todo.pop()
        nodes[node][3] = max(1, round(len(own) * times / BLOCK))
        if len(own) <= leaf or level == DEPTH:
            continue
        here = np.sort(along[own, level])
        borders = here[(len(own) * np.arange(3, 8)) // 10]
        crowds = np.searchsorted(here, borders + OVERLAP) - np.searchsorted(here, borders - OVERLAP)
        border = borders[crowds.argmin()]
        if crowds.min() > CROWDED * len(own):
            continue
        nodes[node][:3] = [level, border, len(nodes)]
        value = along[own, level]
        todo += [(len(nodes), level + 1, own[value <= border + OVERLAP]), (len(nodes) + 1, level + 1, own[value > border - OVERLAP])]
        nodes += [[-1, 0.0, 0, 1], [-1, 0.0, 0, 1]]
    level, border, below, blocks = zip(*nodes)
    return Tree(np.array(level), np.array(border), np.array(below), np.array(blocks))


def leaves(tree: Tree, along: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(vector, leaf): every leaf that a vector belongs to."""
    vector, node, found = np.arange(len(along)), np.zeros(len(along), np.int64), []
    while len(vector):
        inner = tree.level[node] >= 0
        found.append((vector[~inner], node[~inner]))
        vector, node = vector[inner], node[inner]
        value, border, below = along[vector, tree.level[node]], tree.border[node], tree.below[node]
        low, high = value <= border + OVERLAP, value > border - OVERLAP
        vector, node = np.concatenate([vector[low], vector[high]]), np.concatenate([below[low], below[high] + 1])
    return tuple(np.concatenate(a) for a in zip(*found)) if found else (vector, node)


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def by_size(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and unit vectors, for each number of components."""
    sizes = np.asarray(vectors.value_lengths())
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        yield own, unit(vectors.take(pa.array(own)).flatten().to_numpy().astype(np.float64).reshape(-1, size))


def meetings(nodes: DataFrame, trees: int) -> DataFrame:
    """leaf, size, low, high, block, node, copies, leaves, vector: each vector in
    every leaf of its own, once for each block that it is compared with.

    Leaves count through all trees; ``size`` is the number of components.
    """
    every = -(-nodes.count() // SAMPLE) or 1
    sample = nodes.where(F.pmod(F.xxhash64("vector"), F.lit(every)) == 0).select("vector").toArrow().column("vector").combine_chunks()
    along = lambda tree: np.concatenate([np.zeros((0, DEPTH)), *(projections(units, tree) for _, units in by_size(sample))])
    forest = [grow(along(tree), LEAF / every, every) for tree in range(trees)]
    first = np.cumsum([0, *(len(tree.level) for tree in forest)])

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, units in by_size(batch.column("vector")):
                found = [leaves(tree, projections(units, k)) for k, tree in enumerate(forest)]
                vector, leaf = np.concatenate([v for v, _ in found]), np.concatenate([at + first[k] for k, (_, at) in enumerate(found)])
                order = np.lexsort([leaf, vector])
                vector, leaf = vector[order], leaf[order]
                ends = np.searchsorted(vector, np.arange(len(own) + 1))
                blocks = np.concatenate([tree.blocks for tree in forest])[leaf]
                block = own_block(batch.column("node").to_numpy()[own[vector]], blocks)
                row = np.repeat(np.arange(len(vector)), blocks)
                other = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                mine, at = block[row], pa.array(own[vector[row]])
                lists = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(leaf)).take(pa.array(vector[row]))
                columns = [leaf[row], np.full(len(row), units.shape[1]), np.minimum(mine, other), np.maximum(mine, other), mine]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column("node").take(at), batch.column("copies").take(at), lists.cast(pa.list_(pa.int64())), batch.column("vector").take(at)], names)

    names = ["leaf", "size", "low", "high", "block", "node", "copies", "leaves", "vector"]
    kind = nodes.schema["vector"].dataType.simpleString()
    return nodes.select("node", "copies", "vector").mapInArrow(sort, f"leaf bigint, size bigint, low bigint, high bigint, block bigint, node bigint, copies bigint, leaves array<bigint>, vector {kind}")


def own_block(node: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The block of a leaf that a vector lies in, the same in every task."""
    mixed = node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % blocks.astype(np.uint64)).astype(np.int64)


def compare(similarity: float):
    """For the vectors of two blocks of a leaf: node, links (how many vectors it
    links with, those that met in an earlier leaf left out), least (the smallest
    node that links within the blocks reach)."""

    def links(rows: pa.Table) -> pa.Table:
        (_, units), = by_size(rows.column("vector").combine_chunks())
        leaf, low, high = (rows.column(c)[0].as_py() for c in ("leaf", "low", "high"))
        block, node, copies = (rows.column(c).to_numpy() for c in ("block", "node", "copies"))
        linked = units @ units.T >= similarity
        np.fill_diagonal(linked, False)
        if low != high:
            linked &= block[:, None] != block
        some = np.flatnonzero(linked.any(1))
        linked, node, copies = linked[np.ix_(some, some)], node[some], copies[some]

        lists = rows.column("leaves").combine_chunks().take(pa.array(some))
        owner, known = np.repeat(np.arange(len(some)), np.asarray(lists.value_lengths())), lists.flatten().to_numpy()
        kinds, known_at = np.unique(known[known < leaf], return_inverse=True)
        earlier = np.zeros((len(some), len(kinds)), np.float32)
        earlier[owner[known < leaf], known_at] = 1
        counted = (linked & (earlier @ earlier.T == 0)) @ copies

        least, before = node, None
        while before is None or (least != before).any():
            before = least
            least = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max))
        return pa.table([node, counted.astype(np.int64), least], ["node", "links", "least"])

    return links


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, trees: int = TREES) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links,
    component_id, kept.

    Rows link if the cosine of their vectors, in double precision, is at least
    ``similarity``.  ``n_links`` is how many other rows a row links with,
    ``component_id`` the smallest vec_id that links reach, and the row that has it
    is ``kept``.  The forest finds nearly all links, and none below the bound.
    Vectors that are NULL, empty, zero or hold NULL or non-finite components link
    with nothing, and vectors with different numbers of components do not link.
    Rows that repeat a vec_id are rows of their own; no rows give no rows.
    """
    rows = vectors.select("vec_id", F.when(comparable(F.col("embedding")), F.col("embedding")).alias("vector"))
    nodes = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    # Written, so that the numbers given here stay.
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "vectors")
    found = stored(meetings(nodes, trees).groupBy("leaf", "size", "low", "high").applyInArrow(compare(similarity), "node bigint, links bigint, least bigint"), "vectors")

    groups = connected_components(found.select("node", "least"))
    named = nodes.select("node", "first_id").join(groups, "node")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = join_split(named, smallest, "component").select("node", "component_id")
    linked = nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(named, "node", "left")
    linked = linked.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    # Written, so that a vector with very many copies can be split in the join.
    result = rows.join(stored(linked, "vectors"), "vector", "left")
    result = result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
