"""Connected components against a union-find on chains, grids and odd rows."""

from __future__ import annotations

import random

from mapledger.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def found(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_chain_whose_ids_run_against_it(spark):
    chain = [0, *range(499, 0, -1)]
    edges = list(zip(chain, chain[1:]))
    assert found(spark, edges) == union_find(edges)


def test_grid_with_shuffled_ids(spark):
    side = 25
    ids = random.Random(5).sample(range(10_000), side * side)
    edges = [(ids[r * side + c], ids[r * side + c + 1]) for r in range(side) for c in range(side - 1)]
    edges += [(ids[r * side + c], ids[r * side + side + c]) for r in range(side - 1) for c in range(side)]
    assert found(spark, edges) == union_find(edges)


def test_random_graph_with_loops_repeats_and_nulls(spark):
    rnd = random.Random(11)
    edges = [(rnd.randrange(-200, 200), rnd.randrange(-200, 200)) for _ in range(170)]
    odd = [*edges, *edges[:20], (7_000, 7_000), (None, 3), (4, None)]
    assert found(spark, odd) == union_find([e for e in edges if e[0] != e[1]])


def test_no_edges(spark):
    assert found(spark, []) == {}
