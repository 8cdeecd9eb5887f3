"""Groups of places against a plain comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from mapledger import jobs
from mapledger.operators.clusters import clusters
from tests.test_areas import metres

SCHEMA = "kind string, id bigint, lat double, lon double"


def plain_clusters(rows, reach=250, least=5):
    near = {a[:2]: [(metres(a[2:], b[2:]), b[:2]) for b in rows if metres(a[2:], b[2:]) <= reach] for a in rows}
    cores = {p for p, found in near.items() if len(found) >= least}
    group = {}
    for first in sorted(cores):
        todo = [first] if first not in group else []
        while todo:
            p = todo.pop()
            if p not in group:
                group[p] = first
                todo += [q for _, q in near[p] if q in cores]
    for p in near.keys() - cores:
        found = [n for n in near[p] if n[1] in cores]
        if found:
            group[p] = group[min(found)[1]]
    return {(*p, p in cores, *first) for p, first in group.items()}


def test_clusters(spark):
    """Towns of very different density, also at a pole and across longitude 180,
    repeated positions, chains whose ids run against them and lone places."""
    rnd = random.Random(6)
    spots = [(0.0, 180.0, 0.01, 500), (89.999, 20.0, 0.01, 60), (50.0, 8.0, 0.004, 300), (50.01, 8.0, 0.001, 200), (50.0, 8.02, 0.02, 300)]
    at = [(lat + rnd.uniform(-size, size) * (lat < 89), lon + rnd.uniform(-size, size) * (200 if lat > 89 else 1)) for lat, lon, size, n in spots for _ in range(n)]
    at += [(10.0, 10.0)] * 6 + [(10.002, 10.0), (-0.0, 5.0), (0.0, 5.0), (0.0, 5.0), (0.0, 5.001), (0.0, 5.002), (30.0, 30.0)]
    at += [(20.0, 20 + k * 0.001) for k in range(80)]
    rows = [(rnd.choice(["node", "way"]), len(at) - k, lat, (lon + 180) % 360 - 180) for k, (lat, lon) in enumerate(at)]
    want = plain_clusters(rows)
    got = [tuple(r) for r in clusters(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(want) and set(got) == want
    assert len({r[3:] for r in want}) > 10 and len({r[2] for r in want}) == 2


@pytest.mark.parametrize("gap, together", [(249.9, True), (250.1, False)])
def test_crowds_that_barely_touch(spark, gap, together):
    """Two rows of places side by side, a little under or over the distance apart."""
    degree = 111_194.92664
    rows = [("node", side * 1000 + k, k * 1e-6, side * gap / degree) for side in (0, 1) for k in range(100)]
    got = clusters(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 200 and all(r.is_core for r in got)
    assert {r.cluster_id for r in got} == ({0} if together else {0, 1000})


def test_amenity_clusters_on_odd_rows(spark, odd_dir):
    got = jobs.amenity_clusters(spark, odd_dir).collect()
    assert len({(r.kind, r.id) for r in got}) == len(got)
    assert {(r.cluster_kind, r.cluster_id) for r in got} <= {(r.kind, r.id) for r in got if r.is_core}
    assert clusters(spark.createDataFrame([], SCHEMA)).collect() == []
