"""Lengths, places, map squares, nested relations and similar keys against
plain Python over the current elements."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mapledger import jobs
from mapledger.functions import is_rejected, simple_lower, trim_spaces
from mapledger.operators.current import current_elements, current_nodes, current_ways
from mapledger.operators.nearest import nearest
from mapledger.operators.relations import nested
from mapledger.sources.tables import Extracts
from tests.conftest import snapshot, write_extracts

FILE = "f-20260101-map.xml"
EDIT = ("ann", "1", "1", "1", "2020-01-01T00:00:00Z")


@pytest.fixture(params=["sf_small", "odd_dir"])
def current(request, spark):
    folder = request.getfixturevalue(request.param)
    ex = Extracts(spark, folder)
    nodes = {r.id: r for r in current_nodes(ex, with_tags=True).collect()}
    ways = {r.id: r for r in current_ways(ex, with_tags=True).collect()}
    placed = {i: (r.lat, r.lon) for i, r in nodes.items() if None not in (r.lat, r.lon) and abs(r.lat) <= 90 and abs(r.lon) <= 180}
    return folder, nodes, ways, placed


def metres(a, b):
    (p, q), (r, s) = [map(math.radians, x) for x in (a, b)]
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_way_lengths(spark, current):
    folder, _, ways, placed = current
    got = {r.id: r for r in jobs.way_lengths(spark, folder).collect()}
    assert got.keys() == ways.keys()
    for i, way in ways.items():
        segments = [(a, b) for a, b in zip(way.nd or [], (way.nd or [])[1:])]
        lengths = [metres(placed[a], placed[b]) for a, b in segments if a in placed and b in placed]
        assert got[i].num_unmeasured == len(segments) - len(lengths)
        assert got[i].length_m == (pytest.approx(sum(lengths), abs=1e-3) if lengths else None)


def test_places(spark, current):
    folder, nodes, ways, placed = current
    first = lambda tags, key: next((t.v for t in tags or [] if t.k == key and t.v), None)
    want = {}
    for kind, rows in (("node", nodes), ("way", ways)):
        for i, row in rows.items():
            if first(row.tag, "amenity"):
                points = [placed[n] for n in ([i] if kind == "node" else row.nd or []) if n in placed]
                centre = [(min(c) + max(c)) / 2 for c in zip(*points)] or [None, None]
                want[kind, i] = (*(first(row.tag, k) for k in ("amenity", "name", "cuisine", "addr:street", "addr:housenumber", "addr:postcode")), *centre)
    assert want and {(r[0], r[1]): tuple(r[2:]) for r in jobs.places(spark, folder).collect()} == want


def test_nearest_parking(spark, current):
    folder = current[0]
    placed = [r for r in jobs.places(spark, folder).collect() if r.lat is not None]
    parkings = [r for r in placed if r.amenity == "parking"]
    got = {(r.kind, r.id): r for r in jobs.nearest_parking(spark, folder).collect()}
    assert got.keys() == {(r.kind, r.id) for r in placed if r.amenity == "restaurant"}
    by_key = {(r.kind, r.id): (r.lat, r.lon) for r in placed}
    for place, r in got.items():
        least = min((metres(by_key[place], (p.lat, p.lon)) for p in parkings), default=None)
        assert r.distance_m == (least if least is None else pytest.approx(least, abs=1e-3))
        assert least is None or metres(by_key[place], by_key[r.parking_kind, r.parking_id]) == pytest.approx(least, abs=1e-3)


def test_nearest_anywhere_on_the_globe(spark):
    """Points at the poles, beside longitude 180 and far from everything, and
    a crowd of targets in one place."""
    rnd = random.Random(1)
    spots = [(90.0, 0.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (10.0, -179.999)]
    spots += [(math.degrees(math.asin(rnd.uniform(-1, 1))), rnd.uniform(-180, 180)) for _ in range(60)]
    targets = [("way", 5, 50.0, 8.0), ("node", 9, 50.0, 8.0), ("node", 4, 50.0, 8.0), ("node", 1, 0.0, 179.999), ("way", 2, 89.0, 170.0)]
    targets += [("node", 100 + k, 50 + rnd.uniform(0, 0.02), 8 + rnd.uniform(0, 0.02)) for k in range(300)]
    schema = "kind string, id bigint, lat double, lon double"
    points = spark.createDataFrame([("node", k, *spot) for k, spot in enumerate([*spots, (50.0, 8.0)])], schema)
    got = {r.id: r.nearest for r in nearest(points, spark.createDataFrame(targets, schema)).collect()}
    for k, spot in enumerate(spots):
        assert got[k].distance_m == pytest.approx(min(metres(spot, t[2:]) for t in targets), abs=1e-2)
    assert tuple(got[len(spots)]) == (0.0, "node", 4)
    assert nearest(points, spark.createDataFrame([], schema)).count() == 0


def test_grid_extracts(spark, current):
    folder, nodes, ways, placed = current
    users = defaultdict(set)
    for i, way in ways.items():
        for n in set(way.nd or []):
            users[n].add(i)
    want = {}
    for n, (lat, lon) in placed.items():
        cell = math.floor(4 * lat), math.floor(4 * lon)
        want[*cell, "node", n] = True
        for i in users[n]:
            want[*cell, "way", i] = None
            for other in set(ways[i].nd) & nodes.keys():
                want.setdefault((*cell, "node", other), False)
    got = [tuple(r) for r in jobs.grid_extracts(spark, folder).collect()]
    assert len(got) == len(want) and {r[:4]: r[4] for r in got} == want


def test_relation_contents(spark, tmp_dir):
    """A chain of 20 relations, a circle of three, a relation that no longer
    exists, and members without a type or ref, all made up for the test."""
    member = lambda kind, ref: {"type": kind, "ref": ref, "role": ""}
    members = {k: [member("relation", k + 1), member("way", k)] for k in range(20)} | {20: [member("node", 7), member("node", 7)]}
    members |= {30: [member("relation", 31)], 31: [member("relation", 32), member(None, 1)], 32: [member("relation", 30), member("way", None), member("relation", 99)], 40: None}
    rows = [(i, FILE, *EDIT, m, None) for i, m in members.items()]
    folder = write_extracts(spark, tmp_dir, [(FILE, "f", snapshot(2026), 0.0, 0.0, 1.0, 1.0, "tool")], [], [], rows)
    want = {}
    for start in members:
        level, seen, depth = {start}, set(), 1
        while level:
            found = {(m["type"], m["ref"]) for r in level for m in members.get(r) or [] if None not in (m["type"], m["ref"])}
            for thing in found:
                want.setdefault((start, *thing), depth)
            seen |= level
            level, depth = {ref for kind, ref in found if kind == "relation"} - seen, depth + 1
    got = [tuple(r) for r in jobs.relation_contents(spark, folder).collect()]
    assert len(got) == len(want) and {r[:3]: r[3] for r in got} == want


def test_nothing_is_nested_without_edges(spark):
    assert nested(spark.createDataFrame([], "outer bigint, inner bigint")).count() == 0


def test_synonym_key_candidates(spark, tmp_dir, sf_small):
    """Keys with shared, partly shared and too few values; all made up."""
    values = {"phone": range(20), "contact:phone": range(8, 30), "tel": range(12), "few": range(9), "other": range(15, 60), "#phone": range(20)}
    tags = [{"k": k, "v": f" Value {v}" if k == "tel" else f"value {v} " } for k, vs in values.items() for v in vs] + [{"k": "tel", "v": None}, {"k": "tel", "v": " "}]
    nodes = [(n, FILE, "0.5", "0.5", *EDIT, tags[n::3]) for n in range(3)]
    built = write_extracts(spark, tmp_dir, [(FILE, "f", snapshot(2026), 0.0, 0.0, 1.0, 1.0, "tool")], nodes, [])
    for folder in (built, sf_small):
        tag = current_elements(Extracts(spark, folder), ["tag"]).select(F.explode("tag").alias("t")).select("t.*").where(~is_rejected(F.col("k")))
        held = defaultdict(set)
        for r in tag.select("k", simple_lower(trim_spaces("v")).alias("v")).where("v <> ''").collect():
            held[r.k].add(r.v)
        want = {}
        for a, b in combinations(sorted(held, key=str.encode), 2):
            shared = len(held[a] & held[b])
            if shared >= 10 and shared / min(len(held[a]), len(held[b])) >= 0.5:
                want[a, b] = shared, shared / min(len(held[a]), len(held[b]))
        got = {(r.key_a, r.key_b): (r.num_shared, r.overlap) for r in jobs.synonym_key_candidates(spark, folder).collect()}
        assert got == want
        assert folder != built or ("phone", "tel") in want
