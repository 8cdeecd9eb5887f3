"""Areas, outlines, places mapped twice and GeoJSON against plain Python."""

from __future__ import annotations

import json
import math
import random
from itertools import combinations, groupby

import pytest

from mapledger import jobs
from mapledger.operators.areas import inside, outlines
from mapledger.operators.current import current_nodes, current_ways
from mapledger.operators.repeats import similar_neighbours
from mapledger.sources import geojson
from mapledger.sources.tables import Extracts
from tests.conftest import snapshot, write_extracts

FILE = "f-20260101-map.xml"
FILES = [(FILE, "f", snapshot(2026), 0.0, 0.0, 1.0, 1.0, "tool")]
EDIT = ("ann", "1", "1", "1", "2020-01-01T00:00:00Z")


def holds(ring, lat, lon):
    """Whether a line due east from a point crosses a ring an odd number of times."""
    odd = False
    for (a, b), (c, d) in zip(ring, ring[1:]):
        if (a > lat) != (c > lat) and b + (lat - a) * (d - b) / (c - a) > lon:
            odd = not odd
    return odd or (lat, lon) in ring


def test_inside(spark):
    """Random rings that cross themselves, of very different sizes, one across
    most of the globe, a flat one and one with a missing node."""
    rnd = random.Random(4)
    positions, rings = {}, {}
    for area in range(14):
        size = 10.0 ** (area % 5 - 3) if area else 80.0
        lat, lon = (0.0, 0.0) if not area else (rnd.uniform(0, 0.5), rnd.uniform(179, 179.9) if area % 2 else rnd.uniform(0, 0.5))
        corners = [(lat + rnd.uniform(-size, size), lon + rnd.uniform(-size, size)) for _ in range(3 + area * 2)]
        if area == 5:
            corners = [(a, lon) for a, _ in corners]
        positions |= {area * 100 + k: c for k, c in enumerate(corners)}
        rings[area] = [area * 100 + k for k in range(len(corners))] + [area * 100]
    rings |= {50: [100, 101, 102], 51: [100, 101, 102, 103], 52: [100, 101, 99_999, 100], 53: [100, None, 102, 100], 54: None}
    points = [(k, *positions[n]) for k, n in enumerate(positions)]
    for ring in list(rings.values())[:14]:
        lats, lons = zip(*(positions[n] for n in ring))
        points += [(len(points) + k, rnd.uniform(min(lats), max(lats)), rnd.uniform(min(lons), max(lons))) for k in range(30)]

    edges = outlines(spark.createDataFrame(list(rings.items()), "id bigint, nd array<bigint>"), spark.createDataFrame([(n, *p) for n, p in positions.items()], "node bigint, lat double, lon double"))
    found = inside(spark.createDataFrame(points, "id bigint, lat double, lon double"), edges)
    # Pairs of a point and an area are tested where they meet, not dealt out first.
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString().split("Join")[0]
    got = [(r.area, r.id) for r in found.collect()]
    want = {(a, p) for a in range(14) if a != 5 for p, lat, lon in points if holds([positions[n] for n in rings[a]], lat, lon)}
    flat = {(a, p) for a, p in got if a == 5}
    assert len(got) == len(set(got)) and set(got) - flat == want and len(want) > 150
    assert {(5, p) for p, *at in points if tuple(at) in {positions[n] for n in rings[5]}} <= flat


def test_places_inside_areas(spark, tmp_dir):
    amenity = lambda v: [{"k": "amenity", "v": v}]
    nodes = [(k, FILE, str(lat), str(lon), *EDIT, None) for k, (lat, lon) in enumerate([(0, 0), (0, 4), (4, 4), (4, 0)])]
    nodes += [(10, FILE, "1", "2", *EDIT, amenity("bench")), (11, FILE, "2", "3", *EDIT, amenity("bench")), (12, FILE, "5", "1", *EDIT, amenity("bench")), (13, FILE, "x", "1", *EDIT, amenity("bar"))]
    ways = [(1, FILE, *EDIT, [0, 1, 2, 3, 0], amenity("school")), (2, FILE, *EDIT, [0, 1, 2, 3], amenity("open")), (3, FILE, *EDIT, [2, 1, 0, 2], amenity("park")), (4, FILE, *EDIT, [0, 1, 2, 3, 0], None)]
    got = {tuple(r) for r in jobs.places_inside_areas(spark, write_extracts(spark, tmp_dir, FILES, nodes, ways)).collect()}
    assert got == {(1, "school", "bench", 2), (3, "park", "bench", 2)}


def test_relation_outlines(spark, tmp_dir):
    """A ring of two ways, a single closed way, a chain, a fork, shared nodes of
    different areas, and members that count for nothing; all made up."""
    ways = {1: [1, 2, 3], 2: [3, 9, 1], 3: [20, 21, 20], 4: [30, 31], 5: [31, 32], 6: [31, 33], 7: [40], 8: [None, 1], 9: [3, 50], 10: None}
    area = lambda v: [{"k": "name", "v": "x"}, {"k": "type", "v": v}]
    member = lambda ref, kind="way": {"type": kind, "ref": ref, "role": "outer"}
    relations = {1: ([1, 2, 3, 3, 7, 8, 10, 99], "multipolygon"), 2: ([4, 5, 6, 1], "boundary"), 3: ([1], "route"), 4: ([2, 9], "multipolygon")}
    rows = [(i, FILE, *EDIT, [*map(member, refs), member(4, "node")], area(v)) for i, (refs, v) in relations.items()] + [(9, FILE, *EDIT, None, area("boundary"))]
    folder = write_extracts(spark, tmp_dir, FILES, [], [(i, FILE, *EDIT, nd, None) for i, nd in ways.items()], rows)
    got = sorted(tuple(r) for r in jobs.relation_outlines(spark, folder).collect())
    assert got == [(1, 1, 2, 0), (1, 3, 1, 0), (2, 1, 1, 2), (2, 4, 3, 4), (4, 2, 2, 2)]


def metres(a, b):
    (p, q), (r, s) = [map(math.radians, x) for x in (a, b)]
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_similar_neighbours(spark):
    """Crowds at longitude 180, at a pole and elsewhere, against all pairs."""
    rnd = random.Random(2)
    names = ["café", "cafe central", "central cafe", "café central", "ab", "a", "aaaaaa", "aaa", "the old mill", "old mill", "old mill inn"]
    rows = []
    for k in range(500):
        lat, lon = rnd.choice([(0.0, 180.0), (89.9995, 20.0), (50.0, 8.0)])
        lat, lon = lat + rnd.uniform(-0.002, 0.0004), lon + rnd.uniform(-0.002, 0.002)
        rows.append((rnd.choice(["node", "way"]), k, rnd.choice(["bar", "inn"]), rnd.choice(names), lat, lon if lon <= 180 else lon - 360))
    want = {}
    for a, b in combinations(sorted(rows), 2):
        parts = [{n[i : i + 3] for i in range(max(len(n) - 2, 1))} for n in (a[3], b[3])]
        similarity = len(parts[0] & parts[1]) / len(parts[0] | parts[1])
        if a[2] == b[2] and similarity >= 0.5 and metres(a[4:], b[4:]) <= 100:
            want[*a[:2], *b[:2]] = similarity
    placed = spark.createDataFrame(rows, "kind string, id bigint, amenity string, name string, lat double, lon double")
    got = [tuple(r) for r in similar_neighbours(placed).collect()]
    assert len(got) == len(want) > 300 and {r[:4]: r[5] for r in got} == pytest.approx(want)


def test_places_mapped_twice_runs_on_odd_rows(spark, odd_dir):
    pairs = jobs.places_mapped_twice(spark, odd_dir).collect()
    assert len({r[:4] for r in pairs}) == len(pairs) and all(r.distance_m <= 100 for r in pairs)


@pytest.mark.parametrize("source", ["odd_dir", "made"])
def test_geojson_export(spark, request, tmp_dir, source):
    if source == "made":
        # Made-up keys and values with quotes, line breaks and repeats.
        tags = [{"k": "ü\n\"b", "v": " x\r\n '\\ "}, {"k": "", "v": None}, {"k": "a", "v": "first"}, {"k": "a", "v": "second"}, {"k": None, "v": "lost"}]
        nodes = [(k, FILE, str(k / 7), str(-k / 3), *EDIT, tags if k % 2 else None) for k in range(1, 8)] + [(9, FILE, "95", "1", *EDIT, tags)]
        ways = [(k, FILE, *EDIT, nd, tags) for k, nd in enumerate([[1, 2, 99, 3, 4, 4, None, 5, 9, 6, 7], [1, 2, 3, 1], [1], None, [99, 1, 99]])]
        folder = write_extracts(spark, f"{tmp_dir}/tables", FILES, nodes, ways + [(50, FILE, *EDIT, [1, 2], [{"k": None, "v": "x"}])])
    else:
        folder = request.getfixturevalue(source)
    ex = Extracts(spark, folder)
    nodes = {r.id: r for r in current_nodes(ex, with_tags=True).collect()}
    placed = {i: [r.lon, r.lat] for i, r in nodes.items() if None not in (r.lat, r.lon) and abs(r.lat) <= 90 and abs(r.lon) <= 180}
    want = {}
    for kind, rows in (("node", nodes), ("way", {r.id: r for r in current_ways(ex, with_tags=True).collect()})):
        for i, row in rows.items():
            tags = {}
            for t in row.tag or []:
                if t.k is not None:
                    tags.setdefault(t.k, t.v or "")
            runs = [[placed[n] for n in run] for known, run in groupby(row.nd or [], placed.__contains__) if known] if kind == "way" else [[placed[i]]] if i in placed else []
            lines = [run for run in runs if len(run) > 1 or kind == "node"] or None
            if tags:
                want[kind, i] = (lines and ("Point" if kind == "node" else "MultiLineString"), lines, sorted(tags.items(), key=lambda t: t[0].encode()))
    got = geojson.geojson_export(ex, f"{tmp_dir}/out").collect()
    assert len(got) == len(want) and {(r.kind, r.id): (r.geometry, r.coordinates, [tuple(t) for t in r.tags]) for r in got} == want
    first = json.loads(spark.read.text(f"{tmp_dir}/out").first().value)
    assert first["type"] == "Feature" and set(first) == {"type", "id", "geometry", "properties"}
