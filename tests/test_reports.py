"""The report on loaded extracts, worked out by hand for two small files."""

from __future__ import annotations

from mapledger import jobs
from tests.conftest import snapshot, write_extracts

GOOD, BROKEN, EMPTY = "a-20260101-map.xml", "b-20260101-map.xml", "c-20260101-map.xml"


def test_extract_reports(spark, tmp_dir):
    """One file with an exact repeat and orphans, one whose ids conflict, one
    without elements; all rows are made up."""
    tag = lambda k, v: {"k": k, "v": v}
    edit = lambda uid, version="1": ("ann", uid, version, "1", "2020-01-01T00:00:00Z")
    restaurant = (1, GOOD, "1", "1", *edit("7"), [tag("amenity", "restaurant"), tag("#note", "x")])
    nodes = [restaurant, restaurant, (2, GOOD, "1", "1", *edit(None), None), (3, GOOD, "1", "1", *edit("7"), [tag("cuisine", "thai")])]
    nodes += [(5, BROKEN, "1", "1", *edit("7", v), None) for v in "12"]
    ways = [(1, GOOD, *edit("7"), [1, 2, 9, 9, None], [tag("cuisine", "pizza"), tag("old:amenity", "bar")]), (4, GOOD, *edit("7"), None, None)]
    files = [(f, f[0], snapshot(2026), 0.0, 0.0, 1.0, 1.0, "tool") for f in (GOOD, BROKEN, EMPTY)]
    got = [tuple(r) for r in jobs.extract_reports(spark, write_extracts(spark, tmp_dir, files, nodes, ways)).collect()]

    counted = {
        ("rows", "nodes"): 3, ("rows", "nodes_tags"): 2, ("rows", "ways"): 2, ("rows", "ways_tags"): 2, ("rows", "ways_nodes"): 5,
        ("orphans", "nodes_tags.id"): 0, ("orphans", "ways_tags.id"): 0, ("orphans", "ways_nodes.id"): 0, ("orphans", "ways_nodes.node_id"): 2,
        ("contributors", "all"): 2, ("contributors", "low"): 1,
    }
    listed = {
        ("top_contributors", "7"): 4, ("top_contributors", ""): 1, ("top_amenities", "restaurant"): 1, ("top_amenities", "bar"): 1,
        ("cuisines", "pizza"): 1,
    }
    want = [(GOOD, *k, n) for k, n in (counted | listed).items()] + [(EMPTY, *k, 0) for k in counted] + [(BROKEN, "refused", "", 1)]
    assert sorted(got) == sorted(want)
    assert spark.sql("SELECT count(*) FROM map_ways").first()[0] == 2
