"""A hand-built extract with expected results worked out by hand.

Area ``a`` has an older and a newer file; area ``b`` has a newer file with
one restaurant.  The newer file of ``a`` holds an untagged node, an
anonymous node, a renamed user, a node and a way sharing id 1, a way that
visits a node twice, a dangling reference (99), a rejected key (``#note``),
a namespaced amenity and a relation.  All names and values are made up.
"""

from __future__ import annotations

import pytest

from mapledger import jobs
from tests.conftest import snapshot, write_extracts

A_OLD, A_NEW = "a-20250101-map.xml", "a-20260101-map.xml"
B_OLD, B_NEW = "b-20250101-map.xml", "b-20260101-map.xml"


def tag(k, v):
    return {"k": k, "v": v}


FILES = [
    (A_OLD, "a", snapshot(2025), 10.0, 20.0, 11.0, 21.0, "tool"),
    (A_NEW, "a", snapshot(2026), 10.0, 20.0, 11.0, 21.0, None),
    (B_OLD, "b", snapshot(2025), 0.0, 0.0, 1.0, 1.0, "tool"),
    (B_NEW, "b", snapshot(2026), 0.0, 0.0, 1.0, 1.0, "tool"),
]

NODES = [
    (1, A_NEW, "10.1000001", "20.1", "ann", "10", "1", "100", "2020-01-01T00:00:00Z",
     [tag("amenity", "restaurant"), tag("cuisine", "thai;chinese"), tag("addr:street", ' A & "B", é ')]),
    (2, A_NEW, "10.2", "20.2", "ann", "10", "2", "100", "2020-01-02T00:00:00Z", None),
    (3, A_NEW, "10.3", "20.3", "bo", "20", "1", "101", "2020-01-03T00:00:00Z",
     [tag("amenity", "parking"), tag("#note", "x")]),
    (4, A_NEW, "10.4", "25.0", None, None, "1", "102", "2020-01-04T00:00:00Z", None),
    (2, A_OLD, "10.2", "20.2", "ann", "10", "1", "99", "2019-01-02T00:00:00Z", None),
    (5, A_OLD, "10.5", "20.5", "ann", "10", "1", "99", "2019-01-05T00:00:00Z", None),
    (100, B_NEW, "0.5", "0.5", "cy", "30", "3", "200", "2021-05-05 10:00:00", [tag("amenity", "restaurant")]),
]

WAYS = [
    (1, A_NEW, "ann", "10", "1", "103", "2020-01-05T00:00:00Z", [3, 1, 3],
     [tag("amenity", "cafe"), tag("cuisine", "coffee")]),
    (7, A_NEW, "ann2", "10", "10", "104", "2020-01-06T00:00:00Z", [2, 99],
     [tag("amenity", "parking"), tag("FIXME", "")]),
    (8, A_NEW, "bo", "20", "2", "105", "2020-01-07T00:00:00Z", [4],
     [tag("disused:amenity", "parking"), tag("a:b:c", "007")]),
    (9, A_NEW, "bo", "20", "1", "106", "2020-01-08T00:00:00Z", [1, 2], None),
]

RELATIONS = [
    (5, A_NEW, "cy", "30", "1", "106", "2020-01-08T00:00:00Z", [{"type": "way", "ref": 7, "role": "outer"}],
     [tag("amenity", "school")]),
]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tiny"))
    return write_extracts(spark, folder, FILES, NODES, WAYS, RELATIONS)


def _null_first(t):
    return tuple((v is not None, v) for v in t)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_null_first)


def test_counts(spark, tiny):
    assert jobs.node_count(spark, tiny).first()["num_nodes"] == 5
    assert jobs.way_count(spark, tiny).first()["num_ways"] == 4
    counts = dict(rows(jobs.load_counts(spark, tiny), "table_name", "num_rows"))
    assert counts == {"nodes": 5, "nodes_tags": 5, "ways": 4, "ways_tags": 6, "ways_nodes": 8}


def test_contributors(spark, tiny):
    assert jobs.distinct_contributors(spark, tiny).first()["num_contributors"] == 4
    per_user = rows(jobs.contributions_per_user(spark, tiny), "uid", "num_contributions")
    assert per_user == [(None, 1), (10, 4), (20, 3), (30, 1)]
    assert jobs.low_contributors(spark, tiny).first()["num_of_low_contributors"] == 3
    assert rows(jobs.contribution_histogram(spark, tiny), "num_contributions", "num_of_users") == [(1, 2), (3, 1), (4, 1)]
    top = jobs.top_contributors(spark, tiny).collect()
    assert sorted((r["uid"] or 0, r["user"], r["num_contributions"]) for r in top) == [
        (0, "", 1), (10, "ann", 4), (10, "ann2", 4), (20, "bo", 3), (30, "cy", 1)
    ]
    ids = jobs.top_contributor_ids(spark, tiny).orderBy("rank").collect()
    assert [(r["uid"], r["rank"]) for r in ids] == [(10, 1), (20, 2), (None, 3), (30, 4)]
    shares = dict(rows(jobs.top_n_share(spark, tiny), "top_n", "share"))
    assert shares == {1: pytest.approx(4 / 9), 10: 1.0, 50: 1.0}
    report = jobs.contributor_report(spark, tiny).first().asDict()
    assert report == {
        "num_nodes": 5, "num_ways": 4, "num_contributors": 4, "num_of_low_contributors": 3,
        "share_top_1": pytest.approx(4 / 9), "share_top_10": 1.0, "share_top_50": 1.0, "top_uid": 10,
    }
    assert rows(jobs.user_renames(spark, tiny), "uid", "num_names") == [(10, 2)]


def test_tags(spark, tiny):
    assert rows(jobs.top_amenities(spark, tiny), "value", "num_tags", "rank") == [
        ("cafe", 1, 3), ("parking", 3, 1), ("restaurant", 2, 2)
    ]
    assert rows(jobs.top_way_amenities(spark, tiny), "value", "num_tags") == [("cafe", 1), ("parking", 2)]
    assert rows(jobs.parking_way_tags(spark, tiny), "id", "key", "value", "type") == [
        (7, "FIXME", "", "regular"), (7, "amenity", "parking", "regular"),
        (8, "a:b:c", "007", "regular"), (8, "amenity", "parking", "disused"),
    ]
    assert rows(jobs.restaurant_cuisines(spark, tiny), "value", "num_tags") == [("coffee", 1), ("thai;chinese", 1)]
    assert rows(jobs.restaurant_cuisines_by_kind(spark, tiny), "value", "num_tags") == [("thai;chinese", 1)]
    assert rows(jobs.fixme_tags(spark, tiny), "kind", "id", "key", "value") == [("way", 7, "FIXME", "")]
    assert len(jobs.key_frequency(spark, tiny).collect()) == 5
    rejects = rows(jobs.reject_problem_keys(spark, tiny), "kind", "id", "k")
    assert rejects == [("node", 3, "#note")]
    assert rows(jobs.cuisine_tokens(spark, tiny), "token", "num_tags") == [("chinese", 1), ("coffee", 1), ("thai", 1)]
    assert rows(jobs.tags_per_element(spark, tiny), "kind", "num_tags", "num_elements") == [
        ("node", 0, 2), ("node", 1, 2), ("node", 3, 1), ("way", 0, 1), ("way", 2, 3)
    ]


def test_network(spark, tiny):
    assert rows(jobs.junction_nodes(spark, tiny), "node_id", "num_ways") == [(1, 2), (2, 2)]
    assert rows(jobs.way_connected_components(spark, tiny), "id", "component") == [(1, 1), (7, 1), (8, 8), (9, 1)]


def test_quality(spark, tiny):
    orphans = {(r["file"], r["table_name"], r["column_name"]): r["num_orphans"] for r in jobs.foreign_key_check(spark, tiny).collect()}
    assert len(orphans) == 16
    assert orphans[(A_NEW, "ways_nodes", "node_id")] == 1
    assert sum(orphans.values()) == 1
    assert rows(jobs.out_of_bounds_nodes(spark, tiny), "file", "id") == [(A_NEW, 4)]
    shapes = {r["id"]: r for r in jobs.way_shape_audit(spark, tiny).collect()}
    assert (shapes[1]["num_refs"], shapes[1]["num_distinct_refs"], shapes[1]["is_closed"]) == (3, 2, True)
    assert shapes[7]["num_missing_refs"] == 1
    bad = rows(jobs.quarantine_bad_attributes(spark, tiny), "kind", "id", "column_name", "raw_value")
    assert bad == [("node", 100, "timestamp", "2021-05-05 10:00:00")]


def test_history(spark, tiny):
    diff = {(r["area"], r["kind"]): tuple(r)[2:] for r in jobs.snapshot_diff(spark, tiny).collect()}
    assert diff[("a", "node")] == (3, 1, 1, 0)
    assert diff[("a", "way")] == (4, 0, 0, 0)
    assert diff[("b", "node")] == (1, 0, 0, 0)
    actions = {(r["kind"], r["id"]): r["action"] for r in jobs.upsert_extract(spark, tiny).collect()}
    assert actions[("node", 2)] == "update" and actions[("node", 5)] == "delete" and actions[("node", 1)] == "insert"


def test_merge_synonymous_keys(spark, tiny):
    merged = {r["canonical_key"]: (r["num_tags"], r["keys"]) for r in jobs.merge_synonymous_keys(spark, tiny).collect()}
    assert merged["fixme"] == (1, ["FIXME"])
    assert merged["amenity"][0] == 6
