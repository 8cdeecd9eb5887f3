"""Relation member, overlap, long-value, key-family, edit-batch and retention audits on a hand-built
extract, with expected results worked out by hand and the reference SQL run
over the same rows.

Area ``a`` has an older and a newer file, area ``b`` one file only, area
``c`` three snapshots (the middle one is neither OLD nor NEW).  Node 1 and
way 20 sit in the newest files of ``a`` and ``b``, node 6 in those of ``b``
and ``c``.  Node 4 is written twice, identically.  Node 5 has a uid that is
not a number, so it counts as anonymous.  All names and values are made up.
"""

from __future__ import annotations

import pytest

from mapledger import jobs
from mapledger.operators import contributors, history, tags
from tests.conftest import snapshot, write_extracts
from tests.oracle import diff

A_OLD, A_NEW = "a-20250101-map.xml", "a-20260101-map.xml"
B_NEW = "b-20260101-map.xml"
C_2024, C_2025, C_2026 = "c-20240101-map.xml", "c-20250101-map.xml", "c-20260101-map.xml"


def tag(k, v):
    return {"k": k, "v": v}


def member(t, ref, role=""):
    return {"type": t, "ref": ref, "role": role}


FILES = [
    (A_OLD, "a", snapshot(2025), 10.0, 20.0, 11.0, 21.0, "tool"),
    (A_NEW, "a", snapshot(2026), 10.0, 20.0, 11.0, 21.0, "tool"),
    (B_NEW, "b", snapshot(2026), 0.0, 0.0, 1.0, 1.0, "tool"),
    (C_2024, "c", snapshot(2024), 5.0, 5.0, 6.0, 6.0, "tool"),
    (C_2025, "c", snapshot(2025), 5.0, 5.0, 6.0, 6.0, "tool"),
    (C_2026, "c", snapshot(2026), 5.0, 5.0, 6.0, 6.0, "tool"),
]

T = "2020-01-01T00:00:00Z"
NODE_4 = (4, A_NEW, "10.4", "20.4", "eve", "12", "1", "3", T, [tag("note", "n" * 256), tag("description", "d" * 255)])

NODES = [
    (1, A_OLD, "10.1", "20.1", "ann", "10", "1", "1", T, None),
    (2, A_OLD, "10.2", "20.2", "dan", "11", "1", "1", T, None),
    (3, A_OLD, "10.3", "20.3", None, None, "1", "1", T, None),
    (1, A_NEW, "10.1", "20.1", "ann", "10", "2", "2", T, None),
    NODE_4,
    NODE_4,
    (5, A_NEW, "10.5", "20.5", "gus", "x12", "1", "3", T, [tag("note", "q" * 300), tag("#note", "z" * 500)]),
    (1, B_NEW, "0.1", "0.1", "ann", "10", "5", "4", T, None),
    (6, B_NEW, "0.6", "0.6", "hal", "13", "1", "4", T, None),
    (9, B_NEW, "0.9", "0.9", "lu", "17", "1", "3", T, None),
    (6, C_2026, "5.6", "5.6", "hal", "13", "1", "5", T,
     [tag("fixme", "f" * 400), tag("destination:ref:backward", "A1"), tag("destination:street", "Main")]),
    (7, C_2025, "5.7", "5.7", "ida", "14", "1", "5", T, None),
    (8, C_2024, "5.8", "5.8", "jo", "15", "1", "5", T, None),
    (8, C_2026, "5.8", "5.8", "kim", "16", "2", "5", T, None),
]

WAYS = [
    # Multi-byte characters: the length is counted in characters, not bytes.
    (20, A_NEW, "ann", "10", "1", "6", T, [1, 4], [tag("note", "é" * 300)]),
    (20, B_NEW, "ann", "10", "one", "6", T, [1, 6], None),
]

RELATIONS = [
    (30, A_NEW, "ann", "10", "1", "7", T,
     [member("node", 1), member("node", 99), member("node", 99), member("way", 20), member("way", 21),
      member("relation", 30), member("relation", 31), member("node", None), member("area", 1), None],
     [tag("type", "multipolygon")]),
    (31, A_OLD, "ann", "10", "1", "7", T, [member("way", 20)], None),
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("audits"))
    return write_extracts(spark, folder, FILES, NODES, WAYS, RELATIONS)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


def test_relation_member_check(spark, built):
    got = {(r["file"], r["member_type"]): (r["num_members"], r["num_orphans"]) for r in jobs.relation_member_check(spark, built).collect()}
    assert len(got) == len(FILES) * 3
    nonzero = {k: v for k, v in got.items() if v != (0, 0)}
    assert nonzero == {
        (A_NEW, "node"): (3, 2),
        (A_NEW, "way"): (2, 1),
        (A_NEW, "relation"): (2, 1),
        (A_OLD, "way"): (1, 1),
    }


def test_area_overlap(spark, built):
    got = rows(jobs.area_overlap(spark, built), "kind", "id", "area", "version", "num_areas", "newest_version")
    assert got == [
        ("node", 1, "a", 2, 2, 5),
        ("node", 1, "b", 5, 2, 5),
        ("node", 6, "b", 1, 2, 1),
        ("node", 6, "c", 1, 2, 1),
        ("way", 20, "a", 1, 2, 1),
        ("way", 20, "b", None, 2, 1),
    ]


def test_long_tag_values(spark, built):
    got = rows(jobs.long_tag_values(spark, built), "key", "num_tags", "max_length", "longest_kind", "longest_id")
    # The 255-character description is at the limit and not reported; the
    # rejected key is not a cleaned tag; node 5 and way 20 tie at 300.
    assert got == [("fixme", 1, 400, "node", 6), ("note", 3, 300, "node", 5)]


def test_tag_value_kinds(spark, built):
    got = rows(jobs.tag_value_kinds(spark, built), "key", "num_integer", "num_decimal", "num_flag", "num_text", "num_kinds")
    # Node 4 is written twice but counted once; the rejected key is left out;
    # destination:street is cleaned to key street.
    assert got == [
        ("description", 0, 0, 0, 1, 1),
        ("destination:ref:backward", 0, 0, 0, 1, 1),
        ("fixme", 0, 0, 0, 1, 1),
        ("note", 0, 0, 0, 3, 1),
        ("street", 0, 0, 0, 1, 1),
    ]


# Made-up values at the edges of each kind: signs, a bare point, a trailing
# newline, an exponent, inner and outer spaces, non-ASCII digits, capitals,
# an empty and a missing value.
ODD_VALUES = [
    ("12", "integer"), ("-3", "integer"), ("+4", "integer"), ("007", "integer"),
    ("1.5", "decimal"), (".5", "decimal"), ("7.", "decimal"), ("-0.25", "decimal"),
    ("yes", "flag"), ("no", "flag"),
    ("Yes", "text"), ("12\n", "text"), ("1e3", "text"), (" 12", "text"), ("1 2", "text"),
    ("\u0661\u0662", "text"), (".", "text"), ("+", "text"), ("1.2.3", "text"), ("", "text"), (None, "text"),
]


def test_tag_value_kinds_odd_values(spark, tmp_path):
    files = [(A_NEW, "a", snapshot(2026), 10.0, 20.0, 11.0, 21.0, "tool")]
    nodes = [
        (i + 1, A_NEW, "10.1", "20.1", "ann", "10", "1", "1", T, [tag("v", value)])
        for i, (value, _) in enumerate(ODD_VALUES)
    ]
    folder = write_extracts(spark, str(tmp_path), files, nodes, [], [])
    got = jobs.tag_value_kinds(spark, folder).collect()
    assert len(got) == 1
    expected = {k: sum(1 for _, kind in ODD_VALUES if kind == k) for k in tags.VALUE_KINDS}
    assert {k: got[0][f"num_{k}"] for k in tags.VALUE_KINDS} == expected
    assert got[0]["num_tags"] == len(ODD_VALUES) and got[0]["num_kinds"] == 4
    assert diff(jobs.tag_value_kinds(spark, folder), folder, tags.TAG_VALUE_KINDS_SQL) is None


def test_long_tag_values_limit(spark, built):
    from mapledger.operators.tags import long_tag_values
    from mapledger.sources.tables import Extracts

    got = rows(long_tag_values(Extracts(spark, built), limit=254), "key", "num_tags")
    assert got == [("description", 1), ("fixme", 1), ("note", 3)]


def test_key_prefix_groups(spark, built):
    got = rows(jobs.key_prefix_groups(spark, built), "prefix", "num_keys", "num_tags", "num_multi_colon_keys")
    # '#note' is rejected; the two destination keys form one family.
    assert got == [("description", 1, 1, 0), ("destination", 2, 2, 1), ("fixme", 1, 1, 0), ("note", 1, 3, 0)]


def test_changeset_extent(spark, built):
    got = rows(jobs.changeset_extent(spark, built), "changeset", "num_nodes", "num_areas", "min_lat", "max_lat", "min_lon", "max_lon")
    # Node 1's current row is b's (version 5); node 6's is c's (equal
    # versions, greater file name); changeset 3 spans areas a and b.
    assert got == [
        (3, 3, 2, 0.9, 10.5, 0.9, 20.5),
        (4, 1, 1, 0.1, 0.1, 0.1, 0.1),
        (5, 2, 1, 5.6, 5.8, 5.6, 5.8),
    ]


def test_contributor_retention(spark, built):
    got = rows(jobs.contributor_retention(spark, built), "area", "uid", "status", "num_rows")
    assert got == [
        ("a", 11, "left", 1),
        ("a", 12, "joined", 2),
        ("c", 13, "joined", 1),
        ("c", 15, "left", 1),
        ("c", 16, "joined", 1),
    ]


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.long_tag_values, tags.LONG_TAG_VALUES_SQL),
        (jobs.tag_value_kinds, tags.TAG_VALUE_KINDS_SQL),
        (jobs.contributor_retention, history.CONTRIBUTOR_RETENTION_SQL),
        (jobs.key_prefix_groups, tags.KEY_PREFIX_GROUPS_SQL),
        (jobs.changeset_extent, contributors.CHANGESET_EXTENT_SQL),
    ],
)
def test_built_rows_match_reference_sql(spark, built, job, sql):
    assert diff(job(spark, built), built, sql) is None
