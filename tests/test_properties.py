"""Properties, round trips, restarts and brute-force checks."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from mapledger import jobs
from mapledger.functions import as_long
from mapledger.operators import components, sketches
from mapledger.operators.current import current_elements, current_way_rows
from mapledger.plans import  warehouse
from mapledger.sources.tables import Extracts
from mapledger.streaming import loads
from tests.conftest import snapshot, write_extracts


def _duck(path: str, sql: str):
    return duckdb.connect().execute(sql.replace("{p}", path)).fetchall()


def test_kept_plus_rejected_tags_equal_all_entries(spark, odd_dir):
    ex = Extracts(spark, odd_dir)
    total = ex.nodes.select(F.explode("tag")).count() + ex.ways.select(F.explode("tag")).count()
    kept = jobs.node_tags(spark, odd_dir).count() + jobs.way_tags(spark, odd_dir).count()
    assert kept + jobs.reject_problem_keys(spark, odd_dir).count() == total


def test_way_positions_run_from_zero(spark, odd_dir):
    members = jobs.way_nodes(spark, odd_dir)
    per_way = members.groupBy("id", "file").agg(F.count("*").alias("n"), F.max("position").alias("top"), F.min("position").alias("low"))
    assert per_way.where("low <> 0").count() == 0
    sizes = Extracts(spark, odd_dir).ways.groupBy("id", "file").agg(F.sum(F.size("nd")).alias("n"))
    assert per_way.select("id", "file", "n").exceptAll(sizes.where("n > 0")).count() == 0


def test_histogram_sums_to_contributors_and_shares_grow(spark, odd_dir):
    hist = jobs.contribution_histogram(spark, odd_dir).agg(F.sum("num_of_users")).first()[0]
    assert hist == jobs.distinct_contributors(spark, odd_dir).first()[0]
    shares = dict((r["top_n"], r["share"]) for r in jobs.top_n_share(spark, odd_dir).collect())
    assert 0 < shares[1] <= shares[10] <= shares[50] <= 1


def test_top_contributors_lists_every_name(spark, odd_dir):
    top = jobs.top_contributors(spark, odd_dir)
    ids = jobs.top_contributor_ids(spark, odd_dir)
    assert top.select("uid").distinct().count() == ids.count() == 10
    assert top.count() >= 10


def test_conflicting_rows_settle_alike_whatever_is_carried(spark, odd_dir):
    """An id written twice in one file with equal versions keeps the same
    attributes whether a query carries only the uid or the tags as well."""
    ex = Extracts(spark, odd_dir)
    cols = ["kind", "id", "file", "uid", "user", "timestamp"]
    narrow = current_elements(ex, ["uid", "user", "timestamp"]).select(*cols)
    wide = current_elements(ex, ["tag", "changeset", "timestamp", "user", "uid"]).select(*cols)
    assert narrow.exceptAll(wide).count() == 0
    assert wide.exceptAll(narrow).count() == 0


def test_newest_files_are_selected_without_a_list_on_the_driver(spark, odd_dir):
    """The rows are those that a filter on the newest files' names keeps."""
    from mapledger.operators import current

    ex = Extracts(spark, odd_dir)
    newest = {}
    for r in sorted(ex.files.collect(), key=lambda r: (r["snapshot"], r["file"])):
        newest[r["area"]] = r["file"]
    picked = current.newest_selector(ex.files)(ex.nodes)
    listed = ex.nodes.where(F.col("file").isin(list(newest.values())))
    assert Counter(map(str, picked.collect())) == Counter(map(str, listed.collect()))


def test_key_pairs_of_a_heavily_tagged_element(spark, tmp_dir):
    """Every pair of distinct kept keys once per element, against a brute
    force; a repeated key and a rejected key are made up for the test."""
    from itertools import combinations

    files = [("f-20260101-map.xml", "f", snapshot(2026), 0.0, 0.0, 1.0, 1.0, "tool")]
    keys = [f"k{i:02d}" for i in range(60)]
    tags = [{"k": k, "v": "x"} for k in keys] + [{"k": "k07", "v": "again"}, {"k": "#bad", "v": "x"}]
    nodes = [
        (1, files[0][0], "0.5", "0.5", "ann", "1", "1", "1", "2020-01-01T00:00:00Z", tags),
        (2, files[0][0], "0.5", "0.5", "ann", "1", "1", "1", "2020-01-01T00:00:00Z", [{"k": "k01", "v": "y"}, {"k": "k02", "v": "y"}]),
    ]
    folder = write_extracts(spark, tmp_dir, files, nodes, [])
    got = {(r["key_a"], r["key_b"]): r["num_elements"] for r in jobs.key_cooccurrence(spark, folder).collect()}
    expected = Counter(combinations(sorted(keys), 2))
    expected[("k01", "k02")] += 1
    assert got == dict(expected)


def _scanned_columns(df) -> list[list[str]]:
    """The column list of every Parquet scan in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    lists = []
    for line in plan.splitlines():
        if "FileScan parquet [" in line:
            inside = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
            lists.append([c.split("#")[0] for c in inside.split(",")])
    return lists


def test_attribute_queries_do_not_read_tag_or_node_lists(spark, sf_small):
    for job in (jobs.distinct_contributors, jobs.contributions_by_year, jobs.node_count):
        scans = _scanned_columns(job(spark, sf_small))
        assert scans
        assert all("tag" not in cols and "nd" not in cols for cols in scans), (job.__name__, scans)


def test_relation_members_are_looked_up_by_broadcast_semi_join(spark, sf_small):
    plan = jobs.relation_member_check(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "BroadcastExchange" in plan


def test_components_match_union_find(spark, sf_small):
    ways = current_way_rows(Extracts(spark, sf_small), ["nd"]).collect()
    parent = {w["id"]: w["id"] for w in ways}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_way = {}
    for w in ways:
        for node in w["nd"] or []:
            if node is None:
                continue
            if node in first_way:
                a, b = find(first_way[node]), find(w["id"])
                parent[max(a, b)] = min(a, b)
            else:
                first_way[node] = w["id"]
    members: dict[int, list[int]] = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    expected = {v: min(group) for group in members.values() for v in group}
    got = {r["id"]: r["component"] for r in jobs.way_connected_components(spark, sf_small).collect()}
    assert got == expected


def test_components_of_a_long_chain(spark):
    n = 300
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    result = components.connected_components(edges)
    assert result.where("component = 0").count() == n


def test_approx_distinct_within_bound(spark, odd_dir):
    est = jobs.approx_distinct_contributors(spark, odd_dir).first()[0]
    exact = _duck(
        f"{odd_dir}",
        "SELECT count(DISTINCT u) + max(CASE WHEN u IS NULL THEN 1 ELSE 0 END) FROM ("
        "SELECT CASE WHEN regexp_full_match(uid, '[+-]?[0-9]+') THEN TRY_CAST(uid AS BIGINT) END u "
        "FROM '{p}/extract_nodes.parquet' UNION ALL "
        "SELECT CASE WHEN regexp_full_match(uid, '[+-]?[0-9]+') THEN TRY_CAST(uid AS BIGINT) END "
        "FROM '{p}/extract_ways.parquet')",
    )[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_frequent_values_bounds(spark):
    # A skewed made-up value stream: one value holds a third of the rows.
    values = [("hot",)] * 3000 + [(f"v{i % 40}",) for i in range(5000)] + [(f"rare{i}",) for i in range(1000)]
    df = spark.createDataFrame(values, "value string").repartition(7)
    total = len(values)
    exact = Counter(v for (v,) in values)
    got = {r["value"]: r["est_tags"] for r in sketches.frequent_values(df).collect()}
    for value, n in exact.items():
        if n >= 0.01 * total:
            assert value in got
        if n < 0.005 * total:
            assert value not in got
    for value, est in got.items():
        assert abs(est - exact[value]) <= 0.005 * total


def test_frequent_amenities_bounds(spark, odd_dir):
    got = {r["value"]: r["est_tags"] for r in jobs.approx_top_amenities(spark, odd_dir).collect()}
    tags = jobs.node_tags(spark, odd_dir).unionByName(jobs.way_tags(spark, odd_dir)).where("key = 'amenity'")
    exact = {r["value"]: r["n"] for r in tags.groupBy("value").agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    for value, n in exact.items():
        if n >= 0.01 * total:
            assert value in got
        if n < 0.005 * total:
            assert value not in got
    for value, est in got.items():
        assert abs(est - exact[value]) <= 0.005 * total


def test_quantiles_are_values_with_close_ranks(spark, odd_dir):
    counts = sorted(r["num_contributions"] for r in jobs.contributions_per_user(spark, odd_dir).collect())
    n = len(counts)
    got = jobs.approx_contribution_quantiles(spark, odd_dir).orderBy("p").collect()
    values = [r["est_value"] for r in got]
    assert values == sorted(values)
    for r in got:
        assert r["est_value"] in counts
        lo = sum(1 for c in counts if c < r["est_value"])
        hi = sum(1 for c in counts if c <= r["est_value"])
        assert lo - 0.01 * n <= r["p"] * n <= hi + 0.01 * n


# Loads ------------------------------------------------------------------------

FILE_A, FILE_B, FILE_BAD = "x-20250101-map.xml", "x-20260101-map.xml", "y-20260101-map.xml"


def _load_fixture(spark, folder):
    files = [
        (FILE_A, "x", snapshot(2025), 0.0, 0.0, 1.0, 1.0, None),
        (FILE_B, "x", snapshot(2026), 0.0, 0.0, 1.0, 1.0, None),
        (FILE_BAD, "y", snapshot(2026), 0.0, 0.0, 1.0, 1.0, None),
    ]
    # Made-up rows; FILE_BAD holds two different rows for node 7.
    nodes = [
        (1, FILE_A, "0.1", "0.1", "ann", "1", "1", "5", "2020-01-01T00:00:00Z", [{"k": "a", "v": "b"}]),
        (2, FILE_A, "0.2", "0.2", "ann", "1", "1", "5", "2020-01-01T00:00:00Z", None),
        (2, FILE_B, "0.2", "0.2", "bo", "2", "2", "6", "2021-01-01T00:00:00Z", None),
        (2, FILE_B, "0.2", "0.2", "bo", "2", "2", "6", "2021-01-01T00:00:00Z", None),
        (3, FILE_B, "0.3", "0.3", "bo", "2", "1", "6", "2021-01-01T00:00:00Z", [{"k": "#x", "v": "y"}]),
        (7, FILE_BAD, "0.7", "0.7", "cy", "3", "1", "7", "2021-01-01T00:00:00Z", None),
        (7, FILE_BAD, "0.7", "0.7", "cy", "3", "2", "7", "2021-01-01T00:00:00Z", None),
    ]
    ways = [
        (10, FILE_B, "bo", "2", "1", "6", "2021-01-01T00:00:00Z", [2, 3, 99], [{"k": "highway", "v": "path"}]),
    ]
    return write_extracts(spark, folder, files, nodes, ways)


def test_load_replaces_and_refuses(spark, tmp_dir):
    tables = _load_fixture(spark, f"{tmp_dir}/in")
    ex = Extracts(spark, tables)
    wh = warehouse.MapWarehouse(spark, f"{tmp_dir}/wh")
    first = dict((r[0], r[1]) for r in warehouse.load_extract(ex, FILE_A, wh).collect())
    assert first == {"nodes": 2, "nodes_tags": 1, "ways": 0, "ways_tags": 0, "ways_nodes": 0}
    report = dict((r[0], r[1]) for r in warehouse.load_extract(ex, FILE_B, wh).collect())
    assert report == {"nodes": 2, "nodes_tags": 0, "ways": 1, "ways_tags": 1, "ways_nodes": 3}
    again = dict((r[0], r[1]) for r in warehouse.load_extract(ex, FILE_B, wh).collect())
    assert again == report
    nodes_b = sorted(tuple(r) for r in wh.table("nodes").collect())
    assert warehouse.load_extract(ex, FILE_BAD, wh).count() == 0
    assert sorted(tuple(r) for r in wh.table("nodes").collect()) == nodes_b
    assert sorted(r[0] for r in nodes_b) == [2, 3]


def test_csv_round_trip_keeps_awkward_text(spark, tmp_dir):
    awkward = 'a,b "quoted"\nline\\back  é '
    files = [(FILE_A, "x", snapshot(2025), 0.0, 0.0, 1.0, 1.0, None)]
    nodes = [
        (1, FILE_A, "0.1", "0.1", awkward, "1", "1", "5", " 2020 ", [{"k": "note", "v": awkward}]),
        (2, FILE_A, "", None, "", "", "x", None, None, None),
    ]
    tables = write_extracts(spark, f"{tmp_dir}/in", files, nodes, [])
    ex = Extracts(spark, tables)
    out = warehouse.csv_round_trip(ex, FILE_A, f"{tmp_dir}/csv")
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, 0.1, 0.1, awkward, 1, 1, 5, " 2020 "), (2, None, None, "", None, None, None, "")]
    tags = warehouse.read_csv_table(spark, f"{tmp_dir}/csv", "nodes_tags").collect()
    assert [tuple(r) for r in tags] == [("1", "note", awkward, "regular")]


# Streams ---------------------------------------------------------------------


def _split_source(spark, tables_dir, out, parts):
    nodes = Extracts(spark, tables_dir).nodes
    chunks = nodes.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{out}/part{i}"
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return nodes, paths


def test_stream_node_load_survives_restart(spark, sf_small, tmp_dir):
    nodes, paths = _split_source(spark, sf_small, f"{tmp_dir}/chunks", 3)
    source = f"{tmp_dir}/source"
    root = f"{tmp_dir}/stream"
    for i, path in enumerate(paths):
        spark.read.parquet(path).write.mode("append").parquet(source)
        table = loads.stream_node_load(spark, source, root, max_files_per_trigger=1)
        if i == 0:
            assert table.count() < nodes.count()
    again = loads.stream_node_load(spark, source, root)
    expected = jobs.shape_nodes(spark, sf_small)
    assert again.count() == expected.count()
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_stream_latest_nodes_keeps_highest_version(spark, tmp_dir):
    files = [(FILE_A, "x", snapshot(2025), 0.0, 0.0, 1.0, 1.0, None)]
    newer = [(1, FILE_B, "0.1", "0.1", "bo", "2", "5", "9", "2021-01-01T00:00:00Z", None)]
    older = [(1, FILE_A, "0.1", "0.1", "ann", "1", "3", "8", "2020-01-01T00:00:00Z", None),
             (2, FILE_A, "0.2", "0.2", "ann", "1", "x", "8", "2020-01-01T00:00:00Z", None)]
    source = f"{tmp_dir}/source"
    root = f"{tmp_dir}/latest"
    write_extracts(spark, f"{tmp_dir}/n1", files, newer, [])
    write_extracts(spark, f"{tmp_dir}/n2", files, older, [])
    for part in ("n1", "n2"):
        spark.read.parquet(f"{tmp_dir}/{part}/extract_nodes.parquet").write.mode("append").parquet(source)
        result = loads.stream_latest_nodes(spark, source, root)
    got = sorted(tuple(r) for r in result.collect())
    assert got == [(1, FILE_B, 5, 2, "2021-01-01T00:00:00Z"), (2, FILE_A, None, 1, "2020-01-01T00:00:00Z")]


def test_stream_latest_nodes_matches_batch(spark, sf_small, tmp_dir):
    nodes, paths = _split_source(spark, sf_small, f"{tmp_dir}/chunks", 3)
    source = f"{tmp_dir}/source"
    root = f"{tmp_dir}/latest"
    for path in paths:
        spark.read.parquet(path).write.mode("append").parquet(source)
        result = loads.stream_latest_nodes(spark, source, root, max_files_per_trigger=1)
    typed = nodes.select(
        "id",
        "file",
        as_long("version").alias("version"),
        as_long("uid").alias("uid"),
        F.coalesce(F.col("timestamp"), F.lit("")).alias("timestamp"),
    )
    expected = loads.newest_per_id(typed)
    assert result.count() == expected.count() == nodes.select("id").distinct().count()
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0
    # Each batch writes only the ids it changed.
    assert len([name for name in os.listdir(f"{root}/table") if name.startswith("batch=")]) >= 3


def test_repeated_batch_doubles_nothing(spark, sf_small, tmp_dir):
    ways, root = os.path.join(sf_small, "extract_ways.parquet"), f"{tmp_dir}/counts"
    nodes, paths = _split_source(spark, sf_small, f"{tmp_dir}/chunks", 2)
    source = f"{tmp_dir}/source"
    spark.read.parquet(paths[0]).write.mode("append").parquet(source)
    loads.stream_contributions_per_user(spark, source, ways, root)
    spark.read.parquet(paths[1]).write.mode("append").parquet(source)
    loads.stream_contributions_per_user(spark, source, ways, root)
    # As if the run had stopped after writing its last batch and before noting it as done.
    last = max(int(name) for name in os.listdir(f"{root}/checkpoint/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{root}/checkpoint/commits/{name}")
    result = loads.stream_contributions_per_user(spark, source, ways, root)
    assert result.agg(F.sum("num_rows")).first()[0] == nodes.count() + spark.read.parquet(ways).count()


def test_stream_counts_restart_without_doubling(spark, sf_small, tmp_dir):
    nodes, paths = _split_source(spark, sf_small, f"{tmp_dir}/chunks", 2)
    source = f"{tmp_dir}/source"
    ways = os.path.join(sf_small, "extract_ways.parquet")
    for path in paths:
        spark.read.parquet(path).write.mode("append").parquet(source)
        loads.stream_contributions_per_user(spark, source, ways, f"{tmp_dir}/counts")
    result = loads.stream_contributions_per_user(spark, source, ways, f"{tmp_dir}/counts")
    assert result.agg(F.sum("num_rows")).first()[0] == nodes.count() + spark.read.parquet(ways).count()


# XML -------------------------------------------------------------------------

# A made-up extract document with awkward attribute text, a comment, an empty
# element and repeated references.
DOC = """<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6">
  <bounds minlat="10" minlon="20" maxlat="11" maxlon="21"/>
  <node id="1" lat="10.1" lon="20.1" user=" ann " uid="10" version="1" timestamp="2020-01-01T00:00:00Z">
    <tag k="addr:street" v=" A &amp; &quot;B&quot;, é &#10;x"/>
    <tag k=" name" v=""/>
    <tag k="x"/>
  </node>
  <!-- a comment without markup -->
  <node id="2" lat="10.2" lon="20.2" user="" uid=""/>
  <way id="7" user="bo" uid="20" version="3">
    <nd ref="2"/><nd/><nd ref="2"/>
    <tag k="amenity" v="parking"/>
  </way>
  <relation id="5" user="cy" uid="30"><member type="way" ref="7" role="outer"/></relation>
</osm>
"""


def _write_doc(folder: str, name: str, text: str) -> str:
    os.makedirs(f"{folder}/file={name}", exist_ok=True)
    with open(f"{folder}/file={name}/part-00000.xml", "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def _many_elements(n: int) -> str:
    body = "".join(
        f'  <node id="{i}" lat="1" lon="2"><tag k="n" v="{"x" * (i % 50)}"/></node>\n' if i % 3 else f'  <way id="{i}"><nd ref="{i}"/></way>\n'
        for i in range(n)
    )
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<osm>\n{body}</osm>\n'
