"""Ordinary XML files: loading, sampling and odd markup; and what counts as an empty folder."""

from __future__ import annotations

import pytest
from mapledger.plans import warehouse
from mapledger.session import unless_missing
from mapledger.sources.tables import Extracts
from tests.conftest import snapshot, write_extracts

HEAD = '<?xml version="1.0" encoding="UTF-8"?>\n<osm>\n'


def town(folder: str, extra: str = "") -> str:
    nodes = "".join(f'<node id="{k}" lat="1.5" lon="2.5" version="1"><tag k="amenity" v="cafe {k}"/></node>\n' for k in range(25))
    path = f"{folder}/town.xml"
    with open(path, "w") as file:
        file.write(f'{HEAD}{nodes}<way id="7" version="2"><nd ref="1"/><nd ref=""/><tag k="highway" v="path"/></way>\n{extra}</osm>\n')
    return path


def test_load_of_a_plain_file(spark, tmp_dir):
    store = warehouse.MapWarehouse(spark, f"{tmp_dir}/store")
    report = warehouse.load_xml_extract(spark, town(tmp_dir), None, store)
    assert {r.table_name: r.num_rows for r in report.collect()}["nodes"] == 25
    assert store.table("nodes_tags").where("value = 'cafe 3'").count() == 1
    assert spark.read.parquet(f"{store.root}/{store.current_version()}/rejected_tags").count() == 0


def node(id_, version, tag=None):
    return (id_, "a.xml", "1.0", "2.0", "u", "1", version, "1", "2020-01-01T00:00:00Z", tag)


def test_csv_of_a_file_with_conflicting_rows_is_empty(spark, tmp_dir):
    files = [("a.xml", "a", snapshot(2025), 0.0, 0.0, 9.0, 9.0, None)]
    for rows, ids in (([node(1, "1"), node(1, "2"), node(2, "1")], []), ([node(1, "1"), node(1, "1"), node(2, "1")], [1, 2])):
        folder = f"{tmp_dir}/{len(ids)}"
        ex = Extracts(spark, write_extracts(spark, folder, files, rows, []))
        assert sorted(r.id for r in warehouse.csv_round_trip(ex, "a.xml", f"{folder}/csv").collect()) == ids


def test_only_a_missing_folder_is_empty(spark, tmp_dir):
    assert unless_missing(lambda: spark.read.schema("value string").text(f"{tmp_dir}/none")) is None

    def fails():
        raise OSError("the folder cannot be listed just now")

    with pytest.raises(OSError):
        unless_missing(fails)
