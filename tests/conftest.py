"""Shared fixtures: one local session, the test-data folders, builders of
small extract tables."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, SparkSession

from mapledger.session import work_dir

DATA_DIR = os.environ["TEST_DATA_DIR"]

NODE_SCHEMA = (
    "id bigint, file string, lat string, lon string, user string, uid string, version string, "
    "changeset string, timestamp string, tag array<struct<k:string,v:string>>"
)
WAY_SCHEMA = (
    "id bigint, file string, user string, uid string, version string, changeset string, "
    "timestamp string, nd array<bigint>, tag array<struct<k:string,v:string>>"
)
RELATION_SCHEMA = (
    "id bigint, file string, user string, uid string, version string, changeset string, timestamp string, "
    "member array<struct<type:string,ref:bigint,role:string>>, tag array<struct<k:string,v:string>>"
)
FILES_SCHEMA = (
    "file string, area string, snapshot timestamp_ntz, min_lat double, min_lon double, max_lat double, "
    "max_lon double, source_tool string"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("mapledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    work_dir(session)
    return session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(DATA_DIR, "odd")
    return path


@pytest.fixture()
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="mapledger-test-")


def write_extracts(spark: SparkSession, folder: str, files, nodes, ways, relations=()) -> str:
    """Write the four extract tables from Python rows into ``folder``."""
    frames: dict[str, DataFrame] = {
        "extract_files": spark.createDataFrame(files, FILES_SCHEMA),
        "extract_nodes": spark.createDataFrame(nodes, NODE_SCHEMA),
        "extract_ways": spark.createDataFrame(ways, WAY_SCHEMA),
        "extract_relations": spark.createDataFrame(list(relations), RELATION_SCHEMA),
    }
    for name, df in frames.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def snapshot(year: int) -> datetime:
    return datetime(year, 1, 1)
