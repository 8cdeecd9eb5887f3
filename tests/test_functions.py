"""Column expressions: attribute typing and tag-key cleaning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mapledger.functions import (
    as_double,
    as_long,
    ascii_lower,
    clean_tags,
    edit_time,
    edit_year,
    is_rejected,
    key_shape,
    simple_lower,
    tag_key,
    tag_type,
    trim_spaces,
)

# Raw key -> (type, key), or None when the key is rejected.
KEY_CASES = [
    ("name", ("regular", "name")),
    ("addr:street", ("addr", "street")),
    ("NHD:FCode", ("NHD", "FCode")),
    ("tiger:name_1", ("tiger", "name_1")),
    ("name_1:en", ("regular", "name_1:en")),
    ("name:zh-Hans", ("regular", "name:zh-Hans")),
    ("a:b:c", ("regular", "a:b:c")),
    (":x", ("", "x")),
    ("x:", ("x", "")),
    (":", ("", "")),
    ("", ("regular", "")),
    ("regular:x", ("regular", "x")),
    ("opening hours", ("regular", "opening hours")),
    ("a.b:c", ("regular", "a.b:c")),
    ("/x", ("regular", "/x")),
    ("é:x", ("regular", "é:x")),
    ("a:b\n", ("a", "b\n")),
    ("a:b\r", ("regular", "a:b\r")),
    ("a:b\n\n", ("regular", "a:b\n\n")),
    ("#note", None),
    (" name", None),
    ("=", None),
    ("\tx", None),
    ("'q", None),
    ('"q', None),
]


def test_key_cleaning_matches_rules(spark):
    df = spark.createDataFrame([(k,) for k, _ in KEY_CASES], "k string")
    rows = df.select(
        "k", is_rejected(F.col("k")).alias("rej"), tag_type(F.col("k")).alias("t"), tag_key(F.col("k")).alias("key")
    ).collect()
    got = {r["k"]: (None if r["rej"] else (r["t"], r["key"])) for r in rows}
    assert got == dict(KEY_CASES)


def test_null_key_is_rejected_and_value_defaults_to_empty(spark):
    df = spark.createDataFrame(
        [([{"k": None, "v": "x"}, {"k": "x", "v": None}, {"k": "#a", "v": "y"}, {"k": "b:c", "v": "z"}],)],
        "tag array<struct<k:string,v:string>>",
    )
    cleaned = df.select(F.inline(clean_tags("tag"))).collect()
    assert [tuple(r) for r in cleaned] == [("x", "", "regular"), ("c", "z", "b")]


def test_key_shapes(spark):
    df = spark.createDataFrame([("addr:street",), ("#x",), ("a:b:c",), ("name",), ("a.b:c",)], "k string")
    got = {r["k"]: r["s"] for r in df.select("k", key_shape(F.col("k")).alias("s")).collect()}
    assert got == {"addr:street": "namespaced", "#x": "problem", "a:b:c": "multi_colon", "name": "regular", "a.b:c": "regular"}


@pytest.mark.parametrize(
    "text, value",
    [
        ("42", 42),
        ("-7", -7),
        ("+5", 5),
        ("007", 7),
        (" 5", None),
        ("5 ", None),
        ("5\n", None),
        ("", None),
        ("1.0", None),
        ("1e3", None),
        ("u123", None),
        ("٣", None),
        ("99999999999999999999", None),
        (None, None),
    ],
)
def test_as_long(spark, text, value):
    row = spark.createDataFrame([(text,)], "s string").select(as_long("s").alias("v")).first()
    assert row["v"] == value


@pytest.mark.parametrize(
    "text, value",
    [("1.5", 1.5), ("-20.9627633", -20.9627633), ("1.", 1.0), (".5", 0.5), ("7", 7.0), ("1e3", None), ("", None), (" 1", None), ("NaN", None)],
)
def test_as_double(spark, text, value):
    row = spark.createDataFrame([(text,)], "s string").select(as_double("s").alias("v")).first()
    assert row["v"] == value


def test_edit_time_and_year(spark):
    from datetime import datetime

    cases = [
        ("2024-01-27T05:02:27Z", datetime(2024, 1, 27, 5, 2, 27), 2024),
        ("2024-01-27 05:02:27", datetime(2024, 1, 27, 5, 2, 27), 2024),
        ("2023-02-30T00:00:00Z", None, 2023),
        ("2023-02-28T24:00:00Z", None, 2023),
        ("2023-02-28T23:59:60Z", None, 2023),
        ("2024-01-27T05:02:27", None, 2024),
        ("", None, None),
        ("abcd-01", None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select("s", edit_time("s").alias("t"), edit_year("s").alias("y")).collect()
    assert [(r["s"], r["t"], r["y"]) for r in got] == cases
    strict = spark.createDataFrame([("2024-01-27 05:02:27",)], "s string").select(edit_time("s", allow_spaced=False)).first()[0]
    assert strict is None


def test_case_and_space_helpers(spark):
    df = spark.createDataFrame([(" Pizza ", "FixMe"), ("İSTANBUL ΟΔΟΣ", "ÉFIXME")], "v string, k string")
    got = df.select(simple_lower(trim_spaces("v")).alias("n"), ascii_lower("k").alias("a")).collect()
    assert [tuple(r) for r in got] == [("pizza", "fixme"), ("istanbul οδοσ", "Éfixme")]
