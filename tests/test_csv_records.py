"""CSV records with line breaks in values, wherever a file is split."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from mapledger.sources.csv_records import read_csv

BLOCK = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("block, ending", [(97, "\n"), (1000, "\r\n"), (10**8, "\n")])
def test_split_files_keep_their_records(spark, tmp_dir, block, ending):
    """Made-up values of quotes, commas, line breaks and spaces in two files."""
    rnd = random.Random(block)
    want = []
    for name in ("a", "b"):
        value = lambda: "".join(rnd.choice(['"', ",", "\n", "\r\n", " ", "é", "x", "\\", "word"]) for _ in range(rnd.choice([1, 3, 60])))
        rows = [[f"{name}{k}", value(), "plain" if k % 3 else value()] for k in range(60)]
        out = io.StringIO()
        csv.writer(out, lineterminator=ending, quoting=csv.QUOTE_ALL if name == "a" else csv.QUOTE_MINIMAL).writerows([["id", "x y", "z"], *rows])
        with open(os.path.join(tmp_dir, f"{name}.csv"), "w", newline="", encoding="utf-8") as file:
            file.write(out.getvalue())
        want += rows
    before = spark.conf.get(BLOCK)
    spark.conf.set(BLOCK, str(block))
    try:
        read = read_csv(spark, tmp_dir)
        assert read.columns == ["id", "x y", "z"]
        assert sorted(map(list, read.collect())) == sorted(want)
    finally:
        spark.conf.set(BLOCK, before)
