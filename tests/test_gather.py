"""Documents are put together where they are read: their text is never dealt out to other tasks."""

from __future__ import annotations

import glob
import os
import re
from mapledger.sources.csv_records import csv_records


def dealt_out(df) -> set[str]:
    """Names of the columns that any exchange of the plan gets, but for broadcasts."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    found = re.findall(r"\) Exchange[^\n]*\nInput \[\d+\]: \[(.*)\]", plan)
    assert found
    return {name for columns in found for name in re.findall(r"(\w+)#\d+", columns)}


def test_lines_of_records_stay_in_their_task(spark, tmp_dir):
    with open(f"{tmp_dir}/town.csv", "w") as file:
        file.write('id,note\n1,"two\nlines"\n2,one\n')
    records = csv_records(spark, f"{tmp_dir}/town.csv")
    assert "value" not in dealt_out(records)
    assert sorted(r.record for r in records.collect()) == ['1,"two\nlines"', "2,one"]


def joined(folder):
    """The text of the only document below ``folder``, its parts in the order of their names."""
    parts = sorted(glob.glob(f"{folder}/**/*.txt", recursive=True))
    return "".join(open(part).read() for part in parts), len(parts)
