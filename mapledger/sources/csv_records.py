"""Reading headed CSV with many tasks for each file, line breaks in values included.

Whether a line begins a record or lies within a quoted value depends on every
quote before it.  So each split of a file counts its quotes, a running sum over
the splits tells whether one begins within quotes, and the task that reads it then
finds its record borders and puts records of several lines together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mapledger.sources.gather import BEGINS, ENDS, GOES_ON, WHOLE, gather, new_splits

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
}


def line_roles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with their role: one with an odd number of quotes opens or closes a
    value, and ``within`` tells whether the split begins within one."""
    place, inside = None, False
    for batch in batches:
        if not len(batch):
            continue
        odd, within = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("odd", "within"))
        fresh, last = new_splits(batch), len(batch) - 1
        at = lambda k: (batch.column("path")[k].as_py(), batch.column("block")[k].as_py())
        carried = np.where(fresh, within, False)
        carried[0] = inside if at(0) == place else within[0]
        fresh[0] = True
        starts = np.flatnonzero(fresh)
        before = np.cumsum(odd) - odd
        split = np.cumsum(fresh) - 1
        quoted = (before - before[starts][split] + carried[starts][split]) % 2 == 1
        role = np.where(quoted, np.where(odd, ENDS, GOES_ON), np.where(odd, BEGINS, WHOLE)).astype(np.int32)
        place, inside = at(last), bool(quoted[last] ^ odd[last])
        yield batch.set_column(batch.schema.get_field_index("role"), "role", pa.array(role))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """record: the text of every CSV record of the files below ``path``, without
    their first lines, which hold the header, and without empty lines."""
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("seq")).alias("at"),
        "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"),
    ).withColumn("block", F.col("at.block"))

    split = ["path", "block"]
    per_split = lines.groupBy(*split).agg(F.sum("quotes").alias("sum"), F.min("at").alias("head"), F.min_by(F.col("value").endswith("\r"), "at").alias("crlf"))
    by_block = Window.partitionBy("path").orderBy("block")
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    first = F.first("head").over(by_block)
    known = per_split.select(*split, F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("carried"), first.alias("header"), F.first("crlf").over(by_block).alias("crlf"))

    # One row for each split, so that the lines stay in order.
    lines = lines.join(F.broadcast(known), split).where("at <> header")
    odd = (F.col("quotes") % 2 == 1).alias("odd")
    within = (F.col("carried") % 2 == 1).alias("within")
    records = gather(lines.select(*split, "crlf", odd, within, "value", F.lit(GOES_ON).alias("role")), "\n", ["path"], line_roles)
    ended = F.when(F.col("crlf"), F.regexp_replace("text", r"\r\z", "")).otherwise(F.col("text"))
    return records.select(ended.alias("record")).where("record <> ''")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The records of the headed CSV files below ``path``, every column as text.

    All files have the header of the first.  Fields that are empty and not
    quoted are NULL.
    """
    names = spark.read.options(header="true", **CSV_OPTIONS).csv(path).columns
    schema = StructType([StructField(name, StringType()) for name in names])
    return csv_records(spark, path).select(F.from_csv("record", schema.toDDL(), CSV_OPTIONS).alias("_fields")).select("_fields.*")
