"""Exact duplicate documents, with very common texts handled apart.

A text that fills a large share of the corpus would send all its copies to one
task if every copy were shuffled by its digest.  So the job first finds the
digests that may hold more than a fixed share of all rows, with one
Misra-Gries summary per task.  It counts those few exactly and sends the
result to every task, which settles their copies in place.  All other digests
have a bounded share of the rows and are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapledger.session import stored

COUNTERS = 1024


def frequent_summary(batches: Iterable[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """A Misra-Gries summary of the column ``digest``: at most ``counters``
    values, each with a count that is too low by at most n / (counters + 1)."""
    held: dict[bytes, int] = {}
    for batch in batches:
        for pair in pc.value_counts(batch.column("digest")).to_pylist():
            held[pair["values"]] = held.get(pair["values"], 0) + pair["counts"]
        if len(held) > counters:
            cut = int(np.partition(np.fromiter(held.values(), np.int64), -counters - 1)[-counters - 1])
            held = {value: count - cut for value, count in held.items() if count > cut}
    yield pa.RecordBatch.from_pydict({"digest": pa.array(held, pa.binary()), "seen": pa.array(held.values(), pa.int64())})


def heavy_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """digest: every digest with more than 2 / (counters + 1) of all rows, and
    perhaps others, but never more than ``counters`` + 1 in all."""
    bound = digests.count() / (counters + 1)
    summaries = digests.select("digest").mapInArrow(lambda batches: frequent_summary(batches, counters), "digest binary, seen bigint")
    return summaries.groupBy("digest").agg(F.sum("seen").alias("seen")).where(F.col("seen") > bound).select("digest")


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, digest.

    Texts are equal when identical, with NULL taken as the empty text.  Of equal
    texts the row with the largest doc_id is kept (a NULL doc_id comes last;
    among rows that repeat a doc_id, one is kept), and ``keep_id`` names it.
    ``digest`` is the SHA-256 of the text's UTF-8 bytes.  No rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows, "exact_duplicates")
    size, keeper = F.count(F.lit(1)), F.max(F.struct("doc_id", "row"))

    heavy = F.broadcast(heavy_digests(rows, counters))
    winners = rows.join(heavy, "digest").groupBy("digest").agg(size.alias("group_size"), keeper.alias("keeper"))
    winners = F.broadcast(stored(winners, "exact_duplicates"))

    same = Window.partitionBy("digest")
    common = rows.join(winners, "digest")
    others = rows.join(winners, "digest", "left_anti").withColumns({"group_size": size.over(same), "keeper": keeper.over(same)})
    return common.unionByName(others).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "digest",
    )
