"""Find the documents that contain test items of a benchmark.

An item is short and a document may be long, so their similarity is tiny even
when the item lies in the document whole; what counts is the share of the
item's shingles that the document contains.  Items are grouped by size, and each
is represented by its k smallest shingle hashes, its MinHash sketch.  The size
decides k: a document that holds the wanted share of an item lacks fewer than k
of its shingles, so it holds at least one of the sketch, and no leak is missed.
Every document that meets a sketch is verified by exact containment.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.llm.words import hashes, shingle_hashes, split_words

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Characters of test items that are searched for in one pass over the documents.
BLOCK_CHARS = 64_000_000


def shingles(texts: pa.Array, length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, hashed and sorted; case and
    punctuation do not count."""
    words = split_words(texts)
    plain = pa.array([re.sub(r"[\W_]+", "", word).lower() for word in words.vocabulary.to_pylist()], pa.string())
    full = np.array([bool(word) for word in plain.to_pylist()], dtype=bool)
    hashed = hashes(plain)
    for begin, end in zip(words.bounds, words.bounds[1:]):
        codes = words.codes[begin:end]
        yield np.unique(shingle_hashes(hashed[codes[full[codes]]], length))


def sketch_size(shingles: int, containment: float) -> int:
    """How many of the smallest hashes represent an item: enough for the
    largest item of its size class, which holds sizes up to the next power of two."""
    largest = 1 << (shingles - 1).bit_length()
    return int((1 - containment) * largest + 1e-9) + 1


class Items:
    """Test items that can be searched for in the shingles of a document."""

    def __init__(self, ids: list, texts: list[str | None], length: int, containment: float) -> None:
        found = [(i, s) for i, s in zip(ids, shingles(pa.array(texts, pa.string()), length)) if len(s)]
        self.ids, self.shingles, self.containment = [i for i, _ in found], [s for _, s in found], containment
        sketches = [s[: sketch_size(len(s), containment)] for s in self.shingles]
        keys = np.concatenate([*sketches, np.zeros(0, np.uint64)])
        owners = np.repeat(np.arange(len(sketches)), [len(s) for s in sketches])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]

    def contained(self, doc: np.ndarray) -> Iterator[tuple]:
        """(item_id, shingles, shared) of the items that ``doc`` contains."""
        if not len(self.keys) or not len(doc):
            return
        low, high = np.searchsorted(self.keys, doc, "left"), np.searchsorted(self.keys, doc, "right")
        met = {int(owner) for a, b in zip(low[high > low], high[high > low]) for owner in self.owners[a:b]}
        for k in sorted(met):
            shared = int(np.isin(self.shingles[k], doc, assume_unique=True).sum())
            if shared >= self.containment * len(self.shingles[k]) - 1e-9:
                yield self.ids[k], len(self.shingles[k]), shared


def find_leaks(docs: DataFrame, benchmark: DataFrame, length: int = SHINGLE_WORDS, containment: float = CONTAINMENT, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """doc_id, item_id, shingles, shared: every row of ``docs`` that contains at
    least the share ``containment`` of the distinct ``length``-word shingles of
    an item of ``benchmark`` (item_id, text).

    Items are sent to the tasks in blocks of bounded size, one pass over the
    documents for each.  Items and documents with fewer words than a shingle,
    empty and NULL ones too, match nothing.  Repeated rows are reported each.
    """
    spark = docs.sparkSession
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, shingles bigint, shared bigint"
    found = None
    for block in range(blocks):
        rows = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).collect()
        items = spark.sparkContext.broadcast(Items([r.item_id for r in rows], [r.text for r in rows], length, containment))

        def search(batches: Iterable[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id")
                hits = [(k, *hit) for k, doc in enumerate(shingles(batch.column("text"), length)) for hit in items.value.contained(doc)]
                at, item, size, shared = zip(*hits) if hits else ((), (), (), ())
                yield pa.RecordBatch.from_pydict({"doc_id": ids.take(pa.array(at, pa.int64())), "item_id": list(item), "shingles": pa.array(size, pa.int64()), "shared": pa.array(shared, pa.int64())}) if hits else pa.RecordBatch.from_pydict({"doc_id": ids[:0], "item_id": pa.array([], pa.int64()), "shingles": pa.array([], pa.int64()), "shared": pa.array([], pa.int64())})

        hits = docs.select("doc_id", "text").mapInArrow(search, schema)
        found = hits if found is None else found.unionByName(hits)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a test item.

    Rows with a NULL doc_id go if any of them contains one.
    """
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leak")), "left_anti")
