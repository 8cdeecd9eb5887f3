"""Rank documents for search texts by the words they share.

Documents are dealt into blocks, and every block keeps one list of documents for
each term of the searches, highest impact first.  A search reads its lists from
the top, a stretch of each at a time.  What was read of a document is a lower
bound of its score; what its other terms can still add, at most the impact where
their lists stand, gives the upper bound.  Documents whose upper bound falls
below the lower bounds of enough others are out.  Reading goes on until both
bounds of all documents that are left meet, so scores and ties are exact.

A task sends on the best documents of its block alone, and the best of all
blocks are among them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from mapledger.session import stored

BEST = 20
#: Characters of search texts that are sent to the tasks at once, entries of all
#: lists in a block, and documents that a search reads from each list at first.
TEXT_CHARS, ENTRIES, STRETCH = 8_000_000, 2_000_000, 128
#: ASCII letters and digits belong to terms, in lower case, as does all beyond ASCII.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, length (terms with repeats), term, times: for every row, which of
    the numbered terms it holds and how often."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, held = [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                lengths.append(len(found))
                counts = Counter(map(known.value.get, found))
                counts.pop(None, None)
                held.append(counts)
            columns = [pa.array([[*f(c)] for c in held], pa.list_(kind)) for f, kind in ((Counter.keys, pa.int32()), (Counter.values, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *columns], ["doc_id", "length", "term", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, length bigint, term array<int>, times array<bigint>")


def weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of the ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Lists:
    """The lists of one block of documents: for each term its documents and
    their impacts, highest impact first."""

    def __init__(self, docs: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int) -> None:
        order = np.lexsort([-impact, term])
        self.docs, self.impacts = docs[order], impact[order]
        self.bounds = np.searchsorted(term[order], np.arange(terms + 1))

    def best(self, weights: dict[int, int], documents: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """(document, score) of the highest scores above 0, with all that equal
        the last of them.  ``weights`` has the weight of each term searched for."""
        lists = [(self.docs[a:b], self.impacts[a:b] * w) for t, w in weights.items() if w for a, b in [self.bounds[t : t + 2]] if a < b]
        lower, left = np.zeros(documents, np.int64), np.ones(documents, bool)
        at, stretch = 0, STRETCH
        while True:
            for docs, gains in lists:
                lower[docs[at : at + stretch]] += gains[at : at + stretch]
            at, stretch = at + stretch, 2 * stretch
            # What a list can still add to documents that it has not shown yet.
            rest = [int(gains[at]) if at < len(gains) else 0 for _, gains in lists]
            upper = lower + sum(rest)
            for (docs, _), most in zip(lists, rest):
                if most:
                    upper[docs[:at]] -= most
            enough = max(1, int(np.partition(lower, -wanted)[-wanted])) if documents >= wanted else 1
            left &= upper >= enough
            if (upper[left] == lower[left]).all():
                found = np.flatnonzero(left)
                return found, lower[found]
            # Of what is still to be read, only the documents that are left matter.
            keeps = [np.r_[np.ones(len(docs[:at]), bool), left[docs[at:]]] for docs, _ in lists]
            lists = [(docs[keep], gains[keep]) for (docs, gains), keep in zip(lists, keeps)]


class Search(NamedTuple):
    item_id: object
    terms: dict[int, int]


def best_of_blocks(counts: DataFrame, searches: list[Search], weights: list[int], documents: int, length: int, best: int, item_type: DataType) -> DataFrame:
    """item_id, doc_id, score: the best documents of every block.

    ``documents`` have terms, ``length`` in all.
    """
    sent = counts.sparkSession.sparkContext.broadcast([Search(s.item_id, {t: weights[t] * times for t, times in s.terms.items()}) for s in searches])
    arrow_type = to_arrow_type(item_type)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch.column("term").flatten())
            if entries >= ENTRIES:
                yield pa.Table.from_batches(held)
                held, entries = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids, term, times = (block.column(c).combine_chunks() for c in ("doc_id", "term", "times"))
            docs = np.repeat(np.arange(len(ids)), np.asarray(term.value_lengths()))
            sizes = np.array([75 + 25 * n * documents // max(1, length) for n in block.column("length").to_pylist()], np.int64)
            times = times.flatten().to_numpy()
            lists = Lists(docs, term.flatten().to_numpy(), 1_000_000_000 * times // (1000 * times + 12 * sizes[docs]), len(weights))
            place = np.asarray(pc.rank(ids, tiebreaker="first")).astype(np.int64)
            for item in sent.value:
                found, score = lists.best(item.terms, len(ids), best)
                first = np.lexsort([place[found], -score])[:best]
                yield pa.RecordBatch.from_arrays([pa.array([item.item_id] * len(first), arrow_type), ids.take(pa.array(found[first])), pa.array(score[first])], ["item_id", "doc_id", "score"])

    id_type = counts.schema["doc_id"].dataType.simpleString()
    return counts.mapInArrow(search, f"item_id {item_type.simpleString()}, doc_id {id_type}, score bigint")


def rank_documents(docs: DataFrame, searches: DataFrame, best: int = BEST, text_chars: int = TEXT_CHARS) -> DataFrame:
    """item_id, rank, doc_id, score: for each item of ``searches`` (item_id, text)
    the ``best`` documents with the highest scores above 0, equal scores by doc_id.

    A document's score adds up, over the terms of the search text with repeats,
    the term's weight, which is high for rare terms, times its impact, which
    grows with its share of the document.  Documents and items without terms,
    NULL and empty ones too, get no rows.  Rows that repeat an item_id are one
    item with the terms of all their different texts; rows that repeat a document
    each have a rank.  Search texts are sent to the tasks in parts of about
    ``text_chars`` characters, with one pass over the documents for each.
    """
    items = searches.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    parts = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // text_chars + 1
    found = None
    for part in range(parts):
        numbers: dict[bytes, int] = {}
        sent = []
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect():
            sent.append(Search(row.item_id, Counter(numbers.setdefault(term, len(numbers)) for term in terms(row.text))))
        counts = stored(term_counts(docs, numbers), "ranking")
        documents, length = counts.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
        holding = dict(counts.select(F.explode("term").alias("term")).groupBy("term").count().collect())
        weights = [weight(documents, holding.get(term, 0)) for term in range(len(numbers))]
        top = best_of_blocks(counts, sent, weights, documents, length, best, items.schema["item_id"].dataType)
        found = top if found is None else found.unionByName(top)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
