"""Find passages that repeat across documents, wherever they stand in a text.

A passage copied into another text rarely keeps its line breaks, so paragraphs
are all stretches of ``LENGTH`` words.  The MinHash of a paragraph is the least
hash of its runs of ``RUN`` words.  Neighbouring paragraphs mostly share theirs, so
a text has few of them, and equal paragraphs always have the same.  One such hash
is a band of its own: paragraphs collide if they share it.

Colliding paragraphs are verified word by word to both sides of the common run.
One changed word on either side is bridged, so the edit distance within a
paragraph is two words at most.  What agrees for ``LENGTH`` words or more is a
repeated passage.  It stays in the first document and can be removed from the
others.  Components of the links between documents are the clusters.

Places with the same words around a run are copies, and only the first of them is
compared with others.  If a run has few different surroundings, all of them are
compared with each other.  The surroundings of a common phrase are many; those
that agree for long enough also agree in one of ``PATTERNS``, and each is compared
with the first place that has the same words there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapledger.llm.words import hashes, shingle_hashes, split_words
from mapledger.operators.components import connected_components, join_split
from mapledger.session import stored

#: Words in a paragraph, and in the runs that it is known by.
LENGTH, RUN = 24, 12
#: Words that are compared on each side of a run, which reach the next run of the
#: text, and those that must agree beyond a changed word.
AROUND, BEYOND = 13, 4
#: Two bytes stand for a word: with one, different words would often look equal.
CODE = np.dtype("<u2")
#: Different surroundings of a run that are all compared with each other.
FEW = 256


def sides(length: int) -> list[frozenset[int]]:
    """Which words of one side are equal if ``length`` or more agree: the nearest
    ones, or those around a changed word."""
    changed = [k for k in range(length) if k + 1 + BEYOND <= AROUND]
    return [frozenset(range(length)), *(frozenset(range(max(length, k + 1 + BEYOND))) - {k} for k in changed)]


def patterns() -> list[list[int]]:
    """Sets of places in :func:`words_around`.  Two surroundings make up a
    paragraph if, and only if, they are equal in all places of one set."""
    more = LENGTH - RUN
    found = {before | {AROUND + k for k in after} for n in range(more + 1) for before, after in product(sides(n), sides(more - n))}
    return sorted(sorted(places) for places in found if not any(other < places for other in found))


PATTERNS = patterns()


def chosen(runs: np.ndarray) -> np.ndarray:
    """Where the least run of each paragraph begins."""
    if not len(runs):
        return np.zeros(0, np.int64)
    ranked = runs * np.uint64(0xD6E8FEB86659FD93)
    ranked ^= ranked >> np.uint64(32)
    paragraphs = np.lib.stride_tricks.sliding_window_view(ranked, min(LENGTH - RUN + 1, len(ranked)))
    return np.unique(paragraphs.argmin(1) + np.arange(len(paragraphs)))


def words_around(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A number for each word before a run, the nearest first, and for each after
    it; 0 where the text has none."""
    padded = np.concatenate([np.zeros(AROUND, CODE), codes, np.zeros(AROUND, CODE)])
    steps = np.arange(AROUND)
    return np.hstack([padded[at[:, None] + AROUND - 1 - steps], padded[at[:, None] + AROUND + RUN + steps]])


def paragraphs(docs: DataFrame, around: bool) -> DataFrame:
    """doc_id, run (a hash of its words), and with ``around`` start (in words)
    and words (see :func:`words_around`)."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column("text"))
            hashed = hashes(words.vocabulary)
            rows, runs, starts, near = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros((0, 2 * AROUND), CODE)]
            for row, (begin, end) in enumerate(zip(words.bounds, words.bounds[1:])):
                own = hashed[words.codes[begin:end]]
                found = shingle_hashes(own, RUN)
                at = chosen(found)
                rows.append(np.full(len(at), row))
                runs.append(found[at])
                if around:
                    starts.append(at)
                    near.append(words_around((own % np.uint64(65535) + np.uint64(1)).astype(CODE), at))
            ids = batch.column("doc_id").take(pa.array(np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)))
            columns = [ids, pa.array(np.concatenate(runs).view(np.int64))]
            if around:
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * AROUND * CODE.itemsize), len(ids), [None, pa.py_buffer(np.concatenate(near).tobytes())])
                columns += [pa.array(np.concatenate(starts).astype(np.int32)), packed.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "run", "start", "words"][: 4 if around else 2]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, run bigint" + ", start int, words binary" * around)


def agreeing(equal: np.ndarray) -> np.ndarray:
    """How many words agree from the run on, one changed word bridged."""
    rows, last = np.arange(len(equal)), equal.shape[1]
    length = lambda equal: np.where(equal.all(1), last, equal.argmin(1))
    first = length(equal)
    bridged = equal.copy()
    bridged[rows, np.minimum(first, last - 1)] = True
    second = length(bridged)
    return np.where(second - first > BEYOND, second, first)


def unpacked(words: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(words.to_pylist()), CODE).reshape(-1, 2 * AROUND)


def verified(pairs: DataFrame) -> DataFrame:
    """near, doc_id, run_start, first_doc_id, start, end: the passages of ``pairs`` (near,
    doc_id, start, words, first_doc_id, first_words) that agree for long enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, first = unpacked(batch.column("words")), unpacked(batch.column("first_words"))
            equal = (own == first) & (own > 0)
            before, after = agreeing(equal[:, :AROUND]), agreeing(equal[:, AROUND:])
            long = np.flatnonzero(before + RUN + after >= LENGTH)
            start = batch.column("start").to_numpy().astype(np.int64)
            kept = batch.select(["near", "doc_id", "start", "first_doc_id"]).take(pa.array(long))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array((start - before)[long]), pa.array((start + RUN + after)[long])], ["near", "doc_id", "run_start", "first_doc_id", "start", "end"])

    kind = pairs.schema["doc_id"].dataType.simpleString()
    return pairs.select("near", "doc_id", "start", "words", "first_doc_id", "first_words").mapInArrow(compare, f"near bigint, doc_id {kind}, run_start int, first_doc_id {kind}, start bigint, end bigint")


def pattern_keys(places: DataFrame) -> DataFrame:
    """key, doc_id, start, near: a row for each of ``PATTERNS`` that has words in
    all its places.  Rows of one run with equal words there have the same key."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = unpacked(batch.column("words"))
            run = batch.column("run").to_numpy().view(np.uint64)
            mixed = (own + (np.arange(1, 2 * AROUND + 1, dtype=np.uint64) << np.uint64(16))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            mixed ^= mixed >> np.uint64(29)
            for pattern in PATTERNS:
                full = np.flatnonzero((own[:, pattern] > 0).all(1))
                key = run[full] ^ np.bitwise_xor.reduce(mixed[full][:, pattern], axis=1)
                rows = batch.select(["doc_id", "start", "near"]).take(pa.array(full))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *rows.columns], ["key", "doc_id", "start", "near"])

    kind = places.schema["doc_id"].dataType.simpleString()
    return places.select("run", "near", "doc_id", "start", "words").mapInArrow(keys, f"key bigint, doc_id {kind}, start int, near bigint")


def colliding(places: DataFrame) -> DataFrame:
    """Pairs for :func:`verified` of ``places`` (run, near, doc_id, start, words),
    which have different words around their runs.

    Each place meets the first one that it agrees with, and whatever agrees is
    linked through such pairs.
    """
    sizes = places.groupBy("run").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    sized = stored(join_split(places, sizes, "run"), "paragraph_dedup")
    few, many = sized.where(F.col("places") <= FEW).drop("places"), sized.where(F.col("places") > FEW)

    other = few.select("run", *(F.col(c).alias(f"first_{c}") for c in ("doc_id", "start", "words")))
    earlier = F.struct("first_doc_id", "first_start") < F.struct("doc_id", "start")
    near = few.join(other, "run").where(earlier).select("near", "doc_id", "start", "words", "first_doc_id", "first_words")

    in_order = Window.partitionBy("key").orderBy("doc_id", "start", "near")
    met = pattern_keys(many).select("near", F.first("near").over(in_order).alias("first_near")).where("near <> first_near").distinct()
    firsts = many.select(F.col("near").alias("first_near"), F.col("doc_id").alias("first_doc_id"), F.col("words").alias("first_words"))
    far = met.join(many, "near").join(firsts, "first_near")
    return near.unionByName(far.select(near.columns))


def joined(starts: Column, ends: Column) -> Column:
    """Ranges, given by their starts and their ends, each in order, with those
    that overlap or touch made one."""
    # Range k begins anew if the end before the k-th lies before its start.
    begins = F.filter(starts, lambda start, k: (k == 0) | (F.get(ends, k - 1) < start))
    closes = F.filter(ends, lambda end, k: (k == F.size(starts) - 1) | (F.get(starts, k + 1) > end))
    return F.zip_with(begins, closes, lambda start, end: F.struct(start.alias("start"), end.alias("end")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document that shares a passage with another: doc_id,
    first_doc_id, paragraphs, removed, cluster.

    ``removed`` lists the passages that an earlier document has, as (start, end) in
    words, overlapping ones joined; it is empty in a document that only holds
    first ones.  ``first_doc_id`` is the smallest doc_id that shares one, and
    ``cluster`` the smallest that shared passages lead to.  Texts shorter than a
    paragraph, empty and NULL ones too, and rows without a doc_id have none; rows
    that repeat a doc_id are one document.
    """
    docs = docs.where("doc_id IS NOT NULL")
    shared = paragraphs(docs, around=False).groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    # Written first, so that a very common run can be split in the join.
    shared = stored(shared.select("run"), "paragraph_dedup")
    repeated = paragraphs(docs, around=True).join(shared, "run", "left_semi").withColumn("near", F.xxhash64("run", "words"))
    repeated = stored(repeated, "paragraph_dedup")

    # Copies have the same words around a run; the first one stands for them.
    first = repeated.groupBy("near").agg(F.min(F.struct("doc_id", "start", "run", "words")).alias("first"), F.count(F.lit(1)).alias("copies"))
    places = stored(first.select("near", "first.*", "copies"), "paragraph_dedup")
    agreed = stored(verified(colliding(places.drop("copies"))), "paragraph_dedup")
    # One row for each place, however many others it agrees with.
    moved = agreed.groupBy("near", "doc_id").agg(F.min("first_doc_id").alias("first_doc_id"), F.min("start").alias("start"), F.max("end").alias("end"))

    copied = places.where("copies > 1").withColumns({"first_doc_id": F.col("doc_id"), "first_words": F.col("words")})
    origins = verified(copied).join(moved.select("near", F.col("first_doc_id").alias("earlier")), "near", "left").select(
        "near", F.col("doc_id").alias("origin"), "run_start", F.coalesce("earlier", "doc_id").alias("first_doc_id"),
        (F.col("start") - F.col("run_start")).alias("before"), (F.col("end") - F.col("run_start")).alias("after"),
    )
    copies = join_split(repeated.select("near", "doc_id", "start"), origins, "near").where("doc_id <> origin OR start <> run_start")
    copies = copies.select("near", "doc_id", "first_doc_id", (F.col("start") + F.col("before")).alias("start"), (F.col("start") + F.col("after")).alias("end"))
    found = stored(copies.unionByName(moved), "paragraph_dedup").drop("near")

    links = found.select("doc_id", "first_doc_id").unionByName(agreed.select("doc_id", "first_doc_id")).where("doc_id <> first_doc_id").distinct()
    clusters = connected_components(links).toDF("doc_id", "cluster")
    none = F.lit(None).cast("bigint")
    rows = found.unionByName(links.select(F.col("first_doc_id").alias("doc_id"), "first_doc_id", none.alias("start"), none.alias("end")).distinct())
    by_doc = rows.groupBy("doc_id").agg(
        F.min("first_doc_id").alias("first_doc_id"),
        F.count("start").alias("paragraphs"),
        F.array_sort(F.collect_list("start")).alias("starts"),
        F.array_sort(F.collect_list("end")).alias("ends"),
    )
    return by_doc.join(clusters, "doc_id").select("doc_id", "first_doc_id", "paragraphs", joined(F.col("starts"), F.col("ends")).alias("removed"), "cluster")
