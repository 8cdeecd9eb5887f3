"""Group the spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Such an edit changes how often each letter occurs by very little: one
letter once more, and for a replacement another once less, an L1 distance of two
at most.  So words are sorted into k-d trees over their letter counts, one tree
for each word length.  A word searches the tree of its own length for
replacements and that of the next length for insertions, and enters only the
boxes that one edit can reach.  The words found there are then compared letter by
letter, as counts say nothing about order.

The upper levels of each tree are fitted on a bounded sample of words and deal
the words out to tasks; each task grows the lower levels from all words of its
box.  Where a tree splits decides how fast the search is, never what it finds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.session import stored

MIN_LETTERS = 7
MIN_COUNT = 2
#: How many times as frequent as a variant its form is.
FORM_TIMES = 10
#: Words of the sample that the upper levels are fitted on, words in a task's
#: box, words in a leaf, and letters compared at once.
SAMPLE, BOX, LEAF = 20_000, 16_384, 16
BLOCK = 1 << 25
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 1_000_000
#: Why a row is in a box, and whether an edit can still use a letter.
POINT, REPLACE, INSERT = 0, 1, 2
FREE, KEPT = -1, -2
#: Column of each letter, by its Latin-1 code: a to z, then U+00C0 to U+00FF.
LETTER = np.zeros(256, np.int64)
LETTER[97:123], LETTER[192:] = np.arange(26), np.arange(26, 90)


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """word, n: how often each run of at least ``min_letters`` letters (A to Z and
    U+00C0 to U+00FF) occurs in the texts; A to Z count as lower case."""
    run = re.compile(f"[A-Za-zÀ-ÿ]{{{min_letters},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                # Lower case of bytes changes A to Z alone.
                counts.update("\n".join(run.findall(text.as_py() or "")).encode().lower().split())
                if len(counts) >= COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Tree(NamedTuple):
    """A k-d tree over letter counts.  Words with at most ``most`` of ``letter``
    go to the node ``below``, others to the one after it; a leaf has letter -1."""

    letter: np.ndarray
    most: np.ndarray
    below: np.ndarray


def letters(words: pa.Array, length: int) -> np.ndarray:
    """Words of one length as a matrix of Latin-1 codes."""
    return np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8).reshape(-1, length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    counts, rows = np.zeros((len(codes), 90), np.int32), np.arange(len(codes))
    for column in codes.T:
        counts[rows, LETTER[column]] += 1
    return counts


def grow(counts: np.ndarray, leaf: int) -> Tree:
    """A tree whose leaves hold at most ``leaf`` of the given words, or words
    that all have the same letters."""
    nodes, todo = [[-1, 0, 0]], [(0, np.arange(len(counts)))]
    while todo:
        node, own = todo.pop()
        if len(own) <= leaf:
            continue
        here = counts[own]
        middle = np.partition(here, len(own) // 2, axis=0)[len(own) // 2]
        shares = np.stack([(here <= middle - 1).mean(0), (here <= middle).mean(0)])
        side, letter = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
        if not 0 < shares[side, letter] < 1:
            continue
        most = middle[letter] - 1 + side
        below = here[:, letter] <= most
        nodes[node] = [letter, most, len(nodes)]
        todo += [(len(nodes), own[below]), (len(nodes) + 1, own[~below])]
        nodes += [[-1, 0, 0], [-1, 0, 0]]
    return Tree(*np.array(nodes).T)


class Reached(NamedTuple):
    """Leaves that words can get to: places of the words, the leaves, and the
    letters added and taken on the way, -1 where none was."""

    word: np.ndarray
    leaf: np.ndarray
    added: np.ndarray
    taken: np.ndarray


def reach(tree: Tree, counts: np.ndarray, added: np.ndarray | int, taken: np.ndarray | int) -> Reached:
    """Every leaf whose box holds letter counts that a word can get by one edit.

    ``FREE`` letters can still be added or taken; other values say which letter
    already was, or that none may be (``KEPT``).  A replacement takes a letter
    that comes later in the alphabet than the one it adds, so that of two words
    only one finds the other.
    """
    shape = len(counts)
    state = np.arange(shape), np.zeros(shape, np.int64), np.broadcast_to(added, shape), np.broadcast_to(taken, shape)
    found = []
    while len(state[0]):
        inner = tree.letter[state[1]] >= 0
        found.append([a[~inner] for a in state])
        word, node, added, taken = (a[inner] for a in state)
        letter, most, below = tree.letter[node], tree.most[node], tree.below[node]
        own = counts[word, letter] + (added == letter) - (taken == letter)
        more = np.flatnonzero((own == most) & (added == FREE) & ((taken < 0) | (letter < taken)))
        fewer = np.flatnonzero((own == most + 1) & (taken == FREE) & (added < letter))
        state = (
            np.concatenate([word, word[more], word[fewer]]),
            np.concatenate([below + (own > most), below[more] + 1, below[fewer]]),
            np.concatenate([added, letter[more], added[fewer]]),
            np.concatenate([taken, taken[more], letter[fewer]]),
        )
    return Reached(*(np.concatenate(a) for a in zip(*found))) if found else Reached(*state)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which words differ by exactly one letter from those in the other matrix,
    row by row.  Of replacements, only those that ``reach`` looks for count."""
    if short.shape[1] == long.shape[1]:
        differ = short != long
        at = differ.argmax(1)[:, None]
        return (differ.sum(1) == 1) & (np.take_along_axis(long, at, 1) < np.take_along_axis(short, at, 1))[:, 0]
    before = np.logical_and.accumulate(short == long[:, :-1], 1).sum(1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], 1).sum(1)
    return before + after >= short.shape[1]


def near_words(points: np.ndarray, queries: np.ndarray, added: np.ndarray, taken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, point): the words one edit apart, by a search of a tree over ``points``."""
    counts = letter_counts(points)
    tree = grow(counts, LEAF)
    home = reach(tree, counts, KEPT, KEPT)
    order = home.word[np.argsort(home.leaf, kind="stable")]
    ends = np.cumsum(np.bincount(home.leaf, minlength=len(tree.letter)))
    begins = np.r_[0, ends[:-1]]
    # Letters that occur an odd number of times differ in one place after an insertion, in two after a replacement.
    odd = lambda codes: np.bitwise_xor.reduce(np.uint64(1) << (LETTER[codes] % 64).astype(np.uint64), 1)
    odd_points, odd_queries = odd(points[order]), odd(queries)
    found = []
    step = max(1, BLOCK // (256 * points.shape[1]))
    for begin in range(0, len(queries), step):
        part = slice(begin, begin + step)
        met = reach(tree, letter_counts(queries[part]), added[part], taken[part])
        sizes = ends[met.leaf] - begins[met.leaf]
        query = np.repeat(met.word + begin, sizes)
        point = np.arange(len(query)) + np.repeat(begins[met.leaf] - np.cumsum(sizes) + sizes, sizes)
        close = np.bitwise_count(odd_queries[query] ^ odd_points[point]) <= 1 + (points.shape[1] == queries.shape[1])
        query, point = query[close], order[point[close]]
        near = one_edit(queries[query], points[point])
        found.append((query[near], point[near]))
    return tuple(np.concatenate(a) for a in zip(*found))


def by_length(words: pa.Array) -> dict[int, np.ndarray]:
    """The places of the words of each length."""
    lengths = np.asarray(pc.utf8_length(words))
    return {int(length): np.flatnonzero(lengths == length) for length in np.unique(lengths)}


def boxes(words: DataFrame) -> DataFrame:
    """length, box, role, added, taken, word, n: every word in its own box, and in
    each box that an edit of it can reach."""
    every = -(-words.count() // SAMPLE) or 1
    sample = pa.array([r.word for r in words.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").collect()], pa.string())
    leaf = max(1, BOX // every)
    trees = {length: grow(letter_counts(letters(sample.take(pa.array(own)), length)), leaf) for length, own in by_length(sample).items()}
    whole = Tree(*np.array([[-1], [0], [0]]))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, own in by_length(batch.column("word")).items():
                rows = batch.take(pa.array(own))
                counts = letter_counts(letters(rows.column("word"), length))
                for role, size, added, taken in ((POINT, length, KEPT, KEPT), (REPLACE, length, FREE, FREE), (INSERT, length + 1, FREE, KEPT)):
                    met = reach(trees.get(size, whole), counts, added, taken)
                    columns = [np.full(len(met.word), size), met.leaf, np.full(len(met.word), role), met.added, met.taken]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *rows.take(pa.array(met.word)).columns], names)

    names = ["length", "box", "role", "added", "taken", "word", "n"]
    return words.select("word", "n").mapInArrow(place, "length bigint, box bigint, role bigint, added bigint, taken bigint, word string, n bigint")


def search_box(rows: pa.Table) -> pa.Table:
    """word, n_near, n_form, form: for each word that has near words in the box,
    how many, and the most frequent of them."""
    words, role, added, taken = rows.column("word").combine_chunks(), *(rows.column(c).to_numpy() for c in ("role", "added", "taken"))
    points = np.flatnonzero(role == POINT)
    links = [(points[:0], points[:0])]
    for queries in (np.flatnonzero(role == REPLACE), np.flatnonzero(role == INSERT)):
        if len(points) and len(queries):
            codes = [letters(own, len(own[0].as_py())) for own in (words.take(pa.array(points)), words.take(pa.array(queries)))]
            query, point = near_words(*codes, added[queries], taken[queries])
            links += [(queries[query], points[point]), (points[point], queries[query])]
    word, other = (np.concatenate(a) for a in zip(*links))
    place, n = np.asarray(pc.rank(words, tiebreaker="dense")), rows.column("n").to_numpy()
    ranked = np.lexsort([place[other], -n[other], place[word]])
    word, other = word[ranked], other[ranked]
    first = np.flatnonzero(np.diff(place[word].astype(np.int64), prepend=-1))
    counts = np.diff(np.r_[first, len(word)])
    text = lambda own: words.take(pa.array(own))
    return pa.table([text(word[first]), pa.array(counts), pa.array(n[other[first]]), text(other[first])], ["word", "n_near", "n_form", "form"])


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, times: int = FORM_TIMES) -> DataFrame:
    """word, form, root, n, n_near, form_n: one row for each word of at least
    ``min_letters`` letters that occurs ``min_count`` times or more.

    ``form`` is the most frequent near word (of equal ones the first by code
    points) if it is at least ``times`` as frequent as the word, else NULL, and
    ``form_n`` its count.  ``root`` is where forms lead in the end, the word
    itself if it has none.  NULL and empty texts have no words; repeated rows
    count each.
    """
    words = stored(count_words(docs, min_letters).where(F.col("n") >= min_count), "spelling")
    near = boxes(words).groupBy("length", "box").applyInArrow(search_box, "word string, n_near bigint, n_form bigint, form string")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("n_form")).alias("less"), "form")).alias("best"))
    found = words.join(best, "word", "left").withColumn("formed", -F.col("best.less") >= times * F.col("n"))
    found = stored(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.expr("if(formed, best.form, NULL)").alias("form"), F.expr("if(formed, -best.less, NULL)").alias("form_n")),
        "spelling",
    )
    # Each step doubles how far a root is followed.  Counts grow with every form, which bounds the chain.
    roots, most, steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), words.agg(F.max("n")).first()[0] or 0, 1
    while min_count * times ** (steps + 1) <= most:
        roots = stored(roots, "spelling")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots, steps = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), 2 * steps
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
