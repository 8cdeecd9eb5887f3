"""Score texts for toxicity with a grammar of weighted transducers.

Words alone say little: an insult counts for more when it is aimed at someone,
and for less when it is denied or quoted.  Four small transducers read the words
of a clause as symbols (insult, threat, target, negation, report, other).  Each
follows one aspect and puts a weight on the arc that reads an insult or threat;
their composition reads a clause once and adds the weights.  A clause's score is
the sum over its insults and threats, and a text's score follows from its
clauses.

Targets, negations and reports are short word lists.  Insults and threats are
learned from labelled texts as word stems, since they inflect: stems that toxic
texts share and other texts lack.  A stem is a threat if it mostly stands right
before a target, as in "hurt you"; a few common threats are known from the
start.  What a stem tells is its strength, by which its arcs weigh.  The weights
of the final score are learned too.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.llm.words import Words, pieces, split_words
from mapledger.session import stored

#: Labelled texts used for learning, at most.
SAMPLE = 20_000
THRESHOLD = 0.7
STEM_LETTERS = range(4, 9)
MAX_STEMS = 400
LEAST_TEXTS = 4
LEAST_ODDS = 2.0
STEMS_PER_TEXT = 5
#: Beside the labels 0 and 1: toxic texts where a stem stands right before a target.
ACTING = 2

#: Beginnings of threats, and words of the grammar, in English, German, French and Spanish.
THREATS = tuple("kill murder hurt destroy strangl threaten töte umbring vernicht tuer détrui frapp matar destru golpea".split())
LONGEST_ENDING = 4
TARGETS = "you your you're u he she they du dein ihr euch tu toi vous votre tú usted ustedes".split()
NEGATIONS = "not never no isn't aren't don't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says wrote quoted called claimed sagte schrieb nannte disait écrit dijo escribió".split()
CLAUSE_END = ".!?;:"
PUNCTUATION = ".,!?;:\"'()[]{}<>*_«»„“”¿¡"
SYMBOLS = ["other", "insult", "threat", "target", "negation", "report"]
HITS = ("insult", "threat")


class Transducer(NamedTuple):
    """arcs: (state, symbol) to (next state, weight). A missing arc stays and weighs nothing."""

    start: object
    arcs: dict[tuple[object, str], tuple[object, float]]

    def step(self, state: object, symbol: str) -> tuple[object, float]:
        return self.arcs.get((state, symbol), (state, 0.0))


def compose(a: Transducer, b: Transducer) -> Transducer:
    """Reads what both read, in pairs of their states, with the sum of their weights."""
    arcs, todo, seen = {}, [(a.start, b.start)], {(a.start, b.start)}
    while todo:
        state = todo.pop()
        for symbol in SYMBOLS:
            (x, v), (y, w) = a.step(state[0], symbol), b.step(state[1], symbol)
            arcs[state, symbol] = (x, y), v + w
            if (x, y) not in seen:
                seen.add((x, y))
                todo.append((x, y))
    return Transducer((a.start, b.start), arcs)


WORDS = Transducer(0, {(0, "insult"): (0, 1.0), (0, "threat"): (0, 0.5)})
AIM = Transducer("none", {("none", "target"): ("aimed", 0.0), ("aimed", "insult"): ("aimed", 0.5), ("aimed", "threat"): ("aimed", 1.0)})
#: A negation reaches over the next three words.
DENIAL = Transducer(0, {(k, s): (3 if s == "negation" else max(0, k - 1), -0.8 if k and s in HITS else 0.0) for k in range(4) for s in SYMBOLS})
SPEECH = Transducer("own", {("own", "report"): ("reported", 0.0), ("reported", "insult"): ("reported", -0.6), ("reported", "threat"): ("reported", -0.6)})
CLAUSE = compose(compose(WORDS, AIM), compose(DENIAL, SPEECH))


def clause_score(symbols: Iterable[str], strengths: Iterable[float] = repeat(1.0)) -> float:
    """The sum of what a clause's insults and threats weigh, none less than 0,
    each times its strength."""
    state, total = CLAUSE.start, 0.0
    for symbol, strength in zip(symbols, strengths):
        state, weight = CLAUSE.step(state, symbol)
        total += max(0.0, weight) * strength
    return total


class Model(NamedTuple):
    """stems: the strength and symbol of each stem; weights: of the features, the constant first."""

    stems: dict[str, tuple[float, str]]
    weights: tuple[float, ...]


def stems_of(word: str) -> set[str]:
    return {word[:n] for n in STEM_LETTERS if len(word) >= n}


def symbol_of(word: str, stems: dict[str, tuple[float, str]]) -> tuple[str, float]:
    """A word's symbol and its strength."""
    for name, listed in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)):
        if word in listed:
            return name, 1.0
    known = [stems[s] for s in stems_of(word) if s in stems]
    if word.startswith(THREATS) and any(word.startswith(t) and len(word) <= len(t) + LONGEST_ENDING for t in THREATS):
        known.append((LEAST_ODDS, "threat"))
    strength, name = max(known, default=(0.0, "other"))
    return name, strength


def features(texts: pa.Array, stems: dict[str, tuple[float, str]]) -> np.ndarray:
    """Per text: its highest clause score, the sum of them, and their sum per
    hundred words, all as log(1 + x)."""
    return np.concatenate([_features(split_words(some), stems) for some in pieces(texts)])


def _features(words: Words, stems: dict[str, tuple[float, str]]) -> np.ndarray:
    listed = words.vocabulary.to_pylist()
    known = [symbol_of(word.strip(PUNCTUATION).lower(), stems) for word in listed]
    hit = np.array([name in HITS for name, _ in known], bool)
    ends = np.array([word[-1] in CLAUSE_END for word in listed], bool)
    out = np.zeros((len(words.bounds) - 1, 3))
    for row, (begin, end) in enumerate(zip(words.bounds, words.bounds[1:])):
        codes = words.codes[begin:end]
        hits = np.flatnonzero(hit[codes])
        if not len(hits):
            continue
        starts = np.concatenate([[0], np.flatnonzero(ends[codes]) + 1, [end - begin]])
        scores = []
        for clause in np.unique(np.searchsorted(starts, hits, "right")):
            scores.append(clause_score(*zip(*(known[code] for code in codes[starts[clause - 1] : starts[clause]]))))
        total = sum(scores)
        out[row] = np.log1p([max(scores), total, 100 * total / (end - begin)])
    return out


def probabilities(values: np.ndarray, weights: tuple[float, ...]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + values @ np.array(weights[1:]), -30, 30)))


def fit(values: np.ndarray, toxic: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(values)), values])
    weights, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(30):
        p = probabilities(values, tuple(weights))
        change = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (toxic - p) - penalty @ weights)
        weights = weights + change
        if abs(change).max() < 1e-8:
            break
    return tuple(map(float, weights))


def choose_stems(texts: list[list[str]], odds: dict[str, float]) -> dict[str, float]:
    """The stems that tell the toxic ``texts``, each given as its stems in ``odds``.

    They are chosen one by one by how many texts need them, and a text needs
    ``STEMS_PER_TEXT``.  So the common words of many copies of one text do not
    all become insults.
    """
    holders = defaultdict(list)
    for row, stems in enumerate(texts):
        for stem in stems:
            holders[stem].append(row)
    needs = np.full(len(texts), STEMS_PER_TEXT)
    rows = {stem: np.array(held) for stem, held in holders.items()}
    worth = lambda stem: (-odds[stem] * int((needs[rows[stem]] > 0).sum()), -len(stem), stem)
    heap = [worth(stem) for stem in rows]
    heapq.heapify(heap)
    chosen: dict[str, float] = {}
    while heap and len(chosen) < MAX_STEMS:
        stem = heap[0][2]
        now = worth(stem)
        told = any(c.startswith(stem) and len(rows[c]) >= len(rows[stem]) for c in chosen)
        if told or stems_of(stem) & chosen.keys() or now[0] > -odds[stem] * LEAST_TEXTS:
            heapq.heappop(heap)
        elif now > heap[0]:
            heapq.heapreplace(heap, now)
        else:
            heapq.heappop(heap)
            chosen[stem] = odds[stem]
            needs[rows[stem]] -= 1
    return chosen


def text_stems(texts: pa.Array, acting: bool = False) -> Iterator[set[str]]:
    """The distinct stems of each text, or only those of words right before a target."""
    for some in pieces(texts):
        yield from _text_stems(split_words(some), acting)


def _text_stems(words: Words, acting: bool) -> Iterator[set[str]]:
    plain = [word.strip(PUNCTUATION).lower() for word in words.vocabulary.to_pylist()]
    stems = list(map(stems_of, plain))
    target = np.array([word in TARGETS for word in plain], bool)
    for begin, end in zip(words.bounds, words.bounds[1:]):
        codes = words.codes[begin:end]
        if acting:
            codes = codes[:-1][target[codes[1:]]]
        yield set().union(*(stems[code] for code in np.unique(codes)))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from the texts that ``labels`` (doc_id, toxic 0 or 1) marks.

    At most ``sample`` labels are used, chosen by a hash of their doc_id.  Rows
    with a NULL id or label are left out.  Without labels every text scores the
    same.
    """
    usable = labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    picked = stored(usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample), "toxicity")
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic"), "toxicity")

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter(), Counter()
        for batch in batches:
            texts = batch.column("text")
            for toxic, stems, acting in zip(batch.column("toxic").to_pylist(), text_stems(texts), text_stems(texts, acting=True)):
                counts[toxic].update(stems)
                counts[ACTING].update(acting if toxic else ())
        for toxic, held in enumerate(counts):
            yield pa.RecordBatch.from_pydict({"stem": pa.array(held, pa.string()), "toxic": pa.array([toxic] * len(held), pa.int32()), "texts": pa.array(held.values(), pa.int64())})

    totals = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    with_stem = lambda toxic: F.coalesce(F.sum(F.when(F.col("toxic") == toxic, F.col("texts"))), F.lit(0))
    rate = lambda toxic: F.log((with_stem(toxic) + 0.5) / (totals.get(toxic, 0) + 1))
    telling = texts.mapInArrow(tally, "stem string, toxic int, texts bigint").groupBy("stem").agg(
        with_stem(1).alias("texts"), (rate(1) - rate(0)).alias("odds"), (2 * with_stem(ACTING) > with_stem(1)).alias("threat")
    )
    told = telling.where((F.col("texts") >= LEAST_TEXTS) & (F.col("odds") >= LEAST_ODDS)).collect()
    odds, threats = {r.stem: r.odds for r in told}, {r.stem for r in told if r.threat}

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(stems & odds.keys()) for stems in text_stems(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({"stems": pa.array(found, pa.list_(pa.string()))})

    marked = texts.where("toxic = 1").select("text").mapInArrow(mark, "stems array<string>")
    chosen = choose_stems(sorted(r.stems for r in marked.collect()), odds)
    stems = {stem: (strength, "threat" if stem in threats else "insult") for stem, strength in chosen.items()}

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(features(batch.column("text"), stems).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic").cast(pa.int32()), "x": values})

    rows = texts.mapInArrow(measure, "toxic int, x array<double>").collect()
    values = np.array([r.x for r in rows]).reshape(-1, 3)
    return Model(stems, fit(values, np.array([r.toxic for r in rows], float)))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score for every row: how likely the text is toxic, from 0 to 1.
    Empty and NULL texts score like any text without insults."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = probabilities(features(batch.column("text"), model.stems), model.weights)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = probabilities(features(batch.column("text"), model.stems), model.weights)
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)
