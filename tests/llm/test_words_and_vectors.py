"""Spelling variants, near-duplicate vectors and ranked search against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mapledger.llm import interpolation, ranking, spelling, toxicity, vectors, words

ODD = [(0, None), (1, ""), (2, " \n\t ,.-"), (None, "a b c"), (3, "é"), (3, "é"), (4, "x" * 50_000 + " " + "x" * 49_999), (4, "x" * 50_000 + " " + "x" * 49_999)]


def frame(spark, rows, parts=3):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, 2.5) for i, t in rows], "doc_id bigint, text string, word string, n int, score double").repartition(parts)


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("box", [20, 16_384])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, box):
    monkeypatch.setattr(spelling, "BOX", box)
    monkeypatch.setattr(spelling, "SAMPLE", 200)
    rnd = random.Random(box)
    words = Counter({"".join(rnd.choices("abcé", k=rnd.randrange(6, 10))): rnd.choice([1, 2, 3, 25, 300]) for _ in range(400)})
    # A chain of forms, each ten times as frequent as the one before.
    words |= {"zzzzzzz" + "y" * k: 2 * 10**k for k in range(4)}
    listed = [w.upper().replace("É", "é") if rnd.random() < 0.3 else w for w in words.elements()]
    rnd.shuffle(listed)
    rows = [(k, ", ".join(listed[k::50])) for k in range(50)]
    words |= {"x" * 50_000: 2, "x" * 49_999: 2}
    want, known = {}, {w: n for w, n in words.items() if n >= 2 and len(w) >= 7}
    for w, n in known.items():
        near = sorted((-m, o) for o, m in known.items() if one_edit_apart(w, o))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        want[w] = (form, n, len(near), known.get(form))

    def root(w):
        return root(want[w][0]) if want[w][0] else w

    got = spelling.spelling_variants(frame(spark, [*rows, *ODD])).collect()
    assert len(got) == len(want)
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in got} == want
    assert {r.word: r.root for r in got} == {w: root(w) for w in want}
    assert root("zzzzzzz") == "zzzzzzzyyy"


@pytest.mark.parametrize("block", [40, 1024])
def test_vectors_link_as_in_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    monkeypatch.setattr(vectors, "LEAF", 60)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 32))
    rows = [(k, (centres[k % 40] + rng.standard_normal(32) * rng.choice([0.05, 0.2, 0.3])).tolist()) for k in range(600)]
    rows += [(1000 + k, (centres[0] + rng.standard_normal(32) * 0.1).tolist()) for k in range(200)]  # one large group
    rows += [(2000 + k, [2 * x for x in rows[3][1]]) for k in range(30)]  # equal vectors of another length
    nan, inf = float("nan"), float("inf")
    rows += [(3000, None), (3001, []), (3002, [0.0] * 32), (3003, [nan] * 32), (3004, [inf] * 32), (3005, [None, *rows[0][1][1:]]), (3006, rows[0][1][:31]), (3007, rows[0][1][:31]), (3007, rows[0][1][:31])]
    docs = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id bigint, embedding array<double>, node int, copies int").repartition(4)
    got = vectors.near_duplicate_vectors(docs, trees=8).collect()
    assert len(got) == len(rows)

    units = [np.array(v) / np.linalg.norm(v) if v and None not in v and np.isfinite(v).all() and any(v) else None for _, v in rows]
    links = [[b for b, y in enumerate(units) if x is not None and y is not None and a != b and len(x) == len(y) and x @ y >= 0.95] for a, x in enumerate(units)]
    group = list(range(len(rows)))
    while (lower := [min([group[a], *(group[b] for b in near)]) for a, near in enumerate(links)]) != group:
        group = lower
    found = {r.vec_id: r for r in got}
    assert sum(r.n_links for r in got) >= 0.99 * sum(map(len, links))
    assert all(found[i].n_links <= len(near) for (i, _), near in zip(rows, links))
    same = [found[i].component_id == rows[g][0] for (i, _), g in zip(rows, group)]
    assert sum(same) > 0.98 * len(rows)
    assert [found[3000 + k].n_links for k in range(8)] == [0, 0, 0, 0, 0, 0, 2, 2]
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def plain_ranking(rows, items, best):
    found = lambda text: re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    docs = [(i, Counter(found(t))) for i, t in rows]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    count, length = len(docs), sum(n for *_, n in docs)
    holding = Counter(t for _, c, _ in docs for t in c)
    for item, text in items:
        scores = []
        for i, counts, n in docs:
            size = 75 + 25 * n * count // length
            scores.append((-sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * size)) for t in found(text)), math.inf if i is None else i))
        yield from ((item, k + 1, None if i == math.inf else i, -s) for k, (s, i) in enumerate(sorted(scores)[:best]) if s < 0)


@pytest.mark.parametrize("text_chars", [300, 10**6])
def test_ranking_matches_a_plain_one(spark, text_chars):
    rnd = random.Random(8)
    words = [f"w{k}" for k in range(60)] + ["É", "日本", "x" * 300]
    often = [1 / (k + 1) for k in range(len(words))]
    text = lambda n: "".join(rnd.choice([w, w.upper()]) + rnd.choice([" ", ", ", "_", "\x7f", "\n"]) for w in rnd.choices(words, often, k=n))
    rows = [(k, text(rnd.randrange(1, 80))) for k in range(500)] + [(600 + k, "w50 w51, w1") for k in range(60)] + ODD
    items = [(k, text(12)) for k in range(30)] + [(40, None), (41, ""), (42, "unknown"), (None, "w3 w50"), (43, "w51 w50 w50")]
    searches = spark.createDataFrame([*items, items[0]], "item_id bigint, text string")
    got = [tuple(r) for r in ranking.rank_documents(frame(spark, rows), searches, best=20, text_chars=text_chars).collect()]
    assert sorted(got, key=repr) == sorted(plain_ranking(rows, items, 20), key=repr)


def test_empty_tables(spark):
    none = frame(spark, [])
    assert spelling.spelling_variants(none).collect() == []
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).collect() == []
    searches = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert ranking.rank_documents(none, searches).collect() == ranking.rank_documents(frame(spark, ODD), searches.limit(0)).collect() == []


def test_long_batches_are_read_in_pieces(monkeypatch):
    """No step splits many texts at once, and the pieces give what the whole gives."""
    texts = pa.array([None, "", *(f"Word{k} hurts you. " * 50 for k in range(400))])
    stems = {"hurts": (2.0, "threat")}
    read = lambda: (toxicity.features(texts, stems).tolist(), list(toxicity.text_stems(texts)), [list(map(bytes, g)) if isinstance(g, list) else bytes(g) for g in interpolation.grams(texts)])
    whole, sizes = read(), []
    monkeypatch.setattr(words, "PIECE_BYTES", 20_000)
    for module in (toxicity, interpolation):
        monkeypatch.setattr(module, "split_words", lambda some: sizes.append(some.nbytes) or words.split_words(some))
    assert read() == whole and max(sizes) < 30_000 and len(sizes) > 30
