"""Packing, leaks, line templates, toxicity, language model and passages on small rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mapledger.llm import decontamination, interpolation, jobs, line_dedup, packing, paragraph_dedup, toxicity

SCHEMA = "doc_id bigint, text string, id string, doc int, lines int"
RND = random.Random(4)
VOCABULARY = ["".join(RND.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(3000)]


def prose(words: int) -> str:
    return " ".join(RND.choice(VOCABULARY) for _ in range(words))


def frame(spark, rows, parts=3):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA).repartition(parts)


ODD = [(0, None), (1, ""), (2, " \n\t"), (None, "a b c"), (3, "é"), (3, "é"), (4, "x" * 50_000)]


def test_packing_is_a_round_trip(spark):
    # The marker in the middle of a text is made up for the test.
    rows = [*ODD, (5, "before <|endoftext|> after"), *((k, prose(RND.randrange(1, 900))) for k in range(10, 90))]
    got = packing.pack_documents(frame(spark, rows), capacity=128, pool=40).collect()
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    want = sorted([*encode(t or ""), 0] for _, t in rows)
    docs, windows = {}, {}
    for r in got:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
        docs.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for pieces in windows.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 128
    found = [sum((ids for _, ids in sorted(p)), []) for i, p in docs.items() if i != 3]
    assert sorted(found) == [w for w in want if w != [*encode("é"), 0]]
    assert sum(r.length for r in got) / (128 * len(windows)) > 0.95


def test_leaks_match_brute_force(spark):
    items = [(k, prose(RND.randrange(5, 60))) for k in range(30)] + [(90, None), (91, "too short"), (92, "")]
    rows = [*ODD, *((k, prose(400)) for k in range(10, 30))]
    for k, (_, text) in enumerate(items[:30]):
        words = text.upper().split()
        rows.append((100 + k, f"{prose(300)} {' '.join(words[: max(5, len(words) * (k % 3 + 1) // 3)])}, {prose(200)}"))
    grams = lambda text: {tuple(w[j : j + 5]) for w in [(text or "").lower().replace(",", "").split()] for j in range(len(w) - 4)}
    want = {(i, n) for i, t in rows for n, item in items if grams(item) and len(grams(item) & grams(t)) >= 0.8 * len(grams(item))}
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block in (10**9, 2000):
        assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame(spark, rows), benchmark, block_chars=block).collect()} == want
    kept = decontamination.drop_leaks(frame(spark, rows), benchmark)
    assert kept.count() == len(rows) - len({i for i, _ in want}) and len(kept.columns) == 5


def test_recurring_templates_go_and_copies_stay(spark):
    rows = [(k, f"{prose(12)}\nPage {k} of the annual report number {k * 7}\n\n{prose(9)}") for k in range(20)]
    copy = f"{prose(14)}\n{prose(11)}"
    rows += [(100 + k, copy) for k in range(30)] + ODD
    got = line_dedup.drop_recurring_lines(frame(spark, rows))
    assert len(got.columns) == 5
    texts = sorted(((r.doc_id, r.text) for r in got.collect()), key=repr)
    want = [(i, "\n".join(line for line in t.split("\n") if not line.startswith("Page "))) if t else (i, t) for i, t in rows]
    assert texts == sorted(want, key=repr)


def test_copies_do_not_outvote_other_documents(spark):
    notice = "All rights to this page are reserved"
    rows = [(k, f"{prose(40)}\n{notice}\n{prose(30)}") for k in range(15)]
    # Lines of a made-up log, several in each document.
    rows += [(50 + k, "\n".join([prose(40), *(f"INFO request {k * 97 + j} took {j * k} ms" for j in range(6))])) for k in range(15)]
    original = f"{prose(60)}\n{notice}\n{prose(60)}".split(" ")
    for k in range(150):
        words = list(original)
        words[RND.choice([*range(55), *range(70, len(words))])] = f"edit{k}"
        rows.append((100 + k, " ".join(words)))
    got = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(frame(spark, rows)).collect()}
    assert got == {i: "\n".join(line for line in t.split("\n") if line != notice and not line.startswith("INFO ")) for i, t in rows}


def test_grammar_reads_clauses_not_words():
    score = lambda *symbols: toxicity.clause_score(symbols)
    plain = score("other", "insult")
    assert score("target", "other", "insult") > plain > score("negation", "other", "insult") > 0
    assert score("report", "target", "insult") < score("target", "insult")
    assert score("other", "target") == 0 < score("target", "threat")


def test_toxicity_is_learned_for_texts_not_seen(spark):
    # The insults are made-up words that share stems.
    rows, labels = [], []
    for k in range(400):
        toxic = k % 4 == 0
        insults = " ".join(RND.choice(["blorgant", "blorgish", "snazzled"]) for _ in range(3))
        rows.append((k, f"{prose(60)} {insults if toxic else ''} {prose(20)}"))
        labels.append((k, int(toxic)))
    known = spark.createDataFrame([(i, t) for i, t in labels if i % 3 != 1] + [(None, 1), (2, None)], "doc_id bigint, toxic int")
    docs = frame(spark, [*rows, *ODD])
    model = toxicity.train(docs, known)
    got = toxicity.score_texts(docs, model).collect()
    assert len(got) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in got)
    unseen = [(r.score >= 0.7) == (r.doc_id % 4 == 0) for r in got if r.doc_id is not None and r.doc_id >= 10 and r.doc_id % 3 == 1]
    assert sum(unseen) > 0.97 * len(unseen)
    assert toxicity.drop_toxic(docs, model).count() == sum(r.score < 0.7 for r in got)
    blank = toxicity.train(docs, known.limit(0))
    assert len({r.score for r in toxicity.score_texts(docs, blank).collect()}) == 1


def test_threats_are_learned_and_inflect(spark):
    # The verbs and insults are made-up words.
    rows, labels = [], []
    for k in range(300):
        phrase = RND.choice(["zorbel you", "zorbeling them"]) + " " + RND.choice(["you blorgant", "a blorgish"]) if k % 3 == 0 else "says you"
        rows.append((k, f"{prose(30)} {phrase} {prose(10)}"))
        labels.append((k, int(k % 3 == 0)))
    model = toxicity.train(frame(spark, rows), spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    assert toxicity.symbol_of("zorbelled", model.stems)[0] == "threat" and toxicity.symbol_of("blorgs", model.stems)[0] == "insult"
    assert {toxicity.symbol_of(w, {})[0] for w in ("kills", "killing", "murdered", "threaten", "umbringt")} == {"threat"}
    assert {toxicity.symbol_of(w, {})[0] for w in ("skill", "maternal", "killjoyfully")} == {"other"}
    unseen = [(0, f"{prose(30)} zorbelled you {prose(10)}"), (1, f"{prose(30)} never says you {prose(10)}")]
    score = {r.doc_id: r.score for r in toxicity.score_texts(frame(spark, unseen), model).collect()}
    assert score[0] > 0.7 > score[1]


def test_language_model_beats_word_frequencies(spark):
    order = {w: RND.sample(VOCABULARY[:200], 3) for w in VOCABULARY[:200]}

    def chain(n):
        words = [VOCABULARY[0]]
        while len(words) < n:
            words.append(RND.choice(order[words[-1]]))
        return " ".join(words)

    rows = [*((k, chain(200)) for k in range(10, 110)), *ODD]
    part = F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(5))
    got = interpolation.score_texts(frame(spark, rows), part, block_bytes=20_000).collect()
    assert len(got) == len(rows)
    unseen = [r for r in got if r.part == 1 and r.n_tokens > 100]
    assert sum(r.score for r in unseen) > 0.7 * sum(r.base_score for r in unseen)
    assert next(r.n_tokens for r in got if r.doc_id == 0) == 1


def test_passages_inside_other_texts_are_found(spark):
    shared = [prose(RND.randrange(51, 90)) for _ in range(12)]
    rows = [(k, prose(150)) for k in range(10, 40)] + ODD
    rows += [(100 + 10 * k + j, f"{prose(40)} {text} {prose(50)}") for k, text in enumerate(shared) for j in range(3)]
    got = {r.doc_id: r for r in paragraph_dedup.repeated_passages(frame(spark, rows)).collect()}
    assert set(got) == {i for i, _ in rows if i is not None and i >= 100}
    for i, r in got.items():
        assert r.first_doc_id == i // 10 * 10 and bool(r.removed) == (i % 10 > 0)
        # A paragraph at the end of a passage is similar enough with two other words after it.
        assert all(40 <= start < end <= 42 + len(shared[i // 10 - 10].split()) for start, end in r.removed)


def test_short_and_edited_passages_are_found_whole(spark):
    rows, want = [], {}
    for k in range(120):
        passage = prose((26, 30, 50)[k % 3]).split()
        edited = list(passage)
        if k % 3 == 2:
            edited[25] = "edited"
        rows += [(2 * k, f"{prose(40)} {' '.join(passage)} {prose(40)}"), (2 * k + 1, f"{prose(30)} {' '.join(edited)} {prose(40)}")]
        want[2 * k + 1] = 30 + len(passage)
    got = {r.doc_id: r.removed for r in paragraph_dedup.repeated_passages(frame(spark, rows)).collect() if r.removed}
    assert set(got) == set(want)
    for i, end in want.items():
        if i // 2 % 3 < 2:
            assert [r.start for r in got[i]] == [30] and end <= got[i][0].end <= end + 2


def test_passages_are_found_as_by_comparing_all_texts(spark):
    passages = [prose(n).split() for n in (24, 25, 27, 40, 55, 70, 120) for _ in range(8)]
    rows, want = [], []
    for k, passage in enumerate(passages):
        edited = list(passage)
        if k % 2 and len(passage) >= 55:
            edited[RND.randrange(len(passage))] = "edited"
        for j, words in enumerate((passage, edited)):
            rows.append((2 * k + j, f"{prose(RND.randrange(60))} {' '.join(words)} {prose(RND.randrange(60))}"))
    # Phrases too short for a passage, and many copies of one text.
    phrase = prose(16)
    rows += [(1000 + k, f"{prose(50)} {phrase} {prose(50)}") for k in range(20)] + [(2000 + k, rows[3][1]) for k in range(60)]
    got = {r.doc_id: r for r in paragraph_dedup.repeated_passages(frame(spark, rows)).collect()}
    texts = {i: t.split() for i, t in rows}
    runs = {i: {tuple(t[k : k + 24]) for k in range(len(t) - 23)} for i, t in texts.items()}
    seen, repeated, covered = set(), 0, 0
    for i in sorted(texts):
        words = {at for k in range(len(texts[i]) - 23) if tuple(texts[i][k : k + 24]) in seen for at in range(k, k + 24)}
        removed = {at for start, end in (got[i].removed if i in got else []) for at in range(start, end)}
        repeated, covered = repeated + len(words), covered + len(words & removed)
        assert len(removed - words) <= 30
        seen |= runs[i]
    assert covered >= 0.98 * repeated > 1000
    assert not [i for i in got if 1000 <= i < 2000] and all(got[2000 + k].cluster == 2 for k in range(60))


@pytest.mark.parametrize("few", [256, 4])
def test_passages_are_found_beside_a_common_phrase(spark, monkeypatch, few):
    """An earlier text that shares only a phrase must not hide what later ones share."""
    monkeypatch.setattr(paragraph_dedup, "FEW", few)
    phrase = prose(14)
    rows = [(k, f"{prose(30)} {phrase} {prose(30)}") for k in range(5)]
    for k in range(0, 20, 2):
        before, after = prose(6), prose(7)
        rows += [(1000 + k, f"{prose(30)} {before} {phrase} {after} {prose(30)}"), (1001 + k, f"{prose(20)} {before} {phrase} {after} {prose(30)}")]
    got = {r.doc_id: r for r in paragraph_dedup.repeated_passages(frame(spark, rows)).collect()}
    assert {i: (r.first_doc_id, r.cluster, bool(r.removed)) for i, r in got.items()} == {1000 + k: (1000 + k // 2 * 2, 1000 + k // 2 * 2, k % 2 == 1) for k in range(20)}


def test_places_of_a_run_meet_the_first_that_agrees(spark, monkeypatch):
    """Few places (run 1) and many (run 2) give what comparing all of them gives."""
    monkeypatch.setattr(paragraph_dedup, "FEW", 64)
    around, code = paragraph_dedup.AROUND, paragraph_dedup.CODE
    made = np.random.default_rng(5)
    words = made.choice([1, 2, 3], (400, 2 * around), p=[0.75, 0.15, 0.1]).astype(code)
    words[::9, around - 3 : around] = 0
    runs = [1 if k < 50 else 2 for k in range(400)]
    rows = [(runs[k], k, k, 100, bytearray(words[k].tobytes())) for k in range(400)]
    places = spark.createDataFrame(rows, "run bigint, near bigint, doc_id bigint, start int, words binary")
    got = {}
    for r in paragraph_dedup.verified(paragraph_dedup.colliding(places)).collect():
        got[r.doc_id] = min(r.first_doc_id, got.get(r.doc_id, r.first_doc_id))
    want = {}
    for k in range(400):
        equal = (words[:k] == words[k]) & (words[k] > 0)
        if k:
            reach = paragraph_dedup.agreeing(equal[:, :around]) + paragraph_dedup.agreeing(equal[:, around:])
            earlier = [j for j in np.flatnonzero(reach >= paragraph_dedup.LENGTH - paragraph_dedup.RUN) if runs[j] == runs[k]]
            want |= {k: earlier[0]} if earlier else {}
    assert got == want and 100 < len(want) < 390


def test_pipeline_keeps_its_columns_and_packs_what_is_left(spark, sf_small):
    docs = jobs.documents(spark, sf_small)
    packed = corpus_pipeline.run(spark, sf_small)
    left = packed.select("doc_id").distinct()
    assert 0.5 * docs.count() < left.count() < docs.count()
    assert left.join(docs, "doc_id", "left_anti").isEmpty()
    lines = corpus_pipeline.drop_recurring_lines(spark, docs, sf_small)
    assert lines.schema.names == docs.schema.names and lines.where("n_chars <> length(text)").isEmpty()


@pytest.mark.parametrize("rows", [[], ODD[:3]])
def test_tables_without_words(spark, rows):
    docs = frame(spark, rows)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.find_leaks(docs, benchmark).count() == 0
    assert line_dedup.drop_recurring_lines(docs).count() == packing.pack_documents(docs).count() == len(rows)
    assert interpolation.score_texts(docs, F.lit(2)).count() == len(rows)
    assert paragraph_dedup.repeated_passages(docs).count() == 0
