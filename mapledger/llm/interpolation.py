"""A word language model by deleted interpolation.

The probability of a word after another mixes three estimates: how often it
follows that word, how often it occurs at all, and a uniform share for words
never seen.  How far the first can be trusted depends on how often the word
before was seen, so the mixture weights are learned for each size of that count.
They are learned on a part of the training texts that is deleted from the counts
for this purpose; the final counts include it.

Counting works on blocks of documents.  A block sends its distinct words and
word pairs, as sorted hashes with counts, to the key ranges they belong to.  A
range adds up what all blocks sent and answers each block in the order of its
own hashes.  A very common word is thus one entry per block, no task holds the
whole vocabulary, and texts are scored where their counts arrive.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapledger.llm.words import hashes, pieces, shingle_hashes, split_words
from mapledger.session import stored

#: Bytes of text in a block, about.
BLOCK_BYTES = 16_000_000
END = np.uint64(1)
#: The parts a document can belong to.
DELETED, HELD_OUT, PARTS = 0, 1, 5
STEPS = 50
RESOLUTION = 4


class Totals(NamedTuple):
    tokens: int
    types: int


class Grams(NamedTuple):
    """The words (0) and word pairs (1) of a block: distinct hashes in order,
    each token's place among them, and how often each occurs."""

    distinct: list[np.ndarray]
    places: list[np.ndarray]
    counts: list[np.ndarray]
    ends: np.ndarray


def grams(texts: pa.ChunkedArray | pa.Array) -> Grams:
    """Each text is its words and then an end, which also stands before the first word."""
    parts, lengths = [], []
    for some in pieces(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts):
        words = split_words(some)
        parts.append(np.insert(hashes(words.vocabulary)[words.codes], words.bounds[1:], END))
        lengths.append(np.diff(words.bounds) + 1)
    sequence = np.concatenate(parts)
    pairs = shingle_hashes(np.concatenate([[END], sequence]), 2)
    found = [np.unique(keys, return_inverse=True, return_counts=True) for keys in (sequence, pairs)]
    return Grams(*map(list, zip(*found)), np.cumsum(np.concatenate(lengths)))


def count_grams(blocks: DataFrame, ranges: int) -> DataFrame:
    """block, kind, range, all, kept, types, tokens.

    ``all`` and ``kept`` hold, in the order of the block's hashes in the range,
    their counts in all training texts and in those outside the deleted part.
    """
    edges = np.array([k * 2**64 // ranges for k in range(1, ranges)], dtype=np.uint64)

    def send(block: pa.Table) -> pa.Table:
        found, rows = grams(block.column("text")), []
        for kind, (keys, counts) in enumerate(zip(found.distinct, found.counts)):
            cuts = [0, *np.searchsorted(keys, edges), len(keys)]
            rows += [(block["block"][0].as_py(), kind, k, keys[a:b].tobytes(), counts[a:b].astype("<u8").tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.Table.from_pylist([dict(zip(sent.names, row)) for row in rows], sent)

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [np.frombuffer(r["keys"], "<u8") for r in rows]
        counts = np.concatenate([np.frombuffer(r["counts"], "<u8") for r in rows]).astype(float)
        part = np.repeat([r["block"] % PARTS for r in rows], list(map(len, keys)))
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = [np.bincount(place, counts * used).astype("<u8") for used in (part != HELD_OUT, (part != HELD_OUT) & (part != DELETED))]
        cuts = np.cumsum([0, *map(len, keys)])
        out = []
        for k, r in enumerate(rows):
            own = place[cuts[k] : cuts[k + 1]]
            first = k == 0 and r["kind"] == 0
            out.append({
                "block": r["block"], "kind": r["kind"], "range": r["range"], "all": sums[0][own].tobytes(), "kept": sums[1][own].tobytes(),
                "types": [int((s > 0).sum()) * first for s in sums], "tokens": [int(s.sum()) * first for s in sums],
            })
        return pa.Table.from_pylist(out, answered)

    head = [("block", pa.int64()), ("kind", pa.int32()), ("range", pa.int32())]
    sent = pa.schema([*head, ("keys", pa.binary()), ("counts", pa.binary())])
    answered = pa.schema([*head, ("all", pa.binary()), ("kept", pa.binary()), ("types", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))])
    packets = blocks.select("block", "text").groupBy("block").applyInArrow(send, "block bigint, kind int, range int, keys binary, counts binary")
    return packets.groupBy("kind", "range").applyInArrow(answer, "block bigint, kind int, range int, all binary, kept binary, types array<bigint>, tokens array<bigint>")


def estimates(found: Grams, answers: pa.Table, column: str, totals: Totals) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: its count, the size of its context's count, and its three estimates."""
    rows = sorted(answers.select(["kind", "range", column]).to_pylist(), key=lambda r: (r["kind"], r["range"]))
    single, paired = (np.frombuffer(b"".join(r[column] for r in rows if r["kind"] == kind), "<u8")[found.places[kind]].astype(float) for kind in (0, 1))
    context = np.roll(single, 1)
    bucket = np.ceil(np.log2(context + 1)).astype(int)
    uniform = np.full(len(single), 1 / (totals.types + 1))
    return single, bucket, np.stack([paired / np.maximum(context, 1), single / max(totals.tokens, 1), uniform])


def learn_weights(rows: list[tuple[int, int, int, int]], totals: Totals) -> np.ndarray:
    """Mixture weights by bucket, by expectation-maximisation on counts of
    (bucket, rounded logs of the first two estimates)."""
    weights = np.full((65, 3), 1 / 3)
    table = np.array(sorted(rows), dtype=float).reshape(-1, 4)
    level = lambda logs: np.where(logs < -999, 0.0, 2.0 ** (logs / RESOLUTION))
    for bucket in np.unique(table[:, 0]).astype(int):
        _, pair, single, times = table[table[:, 0] == bucket].T
        p = np.stack([level(pair), level(single), np.full(len(times), 1 / (totals.types + 1))])
        for _ in range(STEPS):
            mixed = weights[bucket][:, None] * p
            # One made-up event for each estimate keeps every weight above zero.
            share = (mixed / mixed.sum(0) * times).sum(1) + 1
            weights[bucket] = share / share.sum()
    return weights


def score_texts(docs: DataFrame, part: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: doc_id, part, n_tokens, n_known, train_tokens,
    base_score, score.

    ``part`` is a column of ``docs`` from 0 to 4.  Nothing is learned from part
    1, and part 0 is the deleted part.  ``base_score`` sums the logs of smoothed
    word frequencies, ``score`` those of the interpolated model, both to base
    10.  Empty and NULL texts have one token, their end.  No rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    per_part = int(size // (PARTS * block_bytes)) + 1
    spread = F.pmod(F.xxhash64("doc_id", F.length(text)), F.lit(per_part))
    blocks = docs.select("doc_id", text.alias("text"), (spread * PARTS + part).cast("bigint").alias("block"))
    answers = stored(count_grams(blocks, per_part * PARTS), "interpolation")
    sums = answers.agg(*(F.coalesce(F.sum(F.col(name)[k]), F.lit(0)) for k in (0, 1) for name in ("tokens", "types"))).first()
    everything, kept = Totals(sums[0], sums[1]), Totals(sums[2], sums[3])

    def tally(block: pa.Table, answers: pa.Table) -> pa.Table:
        _, bucket, p = estimates(grams(block.column("text")), answers, "kept", kept)
        logs = np.where(p[:2] > 0, np.round(RESOLUTION * np.log2(np.maximum(p[:2], 1e-300))), -1000)
        values, times = np.unique(np.column_stack([bucket, *logs]).astype(np.int64), axis=0, return_counts=True)
        return pa.table([*values.T, times], names=["bucket", "pair", "single", "times"])

    by_block = lambda df: df.groupBy("block")
    deleted = by_block(blocks.where(F.col("block") % PARTS == DELETED)).cogroup(by_block(answers.where(F.col("block") % PARTS == DELETED)))
    events = deleted.applyInArrow(tally, "bucket bigint, pair bigint, single bigint, times bigint")
    # Rounded logs in at most 65 buckets: few rows, however many texts there are.
    weights = learn_weights([tuple(r) for r in events.groupBy("bucket", "pair", "single").agg(F.sum("times")).collect()], kept)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        found = grams(block.column("text"))
        single, bucket, p = estimates(found, answers, "all", everything)
        base = np.log10((single + 0.5) / (everything.tokens + 0.5 * (everything.types + 1)))
        model = np.log10((weights[bucket].T * p).sum(0))
        starts = np.concatenate([[0], found.ends[:-1]])
        per_text = lambda values: np.add.reduceat(values, starts)
        return pa.table({
            "doc_id": block.column("doc_id"), "part": pa.array([block["block"][0].as_py() % PARTS] * len(starts), pa.int32()),
            "n_tokens": found.ends - starts, "n_known": per_text((single > 0).astype(np.int64)), "train_tokens": np.full(len(starts), everything.tokens),
            "base_score": per_text(base), "score": per_text(model),
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, part int, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return by_block(blocks).cogroup(by_block(answers)).applyInArrow(score, schema)
