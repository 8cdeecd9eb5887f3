"""Pack tokenised documents into training windows of a fixed length.

Whole windows are cut off a document first.  What is left of it, at most two
pieces of half a window or less and a remainder, goes into a pool, and each full
pool is dealt into windows by multiway differencing (Karmarkar and Karp): every
piece starts as a partial partition of its own, and the two partitions with the
largest imbalance are merged again and again, large sums of one onto small sums
of the other.  The windows come out nearly equal; if one exceeds the capacity,
the pool is dealt again into one window more.

Pools never leave their task, so nothing is shuffled, and a task that runs again
gives the same windows.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

CAPACITY = 1024
POOL = 512
VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0
#: The vocabulary's one marker; where a text spells it out, it is one id.
MARKERS = {"<|endoftext|>": 50256}


@cache
def encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary in ``folder``."""
    with open(os.path.join(folder, VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=MARKERS)


def deal(sizes: Sequence[int], windows: int) -> list[tuple[int, list[int]]]:
    """(sum, indexes into ``sizes``) of at most ``windows`` nearly equal parts, largest first."""
    order = count()
    heap = [(-size, next(order), [(size, [k])]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        over = max(0, len(a) + len(b) - windows)
        alone_a, alone_b = len(a) - over, len(b) - over
        met = [(x + y, p + q) for (x, p), (y, q) in zip(a[alone_a:], reversed(b[alone_b:]))]
        merged = sorted(a[:alone_a] + met + b[:alone_b], key=lambda part: -part[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], next(order), merged))
    return heap[0][2] if heap else []


def pack(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Indexes into ``sizes`` by window, none over ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while (parts := deal(sizes, windows)) and parts[0][0] > capacity:
        windows += 1
    return [held for _, held in parts]


def cut(length: int, capacity: int) -> tuple[int, list[int]]:
    """Where the whole windows of a document end, and the sizes of the pieces after them."""
    whole = length // capacity * capacity
    rest, half = length - whole, max(1, capacity // 2)
    return whole, [half] * (rest // half) + [rest % half] * (rest % half > 0)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY, pool: int = POOL) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    A document is the ids of its text and then id 0, so an empty or NULL text is
    one token.  ``ids`` holds the piece's ids as little-endian 32-bit numbers,
    ``start`` the ids of the document before it, ``doc_tokens`` those of the
    whole document, and ``offset`` the ids before the piece in its sequence.
    Every id lies in one piece, and no sequence exceeds ``capacity``.  Repeated
    rows are documents of their own; no rows give no rows.

    ``tokenizer_dir`` (by default the environment's TOKENIZER_DIR) must exist on
    every machine.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoding(folder).encode, allowed_special="all")
        numbers = count(TaskContext.get().partitionId() << 33)
        out: list[tuple] = []
        waiting: list[tuple] = []

        def place(group: list[tuple]) -> None:
            sequence, offset = next(numbers), 0
            for doc_id, start, ids, total in group:
                out.append((doc_id, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)

        def settle() -> None:
            for window in pack([len(piece[2]) for piece in waiting], capacity):
                place([waiting[k] for k in window])
            waiting.clear()

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * len(names)
            arrays = [pa.array(columns[0], ids_type), *(pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names[1:], columns[1:]))]
            out.clear()
            return pa.RecordBatch.from_arrays(arrays, names)

        ids_type = pa.int64()
        for rows in batches:
            ids_type = rows.column("doc_id").type
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text")):
                ids = np.array([*encode(text.as_py() or ""), END_ID], dtype="<u4")
                start, rest = cut(len(ids), capacity)
                for at in range(0, start, capacity):
                    place([(doc_id, at, ids[at : at + capacity], len(ids))])
                for size in rest:
                    waiting.append((doc_id, start, ids[start : start + size], len(ids)))
                    start += size
                if len(waiting) >= pool:
                    settle()
                if len(out) >= 4096:
                    yield batch()
        settle()
        if out:
            yield batch()

    schema = f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)
