"""Words of whole texts as numbers, for the operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that are split into words at once, about.
PIECE_BYTES = 4_000_000


class Words(NamedTuple):
    """The words of a batch of texts.

    ``codes`` has one entry per word, an index into ``vocabulary``; those of
    text i are ``codes[bounds[i]:bounds[i + 1]]``.
    """

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in order, a few at a time: words and what is known of them need many
    times the memory of the text."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    cuts = np.flatnonzero(np.diff(sizes // PIECE_BYTES)) + 1
    for begin, end in pairwise([0, *cuts, len(texts)]):
        yield texts.take(pa.array(np.arange(begin, end)))


def split_words(texts: pa.Array) -> Words:
    """Words are runs without white space (space, tab to carriage return), with
    A to Z in lower case.  NULL and empty texts have none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    flat = lists.flatten()
    full = pc.not_equal(pc.binary_length(flat), 0)
    counts = np.concatenate([[0], np.cumsum(np.asarray(full), dtype=np.int64)])
    coded = flat.filter(full).dictionary_encode()
    offsets = np.asarray(lists.offsets) - lists.offsets[0].as_py()
    return Words(np.asarray(coded.indices, dtype=np.int64), counts[offsets], coded.dictionary)


def hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    words = vocabulary.cast(pa.large_binary()).to_pylist()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` words."""
    n = max(0, len(word_hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = (out ^ word_hashes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out
