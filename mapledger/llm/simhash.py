"""Near-duplicate documents by SimHash, with tables of distances to pivots.

Texts become 64-bit fingerprints, and fingerprints that differ in few bits are
linked.  Each distinct fingerprint carries its distances to a fixed set of
reference fingerprints, the pivots.  Two fingerprints at most r bits apart have
distances to any pivot that differ by at most r, so a pair is discarded when one
of its coordinates differs by more; only pairs that pass have their bits
compared.

Pairs meet by blocks: of five blocks of bits, two fingerprints at most two bits
apart agree on three.  Where very many fingerprints meet in one block they are
not paired.  Each then names every value one bit away; two fingerprints are at
most two bits apart exactly if they name or are a common value, and at most 65
fingerprints can share one.  Both ways find the same links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapledger.operators.components import connected_components, join_split
from mapledger.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
CROWD = 64
#: The pivots: multiples of an odd constant, whose bits look random.
PIVOTS = [(k * 0x9E3779B97F4A7C15) % 2**64 for k in range(1, 17)]
BLOCKS = [(1 << 13) - 1 << at for at in (0, 13, 26, 39)] + [(1 << 12) - 1 << 52]


def signed(value: int) -> int:
    """The bigint with the bits of an unsigned 64-bit value."""
    return value - 2**64 if value >= 2**63 else value


def fingerprint(text: str | None, length: int = SHINGLE_WORDS) -> int:
    """Each bit is set if it is set in over half of the hashes of the text's
    shingles, repeats included.  A text shorter than a shingle is one shingle;
    a text without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(length))) if len(words) > length else [words]
    hashed = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype=">u8")
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashed), 65536):
        total += np.unpackbits(hashed[at : at + 65536].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(hashed)).tobytes(), "big")


def fingerprints(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (bigint) for every row."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [signed(fingerprint(text.as_py(), length)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, fingerprint bigint")


def _bits_apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """a, b: links between the distinct values of ``fingerprint`` that join all
    values at most ``max_bits`` (0 to 2) bits apart."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    table = F.array(*(_bits_apart(F.col("fingerprint"), F.lit(signed(p))).cast("tinyint") for p in PIVOTS))
    agreed = [signed(sum(blocks)) for blocks in combinations(BLOCKS, 3)]
    meeting = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")) for k, mask in enumerate(agreed))))
    places = prints.select("fingerprint", meeting.alias("place"))
    sizes = places.groupBy("place").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = stored(places.join(sizes, "place"), "simhash").withColumn("distances", table)

    few = met.where(F.col("size") <= crowd)
    a, b = few.alias("a"), few.alias("b")
    apart = F.array_max(F.zip_with("a.distances", "b.distances", lambda x, y: F.abs(x - y)))
    pairs = a.join(b, (F.col("a.place") == F.col("b.place")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (apart <= max_bits))
    pairs = pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).where(_bits_apart(F.col("a"), F.col("b")) <= max_bits)

    flips = [0, *(signed(1 << k) for k in range(64))] if max_bits else [0]
    named = F.explode(F.array(*(F.col("fingerprint").bitwiseXOR(F.lit(flip)) for flip in flips)))
    many = met.where(F.col("size") > crowd).select("fingerprint").distinct().select("fingerprint", named.alias("value"))
    # With one bit allowed, only values that are fingerprints themselves link.
    hub = F.min("fingerprint") if max_bits == 2 else F.max(F.when(F.col("fingerprint") == F.col("value"), F.col("fingerprint")))
    stars = many.withColumn("hub", hub.over(Window.partitionBy("value"))).where("fingerprint <> hub")
    return pairs.unionByName(stars.select(F.col("hub").alias("a"), F.col("fingerprint").alias("b"))).distinct()


def near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint, component_id.

    ``component_id`` is the smallest doc_id that links of at most ``max_bits``
    bits reach, the row's own included.  Texts without words, empty and NULL
    ones too, have fingerprint 0 and link like any other.  A NULL doc_id never
    names a component unless all its ids are NULL.  No rows give no rows.
    """
    prints = stored(fingerprints(docs, length), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    groups = connected_components(near_pairs(distinct, max_bits, crowd)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(groups, "fingerprint")
    named = linked.join(linked.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    own = distinct.join(named.select("fingerprint", "component_id"), "fingerprint", "left")
    own = own.select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return join_split(prints, own, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the
    smallest doc_id, or one of them if rows repeat it.

    Rows without a doc_id have nothing to be chosen by and stay.
    """
    groups = near_duplicates(docs.where("doc_id IS NOT NULL"), length, max_bits)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"))
    same = Window.partitionBy("id").orderBy("id")
    kept = rows.join(first, "id").withColumn("place", F.row_number().over(same)).where("place = 1")
    return kept.select("doc").unionByName(rows.where("id IS NULL").select("doc")).select("doc.*")
