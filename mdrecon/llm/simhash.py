"""Near-duplicate documents by SimHash fingerprints, linked through the words of a covering code.

**Fingerprint.** Each shingle of a document has a 64-bit hash. A bit of the fingerprint is set if
it is set in more than half of them, so similar documents differ in few bits.

**Linking.** To find all fingerprints at a small distance without comparing every pair, the 64
bits are cut into two halves. Two fingerprints at distance 4 or less differ in at most 2 bits of
one half, so in that half some word lies within 1 bit of both. In a perfect Hamming code every
31-bit word lies within 1 bit (the covering radius) of exactly one code word, its anchor. So both
fingerprints lie within 2 bits of a common anchor, and it is enough to send each fingerprint to
every anchor within the covering radius plus the threshold of 1 bit (about 16 of 67 million
anchors a half) and to compare those that meet.

Equal fingerprints are compared once, whatever number of documents share them, and documents that
meet are linked into chains, never into all pairs. Connected components then give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.llm.tables import read_table
from mdrecon.operators.matching import connected_components
from mdrecon.session import shared_root

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

#: Bits of a half that the Hamming code covers, and its check bits.
CODE_BITS, CHECK_BITS = 31, 5
_CODE_MASK = np.uint64((1 << CODE_BITS) - 1)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text. Only A-Z are folded; white space is ASCII white space. A text
    with fewer words than a shingle is one shingle, a text without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-shingle_words] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, ends[shingle_words - 1:].tolist(), strict=True)],
                      dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the unpacked bits of a long text
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts],
                                     dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """The exclusive or of the positions (from 1) of the set bits: 0 for code words, else the
    position of the one bit by which a word differs from its code word."""
    out = np.zeros(len(words), dtype=np.uint64)
    for bit in range(CODE_BITS):
        out ^= np.where(words >> np.uint64(bit) & np.uint64(1), np.uint64(bit + 1), np.uint64(0))
    return out


def _flip(words: np.ndarray, position: np.ndarray | int) -> np.ndarray:
    """Flip the bit at a position counted from 1; position 0 flips nothing."""
    position = np.asarray(position, dtype=np.uint64)
    return words ^ (np.uint64(1) << position >> np.uint64(1))


def anchors(halves: np.ndarray) -> Iterator[np.ndarray]:
    """For each 31-bit word, the code words at distance 2 or less, one array at a time.

    A word with syndrome s > 0 has the code word at distance 1 and those reached by flipping two
    positions i and i ^ s; each such pair comes up twice and one of them is kept. Where there is
    no further code word, the nearest is repeated.
    """
    s = _syndromes(halves)
    nearest = _flip(halves, s)
    yield nearest
    for i in range(1, CODE_BITS + 1):
        i = np.uint64(i)
        j = s ^ i
        keep = (s > 0) & (j > i)
        if keep.any():
            yield np.where(keep, _flip(_flip(halves, i), j), nearest)


def _replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for half in (0, 1):
            words = prints >> np.uint64(32 * half) & _CODE_MASK
            nearest = None
            for found in anchors(words):
                new = np.ones(len(found), bool) if nearest is None else found != nearest
                nearest = found if nearest is None else nearest
                key = found[new] << np.uint64(1) | np.uint64(half)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(prints[new].view(np.int64))],
                    names=["anchor", "print"])


def _links(prints: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join all prints of a group that are connected by small distances. Each print is
    compared only with those not yet reached, so a dense group takes few comparisons."""
    left = prints
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            p = front.pop()
            near = np.bitwise_count(left ^ p) <= max_distance
            if near.any():
                reached = left[near]
                yield p, reached
                front.extend(reached)
                left = left[~near]


def _compare(max_distance: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the prints that share an anchor; rows come sorted by anchor."""
        kept_keys, kept_prints = [], []

        def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(starts, len(keys)))
            a, b = [], []
            pairs = starts[sizes == 2]
            near = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_distance
            a.append(prints[pairs[near]])
            b.append(prints[pairs[near] + 1])
            for at, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
                for p, reached in _links(prints[at:at + size], max_distance):
                    a.append(np.full(len(reached), p))
                    b.append(reached)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])

        for batch in batches:
            keys, prints = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            if not len(keys):
                continue
            kept_keys.append(keys)
            kept_prints.append(prints.view(np.uint64))
            if keys[0] == keys[-1]:
                continue  # the group may go on
            keys, prints = np.concatenate(kept_keys), np.concatenate(kept_prints)
            last = int(np.searchsorted(keys, keys[-1]))
            yield linked(keys[:last], prints[:last])
            kept_keys, kept_prints = [keys[last:]], [prints[last:]]
        if kept_keys:
            yield linked(np.concatenate(kept_keys), np.concatenate(kept_prints))

    return compare


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (column ``print``) that connect exactly
    those connected by steps of at most ``max_distance`` bits."""
    if not 0 <= max_distance <= 4:
        raise ValueError("two halves and a code of covering radius 1 find distances up to 4")
    met = (prints.select("print").mapInArrow(_replicas, "anchor long, print long")
           .repartition("anchor").sortWithinPartitions("anchor"))
    return met.mapInArrow(_compare(max_distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """``(doc_id, print, component_id)`` of each document: its fingerprint and the smallest id
    among the documents reachable over links of at most ``max_distance`` bits, itself included.
    Ids must be of a type with an order and not null; a repeated id keeps a row for each of its
    texts."""
    shared_root(docs.sparkSession)
    prints = docs.select(F.col(doc_id).alias("doc_id"),
                         simhash(F.col(text), shingle_words).alias("print")).checkpoint()
    # equal fingerprints go on as one, under the smallest id that has them
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    links = fingerprint_links(first, max_distance)
    for end in ("a", "b"):
        links = links.join(first.select(F.col("print").alias(end),
                                        F.col("first").alias(f"first_{end}")), end)
    groups = connected_components(links.select(F.col("first_a").alias("src"),
                                               F.col("first_b").alias("dst")))
    named = first.join(groups, first["first"] == groups["node"], "left").select(
        "print", F.coalesce("component", "first").alias("component_id"))
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
