"""Document fingerprints from Lempel-Ziv phrases.

A Lempel-Ziv parse cuts a text into phrases, each the shortest piece that hasn't occurred as a
phrase before. Texts that would compress well together have many phrases in common. The phrase set
is kept as a min-hash signature of fixed size: the share of equal places in two signatures
estimates the overlap of the phrase sets, from 0 to 1.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.llm.tables import read_table

#: Places of a signature, as a power of two, and hexadecimal digits of each place.
PLACE_BITS, PLACE_DIGITS = 7, 4


def parse(data: bytes, known: Sequence[bytes] = ()) -> list[bytes]:
    """The phrases of a text in order. ``known`` are its first phrases, if they are known.

    All beginnings of a phrase are phrases, so the length of the next one can be approached from
    any side; that of the last phrase is a good first guess.
    """
    phrases, seen = list(known), set(known)
    at, n = sum(map(len, phrases)), len(data)
    length = 1
    while at < n:
        length = min(length, n - at)
        if data[at:at + length] in seen:
            length += 1
            while at + length <= n and data[at:at + length] in seen:
                length += 1
            if at + length > n:
                break  # the rest of the text is a known phrase
        else:
            while length > 1 and data[at:at + length - 1] not in seen:
                length -= 1
        phrase = data[at:at + length]
        seen.add(phrase)
        phrases.append(phrase)
        at += length
    return phrases


def signature(phrases: Sequence[bytes]) -> str:
    """Min-hash signature: the phrase hashes are dealt to places and the smallest of each place
    counts. A place without a phrase takes over from the next one that has any. No phrases give
    the signature of zeros."""
    places = 1 << PLACE_BITS
    if not phrases:
        return "0" * (places * PLACE_DIGITS)
    hashes = np.sort(np.fromiter(map(xxhash.xxh64_intdigest, phrases), np.uint64, len(phrases)))
    owner = (hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
    filled, first = np.unique(owner, return_index=True)
    source = np.searchsorted(filled, np.arange(places)) % len(filled)
    steps = (filled[source] - np.arange(places)) % places
    values = (hashes[first][source] >> np.uint64(16)) + steps.astype(np.uint64) * np.uint64(0x9E37)
    return (values & np.uint64(0xFFFF)).astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of equal places of two signatures."""
    x, y = (np.frombuffer(bytes.fromhex(s), dtype=">u2") for s in (a, b))
    return float((x == y).mean())


def phrase_fingerprint(text: str | Column) -> Column:
    """The signature of a text column; a null text counts as an empty one."""

    @F.pandas_udf("string")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([signature(parse((t or "").encode())) for t in texts])

    return fingerprint(text)


def _place_in(cuts: Sequence, value: Column) -> Column:
    """The number of sorted cuts that are at most the value, by binary search."""
    if not cuts:
        return F.lit(0)
    items = F.array(*map(F.lit, cuts))
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda at, step: F.when(F.coalesce(F.try_element_at(items, at + step) <= value,
                                           F.lit(False)), at + step).otherwise(at))


def with_successors(docs: DataFrame, parts: int) -> DataFrame:
    """Deal ``(doc_id, text)`` to ranges of ids, each sorted by descending id and followed by the
    first document of the next range (column ``guest`` true). The last range is followed by the
    very first document. Only one id per range passes through the driver."""
    cuts = docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts)
    cuts = sorted({math.ceil(c) for c in cuts or ()})
    ranged = docs.withColumn("range", _place_in(cuts, F.col("doc_id")))
    tops = sorted(ranged.groupBy("range").agg(F.max("doc_id").alias("top")).collect())
    # the range above is read first, so its successor is the top of the range below
    follows = [(tops[k - 1]["top"], r["range"]) for k, r in enumerate(tops)]
    guests = docs.sparkSession.createDataFrame(follows, "doc_id long, range int")
    return (ranged.withColumn("guest", F.lit(False))
            .unionByName(docs.join(F.broadcast(guests), "doc_id").withColumn("guest", F.lit(True)))
            .repartition(parts, "range").sortWithinPartitions("range", "guest", F.desc("doc_id")))


def _compare_edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with its successor, and with itself after its end was replaced."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]
    before = None
    for batch in batches:
        rows = []
        columns = (batch.column(c).to_pylist() for c in ("range", "guest", "doc_id", "text"))
        for part, guest, doc_id, text in zip(*columns, strict=True):
            text = text or ""
            phrases = parse(text.encode())
            own = signature(phrases)
            if before and before[0] == part:
                _, last_id, last, last_phrases, last_print = before
                changed = len(last) // 3
                start = last[:len(last) - changed]
                edited = (start + text[:changed]).encode()
                same, room = 0, len(start.encode())
                for phrase in last_phrases:
                    room -= len(phrase)
                    if room < 0:
                        break
                    same += 1
                edited_print = signature(parse(edited, last_phrases[:same]))
                rows.append((last_id, len(last), hashlib.sha256(edited).hexdigest(), last_print,
                             edited_print, likeness(last_print, edited_print),
                             likeness(last_print, own)))
            before = None if guest else (part, doc_id, text, phrases, own)
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, type=k) for c, k in zip(columns, kinds, strict=True)], names=names)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprints of every document and of an edited version, whose last third is
    replaced by the start of the next document in descending order of ids. Shows how the likeness
    tells an edited copy from an unrelated text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return with_successors(docs, parts).mapInArrow(
        _compare_edited,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")
