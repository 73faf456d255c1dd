"""Importance resampling: draw the documents of a corpus that look most like a target set.

A text's features are its runs of one to three words, hashed to a fixed number of buckets. How much
commoner a bucket is in the target than in the corpus is its gain, and the gains of a document's
features add up to its weight. Adding independent Gumbel noise to the weights and taking the highest
sums draws documents without replacement, each with a probability in proportion to exp(weight).

Features are never built as strings. Arrow kernels lower-case a batch, split it into words and number
the distinct ones; word runs are pairs of such numbers, and only distinct pairs are hashed: the CRC-32
of a longer run continues that of its beginning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.llm.tables import read_table
from mdrecon.session import shared_root

BUCKETS = 10_000
#: Words in the longest feature.
RUN_WORDS = 3
#: What parts words: all of ASCII but digits and letters (capitals are folded first).
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Texts are worked on in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
#: Gains and scores are whole thousandths.
SCALE = 1000
#: Spark's increasing ids hold the partition above so many bits, and the place within it below.
PLACE_BITS = 33


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in slices of about ``SLICE_BYTES`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    place = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def _numbered(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The number of each value among the distinct ones, and those."""
    coded = values.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def feature_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each feature of the texts, the text it belongs to, and each text's number of
    words. A null text has no words."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS)
    codes, distinct = _numbered(pc.list_flatten(split))
    owner = pc.list_parent_indices(split).to_numpy()
    # texts that begin or end between words give empty ones
    words = [w.encode() for w in distinct.to_pylist()]
    filled = np.array([bool(w) for w in words], dtype=bool)[codes]
    codes, owner = codes[filled], owner[filled]
    n_words = np.bincount(owner, minlength=len(texts))
    crcs = np.fromiter(map(crc32, words), np.int64, len(words))
    found, owners = [crcs[codes] % buckets], [owner]
    spaced = np.empty(len(words), dtype=object)
    spaced[:] = [b" " + w for w in words]
    runs = codes.astype(np.int64)  # the number of the run that begins at each word
    for length in range(2, RUN_WORDS + 1):
        last = codes[length - 1:]
        whole = owner[:len(last)] == owner[length - 1:]
        pairs, distinct = _numbered(pa.array(runs[:len(last)] * len(words) + last))
        heads, tails = np.divmod(distinct.to_numpy(), max(len(words), 1))
        crcs = np.fromiter(map(crc32, spaced[tails].tolist(), crcs[heads].tolist()),
                           np.int64, len(heads))
        found.append(crcs[pairs][whole] % buckets)
        owners.append(owner[:len(last)][whole])
        runs = pairs.astype(np.int64)
    return np.concatenate(found), np.concatenate(owners), n_words


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks add up their own counts first, so
    what is shuffled and collected is bounded by the number of buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in _slices(batch):
                total += np.bincount(feature_buckets(part.column("text"), buckets)[0],
                                     minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])],
                                         names=["bucket", "n"])

    rows = (texts.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(buckets, dtype=np.int64)
    for r in rows:
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target than in the corpus,
    with one feature added to every bucket of both."""
    ours, theirs = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(SCALE * math.log((t + 1.0) * ours / ((s + 1.0) * theirs)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def _weigh(gains):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``(doc_id, n_words, n_features, weight)`` of each text."""
        for batch in batches:
            for part in _slices(batch):
                buckets, owner, n_words = feature_buckets(part.column("text"), len(gains.value))
                sums = np.zeros(part.num_rows, dtype=np.int64)
                np.add.at(sums, owner, gains.value[buckets])
                features = np.bincount(owner, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words.astype(np.int64)),
                     pa.array(features.astype(np.int64)), pa.array(sums)],
                    names=["doc_id", "n_words", "n_features", "weight"])

    return run


def gumbel_noise(doc_id: str | Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the seed and the id alone, so that a second run
    draws the same documents. Null ids share one value."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    head = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-SCALE * F.log(-F.log((head + 0.5) / float(1 << 32))))


def _ranks(scored: DataFrame, percent: int) -> DataFrame:
    """``(row, rank)`` of the given share of highest scores, ties to the smaller id.

    Spark sorts all scores into successive partitions. A row's rank is its place in its partition
    plus the sizes of the partitions before; only those sizes pass through the driver.
    """
    ordered = (scored.orderBy(F.desc("score"), "doc_id", "row")
               .select("row", F.monotonically_increasing_id().alias("place")).checkpoint())
    part = F.shiftright("place", PLACE_BITS).alias("part")
    sizes = sorted(ordered.groupBy(part).count().collect())
    drawn = sum(r["count"] for r in sizes) * percent // 100
    begins = list(accumulate((r["count"] for r in sizes), initial=0))
    begins = scored.sparkSession.createDataFrame(
        [(r["part"], at) for r, at in zip(sizes, begins, strict=False)], "part long, before long")
    rank = F.col("before") + F.col("place") - F.shiftleft("part", PLACE_BITS) + 1
    return (ordered.withColumn("part", part).join(F.broadcast(begins), "part")
            .select("row", rank.alias("rank")).where(F.col("rank") <= drawn))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
             buckets: int = BUCKETS, seed: int = 42) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` of every document. ``rank`` counts the
    drawn ones from 1 in order of their scores and is null for all others.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``. Of the documents with at least
    ``min_words`` words, ``percent`` in a hundred are drawn, rounded down. A null or empty text has no
    features and the weight 0. Repeated rows are documents in their own right. No documents give an
    empty result; an empty target makes all buckets about as likely.
    """
    spark = docs.sparkSession
    shared_root(spark)
    gains = spark.sparkContext.broadcast(
        bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = (docs.select("doc_id", "text")
              .mapInArrow(_weigh(gains), f"doc_id {kind}, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
              .withColumn("row", F.monotonically_increasing_id())
              .checkpoint())
    ranks = _ranks(scored.where(F.col("n_words") >= min_words), percent)
    return scored.join(ranks, "row", "left").drop("row")


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw one in twenty documents, those most like the benchmark's texts being likeliest."""
    docs, target = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score",
                                         F.col("rank").cast("long").alias("rank"))
