"""Removal of passages that occur more than once in a corpus.

A window is a run of consecutive words of one document (35 by default). A word goes if a window
that covers it starts at some other place too, in the same or in another document.

Sending every window to be counted would multiply the corpus by the window's length. Instead each
window is represented by its minimiser, the word group within it that hashes lowest. Neighbouring
windows mostly share it, and such a run of windows travels as one packed string to the bucket of
its minimiser. Equal windows have equal minimisers, so they meet in one bucket, and sorting the
windows there counts them exactly.

Four things keep this small and even:

* A window can only repeat if its minimiser does. Minimisers are counted first, and only runs with
  a repeated one are packed and sent.
* Equal packed strings are counted before they travel, so of thousands of copies of a document
  each task sends one.
* Word groups that a large share of the corpus has, such as those of a notice on every page, rank
  last as minimisers. Windows at the edges of such a passage go to other buckets by what else they
  hold.
* Buckets that would still be large are split: their windows travel one by one, each to a bucket of
  its own hash. Equal windows still meet, and no task gets a large bucket whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.llm.tables import read_table
from mdrecon.llm.words import Words, groups, hash_words, mix

WINDOW_WORDS = 35
#: Words of the groups that serve as minimisers.
GROUP_WORDS = 8
#: A word group that makes up this share of all word groups is frequent. There can't be more than
#: 1 / FREQUENT of them, which bounds what is broadcast.
FREQUENT = 1e-4
#: Runs of windows in a bucket, above which it is split.
LARGE_BUCKET = 10_000
_LAST = np.uint64(1 << 63)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _word_groups(words: Words) -> np.ndarray:
    """Hash of the word group that begins at each word, below 2**63."""
    n = max(len(words.hashes) - GROUP_WORDS + 1, 0)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(GROUP_WORDS):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words.hashes[k:n + k]
    return mix(out) >> np.uint64(1)


def _frequent_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates for frequent groups, and under group -1 the number of groups seen."""
    for batch in batches:
        found = [_word_groups(hash_words(texts)) for texts in groups(_texts(batch))]
        found = np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)
        values, counts = np.unique(found, return_counts=True)
        often = counts >= max(FREQUENT * len(found), 20)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(values[often].astype(np.int64), -1)),
             pa.array(np.append(counts[often], len(found)))], names=["word_group", "n"])


def frequent_groups(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the frequent word groups. What is frequent overall is frequent in some
    part of the corpus, so each task reports only its own frequent ones."""
    counts = (docs.select("text").mapInArrow(_frequent_in, "word_group long, n long")
              .groupBy("word_group").agg(F.sum("n").alias("n")))
    total = counts.where("word_group = -1").select(F.col("n").alias("total"))
    rows = counts.crossJoin(F.broadcast(total)).where(
        (F.col("word_group") >= 0) & (F.col("n") >= F.col("total") * FREQUENT)).collect()
    return np.sort(np.array([r["word_group"] for r in rows], dtype=np.uint64))


def _runs(words: Words, window: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows that share a minimiser: text index, first word, number of
    windows, minimiser, and whether the minimiser occurs twice in the run."""
    ranks = _word_groups(words)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, ranks), len(frequent) - 1)
        ranks = np.where(frequent[at] == ranks, ranks | _LAST, ranks)
    span = window - GROUP_WORDS + 1  # word groups in a window
    n = len(words.hashes) - window + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    least, reach = ranks, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:len(least) - step], least[step:])
        reach += step
    least, owner = least[:n], words.texts()
    inside = owner[:n] == owner[window - 1:]
    change = np.flatnonzero((least[1:] != least[:-1]) | (owner[1:n] != owner[:n - 1])
                            | (inside[1:] != inside[:-1])) + 1
    starts = np.concatenate([[0], change])
    lengths = np.diff(np.append(starts, n))
    starts, lengths = starts[inside[starts]], lengths[inside[starts]]
    minimisers = least[starts]
    within = np.arange(span)
    first = (ranks[starts[:, None] + within] == minimisers[:, None]).argmax(axis=1)
    ends = starts + lengths - 1
    last = (ranks[ends[:, None] + within[::-1]] == minimisers[:, None]).argmax(axis=1)
    again = starts + first != ends + span - 1 - last
    return owner[starts], starts - words.first[owner[starts]], lengths, minimisers, again


def _minimisers(window: int, frequent, count_only: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in groups(_texts(batch)):
                owner, first, length, minimiser, again = _runs(hash_words(texts), window,
                                                               frequent.value)
                minimiser = minimiser.view(np.int64)
                if count_only:
                    values, which = np.unique(minimiser, return_inverse=True)
                    counts = np.bincount(which, 1 + again, len(values)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)],
                                                     names=["minimiser", "n"])
                else:
                    rows = pa.array(owner + at)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key").take(rows), batch.column("check").take(rows),
                         pa.array(first.astype(np.int32)), pa.array(length.astype(np.int32)),
                         pa.array(minimiser)],
                        names=["key", "check", "first", "length", "minimiser"])
                at += len(texts)

    return run


def _packed(batch: pa.RecordBatch, window: int) -> Iterator[tuple[int, int, int, bytes]]:
    """``(row, first word, bucket, string)`` of each run of windows, with its words as one string.
    A run without a minimiser is of a large bucket: each of its windows goes by its own hash."""
    for row, (text, runs) in enumerate(zip(_texts(batch), batch.column("runs").to_pylist(),
                                           strict=True)):
        words = text.split()
        for r in runs:
            first, end = r["first"], r["first"] + r["length"]
            if r["minimiser"] is not None:
                yield row, first, r["minimiser"], b" ".join(words[first:end + window - 1])
                continue
            for at in range(first, end):
                string = b" ".join(words[at:at + window])
                yield row, at, _print(string), string


def _strings(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct strings of a batch and how often they occur."""
        for batch in batches:
            counts = Counter((m, string) for _, _, m, string in _packed(batch, window))
            yield pa.RecordBatch.from_arrays(
                [pa.array([m for m, _ in counts], pa.int64()),
                 pa.array([s for _, s in counts], pa.binary()),
                 pa.array(list(counts.values()), pa.int64())], names=["minimiser", "packed", "n"])

    return run


def _occurrences(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Where the strings occur, each named by its hash."""
        for batch in batches:
            found = [(row, first, m, _print(s)) for row, first, m, s in _packed(batch, window)]
            rows, first, minimisers, prints = list(zip(*found, strict=True)) or [[]] * 4
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(rows), batch.column("check").take(rows),
                 pa.array(first, pa.int32()), pa.array(minimisers, pa.int64()),
                 pa.array(prints, pa.int64())],
                names=["key", "check", "first", "minimiser", "print"])

    return run


def _print(string: bytes) -> int:
    return xxhash.xxh64_intdigest(string) - (1 << 63)


def repeated_windows(packed: list[bytes], counts: list[int], window: int) -> list[list[int]]:
    """For each packed string of a bucket, the places of the windows that occur again, given how
    often each string occurs. Windows are sorted, so that equal ones lie side by side."""
    found = []
    for k, string in enumerate(packed):
        ends = np.flatnonzero(np.frombuffer(string + b" ", dtype=np.uint8) == 32).tolist()
        starts = [0, *(e + 1 for e in ends)]
        found += [(string[starts[i]:ends[i + window - 1]], k, i)
                  for i in range(len(ends) - window + 1)]
    found.sort()
    out: list[list[int]] = [[] for _ in packed]
    for i, (text, k, place) in enumerate(found):
        if (counts[k] > 1 or i and found[i - 1][0] == text
                or i + 1 < len(found) and found[i + 1][0] == text):
            out[k].append(place)
    return out


def _count_buckets(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by minimiser; each one's strings are a bucket."""
        def counted(minimiser: int, strings: Counter) -> pa.RecordBatch:
            places = repeated_windows(list(strings), list(strings.values()), window)
            found = [(minimiser, _print(s), p) for s, p in zip(strings, places, strict=True) if p]
            columns = list(zip(*found, strict=True)) or [[]] * 3
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32())]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["minimiser", "print", "places"])

        now, strings = None, Counter()
        for batch in batches:
            for minimiser, string, n in zip(*(batch.column(c).to_pylist() for c in
                                              ("minimiser", "packed", "n")), strict=True):
                if minimiser != now:
                    if strings:
                        yield counted(now, strings)
                    now, strings = minimiser, Counter()
                strings[string] += n
        if strings:
            yield counted(now, strings)

    return run


def _keep_words(window: int, keep: dict[str, str]):
    """``keep`` maps the names of the columns to return to those they have on the way."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop the words that repeated windows cover."""
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, runs in zip(_texts(batch), batch.column("repeats").to_pylist(), strict=True):
                words = text.split()
                starts = [r["first"] + p for r in runs or () for p in r["places"]]
                if starts:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, np.array(starts) + window, -1)
                    stay = np.cumsum(edges[:-1]) == 0
                    left = [words[i] for i in np.flatnonzero(stay)]
                else:
                    left = words
                sizes.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep.values()), pa.array(sizes, type=pa.int64()),
                 pa.array(removed, type=pa.int64()), pa.array(kept, type=pa.binary()).cast(
                    pa.string())],
                names=[*keep, "n_words", "n_removed", "kept_text"])

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS,
                   keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of each document with ``n_words``, ``n_removed`` and ``kept_text``: its
    words, how many of them lie in windows that start elsewhere too, and the other words joined by
    one space. ``docs`` needs ``doc_id`` and ``text``.

    Words are what ASCII white space parts; they are compared unchanged. A null text has no
    words. Ids may be null or repeat; rows that are equal throughout count as copies.
    """
    if window < GROUP_WORDS:
        raise ValueError(f"a window needs at least {GROUP_WORDS} words")
    spark = docs.sparkSession
    # kept columns get names of their own, so that none can clash with those used here
    names = {c: "text" if c == "text" else f"kept_{k}" for k, c in enumerate(keep)}
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"),
                        F.xxhash64("text", "doc_id").alias("check"), "text",
                        *(F.col(c).alias(n) for c, n in names.items() if c != "text"))
    frequent = spark.sparkContext.broadcast(frequent_groups(docs))
    again = (docs.select("text")
             .mapInArrow(_minimisers(window, frequent, True), "minimiser long, n long")
             .groupBy("minimiser").agg(F.sum("n").alias("n")).where("n > 1")
             .select("minimiser", (F.col("n") > LARGE_BUCKET).alias("large")))
    # sets, since rows that are equal throughout share a key: each has the runs of one of them
    runs = (keyed.select("key", "check", "text")
            .mapInArrow(_minimisers(window, frequent, False),
                        "key long, check long, first int, length int, minimiser long")
            .join(again, "minimiser")
            .withColumn("minimiser", F.when(~F.col("large"), F.col("minimiser")))
            .groupBy("key", "check")
            .agg(F.collect_set(F.struct("first", "length", "minimiser")).alias("runs")))
    # the next steps read all columns, so that one shuffle of the texts serves them and the last
    repeating = keyed.join(runs, ["key", "check"])
    buckets = (repeating.mapInArrow(_strings(window), "minimiser long, packed binary, n long")
               .repartition("minimiser").sortWithinPartitions("minimiser"))
    places = buckets.mapInArrow(_count_buckets(window),
                                "minimiser long, print long, places array<int>")
    repeats = (repeating.mapInArrow(_occurrences(window),
                                    "key long, check long, first int, minimiser long, print long")
               .join(places, ["minimiser", "print"]).groupBy("key", "check")
               .agg(F.collect_set(F.struct("first", "places")).alias("repeats")))
    result = docs.select(*keep).schema
    for name, kind in (("n_words", "long"), ("n_removed", "long"), ("kept_text", "string")):
        result = result.add(name, kind)
    columns = dict.fromkeys([*names.values(), "text", "repeats"])
    return (keyed.join(repeats, ["key", "check"], "left").select(*columns)
            .mapInArrow(_keep_words(window, names), result))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that are left once repeated passages are removed, by digest."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                       F.sha2("kept_text", 256).alias("kept_sha256"))
