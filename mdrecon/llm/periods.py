"""Periodic runs: stretches of words that repeat the same sequence over and over, and their removal.

A run is a stretch that repeats its first words at least three times (a phrase stuck in a loop, a
table of equal rows) and that can't be extended to either side. Comparing a text with itself at every
possible distance would take quadratic time. Instead a few positions are chosen by the hashes of the
words that follow them, in such a way that equal surroundings choose equal positions. Within a run the
chosen positions repeat with its period, so the distance between two neighbouring positions with equal
surroundings proposes it. The proposal is then checked, and extended, word by word.

This is done once for each scale: chosen positions ``scale / 2`` apart find the periods above ``scale``
and up to twice that. Periods too short for the smallest scale are found by comparing each word with
the one so many words before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mdrecon.llm.words import groups, mix

#: Least number of words in a run, and how often it holds its period at least.
MIN_WORDS = 24
MIN_PERIODS = 3
#: The longest period found by direct comparison, and the first scale.
SHORT_PERIOD = 8
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of sequences, each made of two shorter ones."""
    return mix(left * _BASE + right)


def _equal_from(codes: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words on from ``at`` (or back, with step -1) equal those a period later. Looks at
    twice as many words each time, so the cost is that of the stretch found."""
    found, size = 0, 64
    while True:
        if step > 0:
            a = codes[at + found:at + found + size]
            b = codes[at + found + period:at + found + period + size]
            a = a[:len(b)]
        else:
            low = max(at - found - size + 1, 0)
            a = codes[low:at - found + 1][::-1]
            b = codes[low + period:at - found + 1 + period][::-1]
        differs = a != b
        if differs.any():
            return found + int(differs.argmax())
        found += len(a)
        if len(a) < size:
            return found
        size *= 2


def _short_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs with periods of up to ``SHORT_PERIOD`` words."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(SHORT_PERIOD, len(codes) - 1) + 1):
        differs = np.flatnonzero(codes[period:] != codes[:-period])
        edges = np.concatenate([[-1], differs, [len(codes) - period]])
        equal = np.diff(edges) - 1
        for k in np.flatnonzero(equal + period >= max(MIN_WORDS, MIN_PERIODS * period)):
            start = int(edges[k]) + 1
            # a run also repeats at multiples of its period; the smallest came first
            found.setdefault((start, int(equal[k]) + period), period)
    return [(start, length, period) for (start, length), period in found.items()]


def _chosen(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Positions whose hash is the lowest of those up to ``reach`` (a power of two) after them or
    before them. Every ``reach`` neighbouring positions hold a chosen one, and whether a position is
    chosen depends only on the hashes from it to ``reach`` after it."""
    least, width = hashes, 1
    while width < reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    n = len(hashes) - reach
    least = np.minimum(least[:n], hashes[reach:])
    return np.flatnonzero((least == hashes[:n]) | (least == hashes[reach:]))


def _proposals(context: np.ndarray, places: np.ndarray, above: int, upto: int
               ) -> list[tuple[int, int]]:
    """``(period, place)`` of places whose context next occurs at a distance in the given range."""
    order = np.argsort(context, kind="stable")
    same = context[order[1:]] == context[order[:-1]]
    first, second = places[order[:-1]][same], places[order[1:]][same]
    distance = second - first
    fits = (distance > above) & (distance <= upto)
    return sorted(zip(distance[fits].tolist(), first[fits].tolist(), strict=True))


def periodic_runs(codes: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers, sorted. ``longest`` is
    the length of the longest text in it, if it holds several."""
    runs = _short_runs(codes)
    longest = len(codes) if longest is None else longest
    if longest <= MIN_PERIODS * SHORT_PERIOD:
        return sorted(runs)
    scale = SHORT_PERIOD
    half = mix(codes.astype(np.uint64) + np.uint64(1))  # hashes of ``scale / 2`` words each
    for width in (1, 2):
        half = _join(half[:-width], half[width:])
    while longest > MIN_PERIODS * scale:
        step = scale // 2
        whole = _join(half[:-step], half[step:])
        places = _chosen(half, step)
        # a context must be as long as the period, or it could occur twice within one
        for above, upto, rest in ((scale, scale + step, half), (scale + step, 2 * scale, whole)):
            inside = places[places < len(rest) - scale]
            context = _join(whole[inside], rest[inside + scale])
            known = (-1, -1)  # the last period, and where it stopped
            for period, place in _proposals(context, inside, above, upto):
                if known[0] == period and place < known[1]:
                    continue
                ahead = _equal_from(codes, place, period, 1)
                back = _equal_from(codes, place - 1, period, -1) if place else 0
                known = (period, place + ahead)
                length = back + ahead + period
                if length >= max(MIN_WORDS, MIN_PERIODS * period):
                    runs.append((place - back, length, period))
        half, scale = whole, 2 * scale
    return sorted(runs)


def _numbered_words(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of each text, and all texts as one sequence of word numbers in which a number of its
    own ends each text. Also where each text begins."""
    words = [t.split() for t in texts]
    begins = np.cumsum([0, *(len(w) + 1 for w in words)])
    coded = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode()
    inside = np.ones(begins[-1], dtype=bool)
    inside[begins[1:] - 1] = False
    codes = np.empty(begins[-1], dtype=np.int64)
    codes[inside] = coded.indices.to_numpy()
    codes[~inside] = len(coded.dictionary) + np.arange(len(texts))
    return words, codes, begins


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``n_words``, ``runs`` and ``collapsed_text`` to the batches."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()),
                               ("period", pa.int64())]))
    for batch in batches:
        sizes, found, left = [], [], []
        texts = [t or b"" for t in batch.column("source_text").cast(pa.binary()).to_pylist()]
        for group in groups(texts):
            words, codes, begins = _numbered_words(group)
            runs: list[list] = [[] for _ in group]
            runs_at = periodic_runs(codes, max(map(len, words)))
            owners = np.searchsorted(begins, [start for start, _, _ in runs_at], side="right") - 1
            for (start, length, period), k in zip(runs_at, owners.tolist(), strict=True):
                runs[k].append({"start": start - int(begins[k]), "length": length, "period": period})
            for text, own in zip(words, runs, strict=True):
                sizes.append(len(text))
                if own:
                    stay = np.ones(len(text), dtype=bool)
                    for r in own:
                        stay[r["start"] + r["period"]:r["start"] + r["length"]] = False
                    text = [text[i] for i in np.flatnonzero(stay)]
                left.append(b" ".join(text))
            found += runs
        columns = [c for name, c in zip(batch.schema.names, batch.columns, strict=True)
                   if name != "source_text"]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(sizes, pa.int64()), pa.array(found, kind),
             pa.array(left, pa.binary()).cast(pa.string())],
            names=[*(n for n in batch.schema.names if n != "source_text"),
                   "n_words", "runs", "collapsed_text"])


def find_periodic_runs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)
                       ) -> DataFrame:
    """The columns ``keep`` of each document with ``n_words``, ``runs`` and ``collapsed_text``.

    Words are what ASCII white space parts, numbered from 0 and compared unchanged. ``runs`` lists
    ``(start, length, period)`` of every stretch of at least 24 words that repeats its first
    ``period`` words three times or more, in order of ``start``, then ``period``; ``period`` is the
    smallest one. ``collapsed_text`` keeps only the first period of each run, its words joined by one
    space. A null or empty text has no words, no runs and an empty collapsed text. Repeated rows each
    count; no documents give an empty result. Columns not in ``keep`` are ignored, whatever their
    names; a kept one may not be called like a result.
    """
    slim = docs.select(*keep, F.col(text).alias("source_text"))
    added = StructType.fromDDL("n_words long, runs array<struct<start: long, length: long, "
                               "period: long>>, collapsed_text string")
    result = StructType([*docs.select(*keep).schema.fields, *added.fields])
    return slim.mapInArrow(_find, result)
