"""Periodic runs equal those that comparing at every distance finds."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from made_up import made_up_text
from mdrecon.llm.periods import find_periodic_runs, periodic_runs


def runs_by_comparison(x: list) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(x) // 3 + 1):
        i = 0
        while i + period < len(x):
            j = i
            while j + period < len(x) and x[j] == x[j + period]:
                j += 1
            if j > i and j + period - i >= max(24, 3 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping_words(rng: random.Random) -> list[int]:
    """Made-up word numbers with loops, loops within loops and copied stretches."""
    kinds, out = rng.choice([1, 2, 3, 50]), []
    size = rng.randint(0, 400)
    while len(out) < size:
        part = [rng.randrange(kinds) for _ in range(rng.randint(1, rng.choice([5, 20, 80])))]
        if rng.random() < 0.3:
            part = part[:3] * rng.randint(1, 8) + part
        out += (part * 5)[:rng.randint(1, 5 * len(part))]
        if rng.random() < 0.3:
            at = rng.randrange(len(out))
            out += out[at:at + rng.randint(1, 100)]
    return out


def test_runs_equal_those_of_all_comparisons():
    rng, found = random.Random(3), 0
    for _ in range(600):
        words = looping_words(rng)
        expected = runs_by_comparison(words)
        assert periodic_runs(np.array(words, dtype=np.int64)) == expected
        found += len(expected)
    assert found > 500


def test_runs_never_cross_texts_and_odd_rows_have_defined_results(corpus, odd_texts):
    rng = random.Random(4)
    loop = made_up_text(rng, 40)
    texts = [*odd_texts, "a " * 12, "a " * 12, "a " * 24, f"start {loop} {loop} {loop} {loop[:loop.index(" ")]}",
             "b\tb\n" * 50_000]
    docs = corpus(texts).withColumn("n_words", F.lit("other"))
    rows = {r["doc_id"]: r for r in find_periodic_runs(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts[:-1]):
        words = (text or "").encode().split()
        expected = runs_by_comparison(words) if len(words) < 1000 else []
        assert [tuple(r) for r in rows[k]["runs"]] == expected
        assert rows[k]["n_words"] == len(words)
        if not expected:
            assert rows[k]["collapsed_text"].encode() == b" ".join(words)
    at = len(odd_texts)
    assert [len(rows[at + k]["runs"]) for k in range(5)] == [0, 0, 1, 1, 1]
    assert rows[at + 2]["collapsed_text"] == "a"
    assert rows[at + 3]["collapsed_text"] == f"start {loop}"
    assert tuple(rows[at + 4]["runs"][0]) == (0, 100_000, 1)
    assert find_periodic_runs(docs.limit(0)).count() == 0
