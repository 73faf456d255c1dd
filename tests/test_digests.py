"""Comparison by digests of key ranges, against counting all rows, on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from mdrecon.operators import digests

SCHEMA = "k string, n long, v double"


def differences(spark, left, right, **options):
    frames = [spark.createDataFrame(rows, SCHEMA).repartition(3) for rows in (left, right)]
    rows = digests.copy_differences(frames[0], frames[1].select("v", "k", "n"), ["k"], **options).collect()
    assert len({tuple(r)[:3] for r in rows}) == len(rows)
    return {tuple(r)[:3]: tuple(r)[3:] for r in rows}


@pytest.mark.parametrize("broadcast", [True, False])
def test_differences_equal_those_of_all_rows(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(digests, "BROADCAST_RANGES", 0)
    rng = random.Random(3)
    left = [(rng.choice(["hot", None, f"k{k}"]), rng.choice([None, k % 5]), rng.choice([None, 0.5, 2.0]))
            for k in range(3000)]
    right = list(left)
    right[7] = ("k7", None, 1.0)
    right[8] = (*right[8][:2], 99.0)
    right += [left[20], left[20], ("new", None, None)]
    del right[100]
    ours, theirs = Counter(left), Counter(right)
    expected = {r: (ours[r], theirs[r]) for r in ours | theirs if ours[r] != theirs[r]}
    assert differences(spark, left, right) == expected and expected


def test_a_null_that_moves_to_another_column_is_a_difference(spark):
    df = spark.createDataFrame([("a", None, "x"), ("b", "x", None)], "k string, p string, q string")
    swapped = df.selectExpr("k", "q as p", "p as q")
    assert digests.copy_differences(df, swapped, ["k"]).count() == 4


def test_only_ranges_that_differ_are_compared_row_by_row(spark):
    rows = [(f"k{k}", k, 0.0) for k in range(5000)]
    changed = [(k, n, 1.0 if n in (11, 2222) else v) for k, n, v in rows]
    left, right = (spark.createDataFrame(r, SCHEMA) for r in (rows, changed))
    both = left.selectExpr("*", "1 as _side").union(right.selectExpr("*", "-1 as _side"))
    ranges = digests.differing_ranges(both, ["k"], left.columns)
    assert ranges[1:] == (digests.LEVELS[-1], 2)
    assert {r["n"] for r in digests._within(both, ranges, ["k"]).collect()} == {11, 2222}


def test_equal_and_empty_copies_have_no_difference(spark):
    rows = [("a", 1, None), ("a", 1, None), (None, None, None)]
    assert differences(spark, rows, rows[::-1]) == {}
    assert differences(spark, [], []) == {}
    assert differences(spark, [], rows) == {rows[0]: (0, 2), rows[2]: (0, 1)}
