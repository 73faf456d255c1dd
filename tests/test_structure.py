"""Keys, references and dependent columns equal what trying every column set finds, on rows made up for
the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mdrecon.operators import constraints as C
from mdrecon.plans import structure

SCHEMA = "a string, b string, c string, d string, e double"


def made_up_rows(seed: int, n: int = 600) -> list[tuple]:
    """``c`` follows from ``a`` and ``b`` and ``d`` from ``b``, each with a few exceptions; ``a, e`` is
    almost a key."""
    rng, rows = random.Random(seed), []
    for k in range(n):
        a, b = rng.choice(["x", "y", "z", None, " "][:3 + seed % 3]), rng.choice("pqrstu")
        c = f"{a}{b}" if rng.random() > 0.05 else rng.choice(["xp", None])
        rows.append((a, b, c, b.upper() if rng.random() > 0.03 else None, float(k // 3) or None))
    return rows + rows[:3]


def slow_keys(rows: list[tuple]) -> list[tuple]:
    found: list[tuple] = []
    for size in range(1, 6):
        for s in combinations(range(5), size):
            surplus = len(rows) - len({tuple(r[i] for i in s) for r in rows})
            if not any(set(k) <= set(s) for k, *_ in found) and surplus * 100 <= len(rows):
                found.append((s, len(rows), surplus))
    return [(tuple("abcde"[i] for i in s), *counts) for s, *counts in found]


def slow_dependencies(rows: list[tuple]) -> tuple[list, Counter]:
    rules, broken = [], Counter()
    for size in range(1, 4):
        for of in combinations(range(4), size):
            for b in set(range(4)) - set(of):
                if any(set(small) <= set(of) and b == other for small, other in rules):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    values = tuple(r[i] for i in of)
                    if all(v and v.strip(" ") for v in values):
                        groups[values][r[b]] += 1
                groups = {v: c for v, c in groups.items() if c.total() > 1}
                tested = sum(c.total() for c in groups.values())
                if 2 * tested < len(rows) or 10 * (tested - sum(
                        max(c.values()) for c in groups.values())) > tested:
                    continue
                rules.append((of, b))
                for values, c in groups.items():
                    usual = min(c, key=lambda v: (-c[v], v is None, v or ""))
                    broken.update({("abcd"[b], values, v, usual, n): 1 for v, n in c.items() if v != usual})
    return sorted((tuple("abcd"[i] for i in of), "abcd"[b]) for of, b in rules), broken


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_rules_equal_those_of_all_column_sets(spark, seed):
    rows = made_up_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3).cache()
    assert sorted(C.find_keys(df)) == sorted(slow_keys(rows))
    rules, broken = slow_dependencies(rows)
    assert C.find_dependencies(df) == rules and rules
    got = C.dependency_violations(df, rules).collect()
    assert Counter((r["dependent"], tuple(r["determinant_values"]), r["found_value"], r["usual_value"],
                    r["row_count"]) for r in got) == broken


def test_columns_of_distinct_values_are_not_counted(spark, monkeypatch):
    counted, count = [], C._value_groups
    monkeypatch.setattr(C, "_value_groups", lambda df, rules: counted.extend(rules) or count(df, rules))
    df = spark.range(2000).selectExpr("string(id) AS key", "string(id % 7) AS a", "string(id % 7 % 3) AS b")
    assert C.find_dependencies(df) == [(("a",), "b")]
    assert counted and not any("key" in (*of, b) for of, b in counted)


def test_references_need_nearly_all_values(spark):
    parents = spark.createDataFrame([(f"k{i}", None) for i in range(50)], "id string, note string")
    children = spark.createDataFrame([(f"k{i % 50}", f"k{i % 51}") for i in range(99)] + [(None, "k1")],
                                     "good string, bad string")
    found = C.find_references({"p": parents, "c": children}, [("p", "id")])
    assert found == [("c", "good", "p", "id", 100, 1), ("c", "bad", "p", "id", 100, 1)]
    assert C.find_references({"p": parents, "c": children.limit(0)}, [("p", "id")]) == []


def test_no_task_counts_more_values_for_longer_tables(spark, monkeypatch):
    monkeypatch.setattr(C, "TASK_VALUES", 500)
    dealt, repartition = [], type(spark.range(1)).repartition

    def watched(df, *by):
        dealt.append(max(r["count"] for r in repartition(df, *by).groupBy(F.spark_partition_id()).count().collect()))
        return repartition(df, *by)

    monkeypatch.setattr(type(spark.range(1)), "repartition", watched)
    parents = spark.range(4000).selectExpr("string(id) AS id", "IF(id % 2 = 0, 0D, -0D) AS zero")
    children = spark.range(4000).selectExpr("string(id) AS of", "'often' AS note")
    assert C.find_keys(parents) == [(("id",), 4000, 0)]
    assert C.find_references({"p": parents, "c": children}, [("p", "id")]) == [("c", "of", "p", "id", 4000, 0)]
    assert len(dealt) == 4 and max(dealt) < 1000


def test_negative_zero_is_zero_in_keys(spark):
    df = spark.range(100).selectExpr("IF(id < 2, IF(id = 0, 0D, -0D), double(id)) AS a")
    assert C.find_keys(df) == [(("a",), 100, 1)]


def test_jobs_take_odd_tables(spark, odd_dir):
    found = structure.infer_keys_and_references(spark, odd_dir).collect()
    assert all(99 <= r["pass_rate_pct"] <= 100 for r in found) and found
    cities = structure.column_dependency_violations(spark, odd_dir).where("dependent = 'land1'")
    assert cities.where("determinant = array('ort01')").count() == cities.count() > 0
