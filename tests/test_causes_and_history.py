"""Similar word sets, failure patterns, stored history and shifts of distributions, on small rows made
up for the tests and against slow versions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mdrecon.functions.text import words_of
from mdrecon.operators import patterns, similarity
from mdrecon.operators.sketches import distribution_shifts
from mdrecon.plans import customers, history
from mdrecon.plans.extracts import source_latest_snapshot
from mdrecon.sources.tables import MigrationTables
from mdrecon.streaming import watch
from test_streaming import land_waves


@pytest.mark.parametrize("least", [0.34, 0.5, 0.8, 1.0])
def test_best_matches_equal_those_of_all_pairs(spark, least):
    rng = random.Random(int(least * 100))

    def side(name: str) -> dict[str, set]:
        # few words are common and many rare, as in real texts
        return {f"{name}{k}": {f"w{int(rng.paretovariate(0.7)) % 40}" for _ in range(rng.randint(1, 7))}
                for k in range(120)}

    left, right = side("a"), side("b")
    expected = {}
    for a, x in left.items():
        found = [(len(x & y) / len(x | y), b) for b, y in right.items()]
        best = max(s for s, _ in found)
        if best >= least:
            ties = [b for s, b in found if s == best]
            expected[a] = (min(ties), best, len(ties))
    frames = [spark.createDataFrame([(k, " ".join(sorted(w))) for k, w in s.items()], "id string, set string")
              for s in (left, right)]
    rows = similarity.best_matches(*frames, "id", least).collect()
    assert {r["id"]: tuple(r)[1:] for r in rows} == expected and expected


def test_words_ignore_unicode_form_case_and_kind_of_white_space(spark):
    rows = [("Öl　FILTER  öl",), ("Öl filter" + " " * 40 + "beyond",), ("",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(words_of("t", 40).alias("w"))
    assert [r["w"] for r in df.collect()] == [["öl", "filter", "öl"], ["öl", "filter"], [], None]


def test_failure_patterns_equal_counts_of_every_combination(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(3000):
        row = [rng.choice(["x", "y", "", None]), rng.choice("pqrs"), rng.randrange(200)]
        rows.append((*row, row[0] == "x" and row[1] == "p" or rng.random() < 0.02))
    df = spark.createDataFrame(rows, "a string, b string, c long, bad boolean")
    total, failed = Counter(), Counter()
    for a, b, c, bad in rows:
        items = [f"{n}={v}" for n, v in zip("abc", (a, b, c), strict=True) if v is not None]
        for size in range(1, 4):
            for part in combinations(items, size):
                total[part] += 1
                failed[part] += bad
    whole = sum(r[3] for r in rows)
    expected = {p: (total[p], n) for p, n in failed.items() if n and 100 * n >= whole}
    got = {tuple(r["pattern"]): r for r in patterns.failure_patterns(df, ["a", "b", "c"], "bad").collect()}
    assert {p: (r["total_rows"], r["failed_rows"]) for p, r in got.items()} == expected
    planted = got["a=x", "b=p"]
    assert planted["lift"] == pytest.approx(planted["failed_rows"] / planted["total_rows"]
                                            / (whole / len(rows)))
    assert patterns.failure_patterns(df.where("not bad"), ["a"], "bad").count() == 0


def test_history_grows_wave_by_wave_to_the_same_table(spark, sf_small, tmp_path):
    src = MigrationTables(spark, sf_small).src_mara
    folder = str(tmp_path / "history")
    history.extend_stored_history(spark, folder, src.where("batch_id <= 2"), first=True)
    for low, high in ((2, 5), (5, 6), (6, 24)):
        wave = src.where(F.col("batch_id").between(low + 1, high))
        history.extend_stored_history(spark, folder, wave)
    history.extend_stored_history(spark, folder, wave)  # again, as after a failure
    stepwise = history.read_history(spark, folder)
    once = history.material_history(spark, sf_small)
    assert sorted(map(tuple, stepwise.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    current = once.where("to_batch is null").select("matnr", *history.MARA_FIELDS)
    latest = source_latest_snapshot(spark, sf_small).select(current.columns)
    assert current.exceptAll(latest).count() == latest.exceptAll(current).count() == 0


def test_history_of_empty_extracts_is_empty(spark, sf_small, tmp_path):
    src = spark.read.parquet(f"{sf_small}/src_mara.parquet").limit(0)
    src.write.parquet(f"{tmp_path}/src_mara.parquet")
    assert history.material_history(spark, str(tmp_path)).count() == 0


def test_watching_streams_resume_after_a_stop(spark, sf_small, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land_waves(sf_small, landing, [3, 9, 24, 1])  # waves need not arrive in order
    watch.run_weight_changes(spark, landing, f"{out}/weights")
    texts = f"{sf_small}/src_makt.parquet"
    watch.run_undescribed_deliveries(spark, landing, texts, f"{out}/texts")
    land_waves(sf_small, landing, [w for w in range(1, 25) if w not in (1, 3, 9, 24)])
    for _ in range(2):
        changes = watch.run_weight_changes(spark, landing, f"{out}/weights", 5)
        lonely = watch.run_undescribed_deliveries(spark, landing, texts, f"{out}/texts")
        for got, job in ((changes, watch.weight_change_events), (lonely, watch.undescribed_deliveries)):
            assert sorted(map(tuple, got.collect()), key=repr) == sorted(
                map(tuple, job(spark, sf_small).collect()), key=repr)


def test_merged_customers_fill_gaps_and_keep_every_number(spark):
    kna1 = spark.createDataFrame(
        [("2", None, "DE", "Ulm"), ("1", " ", "DE", None), ("1", " ", "DE", None), ("3", "Abc", "AT", "Linz"),
         (None, "x", "DE", "Ulm"), ("9", None, "", None)], "kunnr string, name1 string, land1 string, ort01 string")
    clusters = spark.createDataFrame([(k, "1") for k in "123"], "kunnr string, cluster_id string")
    rows = customers.merged_customers(kna1, clusters).orderBy("kunnr").collect()
    assert list(map(tuple, rows)) == [("1", "Abc", "DE", "Ulm", ["1", "2", "3"]), ("9", None, None, None, ["9"])]


def test_shifts_are_within_their_error(spark):
    rng = np.random.default_rng(5)
    waves = [rng.lognormal(1, 1, 20_000), rng.lognormal(1, 1, 9_000), rng.lognormal(1, 1, 30_000) * 1000,
             np.repeat([5.0, 7.0], [700, 300]), np.repeat([5.0, 7.0], [400, 600])]
    df = spark.createDataFrame([(2 * k, float(v)) for k, w in enumerate(waves) for v in w],
                               "wave int, v double")
    got = {r["wave"]: r for r in distribution_shifts(df, "wave", "v").collect()}
    assert sorted(got) == [2, 4, 6, 8]
    for k in range(1, len(waves)):
        x, y = np.sort(waves[k - 1]), np.sort(waves[k])
        at = np.concatenate([x, y])
        exact = np.abs(np.searchsorted(x, at, "right") / len(x) - np.searchsorted(y, at, "right") / len(y)).max()
        assert got[2 * k]["previous"] == 2 * k - 2 and got[2 * k]["count"] == len(y)
        assert abs(got[2 * k]["shift"] - exact) < 0.01
