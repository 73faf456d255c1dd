"""The learned weight expectation finds weights shifted by large factors in held-out rows
and leaves ordinary weights alone."""

from __future__ import annotations

import random

from mdrecon.operators.weights import lower_medians
from mdrecon.plans.weights import expected_weights


def test_lower_medians_are_exact(spark):
    rng = random.Random(3)
    groups = {g: [rng.choice([0.0, 0.5, 2.0, rng.expovariate(0.1), 1e300, float("inf")])
                  for _ in range(n)] for g, n in (("a", 1), ("b", 2), ("c", 101), ("d", 400))}
    df = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs],
                               "g string, x double")
    got = {r.g: (r._n, r.m) for r in lower_medians(df, ["g"], "x", "m").collect()}
    assert got == {g: (len(xs), sorted(xs)[(len(xs) + 1) // 2 - 1]) for g, xs in groups.items()}


def test_flags_shifted_weights_and_keeps_normal_ones(spark):
    rng = random.Random(7)
    groups = {("FERT", "00100", "EA"): 2.0, ("ROH", "00200", "KG"): 50.0,
              ("HALB", "00300", "PC"): 0.4}
    train = [(t, g, u, base * rng.uniform(0.7, 1.3))
             for (t, g, u), base in groups.items() for _ in range(60)]
    score, shifted = [], set()
    for i in range(300):
        (t, g, u), base = rng.choice(list(groups.items()))
        weight = base * rng.uniform(0.7, 1.3)
        if i % 10 == 0:
            weight *= rng.choice([1000.0, 0.001])
            shifted.add(str(i))
        score.append((str(i), t, g, u, weight))
    # an unseen group falls back to the material type, then to all materials
    score.append(("new", "DIEN", "99999", "H", 3.0))
    train_df = spark.createDataFrame(train, "mtart string, matkl string, meins string, "
                                            "weight double")
    score_df = spark.createDataFrame(score, "matnr string, mtart string, matkl string, "
                                            "meins string, ntgew double")
    rows = {r.matnr: r for r in expected_weights(train_df, score_df).collect()}
    assert len(rows) == len(score)
    flagged = {m for m, r in rows.items() if r.implausible}
    assert shifted <= flagged
    assert len(flagged - shifted) <= 3
    assert rows["new"].model_level == 4
    assert all(r.model_level == 1 for m, r in rows.items() if m != "new")
