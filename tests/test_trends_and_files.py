"""The wave trend against suites run on each state, and extract files read back exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mdrecon.operators.checks import CHECK_COLUMNS, run_checks
from mdrecon.plans import suite, trends
from mdrecon.plans.files import reconcile_files
from mdrecon.plans.presets import PRESET_CHECKS
from mdrecon.sources.files import read_source_csv, write_source_csv
from mdrecon.sources.sinks import refresh_table
from mdrecon.sources.tables import KNA1, TARGET_SPECS, MigrationTables


def _state(tables: MigrationTables, n: int) -> dict:
    """The rows of the first n waves, and the target rows those waves supply."""
    state = dict(tables.as_dict())
    for name, source, key in (("mara", "src_mara", "matnr"), ("makt", "src_mara", "matnr"),
                              ("marc", "src_mara", "matnr"), ("kna1", "src_kna1", "kunnr")):
        later = state[source].groupBy(key).agg(F.min("batch_id").alias("w")).where(F.col("w") > n)
        state[name] = state[name].join(later, key, "left_anti")
    return state | {s: state[s].where(F.col("batch_id") <= n) for s in ("src_mara", "src_kna1")}


def test_trend_equals_the_suite_run_on_each_state(spark, odd_dir):
    tables = MigrationTables(spark, odd_dir)
    trend = trends.wave_quality_trend(spark, odd_dir).collect()
    waves = sorted({r["up_to_wave"] for r in trend})
    for n in (waves[0], waves[len(waves) // 2], waves[-1]):
        got = sorted(tuple(r[c] for c in CHECK_COLUMNS) for r in trend if r["up_to_wave"] == n)
        assert got == sorted(map(tuple, run_checks(PRESET_CHECKS, _state(tables, n)).collect()))
    overall = {}
    for r in trend:
        t, f = overall.get(r["up_to_wave"], (0, 0))
        overall[r["up_to_wave"]] = t + r["total_records"], f + r["failed_records"]
    scores = {n: (t - f) / t for n, (t, f) in overall.items()}
    for r in trend:
        n = r["up_to_wave"]
        before = scores.get(max((w for w in waves if w < n), default=None))
        expected = None if before is None else (
            "up" if scores[n] > before else "down" if scores[n] < before else "same")
        assert r["score_change"] == expected


def test_last_wave_gives_the_current_scorecard(spark, sf_small):
    trend = trends.wave_quality_trend(spark, sf_small)
    last = trend.agg(F.max("up_to_wave")).first()[0]
    got = trend.where(F.col("up_to_wave") == last).select(*CHECK_COLUMNS, "pass_rate_pct")
    assert sorted(map(tuple, got.collect())) == sorted(
        map(tuple, suite.check_pass_rates(spark, sf_small).collect()))


def test_targets_are_counted_by_wave_without_joins(spark, sf_small):
    plan = trends.wave_quality_trend(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2  # of source and target weights, by key and by value


def test_csv_text_survives_exactly(spark, scratch):
    # values made up for the test
    rows = [("0001", "8.00", ' lead "q", x\nline2 ', ""), (None, "", "a\\b", "\\"),
            ("a\r\nb", "\r", None, '"'), (None, None, None, None), ("", "", "", ""),
            ('""', "\\N", "NULL", ","), ("\t x", "#c", " ", "é x"), ('x\\"y', '"', "\n", 'a"')]
    df = spark.createDataFrame(rows, "kunnr string, name1 string, land1 string, ort01 string")
    write_source_csv(df, f"{scratch}/kna1")
    back = read_source_csv(spark, f"{scratch}/kna1", KNA1).collect()
    assert sorted(map(repr, map(tuple, back))) == sorted(map(repr, rows))


def test_csv_with_other_columns_is_refused(spark, scratch):
    write_source_csv(spark.createDataFrame([("1", "x")], "kunnr string, land1 string"),
                     f"{scratch}/kna1")
    with pytest.raises(Exception):
        read_source_csv(spark, f"{scratch}/kna1", KNA1).collect()


def test_defects_from_files(spark, scratch):
    # values made up for the test
    source = {"mara": [("0001", "8.00"), ("1", "2"), (None, "1"), ("0001", "9")],
              "makt": [("0001", "EN"), ("0001", "DE")], "marc": [("0001", None)],
              "kna1": [("7", "x")]}
    target = {"mara": [("0001", 8.0)], "makt": [("0001", "EN")], "marc": [("0001", "P1")],
              "kna1": [("7", "x")]}
    second = {"mara": "ntgew", "makt": "spras", "marc": "werks", "kna1": "name1"}
    for name, spec in TARGET_SPECS.items():
        key, other = spec.column_names[0], second[name]
        full = [F.col(c) if c in (key, other) else F.lit(None).cast("string").alias(c)
                for c in spec.column_names]
        kind = "double" if name == "mara" else "string"
        write_source_csv(spark.createDataFrame(source[name], f"{key} string, {other} string")
                         .select(*full), f"{scratch}/source/{name}")
        refresh_table(spark.createDataFrame(target[name], f"{key} string, {other} {kind}")
                      .select(*full), f"{scratch}/target/{name}", "json")
    found = reconcile_files(spark, f"{scratch}/source", f"{scratch}/target").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [
        ("MARA", "missing", "1", None, None, None), ("MARA", "missing", None, None, None, None),
        ("MARA", "mismatch", "0001", None, "9", 8.0),
        ("MAKT", "missing", "0001", "DE", None, None),
        ("MARC", "missing", "0001", None, None, None)]))
