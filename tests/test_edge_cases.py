"""Edge cases of the check rules: NULL and blank handling, lenient numbers, repeated keys,
empty tables, rounding and bands. Each input is built here, expectations worked out by hand."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from mdrecon.functions import as_number, is_valid_iso_date, key_normal_form, pass_rate
from mdrecon.operators import reconcile as R
from mdrecon.operators import scoring
from mdrecon.operators.checks import (
    InDomain,
    MatchesSource,
    NotBlank,
    Positive,
    PresentInTarget,
    References,
    TrimmedLength,
    UniqueKey,
    run_checks,
)
from mdrecon.sources import sinks
from mdrecon.sources.tables import MARA, load_target


def counts(spark, check, tables):
    row = run_checks([check], tables).collect()[0]
    return row.total_records, row.failed_records


def text_frame(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_not_blank_strips_only_spaces(spark):
    df = text_frame(spark, [None, "", "  ", "\t", "x"])
    assert counts(spark, NotBlank("C", "c", "T", "t", column="v"), {"t": df}) == (5, 3)


def test_in_domain_is_exact_and_null_passes(spark):
    df = text_frame(spark, ["E", "e", " E", "", None])
    check = InDomain("V", "c", "T", "t", column="v", values=("E", "F", "X"))
    assert counts(spark, check, {"t": df}) == (5, 3)


def test_positive_fails_null_zero_negative_nan(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (None,), (float("nan"),),
                                (float("inf"),)], "v double")
    assert counts(spark, Positive("V", "c", "T", "t", column="v"), {"t": df}) == (6, 4)


def test_trimmed_length_counts_code_points(spark):
    df = text_frame(spark, ["US", " DE", "99", "USA", "", None, "日本"])
    check = TrimmedLength("V", "c", "T", "t", column="v", length=2)
    assert counts(spark, check, {"t": df}) == (7, 2)


def test_unique_key_groups_nulls_together(spark):
    df = spark.createDataFrame([("1", "E")] * 3 + [(None, "E")] * 2, "a string, b string")
    assert counts(spark, UniqueKey("U", "c", "T", "t", keys=("a", "b")), {"t": df}) == (5, 3)


def test_references_null_and_repeated_parents(spark):
    child = text_frame(spark, ["1", "2", "2", None], "k")
    parent = text_frame(spark, ["1", "1", None], "k")
    check = References("R", "c", "T", "c", keys=("k",), parent="p")
    assert counts(spark, check, {"c": child, "p": parent}) == (4, 3)
    present = PresentInTarget("C", "c", "T", "c", keys=("k",), target="p")
    assert counts(spark, present, {"c": child, "p": parent}) == (4, 3)
    missing = R.missing_in_target(child, parent, ["k"], ["k"])
    assert sorted(missing.collect(), key=repr) == sorted(
        [(None,), ("2",), ("2",)], key=repr)


def _weights(spark, pairs):
    src = spark.createDataFrame([(str(i), s) for i, (s, _) in enumerate(pairs)],
                                "k string, w string")
    tgt = spark.createDataFrame([(str(i), t) for i, (_, t) in enumerate(pairs)],
                                "k string, w double")
    return {"s": src, "t": tgt}


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([("3.20", 3.2), ("12.5kg", 12.5), ("abc", 0.0)], (3, 0)),
        ([("abc", 5.0), ("1,5", 1.5), ("", 1.0)], (3, 3)),
        ([(None, 1.0), ("1", None)], (2, 0)),
        ([("1.250E+01", 12.5), (" 7.25", 7.25), ("-.5", -0.5), ("4.2 KG", 4.2)], (4, 0)),
    ],
)
def test_weight_agreement_reads_numbers_leniently(spark, pairs, expected):
    tables = _weights(spark, pairs)
    check = MatchesSource("C", "c", "T", "s", keys=("k",), target="t", column="w")
    assert counts(spark, check, tables) == expected
    listed = R.weight_differences(tables["s"], tables["t"], ["k"], "w", "w")
    assert listed.count() == expected[1]


def test_repeated_keys_multiply_pairs(spark):
    src = spark.createDataFrame([("1", "1"), ("1", "2")], "k string, w string")
    tgt = spark.createDataFrame([("1", 1.0), ("1", 1.0)], "k string, w double")
    check = MatchesSource("C", "c", "T", "s", keys=("k",), target="t", column="w")
    assert counts(spark, check, {"s": src, "t": tgt}) == (4, 2)
    assert R.weight_differences(src, tgt, ["k"], "w", "w").count() == 2


def test_empty_tables_give_one_row_each(spark):
    empty = spark.createDataFrame([], "k string, v string, w double")
    checks = [
        NotBlank("A", "a", "T", "t", column="v"),
        InDomain("A", "b", "T", "t", column="v", values=("x",)),
        Positive("A", "c", "T", "t", column="w"),
        TrimmedLength("A", "d", "T", "t", column="v", length=2),
        UniqueKey("B", "e", "T", "t", keys=("k",)),
        References("C", "f", "T", "t", keys=("k",), parent="t"),
        PresentInTarget("D", "g", "T", "t", keys=("k",), target="t"),
        MatchesSource("D", "h", "T", "t", keys=("k",), target="t", column="w"),
    ]
    card = run_checks(checks, {"t": empty})
    rows = scoring.check_status(card).collect()
    assert len(rows) == len(checks)
    assert {(r.total_records, r.failed_records, r.pass_rate_pct, r.status) for r in rows} == {
        (0, 0, None, "ok")
    }


def test_rates_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(16, 15), (10000, 1), (8, 1), (0, 0)], "t long, f long")
    got = [r[0] for r in df.select(pass_rate("t", "f")).collect()]
    assert got == [6.3, 100.0, 87.5, None]


def test_dimension_with_no_rows_sorts_first(spark):
    card = spark.createDataFrame(
        [("B", "x", "T", 10, 1), ("A", "y", "T", 0, 0), ("C", "z", "T", 10, 1)],
        "dimension string, check_name string, table_name string, total_records long, "
        "failed_records long",
    )
    dims = [(r.dimension, r.pass_rate_pct) for r in scoring.dimension_scores(card).collect()]
    assert dims == [("A", None), ("B", 90.0), ("C", 90.0)]


def test_overall_rates_the_sums(spark):
    card = spark.createDataFrame(
        [("A", "x", "T", 1, 1), ("B", "y", "T", 9, 0)],
        "dimension string, check_name string, table_name string, total_records long, "
        "failed_records long",
    )
    assert scoring.overall_score(card).collect()[0][0] == 90.0


def test_bands(spark):
    df = spark.createDataFrame([(99.0,), (98.9,), (90.0,), (89.9,), (None,)], "r double")
    bands = [r.band for r in scoring.quality_bands(df, "r").collect()]
    assert bands == ["ok", "warn", "warn", "bad", "bad"]


def test_target_load_turns_nan_and_text_weights_into_null(spark):
    raw = spark.createDataFrame(
        [("1", "abc"), ("2", "NaN"), ("3", "2.5")], "matnr string, ntgew string"
    )
    for c in ("mtart", "mbrsh", "matkl", "meins", "ersda"):
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    loaded = load_target(spark, raw, MARA)
    assert [r.ntgew for r in loaded.orderBy("matnr").collect()] == [None, None, 2.5]
    check = Positive("V", "c", "MARA", "mara", column="ntgew")
    assert counts(spark, check, {"mara": loaded}) == (3, 2)


def test_json_report_keeps_null_fields(spark, scratch):
    df = spark.createDataFrame([("Validity", None)], "dimension string, pass_rate_pct double")
    path = sinks.refresh_table(df, f"{scratch}/dims", "json")
    lines = [ln for f in sorted(os.listdir(path)) if f.endswith(".json")
             for ln in open(os.path.join(path, f))]
    assert json.loads(lines[0]) == {"dimension": "Validity", "pass_rate_pct": None}


def test_number_reading_and_normal_forms(spark):
    df = text_frame(spark, ["12.5", "3.20", "8.000", "12,5", "4.2 KG", "0.5kg", " 7.25",
                            "1.250E+01", "n/a", "", None, "+3", "1e", ".5"])
    got = [r[0] for r in df.select(as_number("v")).collect()]
    assert got == [12.5, 3.2, 8.0, 12.0, 4.2, 0.5, 7.25, 12.5, 0.0, 0.0, None, 3.0, 1.0, 0.5]
    keys = text_frame(spark, ["000000000010012345", " 10012345 ", "0000", "RM-000012",
                              "00a1", "12\n"])
    forms = [r[0] for r in keys.select(key_normal_form("v")).collect()]
    assert forms == ["10012345", "10012345", "0", "RM-000012", "00a1", "12\n"]


def test_calendar_dates(spark):
    df = text_frame(spark, ["2024-01-10", "2024-02-29", "2023-02-29", "2024-13-01",
                            "0000-01-01", " 2024-01-10", "20240110", "10.01.2024", "",
                            "2000-02-29", "1900-02-29", "9999-12-31", None])
    got = [r[0] for r in df.select(is_valid_iso_date("v")).collect()]
    assert got == [True, True, False, False, False, False, False, False, False, True, False,
                   True, None]
