"""Laws of the checks on generated tables with NULLs, blanks and repeated keys, and agreement
with brute-force counts computed in Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mdrecon.functions.numbers import as_number
from mdrecon.operators import reconcile as R
from mdrecon.operators.checks import (
    MatchesSource,
    NotBlank,
    PresentInTarget,
    UniqueKey,
    row_check_results,
    run_checks,
)

KEYS = st.sampled_from(["1", "2", "3", " 1", "01", None])
TEXTS = st.sampled_from(["1", "1.0", "2", "2.50", "x", "", " ", None, "1e1", "-3"])
WEIGHTS = st.sampled_from([1.0, 2.0, 2.5, 10.0, -3.0, 0.0, None])
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _lenient(text):
    import re

    if text is None:
        return None
    m = re.match(r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)", text)
    return float(m.group(1)) if m else 0.0


@SETTINGS
@given(src=st.lists(st.tuples(KEYS, TEXTS), max_size=12),
       tgt=st.lists(st.tuples(KEYS, WEIGHTS), max_size=12))
def test_consistency_checks_equal_brute_force_and_lists(spark, src, tgt):
    s = spark.createDataFrame(src, "k string, w string")
    t = spark.createDataFrame(tgt, "k string, w double")
    tables = {"s": s, "t": t}
    present = PresentInTarget("C", "present", "T", "s", keys=("k",), target="t")
    matches = MatchesSource("C", "matches", "T", "s", keys=("k",), target="t", column="w")
    got = {r.check_name: (r.total_records, r.failed_records)
           for r in run_checks([present, matches], tables).collect()}

    target_keys = {k for k, _ in tgt if k is not None}
    missing = sum(1 for k, _ in src if k is None or k not in target_keys)
    pairs = [(sw, tw) for sk, sw in src for tk, tw in tgt if sk is not None and sk == tk]
    differing = sum(1 for sw, tw in pairs
                    if sw is not None and tw is not None and _lenient(sw) != tw)
    assert got["present"] == (len(src), missing)
    assert got["matches"] == (len(pairs), differing)
    assert 0 <= missing <= len(src) and 0 <= differing <= len(pairs)

    assert R.missing_in_target(s, t, ["k"], ["k"]).count() == missing
    assert R.weight_differences(s, t, ["k"], "w", "w").count() == differing
    separate = [run_checks([c], tables).collect()[0] for c in (present, matches)]
    assert {r.check_name: (r.total_records, r.failed_records) for r in separate} == got


@SETTINGS
@given(rows=st.lists(st.tuples(KEYS, TEXTS), max_size=15), parts=st.integers(1, 4))
def test_row_and_key_checks_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v string")
    checks = [NotBlank("A", "blank", "T", "t", column="v"),
              UniqueKey("B", "unique", "T", "t", keys=("k",))]
    one = {r.check_name: tuple(r) for r in run_checks(checks, {"t": df}).collect()}
    many = {r.check_name: tuple(r)
            for r in run_checks(checks, {"t": df.repartition(parts)}).collect()}
    assert one == many
    blank = sum(1 for _, v in rows if v is None or v.strip(" ") == "")
    from collections import Counter

    surplus = sum(c - 1 for c in Counter(k for k, _ in rows).values())
    assert one["blank"][3:] == (len(rows), blank)
    assert one["unique"][3:] == (len(rows), surplus)
    fused = row_check_results(df, [checks[0]]).collect()[0]
    assert fused.failed_records == blank


@SETTINGS
@given(texts=st.lists(TEXTS, min_size=1, max_size=10))
def test_number_reading_matches_lenient_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(as_number("v")).collect()]
    assert got == [_lenient(t) for t in texts]
