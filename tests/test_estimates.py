"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from mdrecon.plans import estimates
from sqlcheck import connect


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_keys_within_five_percent(spark, data):
    con = connect(data)
    keys = {"mara": "matnr", "makt": "matnr, spras", "marc": "matnr, werks", "kna1": "kunnr"}
    got = {r.table_name: r for r in estimates.approx_distinct_keys(spark, data).collect()}
    assert len(got) == 8
    for table, key in keys.items():
        for name in (table, f"src_{table}"):
            cond = " AND ".join(f"{k.strip()} IS NOT NULL" for k in key.split(","))
            rows, exact = con.execute(
                f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {name} "
                f"WHERE {cond})) FROM {name}").fetchone()
            assert got[name].rows == rows
            assert abs(got[name].distinct_estimate - exact) <= 0.05 * exact


def test_duplicate_surplus_within_two_percent_of_rows(spark, data):
    con = connect(data)
    keys = {"MARA.MATNR unique": ("mara", "matnr"),
            "MAKT (MATNR,SPRAS) unique": ("makt", "matnr, spras"),
            "KNA1.KUNNR unique": ("kna1", "kunnr")}
    for r in estimates.approx_duplicate_surplus(spark, data).collect():
        table, key = keys[r.check_name]
        total, groups = con.execute(
            f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) "
            f"FROM {table}").fetchone()
        assert r.total_records == total
        assert 0 <= r.surplus_estimate <= total
        assert abs(r.surplus_estimate - (total - groups)) <= 0.02 * total


def test_key_overlap_within_two_percent(spark, data):
    con = connect(data)
    s, t, common = con.execute("""
        SELECT (SELECT count(DISTINCT matnr) FROM src_mara), (SELECT count(DISTINCT matnr)
        FROM mara), (SELECT count(*) FROM (SELECT DISTINCT matnr FROM src_mara WHERE matnr IN
        (SELECT matnr FROM mara)))""").fetchone()
    r = estimates.approx_key_overlap(spark, data).collect()[0]
    bound = 0.02 * max(s, t)
    assert abs(r.source_keys - s) <= bound and abs(r.target_keys - t) <= bound
    assert abs(r.common_keys - common) <= bound and abs(r.missing_keys - (s - common)) <= bound
    assert r.common_keys <= min(r.source_keys, r.target_keys)


def test_heavy_hitters(spark, data):
    con = connect(data)
    n = con.execute("SELECT count(*) FROM marc").fetchone()[0]
    exact = dict(con.execute("SELECT werks, count(*) FROM marc WHERE werks IS NOT NULL "
                         "GROUP BY werks").fetchall())
    got = {r.werks: r.est_rows for r in estimates.approx_top_values(spark, data).collect()}
    for werks, rows in exact.items():
        if rows >= 0.05 * n:
            assert werks in got
    for werks, est in got.items():
        assert exact[werks] >= 0.04 * n
        assert abs(est - exact[werks]) <= 0.01 * n


def test_weight_quantiles_are_near_their_rank(spark, data):
    con = connect(data)
    used = con.execute("""SELECT mtart, ntgew FROM mara WHERE mtart IS NOT NULL AND ntgew IS NOT
        NULL AND NOT isnan(ntgew) AND ntgew > 0""").df()
    groups = {k: sorted(v) for k, v in used.groupby("mtart")["ntgew"]}
    rows = estimates.approx_weight_quantiles(spark, data).collect()
    assert len(rows) == 4 * len(groups)
    for r in rows:
        values = groups[r.mtart]
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(rank - r.q * n) for rank in ranks) <= 0.01 * n + 1


def test_sampled_rates(spark, data):
    from mdrecon.plans import suite

    exact = {r.check_name: r for r in suite.check_pass_rates(spark, data).collect()}
    rows = estimates_rows = suite.sampled_check_pass_rates(spark, data).collect()
    assert len(estimates_rows) == 8
    for r in rows:
        e = exact[r.check_name]
        assert 0 <= r.sampled_failed <= r.sampled_rows <= e.total_records
        assert r.sampled_failed <= e.failed_records
        if e.total_records >= 10000:
            assert abs(r.est_pass_rate_pct - e.pass_rate_pct) <= 2.0
