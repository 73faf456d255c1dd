"""Physical plans: fused scans, pruned columns, no Python in the hot path, no pair explosion."""

from __future__ import annotations

import re
from dataclasses import replace

from mdrecon.operators.checks import run_checks
from mdrecon.plans import presets as P
from mdrecon.plans import reconciliation, suite
from mdrecon.sources.tables import MigrationTables


def plan_of(df) -> str:
    """The physical plan as executed (the final adaptive plan only)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    if "Final Plan" in plan:
        plan = plan.split("Final Plan", 1)[1].split("Initial Plan", 1)[0]
    return plan


def scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet [^\n]*?Location: [^\[]*\[([^\]]*)\]", plan)


def test_row_level_checks_scan_each_table_once(spark, sf_small):
    tables = MigrationTables(spark, sf_small).as_dict()
    plan = plan_of(run_checks(P.ROW_LEVEL_PRESETS, tables))
    locations = [s.rsplit("/", 1)[-1] for s in scans(plan)]
    assert sorted(locations) == ["kna1.parquet", "makt.parquet", "mara.parquet", "marc.parquet"]


def test_scorecard_has_no_python_and_no_cartesian_product(spark, sf_small):
    plan = plan_of(suite.scorecard(spark, sf_small))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scorecard_scans_no_table_more_than_twice_for_its_keys(spark, sf_small):
    found = [s.rsplit("/", 1)[-1] for s in scans(plan_of(suite.scorecard(spark, sf_small)))]
    assert found.count("mara.parquet") == 2  # row-level checks, and all checks that need its keys
    assert found.count("src_mara.parquet") == 1


def test_shared_key_counts_give_the_same_rows_as_single_checks(spark, odd_dir):
    tables = MigrationTables(spark, odd_dir).as_dict()
    extra = replace(P.Q_NTGEW_MATCHES, check_name="mtart matches source", column="mtart")
    checks = [*P.PRESET_CHECKS, extra]
    together = run_checks(checks, tables).collect()
    single = [row for c in checks for row in run_checks([c], tables).collect()]
    assert sorted(together) == sorted(single)


def test_missing_list_reads_only_needed_columns(spark, sf_small):
    plan = plan_of(reconciliation.missing_in_target(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert "matnr:string,mtart:string" in schemas
    assert all("ntgew" not in s and "ersda" not in s for s in schemas)


def test_weight_check_never_joins_raw_rows(spark, sf_small):
    tables = MigrationTables(spark, sf_small).as_dict()
    df = run_checks([P.Q_NTGEW_MATCHES], tables)
    plan = plan_of(df)
    source_scans = [s for s in scans(plan) if s.endswith("src_mara.parquet")]
    assert len(source_scans) == 1
    # every join input is an aggregate of one side, never a scan of raw rows
    assert plan.count("HashAggregate") >= 8


def test_command_line_lists_every_job():
    from mdrecon.__main__ import available_jobs

    jobs = available_jobs()
    assert len(jobs) >= 85
    assert {"check_pass_rates", "missing_in_target", "streaming_dedup"} <= set(jobs)
