"""Cases that only show at scale or at the edges: long chains, huge counts, empty tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from mdrecon.operators import reconcile as R
from mdrecon.operators.checks import add_results, run_checks
from mdrecon.operators.matching import connected_components
from mdrecon.operators.profiling import column_profile
from mdrecon.operators.scoring import dimension_scores, overall_score
from mdrecon.operators.sketches import distinct_key_estimate, key_overlap_estimate
from mdrecon.plans import presets as P
from mdrecon.plans import report
from mdrecon.sources.tables import MARA, MigrationTables


def test_a_long_shuffled_chain_is_one_component(spark):
    nodes = list(range(1000))
    random.Random(1).shuffle(nodes)
    edges = [*zip(nodes, nodes[1:]), (5000, 5001), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert sorted(tuple(r) for r in found) == [
        *((n, 0) for n in range(1000)), (5000, 5000), (5001, 5000)]


def test_rows_are_repeated_in_chunks(spark):
    rows = spark.createDataFrame([("a", 25_001), ("b", 1), ("c", 0)], "k string, n long")
    counts = {r.k: r["count"] for r in R.repeat_rows(rows, F.col("n")).groupBy("k").count()
              .collect()}
    assert counts == {"a": 25_001, "b": 1}
    many = R.repeat_rows(rows.where("k = 'b'"), F.lit(2 ** 32))
    assert many.limit(3).count() == 3


def test_equal_infinities_agree_within_any_tolerance(spark):
    source = spark.createDataFrame([("a", "1e999"), ("b", "2")], "matnr string, ntgew string")
    target = spark.createDataFrame([("a", float("inf")), ("b", 5.0)], "matnr string, ntgew double")
    rows = R.weight_differences(source, target, mode="tolerance", tolerance=0.5).collect()
    assert [r.matnr for r in rows] == ["b"]


def test_profile_of_an_empty_table_and_of_signed_zeros(spark):
    df = spark.createDataFrame([("x", 0.0), ("", -0.0)], "t string, w double")
    full = {r.column_name: r for r in column_profile(df, "d", ["t"], ["w"]).collect()}
    assert full["w"].distinct_values == 1 and full["t"].distinct_values == 2
    assert full["t"].rows == 2 and full["t"].nulls == 0 and full["t"].blanks == 1
    empty = column_profile(df.limit(0), "d", ["t"], ["w"]).collect()
    assert sorted((r.column_name, r.rows, r.nulls) for r in empty) == [("t", 0, 0), ("w", 0, 0)]


def test_sketches_count_the_empty_key(spark):
    df = spark.createDataFrame([("",), ("a",), (None,)], "k string")
    assert distinct_key_estimate(df, ["k"]).first().distinct_estimate == 2
    assert round(key_overlap_estimate(df, df, "k").first().common_keys) == 2


def test_quarantine_without_a_bad_row(spark, scratch):
    rows = [("1", "FERT", "M", "1", "PC", 1.0, "2025-01-01")]
    spark.createDataFrame(rows, MARA.schema()).write.parquet(f"{scratch}/in/mara.parquet")
    assert report.quarantine_target_rows(spark, f"{scratch}/in", f"{scratch}/out").count() == 0
    assert spark.read.parquet(f"{scratch}/out/clean").count() == 1


def test_clean_and_quarantined_rows_are_the_material_master(spark, odd_dir, scratch):
    report.quarantine_target_rows(spark, odd_dir, scratch)
    parts = [spark.read.parquet(f"{scratch}/{k}").select(MARA.column_names)
             for k in ("clean", "quarantined")]
    mara = MigrationTables(spark, odd_dir).mara
    assert parts[0].unionAll(parts[1]).exceptAll(mara).count() == 0
    assert parts[0].count() + parts[1].count() == mara.count()


def test_a_second_refresh_replaces_the_first(spark, sf_small, odd_dir, scratch):
    report.refresh_tables(spark, sf_small, scratch)
    again = report.refresh_tables(spark, odd_dir, scratch)
    assert again.count() == MigrationTables(spark, odd_dir).mara.count()


def test_all_tables_are_loaded_as_views(spark, sf_small):
    report.load_target_tables(spark, sf_small)
    report.stage_source_extracts(spark, sf_small)
    assert dict(spark.table("MARA").dtypes)["ntgew"] == "double"
    for name in ("MAKT", "MARC", "KNA1", "SRC_MARA", "SRC_MAKT", "SRC_MARC", "SRC_KNA1"):
        kinds = dict(spark.table(name).dtypes)
        kinds.pop("batch_id", None), kinds.pop("extracted_at", None)
        assert set(kinds.values()) == {"string"}, name


def test_an_added_check_appears_in_every_rollup(spark, sf_small):
    card = run_checks([P.Q_MTART_NOT_NULL], MigrationTables(spark, sf_small).as_dict())
    extra = spark.createDataFrame([("Timeliness", "late", "MARA", 10, 4)],
                                  card.schema.simpleString()[7:-1].replace(":", " "))
    both = add_results(card, extra)
    assert ("Timeliness", 10, 4, 60.0) in [tuple(r) for r in dimension_scores(both).collect()]
    assert overall_score(both).first()[0] < overall_score(card).first()[0]


def test_the_datasets_of_the_sql_flow(spark, sf_small, scratch):
    report.reconciliation_sql_run(spark, sf_small, scratch)
    tables = MigrationTables(spark, sf_small)
    results = {n: spark.read.parquet(f"{scratch}/results/{n}")
               for n in ("missing", "mismatches", "rowcounts", "dimensions", "overall")}
    assert results["mismatches"].count() == R.weight_differences(tables.src_mara,
                                                                 tables.mara).count()
    assert results["rowcounts"].first().target_count == tables.mara.count()
    assert results["dimensions"].count() == 5 and results["overall"].count() == 1
