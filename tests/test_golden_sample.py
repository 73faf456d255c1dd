"""A small migration worked out by hand: of five materials one was never migrated and one has a
changed weight. Every report dataset must come out as below."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mdrecon.operators import reconcile as R
from mdrecon.operators import scoring
from mdrecon.operators.checks import run_checks
from mdrecon.plans import presets as P
from mdrecon.plans.report import write_report
from mdrecon.sources.tables import KNA1, MAKT, MARA, MARC, load_source, load_target

# Materials, descriptions, plants and customers invented for this test.
MARA_ROWS = [
    ("700010", "FERT", "C", "31000", "PC", 40.0, "2025-05-02"),
    ("700011", "ROH", "A", "32000", "KG", 0.75, "2025-05-02"),
    ("700012", "VERP", "M", "33000", "PC", 0.12, "2025-05-05"),
    ("700013", "HALB", "C", "31000", "KG", 18.25, "2025-05-06"),
]
SRC_MARA_ROWS = [
    ("700010", "FERT", "C", "31000", "PC", "40", "2025-05-02"),
    ("700011", "ROH", "A", "32000", "KG", "0.750", "2025-05-02"),
    ("700012", "VERP", "M", "33000", "PC", ".12", "2025-05-05"),
    ("700013", "HALB", "C", "31000", "KG", "18.52", "2025-05-06"),
    ("700014", "HAWA", "A", "34000", "PC", "2.10", "2025-05-07"),
]
MAKT_ROWS = [
    ("700010", "E", "Garden bench, oak"),
    ("700011", "E", "Wood glue"),
    ("700012", "E", "Folding carton"),
    ("700013", "E", "Bench frame"),
]
SRC_MAKT_ROWS = MAKT_ROWS + [("700014", "E", "Seat cushion")]
MARC_ROWS = [(row[0], "2200", "PD", "E") for row in MARA_ROWS]
KNA1_ROWS = [
    ("810001", "Lindqvist Tradgard", "SE", "Uppsala"),
    ("810002", "Casa Verde", "PT", "Porto"),
    ("810003", "Holzmarkt Brenner", "AT", "Graz"),
    ("810004", "Greenleaf Stores", "IE", "Cork"),
]


class SampleTables:
    """The sample as typed target tables and staged extracts (one wave)."""

    def __init__(self, spark):
        self.spark = spark

        def src(rows, spec):
            cols = ", ".join(f"{c} string" for c in spec.column_names)
            df = spark.createDataFrame(rows, cols).withColumn("batch_id", F.lit(1).cast("long"))
            return load_source(spark, df.withColumn("extracted_at", F.current_timestamp()),
                               spec)

        self.mara = load_target(spark, spark.createDataFrame(MARA_ROWS, MARA.schema()), MARA)
        self.makt = load_target(spark, spark.createDataFrame(MAKT_ROWS, MAKT.schema()), MAKT)
        self.marc = load_target(spark, spark.createDataFrame(MARC_ROWS, MARC.schema()), MARC)
        self.kna1 = load_target(spark, spark.createDataFrame(KNA1_ROWS, KNA1.schema()), KNA1)
        self.src_mara = src(SRC_MARA_ROWS, MARA)
        self.src_makt = src(SRC_MAKT_ROWS, MAKT)
        self.src_marc = src([], MARC)
        self.src_kna1 = src(KNA1_ROWS, KNA1)

    def as_dict(self):
        names = ["mara", "makt", "marc", "kna1", "src_mara", "src_makt", "src_marc", "src_kna1"]
        return {n: getattr(self, n) for n in names}


@pytest.fixture(scope="module")
def sample(spark):
    return SampleTables(spark)


@pytest.fixture(scope="module")
def card(sample):
    return run_checks(P.PRESET_CHECKS, sample.as_dict()).cache()


def test_checks_and_their_order(card):
    rows = scoring.check_pass_rates(card).collect()
    order = [r.check_name for r in rows]
    assert order == [
        P.NAME1_NOT_NULL, P.MAKTX_NOT_NULL, P.MEINS_NOT_NULL, P.MTART_NOT_NULL,
        P.NTGEW_MATCHES, P.SOURCE_MARA_PRESENT, P.MAKT_IN_MARA, P.MARC_IN_MARA,
        P.KUNNR_UNIQUE, P.MAKT_KEY_UNIQUE, P.MATNR_UNIQUE, P.LAND1_TWO_CHARS,
        P.MTART_ALLOWED, P.NTGEW_POSITIVE, P.BESKZ_ALLOWED,
    ]
    by_name = {r.check_name: (r.total_records, r.failed_records, r.pass_rate_pct) for r in rows}
    assert by_name[P.SOURCE_MARA_PRESENT] == (5, 1, 80.0)
    assert by_name[P.NTGEW_MATCHES] == (4, 1, 75.0)
    others = {k: v for k, v in by_name.items()
              if k not in (P.SOURCE_MARA_PRESENT, P.NTGEW_MATCHES)}
    assert set(others.values()) == {(4, 0, 100.0)}


def test_dimensions_worst_first(card):
    dims = [tuple(r) for r in scoring.dimension_scores(card).collect()]
    assert dims == [
        ("Consistency", 9, 2, 77.8),
        ("Completeness", 16, 0, 100.0),
        ("Referential Integrity", 8, 0, 100.0),
        ("Uniqueness", 12, 0, 100.0),
        ("Validity", 16, 0, 100.0),
    ]
    bands = {r.dimension: r.band for r in scoring.quality_bands(scoring.dimension_scores(card))
             .collect()}
    assert bands == {"Consistency": "bad", "Completeness": "ok", "Referential Integrity": "ok",
                     "Uniqueness": "ok", "Validity": "ok"}


def test_overall_and_kpis(sample, card):
    assert scoring.overall_score(card).collect()[0][0] == 96.7
    missing = R.missing_in_target(sample.src_mara, sample.mara, ["matnr"], ["matnr", "mtart"])
    mismatches = R.weight_differences(sample.src_mara, sample.mara)
    kpi = scoring.kpi_summary(card, "2025-06-02 08:15 UTC", missing, mismatches).collect()[0]
    assert tuple(kpi) == (96.7, "warn", 1, "bad", 1, "bad", 15, "2025-06-02 08:15 UTC")


def test_defect_lists_and_row_counts(sample):
    missing = R.missing_in_target(sample.src_mara, sample.mara, ["matnr"], ["matnr", "mtart"])
    assert [tuple(r) for r in missing.collect()] == [("700014", "HAWA")]
    mismatches = R.weight_differences(sample.src_mara, sample.mara)
    assert [tuple(r) for r in mismatches.collect()] == [("700013", "18.52", 18.25)]
    counts = R.row_counts({"MARA": (sample.src_mara, sample.mara),
                           "MAKT": (sample.src_makt, sample.makt),
                           "KNA1": (sample.src_kna1, sample.kna1)})
    assert sorted(tuple(r) for r in counts.collect()) == [
        ("KNA1", 4, 4), ("MAKT", 5, 4), ("MARA", 5, 4)
    ]


def test_report_written_and_rerun_replaces_it(spark, sample, scratch):
    paths = write_report(sample, scratch, "2025-06-02 08:15 UTC")
    assert set(paths.datasets) == {"missing", "mismatches", "checks", "dimensions", "overall",
                                   "rowcounts", "kpis"}
    kpis = spark.read.json(paths.datasets["kpis"]).collect()[0]
    assert kpis.overall_quality_pct == 96.7 and kpis.checks_run == 15
    again = write_report(sample, scratch, "2025-06-03 07:40 UTC")
    rerun = spark.read.json(again.datasets["kpis"]).collect()
    assert [r.generated_at for r in rerun] == ["2025-06-03 07:40 UTC"]
    for name, path in again.datasets.items():
        assert os.path.dirname(path) == scratch.rstrip("/")
    assert spark.read.json(again.datasets["checks"]).count() == 15
    assert spark.read.json(again.datasets["missing"]).count() == 1
