"""End-to-end jobs: loading, full refresh, the migration quality report and the SQL flow.

Jobs that write take an output folder; without one they use a fresh run folder under the
session's shared checkpoint folder (see :mod:`mdrecon.session`).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.functions.numbers import nan_to_null
from mdrecon.functions.text import is_blank
from mdrecon.operators import reconcile as R
from mdrecon.operators import scoring
from mdrecon.operators.checks import run_checks
from mdrecon.operators.profiling import reasons_column
from mdrecon.plans import presets as P
from mdrecon.plans.suite import CHECK_PASS_RATES_SQL, DIMENSION_SCORES_SQL
from mdrecon.session import new_run_dir
from mdrecon.sources import sinks
from mdrecon.sources.tables import MARA, SOURCE_NAMES, TARGET_SPECS, MigrationTables

REPORT_DATASETS = ("missing", "mismatches", "checks", "dimensions", "overall", "rowcounts",
                   "kpis")
CHECKS_SCHEMA = (
    "dimension string, check_name string, table_name string, total_records bigint, "
    "failed_records bigint, pass_rate_pct double"
)
DIMENSIONS_SCHEMA = (
    "dimension string, total_records bigint, failed_records bigint, pass_rate_pct double"
)
KPIS_SCHEMA = (
    "overall_quality_pct double, overall_band string, missing_count bigint, "
    "missing_status string, mismatch_count bigint, mismatch_status string, checks_run bigint, "
    "generated_at string"
)


def run_timestamp() -> str:
    """The current UTC time to the minute, as ``YYYY-MM-DD HH:MM UTC``."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M UTC")


# ---------------------------------------------------------------------------------------------
# Loading and full refresh
# ---------------------------------------------------------------------------------------------


def _published(tables: MigrationTables, names) -> dict[str, DataFrame]:
    loaded = {name: getattr(tables, name) for name in names}
    for name, df in loaded.items():
        df.createOrReplaceTempView(name.upper())
    return loaded


def load_target_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four target tables under their declared types (NaN weights as NULL), publish them
    as the views MARA, MAKT, MARC and KNA1, and return the material master."""
    return _published(MigrationTables(spark, data_dir), TARGET_SPECS)["mara"]


LOAD_TARGET_TABLES_SQL = (
    "SELECT matnr, mtart, mbrsh, matkl, meins, "
    "CASE WHEN isnan(ntgew) THEN NULL ELSE ntgew END AS ntgew, ersda FROM mara"
)


def stage_source_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the four source extracts as text exactly as delivered, with wave and extract time,
    publish them as the views SRC_MARA, SRC_MAKT, SRC_MARC and SRC_KNA1, and return the material
    extract."""
    return _published(MigrationTables(spark, data_dir), SOURCE_NAMES.values())["src_mara"]


STAGE_SOURCE_EXTRACTS_SQL = (
    "SELECT matnr, mtart, mbrsh, matkl, meins, ntgew, ersda, batch_id, extracted_at "
    "FROM src_mara"
)

REFRESHED_TABLES = ("mara", "makt", "marc", "kna1", "src_mara", "src_makt", "src_kna1")


def refresh_all(tables: MigrationTables, out_dir: str) -> dict[str, str]:
    """Write the loaded target tables and staged extracts, each replacing its earlier copy."""
    base = out_dir.rstrip("/")
    return {n: sinks.refresh_table(getattr(tables, n), f"{base}/{n}") for n in REFRESHED_TABLES}


def refresh_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full refresh of the seven tables; returns the written material master read back."""
    out_dir = out_dir or new_run_dir(spark, "refresh")
    paths = refresh_all(MigrationTables(spark, data_dir), out_dir)
    return sinks.read_table(spark, paths["mara"], MARA.schema())


REFRESH_TABLES_SQL = LOAD_TARGET_TABLES_SQL


# ---------------------------------------------------------------------------------------------
# The migration quality report
# ---------------------------------------------------------------------------------------------


@dataclass(frozen=True)
class ReportPaths:
    folder: str
    datasets: dict[str, str]


def write_report(tables: MigrationTables, out_dir: str, generated_at: str,
                 fmt: str = "json") -> ReportPaths:
    """Run the preset suite and both defect lists, roll up the scores and write the seven
    report datasets, replacing an earlier report in ``out_dir``.

    The scorecard is computed once: the ``checks`` dataset is written first and every rollup
    (dimensions, overall score, KPIs) is derived from what was written, so all datasets of a
    run describe the same check results even if the inputs change meanwhile.
    """
    spark = tables.spark
    base = out_dir.rstrip("/")
    card = run_checks(P.PRESET_CHECKS, tables.as_dict())
    checks_path = sinks.refresh_table(scoring.check_pass_rates(card), f"{base}/checks", fmt)
    checks = sinks.read_table(spark, checks_path, CHECKS_SCHEMA, fmt)
    five = checks.drop("pass_rate_pct")
    rest = {
        "missing": R.missing_in_target(tables.src_mara, tables.mara, ["matnr"],
                                       ["matnr", "mtart"]),
        "mismatches": R.weight_differences(tables.src_mara, tables.mara),
        "dimensions": scoring.dimension_scores(five),
        "overall": scoring.overall_score(five),
        "rowcounts": R.row_counts({
            "MARA": (tables.src_mara, tables.mara),
            "MAKT": (tables.src_makt, tables.makt),
            "KNA1": (tables.src_kna1, tables.kna1),
        }),
        "kpis": scoring.kpi_summary(five, generated_at, missing_check=P.SOURCE_MARA_PRESENT,
                                    mismatch_check=P.NTGEW_MATCHES),
    }
    paths = {"checks": checks_path, **sinks.export_report(rest, base, fmt)}
    return ReportPaths(base, paths)


def migration_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             generated_at: str | None = None) -> DataFrame:
    """End-to-end run: load target and source, run the fifteen preset checks and both defect
    lists, roll up the scores, write the report datasets and return the KPI row as written.
    Failed checks are results, not errors: the run succeeds whatever the scores."""
    out_dir = out_dir or new_run_dir(spark, "report")
    paths = write_report(MigrationTables(spark, data_dir), out_dir,
                         generated_at or run_timestamp())
    return sinks.read_table(spark, paths.datasets["kpis"], KPIS_SCHEMA, "json")


def export_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  generated_at: str | None = None) -> DataFrame:
    """Write the report datasets of one run and return the dimension dataset as read back."""
    out_dir = out_dir or new_run_dir(spark, "report")
    paths = write_report(MigrationTables(spark, data_dir), out_dir,
                         generated_at or run_timestamp())
    return sinks.read_table(spark, paths.datasets["dimensions"], DIMENSIONS_SCHEMA, "json")


EXPORT_REPORT_SQL = DIMENSION_SCORES_SQL


# ---------------------------------------------------------------------------------------------
# The SQL flow
# ---------------------------------------------------------------------------------------------

def reconciliation_sql_run(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """The scripted SQL flow: recreate the target and staging tables, register them as views,
    store the scorecard and publish it as ``DQ_SCORECARD``, write both defect lists, the row
    counts and the rollups under ``out_dir/results``, and return every check with its pass rate,
    ordered by dimension and check name."""
    out_dir = (out_dir or new_run_dir(spark, "sql-run")).rstrip("/")
    paths = refresh_all(MigrationTables(spark, data_dir), f"{out_dir}/tables")
    stored = {n: spark.read.parquet(p) for n, p in paths.items()}
    for name, df in stored.items():
        df.createOrReplaceTempView(name.upper())
    card_path = sinks.refresh_table(run_checks(P.PRESET_CHECKS, stored), f"{out_dir}/scorecard")
    card = scoring.publish_scorecard(spark.read.parquet(card_path))
    sinks.export_report({
        "missing": R.missing_in_target(stored["src_mara"], stored["mara"], ["matnr"],
                                       ["matnr", "mtart"]),
        "mismatches": R.weight_differences(stored["src_mara"], stored["mara"]),
        "rowcounts": R.row_counts({"MARA": (stored["src_mara"], stored["mara"])}),
        "dimensions": scoring.dimension_scores(card),
        "overall": scoring.overall_score(card),
    }, f"{out_dir}/results", "parquet")
    return scoring.check_pass_rates(card)


RECONCILIATION_SQL_RUN_SQL = CHECK_PASS_RATES_SQL


# ---------------------------------------------------------------------------------------------
# Quarantine
# ---------------------------------------------------------------------------------------------


def quarantine_reasons(mara: DataFrame) -> DataFrame:
    """Material master rows with ``reasons``: the sorted names of the row checks they fail,
    the uniqueness check included (a key, NULL as well, held by more than one row)."""
    repeated = (
        mara.where(F.col("matnr").isNotNull())
        .groupBy("matnr")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("matnr", F.lit(True).alias("_repeated"))
    )
    # rows without a key go around the join, which would gather them in one partition
    without_key = mara.where(F.col("matnr").isNull())
    flagged = mara.where(F.col("matnr").isNotNull()).join(repeated, "matnr", "left").unionByName(
        without_key.crossJoin(without_key.agg((F.count("*") > 1).alias("_repeated"))))
    repeated_key = F.coalesce("_repeated", F.lit(False))
    weight = nan_to_null("ntgew")
    reasons = reasons_column([
        (P.MTART_NOT_NULL, is_blank("mtart")),
        (P.MEINS_NOT_NULL, is_blank("meins")),
        (P.MTART_ALLOWED, ~F.col("mtart").isin(list(P.MATERIAL_TYPES))),
        (P.NTGEW_POSITIVE, weight.isNull() | (weight <= 0)),
        (P.MATNR_UNIQUE, repeated_key),
    ])
    return flagged.select(*MARA.column_names, reasons.alias("reasons"))


def quarantine_target_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Split the material master into clean rows and quarantined rows tagged with the checks
    they fail, written as the tables ``clean`` and ``quarantined`` under ``out_dir``. Together they
    hold exactly the rows of the material master. Returns the quarantined rows as written."""
    out_dir = (out_dir or new_run_dir(spark, "quarantine")).rstrip("/")
    tagged = quarantine_reasons(MigrationTables(spark, data_dir).mara)
    bad = F.size("reasons") > 0
    sinks.refresh_table(tagged.where(~bad).drop("reasons"), f"{out_dir}/clean")
    path = sinks.refresh_table(tagged.where(bad), f"{out_dir}/quarantined")
    return spark.read.schema(tagged.schema).parquet(path).select(
        "matnr", "mtart", "meins", "ntgew", "reasons"
    )


QUARANTINE_TARGET_ROWS_SQL = """
WITH m AS (SELECT *, CASE WHEN isnan(ntgew) THEN NULL ELSE ntgew END AS w FROM mara),
k AS (SELECT matnr, count(*) AS n FROM mara GROUP BY matnr),
r AS (
  SELECT m.matnr, m.mtart, m.meins, m.w AS ntgew, list_sort(list_filter([
    CASE WHEN m.mtart IS NULL OR trim(m.mtart, ' ') = '' THEN 'MARA.MTART not null' END,
    CASE WHEN m.meins IS NULL OR trim(m.meins, ' ') = '' THEN 'MARA.MEINS not null' END,
    CASE WHEN m.mtart NOT IN ('FERT', 'HALB', 'ROH', 'HAWA', 'DIEN', 'VERP')
         THEN 'MARA.MTART in allowed material types' END,
    CASE WHEN m.w IS NULL OR m.w <= 0 THEN 'MARA.NTGEW positive number' END,
    CASE WHEN k.n > 1 THEN 'MARA.MATNR unique' END], lambda x: x IS NOT NULL)) AS reasons
  FROM m JOIN k ON m.matnr IS NOT DISTINCT FROM k.matnr)
SELECT * FROM r WHERE len(reasons) > 0
"""
