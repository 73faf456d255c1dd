"""Scorecard jobs: the preset suite, its rollups, each preset on its own, and check-kind examples.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet dataset per table
(``mara.parquet``, ``src_mara.parquet``, ...). The ``*_SQL`` constants state the same results
in plain SQL over those tables (registered as views under their names); the tests compare the
jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.functions.numbers import as_number, nan_to_null, pass_rate
from mdrecon.operators import scoring
from mdrecon.operators.checks import (
    CustomCheck,
    InDomain,
    MatchesSource,
    NotBlank,
    Positive,
    PresentInTarget,
    References,
    TrimmedLength,
    UniqueKey,
    pair_stats,
    row_check_results,
    run_checks,
)
from mdrecon.plans import presets as P
from mdrecon.sources.tables import MigrationTables

# ---------------------------------------------------------------------------------------------
# SQL building blocks (DuckDB dialect) for the result statements below
# ---------------------------------------------------------------------------------------------

NUMBER_PREFIX_SQL = r"'^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)'"


def as_number_sql(x: str) -> str:
    """SQL text of the lenient number reading of ``x``."""
    e = f"regexp_extract({x}, {NUMBER_PREFIX_SQL}, 1)"
    return f"(CASE WHEN {e} = '' THEN 0.0 ELSE CAST({e} AS DOUBLE) END)"


TYPED_MARA_SQL = (
    "(SELECT * REPLACE (CASE WHEN isnan(ntgew) THEN NULL ELSE ntgew END AS ntgew) FROM mara)"
)

PRESET_SCORECARD_SQL = f"""
WITH
tm AS {TYPED_MARA_SQL},
mara_rows AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE mtart IS NULL OR trim(mtart, ' ') = '') AS mtart_blank,
         count(*) FILTER (WHERE meins IS NULL OR trim(meins, ' ') = '') AS meins_blank,
         count(*) FILTER (WHERE mtart NOT IN ('FERT', 'HALB', 'ROH', 'HAWA', 'DIEN', 'VERP'))
           AS mtart_bad,
         count(*) FILTER (WHERE ntgew IS NULL OR ntgew <= 0) AS ntgew_bad
  FROM tm),
makt_rows AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE maktx IS NULL OR trim(maktx, ' ') = '') AS maktx_blank,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM mara p WHERE p.matnr = makt.matnr))
           AS orphans
  FROM makt),
marc_rows AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE beskz NOT IN ('E', 'F', 'X')) AS beskz_bad,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM mara p WHERE p.matnr = marc.matnr))
           AS orphans
  FROM marc),
kna1_rows AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE name1 IS NULL OR trim(name1, ' ') = '') AS name1_blank,
         count(*) FILTER (WHERE length(trim(land1, ' ')) <> 2) AS land1_bad
  FROM kna1),
mara_dups AS (SELECT CAST(coalesce(sum(k - 1), 0) AS BIGINT) AS surplus
              FROM (SELECT count(*) AS k FROM mara GROUP BY matnr)),
makt_dups AS (SELECT CAST(coalesce(sum(k - 1), 0) AS BIGINT) AS surplus
              FROM (SELECT count(*) AS k FROM makt GROUP BY matnr, spras)),
kna1_dups AS (SELECT CAST(coalesce(sum(k - 1), 0) AS BIGINT) AS surplus
              FROM (SELECT count(*) AS k FROM kna1 GROUP BY kunnr)),
src_presence AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM mara p WHERE p.matnr = s.matnr))
           AS missing
  FROM src_mara s),
weight_pairs AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE {as_number_sql('s.ntgew')} <> t.ntgew) AS differing
  FROM src_mara s JOIN tm t ON s.matnr = t.matnr)
SELECT 'Completeness' AS dimension, 'MARA.MTART not null' AS check_name, 'MARA' AS table_name,
       n AS total_records, mtart_blank AS failed_records FROM mara_rows
UNION ALL SELECT 'Completeness', 'MARA.MEINS not null', 'MARA', n, meins_blank FROM mara_rows
UNION ALL SELECT 'Completeness', 'MAKT.MAKTX not null', 'MAKT', n, maktx_blank FROM makt_rows
UNION ALL SELECT 'Completeness', 'KNA1.NAME1 not null', 'KNA1', n, name1_blank FROM kna1_rows
UNION ALL SELECT 'Validity', 'MARA.MTART in allowed material types', 'MARA', n, mtart_bad
          FROM mara_rows
UNION ALL SELECT 'Validity', 'MARA.NTGEW positive number', 'MARA', n, ntgew_bad FROM mara_rows
UNION ALL SELECT 'Validity', 'MARC.BESKZ in (E,F,X)', 'MARC', n, beskz_bad FROM marc_rows
UNION ALL SELECT 'Validity', 'KNA1.LAND1 is 2-char ISO code', 'KNA1', n, land1_bad FROM kna1_rows
UNION ALL SELECT 'Uniqueness', 'MARA.MATNR unique', 'MARA', n, surplus
          FROM mara_rows, mara_dups
UNION ALL SELECT 'Uniqueness', 'MAKT (MATNR,SPRAS) unique', 'MAKT', n, surplus
          FROM makt_rows, makt_dups
UNION ALL SELECT 'Uniqueness', 'KNA1.KUNNR unique', 'KNA1', n, surplus
          FROM kna1_rows, kna1_dups
UNION ALL SELECT 'Referential Integrity', 'MAKT.MATNR exists in MARA', 'MAKT', n, orphans
          FROM makt_rows
UNION ALL SELECT 'Referential Integrity', 'MARC.MATNR exists in MARA', 'MARC', n, orphans
          FROM marc_rows
UNION ALL SELECT 'Consistency', 'Source MARA rows present in target', 'MARA', n, missing
          FROM src_presence
UNION ALL SELECT 'Consistency', 'MARA.NTGEW matches source', 'MARA', n, differing
          FROM weight_pairs
"""


def _rate_sql(t: str, f: str) -> str:
    return f"round(100.0 * ({t} - {f}) / nullif({t}, 0), 1)"


SCORECARD_SQL = PRESET_SCORECARD_SQL
CHECK_PASS_RATES_SQL = f"""
SELECT *, {_rate_sql('total_records', 'failed_records')} AS pass_rate_pct
FROM ({PRESET_SCORECARD_SQL})
"""
DIMENSION_SCORES_SQL = f"""
SELECT dimension, total_records, failed_records,
       {_rate_sql('total_records', 'failed_records')} AS pass_rate_pct
FROM (SELECT dimension, CAST(sum(total_records) AS BIGINT) AS total_records,
             CAST(sum(failed_records) AS BIGINT) AS failed_records
      FROM ({PRESET_SCORECARD_SQL}) GROUP BY dimension)
"""
SCORECARD_BY_TABLE_SQL = f"""
SELECT table_name, total_records, failed_records,
       {_rate_sql('total_records', 'failed_records')} AS pass_rate_pct
FROM (SELECT table_name, CAST(sum(total_records) AS BIGINT) AS total_records,
             CAST(sum(failed_records) AS BIGINT) AS failed_records
      FROM ({PRESET_SCORECARD_SQL}) GROUP BY table_name)
"""
OVERALL_SCORE_SQL = f"""
SELECT {_rate_sql('t', 'f')} AS overall_quality_pct
FROM (SELECT sum(total_records) AS t, sum(failed_records) AS f FROM ({PRESET_SCORECARD_SQL}))
"""
QUALITY_BANDS_SQL = f"""
SELECT dimension, pass_rate_pct,
       CASE WHEN pass_rate_pct >= 99 THEN 'ok' WHEN pass_rate_pct >= 90 THEN 'warn'
            ELSE 'bad' END AS band
FROM ({DIMENSION_SCORES_SQL})
"""
CHECK_STATUS_SQL = f"""
SELECT check_name, total_records, failed_records,
       {_rate_sql('total_records', 'failed_records')} AS pass_rate_pct,
       CASE WHEN failed_records = 0 THEN 'ok' ELSE 'bad' END AS status
FROM ({PRESET_SCORECARD_SQL})
"""


def _one_preset_sql(check_name: str) -> str:
    return f"SELECT * FROM ({PRESET_SCORECARD_SQL}) WHERE check_name = '{check_name}'"


# ---------------------------------------------------------------------------------------------
# The preset suite and its rollups
# ---------------------------------------------------------------------------------------------


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen preset check rows."""
    return P.preset_scorecard(MigrationTables(spark, data_dir))


def check_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every preset check with its pass rate, ordered by dimension and check name."""
    return scoring.check_pass_rates(scorecard(spark, data_dir))


def dimension_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset checks summed per dimension and rated, worst dimension first."""
    return scoring.dimension_scores(scorecard(spark, data_dir))


def scorecard_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset checks summed per table label and rated."""
    return scoring.table_scores(scorecard(spark, data_dir))


def overall_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overall rate over all preset checks."""
    return scoring.overall_score(scorecard(spark, data_dir))


def quality_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dimension's rounded rate with its dashboard band."""
    dims = scoring.dimension_scores(scorecard(spark, data_dir))
    return scoring.quality_bands(dims).select("dimension", "pass_rate_pct", "band")


def check_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per preset check: counts, rate and an ok/bad status that ignores the rate."""
    return scoring.check_status(scorecard(spark, data_dir))


def publish_scorecard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the preset scorecard as ``DQ_SCORECARD`` and return what the view holds."""
    return scoring.publish_scorecard(scorecard(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str, generated_at: str | None = None
                ) -> DataFrame:
    """One KPI row for the preset suite; ``generated_at`` defaults to the current UTC minute."""
    from mdrecon.plans.report import run_timestamp

    return scoring.kpi_summary(
        scorecard(spark, data_dir),
        generated_at or run_timestamp(),
        missing_check=P.SOURCE_MARA_PRESENT,
        mismatch_check=P.NTGEW_MATCHES,
    )


# ---------------------------------------------------------------------------------------------
# Each preset on its own
# ---------------------------------------------------------------------------------------------


def _single(spark: SparkSession, data_dir: str, check) -> DataFrame:
    return run_checks([check], MigrationTables(spark, data_dir).as_dict())


def mara_mtart_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material type must be filled in the target material master."""
    return _single(spark, data_dir, P.Q_MTART_NOT_NULL)


def mara_meins_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base unit of measure must be filled in the target material master."""
    return _single(spark, data_dir, P.Q_MEINS_NOT_NULL)


def makt_maktx_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description text must be filled in the target descriptions."""
    return _single(spark, data_dir, P.Q_MAKTX_NOT_NULL)


def kna1_name1_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer name must be filled in the target customer master."""
    return _single(spark, data_dir, P.Q_NAME1_NOT_NULL)


def mara_mtart_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material type must be one of the six allowed types."""
    return _single(spark, data_dir, P.Q_MTART_ALLOWED)


def mara_ntgew_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net weight must be a positive number."""
    return _single(spark, data_dir, P.Q_NTGEW_POSITIVE)


def marc_beskz_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procurement type in plant data must be E, F or X."""
    return _single(spark, data_dir, P.Q_BESKZ_ALLOWED)


def kna1_land1_two_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer country key must be two characters long after trimming spaces."""
    return _single(spark, data_dir, P.Q_LAND1_TWO_CHARS)


def mara_matnr_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material number must not repeat in the target material master."""
    return _single(spark, data_dir, P.Q_MATNR_UNIQUE)


def makt_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material and language pair must not repeat in the target descriptions."""
    return _single(spark, data_dir, P.Q_MAKT_KEY_UNIQUE)


def kna1_kunnr_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer number must not repeat in the target customer master."""
    return _single(spark, data_dir, P.Q_KUNNR_UNIQUE)


def makt_matnr_in_mara(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every description row must belong to a material of the target material master."""
    return _single(spark, data_dir, P.Q_MAKT_IN_MARA)


def marc_matnr_in_mara(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plant row must belong to a material of the target material master."""
    return _single(spark, data_dir, P.Q_MARC_IN_MARA)


def src_mara_present_in_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source material row must have its material in the target."""
    return _single(spark, data_dir, P.Q_SOURCE_MARA_PRESENT)


def mara_ntgew_matches_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over matched source and target materials, the net weight must agree."""
    return _single(spark, data_dir, P.Q_NTGEW_MATCHES)


MARA_MTART_NOT_NULL_SQL = _one_preset_sql(P.MTART_NOT_NULL)
MARA_MEINS_NOT_NULL_SQL = _one_preset_sql(P.MEINS_NOT_NULL)
MAKT_MAKTX_NOT_NULL_SQL = _one_preset_sql(P.MAKTX_NOT_NULL)
KNA1_NAME1_NOT_NULL_SQL = _one_preset_sql(P.NAME1_NOT_NULL)
MARA_MTART_ALLOWED_SQL = _one_preset_sql(P.MTART_ALLOWED)
MARA_NTGEW_POSITIVE_SQL = _one_preset_sql(P.NTGEW_POSITIVE)
MARC_BESKZ_ALLOWED_SQL = _one_preset_sql(P.BESKZ_ALLOWED)
KNA1_LAND1_TWO_CHARS_SQL = _one_preset_sql(P.LAND1_TWO_CHARS)
MARA_MATNR_UNIQUE_SQL = _one_preset_sql(P.MATNR_UNIQUE)
MAKT_KEY_UNIQUE_SQL = _one_preset_sql(P.MAKT_KEY_UNIQUE)
KNA1_KUNNR_UNIQUE_SQL = _one_preset_sql(P.KUNNR_UNIQUE)
MAKT_MATNR_IN_MARA_SQL = _one_preset_sql(P.MAKT_IN_MARA)
MARC_MATNR_IN_MARA_SQL = _one_preset_sql(P.MARC_IN_MARA)
SRC_MARA_PRESENT_IN_TARGET_SQL = _one_preset_sql(P.SOURCE_MARA_PRESENT)
MARA_NTGEW_MATCHES_SOURCE_SQL = _one_preset_sql(P.NTGEW_MATCHES)


# ---------------------------------------------------------------------------------------------
# Check kinds applied to other columns
# ---------------------------------------------------------------------------------------------


# Allowed industry sectors for the in-domain example.
INDUSTRY_SECTORS = ("M", "C", "A")

ORT01_NOT_NULL = NotBlank(P.COMPLETENESS, "KNA1.ORT01 not null", "KNA1", "kna1", column="ort01")
MBRSH_ALLOWED = InDomain(P.VALIDITY, "MARA.MBRSH in (M,C,A)", "MARA", "mara", column="mbrsh",
                         values=INDUSTRY_SECTORS)
NTGEW_ABOVE_ZERO = Positive(P.VALIDITY, "MARA.NTGEW > 0", "MARA", "mara", column="ntgew")
SOURCE_MATNR_LENGTH = TrimmedLength(P.VALIDITY, "SRC_MARA.MATNR is 18 characters", "SRC_MARA",
                                    "src_mara", column="matnr", length=18)
MARC_KEY_UNIQUE = UniqueKey(P.UNIQUENESS, "MARC (MATNR,WERKS) unique", "MARC", "marc",
                            keys=("matnr", "werks"))
WERKS_IN_PLANTS = References(P.REFERENTIAL, "MARC.WERKS exists in T001W", "MARC", "marc",
                             keys=("werks",), parent="t001w")
SOURCE_KNA1_PRESENT = PresentInTarget(P.CONSISTENCY, "Source KNA1 rows present in target", "KNA1",
                                      "src_kna1", keys=("kunnr",), target="kna1")
LAND1_MATCHES = MatchesSource(P.CONSISTENCY, "KNA1.LAND1 matches source", "KNA1", "src_kna1",
                              keys=("kunnr",), target="kna1", column="land1")
MBRSH_ONE_CHARACTER = CustomCheck(P.VALIDITY, "MARA.MBRSH is one character", "MARA", "mara",
                                  fails_when="mbrsh IS NOT NULL AND char_length(mbrsh) <> 1")


def not_blank_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness kind on the customer city."""
    return _single(spark, data_dir, ORT01_NOT_NULL)


def in_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity kind on the industry sector."""
    return _single(spark, data_dir, MBRSH_ALLOWED)


def positive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity kind: missing, zero or negative net weights."""
    return _single(spark, data_dir, NTGEW_ABOVE_ZERO)


def trimmed_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity kind: source material numbers that are not 18 characters after trimming."""
    return _single(spark, data_dir, SOURCE_MATNR_LENGTH)


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness kind on the material-plant key."""
    return _single(spark, data_dir, MARC_KEY_UNIQUE)


def references_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referential kind: plant rows against the plant list."""
    tables = MigrationTables(spark, data_dir)
    return run_checks([WERKS_IN_PLANTS], {"marc": tables.marc, "t001w": tables.t001w})


def present_in_target_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistency kind: source customers absent from the target."""
    return _single(spark, data_dir, SOURCE_KNA1_PRESENT)


def matches_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistency kind: matched customer pairs whose country differs."""
    return _single(spark, data_dir, LAND1_MATCHES)


def custom_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-defined check: industry sector present but not one character long."""
    return _single(spark, data_dir, MBRSH_ONE_CHARACTER)


NOT_BLANK_CHECK_SQL = """
SELECT 'Completeness' AS dimension, 'KNA1.ORT01 not null' AS check_name, 'KNA1' AS table_name,
       count(*) AS total_records,
       count(*) FILTER (WHERE ort01 IS NULL OR trim(ort01, ' ') = '') AS failed_records
FROM kna1
"""
IN_DOMAIN_CHECK_SQL = """
SELECT 'Validity' AS dimension, 'MARA.MBRSH in (M,C,A)' AS check_name, 'MARA' AS table_name,
       count(*) AS total_records,
       count(*) FILTER (WHERE mbrsh NOT IN ('M', 'C', 'A')) AS failed_records
FROM mara
"""
POSITIVE_CHECK_SQL = """
SELECT 'Validity' AS dimension, 'MARA.NTGEW > 0' AS check_name, 'MARA' AS table_name,
       count(*) AS total_records,
       count(*) FILTER (WHERE ntgew IS NULL OR isnan(ntgew) OR ntgew <= 0) AS failed_records
FROM mara
"""
TRIMMED_LENGTH_CHECK_SQL = """
SELECT 'Validity' AS dimension, 'SRC_MARA.MATNR is 18 characters' AS check_name,
       'SRC_MARA' AS table_name, count(*) AS total_records,
       count(*) FILTER (WHERE length(trim(matnr, ' ')) <> 18) AS failed_records
FROM src_mara
"""
UNIQUE_KEY_CHECK_SQL = """
SELECT 'Uniqueness' AS dimension, 'MARC (MATNR,WERKS) unique' AS check_name,
       'MARC' AS table_name, CAST(coalesce(sum(k), 0) AS BIGINT) AS total_records,
       CAST(coalesce(sum(k - 1), 0) AS BIGINT) AS failed_records
FROM (SELECT count(*) AS k FROM marc GROUP BY matnr, werks)
"""
REFERENCES_CHECK_SQL = """
SELECT 'Referential Integrity' AS dimension, 'MARC.WERKS exists in T001W' AS check_name,
       'MARC' AS table_name, count(*) AS total_records,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM t001w p WHERE p.werks = c.werks))
         AS failed_records
FROM marc c
"""
PRESENT_IN_TARGET_CHECK_SQL = """
SELECT 'Consistency' AS dimension, 'Source KNA1 rows present in target' AS check_name,
       'KNA1' AS table_name, count(*) AS total_records,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM kna1 t WHERE t.kunnr = s.kunnr))
         AS failed_records
FROM src_kna1 s
"""
MATCHES_SOURCE_CHECK_SQL = """
SELECT 'Consistency' AS dimension, 'KNA1.LAND1 matches source' AS check_name,
       'KNA1' AS table_name, count(*) AS total_records,
       count(*) FILTER (WHERE s.land1 <> t.land1) AS failed_records
FROM src_kna1 s JOIN kna1 t ON s.kunnr = t.kunnr
"""
CUSTOM_CHECK_SQL = """
SELECT 'Validity' AS dimension, 'MARA.MBRSH is one character' AS check_name,
       'MARA' AS table_name, count(*) AS total_records,
       count(*) FILTER (WHERE mbrsh IS NOT NULL AND length(mbrsh) <> 1) AS failed_records
FROM mara
"""


# ---------------------------------------------------------------------------------------------
# Wider suites
# ---------------------------------------------------------------------------------------------


def consistency_suite_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The presence check for every source/target pair: materials, descriptions, plant data
    and customers."""
    checks = [
        PresentInTarget(P.CONSISTENCY, "Source MARA rows present in target", "MARA", "src_mara",
                        keys=("matnr",), target="mara"),
        PresentInTarget(P.CONSISTENCY, "Source MAKT rows present in target", "MAKT", "src_makt",
                        keys=("matnr", "spras"), target="makt"),
        PresentInTarget(P.CONSISTENCY, "Source MARC rows present in target", "MARC", "src_marc",
                        keys=("matnr", "werks"), target="marc"),
        PresentInTarget(P.CONSISTENCY, "Source KNA1 rows present in target", "KNA1", "src_kna1",
                        keys=("kunnr",), target="kna1"),
    ]
    return run_checks(checks, MigrationTables(spark, data_dir).as_dict())


def _presence_sql(label: str, name: str, keys: list[str]) -> str:
    cond = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    return f"""
SELECT 'Consistency' AS dimension, 'Source {label} rows present in target' AS check_name,
       '{label}' AS table_name, count(*) AS total_records,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {name} t WHERE {cond})) AS failed_records
FROM src_{name} s"""


CONSISTENCY_SUITE_ALL_TABLES_SQL = " UNION ALL ".join(
    [
        _presence_sql("MARA", "mara", ["matnr"]),
        _presence_sql("MAKT", "makt", ["matnr", "spras"]),
        _presence_sql("MARC", "marc", ["matnr", "werks"]),
        _presence_sql("KNA1", "kna1", ["kunnr"]),
    ]
)


def scorecard_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two material consistency checks per source extract wave, to see which wave brought
    the defects. One pass over aggregates of each side, whatever the key repeats."""
    t = MigrationTables(spark, data_dir)
    stats = pair_stats(
        t.src_mara, t.mara, ["matnr"], ["matnr"], as_number("ntgew"), nan_to_null("ntgew"),
        by=["batch_id"],
    )
    total = F.col("source_rows") + F.col("matched_pairs")
    failed = F.col("missing_rows") + F.col("mismatched_pairs")
    return stats.select(
        "batch_id", "source_rows", "missing_rows", "matched_pairs", "mismatched_pairs",
        pass_rate(total, failed).alias("pass_rate_pct"),
    )


SCORECARD_BY_BATCH_SQL = f"""
WITH tm AS {TYPED_MARA_SQL},
per_wave AS (
  SELECT batch_id, count(*) AS source_rows,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM mara p WHERE p.matnr = s.matnr))
           AS missing_rows
  FROM src_mara s GROUP BY batch_id),
per_wave_pairs AS (
  SELECT s.batch_id, count(*) AS matched_pairs,
         count(*) FILTER (WHERE {as_number_sql('s.ntgew')} <> t.ntgew) AS mismatched_pairs
  FROM src_mara s JOIN tm t ON s.matnr = t.matnr GROUP BY s.batch_id)
SELECT w.batch_id, w.source_rows, w.missing_rows,
       coalesce(p.matched_pairs, 0) AS matched_pairs,
       coalesce(p.mismatched_pairs, 0) AS mismatched_pairs,
       {_rate_sql('(w.source_rows + coalesce(p.matched_pairs, 0))',
                  '(w.missing_rows + coalesce(p.mismatched_pairs, 0))')} AS pass_rate_pct
FROM per_wave w LEFT JOIN per_wave_pairs p ON w.batch_id = p.batch_id
"""

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20240110


def sampled_check_pass_rates(
    spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Estimate the row-level preset pass rates from a Bernoulli sample of each table: every row
    is kept independently with probability ``fraction``, so the scan reads the whole table but
    the checks only touch the sample."""
    tables = MigrationTables(spark, data_dir).as_dict()
    by_table: dict[str, list] = {}
    for c in P.ROW_LEVEL_PRESETS:
        by_table.setdefault(c.table, []).append(c)
    parts = []
    for i, (table, checks) in enumerate(by_table.items()):
        sample = tables[table].sample(withReplacement=False, fraction=fraction, seed=seed + i)
        parts.append(row_check_results(sample, checks))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rows, failed = F.col("total_records"), F.col("failed_records")
    return out.select(
        "check_name",
        rows.alias("sampled_rows"),
        failed.alias("sampled_failed"),
        (F.lit(100.0) * (rows - failed) / F.nullif(rows, F.lit(0))).alias("est_pass_rate_pct"),
    )
