"""Reconciliation jobs: what never arrived, what changed on the way, and how counts compare.

Every job takes ``(spark, data_dir)``; the ``*_SQL`` constants state the same results in SQL
over the raw tables and are what the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.functions.text import rtrim_spaces
from mdrecon.operators import reconcile as R
from mdrecon.plans.suite import TYPED_MARA_SQL, as_number_sql
from mdrecon.sources.tables import MigrationTables

# Width of the target description column; longer source texts are cut to it on load.
DESCRIPTION_WIDTH = 40
WEIGHT_TOLERANCE = 0.001


def missing_in_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source material rows whose material never arrived in the target material master."""
    t = MigrationTables(spark, data_dir)
    return R.missing_in_target(t.src_mara, t.mara, ["matnr"], ["matnr", "mtart"])


MISSING_IN_TARGET_SQL = """
SELECT s.matnr, s.mtart FROM src_mara s
WHERE NOT EXISTS (SELECT 1 FROM mara t WHERE t.matnr = s.matnr)
"""


def missing_in_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target material rows with no counterpart in the source extract (the reverse list)."""
    t = MigrationTables(spark, data_dir)
    return R.missing_in_target(t.mara, t.src_mara, ["matnr"], ["matnr", "mtart"])


MISSING_IN_SOURCE_SQL = """
SELECT t.matnr, t.mtart FROM mara t
WHERE NOT EXISTS (SELECT 1 FROM src_mara s WHERE s.matnr = t.matnr)
"""


def weight_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched materials whose source weight, read as a number, differs from the target."""
    t = MigrationTables(spark, data_dir)
    return R.weight_differences(t.src_mara, t.mara)


WEIGHT_MISMATCHES_SQL = f"""
SELECT s.matnr, s.ntgew AS source_weight, t.ntgew AS target_weight
FROM src_mara s JOIN {TYPED_MARA_SQL} t ON s.matnr = t.matnr
WHERE {as_number_sql('s.ntgew')} <> t.ntgew
"""


def weight_mismatch_tolerance(spark: SparkSession, data_dir: str,
                              tolerance: float = WEIGHT_TOLERANCE) -> DataFrame:
    """Weight mismatches larger than an absolute tolerance, with the absolute difference."""
    t = MigrationTables(spark, data_dir)
    return R.weight_differences(t.src_mara, t.mara, mode="tolerance", tolerance=tolerance)


WEIGHT_MISMATCH_TOLERANCE_SQL = f"""
SELECT s.matnr, s.ntgew AS source_weight, t.ntgew AS target_weight,
       abs({as_number_sql('s.ntgew')} - t.ntgew) AS abs_diff
FROM src_mara s JOIN {TYPED_MARA_SQL} t ON s.matnr = t.matnr
WHERE abs({as_number_sql('s.ntgew')} - t.ntgew) > {WEIGHT_TOLERANCE}
"""


def weight_mismatch_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight mismatches where a value missing on exactly one side also counts."""
    t = MigrationTables(spark, data_dir)
    return R.weight_differences(t.src_mara, t.mara, mode="null_safe")


WEIGHT_MISMATCH_NULL_SAFE_SQL = f"""
SELECT s.matnr, s.ntgew AS source_weight, t.ntgew AS target_weight
FROM src_mara s JOIN {TYPED_MARA_SQL} t ON s.matnr = t.matnr
WHERE {as_number_sql('s.ntgew')} IS DISTINCT FROM t.ntgew
"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and target row counts of the material master, descriptions and customers."""
    t = MigrationTables(spark, data_dir)
    return R.row_counts(
        {"MARA": (t.src_mara, t.mara), "MAKT": (t.src_makt, t.makt), "KNA1": (t.src_kna1, t.kna1)}
    )


ROW_COUNTS_SQL = """
SELECT 'MARA' AS table_name, (SELECT count(*) FROM src_mara) AS source_count,
       (SELECT count(*) FROM mara) AS target_count
UNION ALL SELECT 'MAKT', (SELECT count(*) FROM src_makt), (SELECT count(*) FROM makt)
UNION ALL SELECT 'KNA1', (SELECT count(*) FROM src_kna1), (SELECT count(*) FROM kna1)
"""


def key_presence_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every material key of either side with its row counts and where it is present."""
    t = MigrationTables(spark, data_dir)
    return R.key_presence(t.src_mara, t.mara, "matnr")


KEY_PRESENCE_STATUS_SQL = """
WITH s AS (SELECT matnr, count(*) AS n FROM src_mara WHERE matnr IS NOT NULL GROUP BY matnr),
     t AS (SELECT matnr, count(*) AS n FROM mara WHERE matnr IS NOT NULL GROUP BY matnr)
SELECT coalesce(s.matnr, t.matnr) AS matnr,
       CAST(coalesce(s.n, 0) AS BIGINT) AS source_rows,
       CAST(coalesce(t.n, 0) AS BIGINT) AS target_rows,
       CASE WHEN s.n > 0 AND t.n > 0 THEN 'both'
            WHEN s.n > 0 THEN 'source_only' ELSE 'target_only' END AS status
FROM s FULL OUTER JOIN t ON s.matnr = t.matnr
"""

# Text fields of the material master compared between source and target.
MARA_TEXT_FIELDS = ("mtart", "mbrsh", "matkl", "meins", "ersda")
# Customer fields compared between source and target.
KNA1_FIELDS = ("name1", "land1", "ort01")


def mara_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text field of a matched material whose target value differs from the source."""
    t = MigrationTables(spark, data_dir)
    return R.field_differences(t.src_mara, t.mara, ["matnr"], MARA_TEXT_FIELDS)


def kna1_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer name, country and city values that differ between source and target."""
    t = MigrationTables(spark, data_dir)
    return R.field_differences(t.src_kna1, t.kna1, ["kunnr"], KNA1_FIELDS)


def _field_diff_sql(table: str, key: str, fields) -> str:
    parts = [
        f"""SELECT s.{key}, '{c}' AS column_name, s.{c} AS source_value, t.{c} AS target_value
FROM src_{table} s JOIN {table} t ON s.{key} = t.{key}
WHERE s.{c} IS DISTINCT FROM t.{c}"""
        for c in fields
    ]
    return "\nUNION ALL\n".join(parts)


MARA_FIELD_DIFF_SQL = _field_diff_sql("mara", "matnr", MARA_TEXT_FIELDS)
KNA1_FIELD_DIFF_SQL = _field_diff_sql("kna1", "kunnr", KNA1_FIELDS)


def makt_description_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions that changed on the way, allowing for the target's 40-character column:
    the source text is cut to 40 characters and trailing spaces are ignored on both sides."""
    t = MigrationTables(spark, data_dir)
    diffs = R.field_differences(
        t.src_makt,
        t.makt,
        ["matnr", "spras"],
        ["maktx"],
        source_form=lambda c: rtrim_spaces(F.substring(c, 1, DESCRIPTION_WIDTH)),
        target_form=rtrim_spaces,
    )
    return diffs.select(
        "matnr", "spras", F.col("source_value").alias("source_text"),
        F.col("target_value").alias("target_text"),
    )


MAKT_DESCRIPTION_DIFF_SQL = f"""
SELECT s.matnr, s.spras, s.maktx AS source_text, t.maktx AS target_text
FROM src_makt s JOIN makt t ON s.matnr = t.matnr AND s.spras = t.spras
WHERE rtrim(substring(s.maktx, 1, {DESCRIPTION_WIDTH}), ' ')
      IS DISTINCT FROM rtrim(t.maktx, ' ')
"""


def marc_plant_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material-plant assignments of the source plant extract absent from the target."""
    t = MigrationTables(spark, data_dir)
    return R.missing_key_groups(t.src_marc, t.marc, ["matnr", "werks"])


MARC_PLANT_RECONCILIATION_SQL = """
SELECT s.matnr, s.werks, count(*) AS source_rows FROM src_marc s
WHERE s.matnr IS NOT NULL AND s.werks IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM marc t WHERE t.matnr = s.matnr AND t.werks = s.werks)
GROUP BY s.matnr, s.werks
"""


def near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For source materials missing in the target, target materials whose number matches once
    surrounding spaces and leading zeros are ignored."""
    t = MigrationTables(spark, data_dir)
    return R.near_miss_keys(t.src_mara, t.mara, "matnr").select(
        F.col("source_key").alias("source_matnr"), F.col("target_key").alias("target_matnr")
    )


def _normal_form_sql(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]+') "
        f"THEN regexp_replace({t}, '^0+([0-9])', '\\1') ELSE {t} END)"
    )


NEAR_MISS_KEYS_SQL = f"""
WITH cand AS (
  SELECT DISTINCT matnr FROM src_mara s
  WHERE matnr IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mara t WHERE t.matnr = s.matnr)),
tgt AS (SELECT DISTINCT matnr FROM mara WHERE matnr IS NOT NULL)
SELECT DISTINCT c.matnr AS source_matnr, t.matnr AS target_matnr
FROM cand c JOIN tgt t ON {_normal_form_sql('c.matnr')} = {_normal_form_sql('t.matnr')}
"""


def reverse_kna1_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target customers that no extract wave of the source has delivered."""
    t = MigrationTables(spark, data_dir)
    return R.missing_in_target(t.kna1, t.src_kna1, ["kunnr"], ["kunnr", "name1"])


REVERSE_KNA1_PRESENCE_SQL = """
SELECT t.kunnr, t.name1 FROM kna1 t
WHERE NOT EXISTS (SELECT 1 FROM src_kna1 s WHERE s.kunnr = t.kunnr)
"""
