"""The preset suite extended with further checks, rolled up at every level at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.operators.checks import add_results, run_checks
from mdrecon.operators.extracts import wave_watermarks
from mdrecon.operators.scoring import all_levels
from mdrecon.plans import presets as P
from mdrecon.plans import suite
from mdrecon.plans.extracts import LATE_EXTRACT_ROWS_SQL, LATE_LAG_DAYS
from mdrecon.sources.tables import MigrationTables

ADDED_CHECKS = (
    suite.ORT01_NOT_NULL,
    suite.MBRSH_ALLOWED,
    suite.MARC_KEY_UNIQUE,
    suite.WERKS_IN_PLANTS,
    suite.SOURCE_KNA1_PRESENT,
    suite.LAND1_MATCHES,
    suite.MBRSH_ONE_CHARACTER,
)


def delivered_on_time(src_mara: DataFrame, lag_days: int = LATE_LAG_DAYS) -> DataFrame:
    """A ready-made check row: extract rows that came well behind earlier waves."""
    marks = wave_watermarks(src_mara, "batch_id", "extracted_at", lag_days)
    return src_mara.join(marks, "batch_id", "left").agg(
        F.lit("Timeliness").alias("dimension"),
        F.lit("SRC_MARA delivered on time").alias("check_name"),
        F.lit("SRC_MARA").alias("table_name"),
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("extracted_at") < F.col("watermark")).alias("failed_records"))


def custom_suite_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preset checks, seven more and a ready-made timeliness row as one suite, per check, per
    dimension and overall."""
    t = MigrationTables(spark, data_dir)
    card = run_checks(P.PRESET_CHECKS + ADDED_CHECKS, {**t.as_dict(), "t001w": t.t001w})
    return all_levels(add_results(card, delivered_on_time(t.src_mara)))


_CHECKS_SQL = " UNION ALL ".join(f"SELECT * FROM ({sql})" for sql in (
    suite.SCORECARD_SQL, suite.NOT_BLANK_CHECK_SQL, suite.IN_DOMAIN_CHECK_SQL,
    suite.UNIQUE_KEY_CHECK_SQL, suite.REFERENCES_CHECK_SQL, suite.PRESENT_IN_TARGET_CHECK_SQL,
    suite.MATCHES_SOURCE_CHECK_SQL, suite.CUSTOM_CHECK_SQL,
    f"""SELECT 'Timeliness', 'SRC_MARA delivered on time', 'SRC_MARA',
        (SELECT count(*) FROM src_mara), (SELECT count(*) FROM ({LATE_EXTRACT_ROWS_SQL}))"""))

CUSTOM_SUITE_SCORECARD_SQL = f"""
WITH c AS ({_CHECKS_SQL}),
l AS (
  SELECT 'check' AS level, dimension, check_name, table_name, total_records, failed_records FROM c
  UNION ALL SELECT 'dimension', dimension, NULL, NULL, sum(total_records)::BIGINT,
                   sum(failed_records)::BIGINT FROM c GROUP BY dimension
  UNION ALL SELECT 'overall', NULL, NULL, NULL, sum(total_records)::BIGINT,
                   sum(failed_records)::BIGINT FROM c)
SELECT *, round(100.0 * (total_records - failed_records) / nullif(total_records, 0), 1)
          AS pass_rate_pct FROM l
"""
