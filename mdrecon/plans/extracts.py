"""Jobs over the source extract waves of the material master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mdrecon.operators import extracts as E
from mdrecon.sources.tables import MARA, MigrationTables

# Business columns of the material extract, in tie-break order.
MARA_FIELDS = ("mtart", "mbrsh", "matkl", "meins", "ntgew", "ersda")
LATE_LAG_DAYS = 7


def latest_material_versions(src_mara: DataFrame) -> DataFrame:
    """The latest delivered version of each material: greatest wave, then latest extract
    time, then the smallest field values."""
    return E.latest_rows(src_mara, "matnr", ["batch_id", "extracted_at"], list(MARA_FIELDS)
                         ).select(*MARA.column_names, "batch_id", "extracted_at")


def source_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated material extracts reduced to the latest delivered version per material."""
    return latest_material_versions(MigrationTables(spark, data_dir).src_mara)


SOURCE_LATEST_SNAPSHOT_SQL = """
SELECT matnr, mtart, mbrsh, matkl, meins, ntgew, ersda, batch_id, extracted_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY matnr ORDER BY batch_id DESC, extracted_at DESC,
      mtart ASC NULLS FIRST, mbrsh ASC NULLS FIRST, matkl ASC NULLS FIRST,
      meins ASC NULLS FIRST, ntgew ASC NULLS FIRST, ersda ASC NULLS FIRST) AS rn
  FROM src_mara WHERE matnr IS NOT NULL) WHERE rn = 1
"""


def source_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materials whose field values changed between extract waves."""
    return E.value_changes(MigrationTables(spark, data_dir).src_mara, "matnr", MARA_FIELDS,
                           "batch_id").select("matnr", "column_name", "distinct_values",
                                              "batches")


SOURCE_VALUE_CHANGES_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT matnr, '{c}' AS column_name,
  count(DISTINCT {c}) + CAST(max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT)
    AS distinct_values,
  count(DISTINCT batch_id) AS batches
  FROM src_mara WHERE matnr IS NOT NULL GROUP BY matnr) WHERE distinct_values > 1"""
    for c in MARA_FIELDS
)


def late_extract_rows(spark: SparkSession, data_dir: str, lag_days: int = LATE_LAG_DAYS
                      ) -> DataFrame:
    """Extract rows that arrive in a wave although their extract time is more than a week
    behind what earlier waves already delivered."""
    src = MigrationTables(spark, data_dir).src_mara
    return E.late_rows(src.select("matnr", "batch_id", "extracted_at"), "batch_id",
                       "extracted_at", lag_days).select("matnr", "batch_id", "extracted_at",
                                                        "watermark")


LATE_EXTRACT_ROWS_SQL = f"""
WITH w AS (SELECT batch_id, max(extracted_at) AS latest FROM src_mara GROUP BY batch_id),
marks AS (SELECT batch_id, max(latest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING
                 AND 1 PRECEDING) - INTERVAL {LATE_LAG_DAYS} DAYS AS watermark FROM w)
SELECT s.matnr, s.batch_id, s.extracted_at, m.watermark
FROM src_mara s JOIN marks m ON s.batch_id = m.batch_id
WHERE s.extracted_at < m.watermark
"""
