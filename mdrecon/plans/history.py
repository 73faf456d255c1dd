"""The source extracts over time: every version of a material, and which one a text was written for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.operators import extracts as E
from mdrecon.plans.extracts import MARA_FIELDS, SOURCE_LATEST_SNAPSHOT_SQL
from mdrecon.session import new_run_dir
from mdrecon.sources.tables import MigrationTables

HISTORY_COLUMNS = ["matnr", "version", *MARA_FIELDS, "from_batch", "to_batch"]
HISTORY_SCHEMA = ("matnr string, version bigint, " + ", ".join(f"{c} string" for c in MARA_FIELDS)
                  + ", from_batch bigint, to_batch bigint")


def read_history(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The history stored under ``folder``, or what it was before the wave ``before`` came in.

    Current versions are replaced by each extension, closed ones are kept for good. What an extension
    left behind when it was interrupted is not read."""
    current = spark.read.schema(f"{HISTORY_SCHEMA}, upto bigint").parquet(f"{folder}/current")
    closed = spark.read.schema(f"{HISTORY_SCHEMA}, upto bigint").parquet(f"{folder}/closed")
    if before is not None:
        current = current.where(F.col("upto") < before)
    newest = F.lit(current.agg(F.max("upto")).first()[0])
    return (current.where(F.col("upto") == newest)
            .unionByName(closed.where(F.col("upto") <= newest)).select(*HISTORY_COLUMNS))


def extend_stored_history(spark: SparkSession, folder: str, rows: DataFrame, first: bool = False
                          ) -> None:
    """Add extract rows to the history under ``folder``; their waves must be later than the stored
    ones. Only current versions are read and written again. A repeated run replaces its own files."""
    upto = rows.agg(F.max("batch_id")).first()[0]
    if upto is None and not first:
        return
    stored = spark.createDataFrame([], HISTORY_SCHEMA) if first else read_history(spark, folder, upto)
    changed = E.extend_history(stored, rows, "matnr", MARA_FIELDS, "extracted_at")
    closed = F.col("to_batch").isNotNull()
    for part, which in (("closed", closed), ("current", ~closed)):
        changed.where(which).write.mode("overwrite").parquet(f"{folder}/{part}/upto={upto or 0}")


def material_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each source material and the waves in which it held. Stores the history of all
    waves but the newest, then extends it by that one, as each new delivery does."""
    src = MigrationTables(spark, data_dir).src_mara
    newest = src.agg(F.max("batch_id")).first()[0] or 0
    folder = new_run_dir(spark, "material-history")
    extend_stored_history(spark, folder, src.where(F.col("batch_id") < newest), first=True)
    extend_stored_history(spark, folder, src.where(F.col("batch_id") == newest))
    return read_history(spark, folder)


_VALUES_SQL = ", ".join(MARA_FIELDS)
MATERIAL_HISTORY_SQL = f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY matnr, batch_id ORDER BY
             extracted_at DESC, {', '.join(f'{c} ASC NULLS FIRST' for c in MARA_FIELDS)}) AS rn
           FROM src_mara WHERE matnr IS NOT NULL) WHERE rn = 1),
v AS (SELECT *, lag(ROW({_VALUES_SQL})) OVER (PARTITION BY matnr ORDER BY batch_id)
             IS DISTINCT FROM ROW({_VALUES_SQL}) AS begins FROM s)
SELECT matnr, row_number() OVER w AS version, {_VALUES_SQL}, batch_id AS from_batch,
       lead(batch_id) OVER w AS to_batch
FROM v WHERE begins WINDOW w AS (PARTITION BY matnr ORDER BY batch_id)
"""


def description_material_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each delivered description the material version in force at that time, and whether the
    material type has changed since.

    The versions of a material, one per wave at most, travel as one list. Each description looks up its
    own, so a material with very many descriptions can be split between tasks."""
    t = MigrationTables(spark, data_dir)
    states = E.latest_rows(t.src_mara.select("matnr", *MARA_FIELDS, "batch_id", "extracted_at"),
                           ["matnr", "batch_id"], ["extracted_at"], MARA_FIELDS)
    versions = states.groupBy("matnr").agg(
        F.array_sort(F.collect_list(F.struct("batch_id", "mtart"))).alias("versions"))
    before = F.filter("versions", lambda v: v["batch_id"] <= F.col("written"))
    texts = t.src_makt.select("matnr", "spras", F.col("batch_id").alias("written"))
    named = (texts.where(F.col("matnr").isNotNull()).join(versions, "matnr", "left")
             .withColumn("in_force", F.try_element_at(before, F.lit(-1)))
             .withColumn("latest", F.try_element_at("versions", F.lit(-1))))
    changed = F.col("in_force").isNotNull() & ~F.col("in_force.mtart").eqNullSafe(F.col("latest.mtart"))
    nameless = texts.where(F.col("matnr").isNull()).select(
        "matnr", "spras", F.col("written").alias("batch_id"),
        F.lit(None).cast("long").alias("material_batch_id"), F.lit(None).cast("string").alias("mtart"),
        F.lit(False).alias("type_changed"))
    return named.select("matnr", "spras", F.col("written").alias("batch_id"),
                        F.col("in_force.batch_id").alias("material_batch_id"),
                        F.col("in_force.mtart").alias("mtart"),
                        changed.alias("type_changed")).unionByName(nameless)


DESCRIPTION_MATERIAL_VERSIONS_SQL = f"""
WITH latest AS ({SOURCE_LATEST_SNAPSHOT_SQL}),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY matnr, batch_id ORDER BY
        extracted_at DESC, {', '.join(f'{c} ASC NULLS FIRST' for c in MARA_FIELDS)}) AS rn
      FROM src_mara WHERE matnr IS NOT NULL) WHERE rn = 1),
d AS (SELECT d.matnr, d.spras, d.batch_id, (SELECT max(batch_id) FROM s
        WHERE s.matnr = d.matnr AND s.batch_id <= d.batch_id) AS material_batch_id FROM src_makt d)
SELECT d.matnr, d.spras, d.batch_id, d.material_batch_id, s.mtart,
       d.material_batch_id IS NOT NULL AND s.mtart IS DISTINCT FROM l.mtart AS type_changed
FROM d LEFT JOIN s ON s.matnr = d.matnr AND s.batch_id = d.material_batch_id
LEFT JOIN latest l ON l.matnr = d.matnr
"""
