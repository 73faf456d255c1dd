"""Sign-off of a migration: which materials arrived whole, and the load that repairs the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.functions.dates import is_valid_iso_date
from mdrecon.functions.numbers import strict_number
from mdrecon.operators.profiling import reasons_column
from mdrecon.operators.reconcile import near_miss_keys
from mdrecon.plans import presets as P
from mdrecon.plans.extracts import SOURCE_LATEST_SNAPSHOT_SQL, latest_material_versions
from mdrecon.plans.profiling import ERSDA_DATE_VALIDITY_SQL
from mdrecon.plans.reconciliation import NEAR_MISS_KEYS_SQL
from mdrecon.plans.suite import TYPED_MARA_SQL
from mdrecon.session import new_run_dir
from mdrecon.sources import sinks
from mdrecon.sources.tables import MARA, MigrationTables

# ---------------------------------------------------------------------------------------------
# Readiness
# ---------------------------------------------------------------------------------------------


def material_cutover_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every source material, whether it arrived whole: its master record, all its
    descriptions and all its plant assignments.

    The rows of all six tables are tagged with their side and grouped twice, first per part of a
    material, then per material; no table is joined, so a hot material costs one row per task."""
    t = MigrationTables(spark, data_dir)

    def parts(df: DataFrame, kind: str, part: Column, is_source: bool) -> DataFrame:
        return df.where(F.col("matnr").isNotNull()).select(
            "matnr", F.lit(kind).alias("kind"), part.alias("part"),
            F.lit(is_source).alias("in_source"), F.lit(not is_source).alias("in_target"))

    rows = (
        parts(t.src_mara, "master", F.lit(None).cast("string"), True)
        .unionByName(parts(t.mara, "master", F.lit(None).cast("string"), False))
        .unionByName(parts(t.src_makt, "description", F.col("spras"), True))
        .unionByName(parts(t.makt, "description", F.col("spras"), False))
        .unionByName(parts(t.src_marc, "plant", F.col("werks"), True))
        .unionByName(parts(t.marc, "plant", F.col("werks"), False))
    )
    per_part = rows.groupBy("matnr", "kind", "part").agg(
        F.bool_or("in_source").alias("in_source"), F.bool_or("in_target").alias("in_target"))

    def delivered(kind: str) -> Column:
        return (F.col("kind") == kind) & F.col("in_source") & F.col("part").isNotNull()

    found = per_part.groupBy("matnr").agg(
        F.bool_or("in_source").alias("_delivered"),
        F.bool_or((F.col("kind") == "master") & F.col("in_target")).alias("in_target"),
        F.count_if(delivered("description")).alias("source_descriptions"),
        F.count_if(delivered("description") & ~F.col("in_target")).alias("missing_descriptions"),
        F.count_if(delivered("plant")).alias("source_plants"),
        F.count_if(delivered("plant") & ~F.col("in_target")).alias("missing_plants"),
    ).where("_delivered").drop("_delivered")
    missing = F.col("missing_descriptions") + F.col("missing_plants")
    expected = F.col("source_descriptions") + F.col("source_plants")
    return found.withColumn(
        "status",
        F.when(F.col("in_target") & (missing == 0), "complete")
        .when(~F.col("in_target") & (missing == expected), "absent")
        .otherwise("partial"))


MATERIAL_CUTOVER_READINESS_SQL = """
WITH keys AS (SELECT matnr FROM src_mara UNION SELECT matnr FROM src_makt
              UNION SELECT matnr FROM src_marc),
d AS (SELECT s.matnr, count(*) AS n, count(*) FILTER (WHERE NOT EXISTS (
        SELECT 1 FROM makt t WHERE t.matnr = s.matnr AND t.spras = s.spras)) AS missing
      FROM (SELECT DISTINCT matnr, spras FROM src_makt WHERE spras IS NOT NULL) s GROUP BY s.matnr),
p AS (SELECT s.matnr, count(*) AS n, count(*) FILTER (WHERE NOT EXISTS (
        SELECT 1 FROM marc t WHERE t.matnr = s.matnr AND t.werks = s.werks)) AS missing
      FROM (SELECT DISTINCT matnr, werks FROM src_marc WHERE werks IS NOT NULL) s GROUP BY s.matnr),
r AS (SELECT k.matnr, EXISTS (SELECT 1 FROM mara t WHERE t.matnr = k.matnr) AS in_target,
             coalesce(d.n, 0) AS source_descriptions, coalesce(d.missing, 0) AS missing_descriptions,
             coalesce(p.n, 0) AS source_plants, coalesce(p.missing, 0) AS missing_plants
      FROM keys k LEFT JOIN d ON d.matnr = k.matnr LEFT JOIN p ON p.matnr = k.matnr
      WHERE k.matnr IS NOT NULL)
SELECT *, CASE WHEN in_target AND missing_descriptions = 0 AND missing_plants = 0 THEN 'complete'
               WHEN NOT in_target AND missing_descriptions = source_descriptions
                    AND missing_plants = source_plants THEN 'absent'
               ELSE 'partial' END AS status
FROM r
"""


# ---------------------------------------------------------------------------------------------
# Correction load
# ---------------------------------------------------------------------------------------------

NEAR_MISS = "MARA.MATNR close to a target key"
ERSDA_VALID = "MARA.ERSDA valid date"


def material_corrections(source: DataFrame, target: DataFrame) -> DataFrame:
    """The latest source version of each material that the target lacks or holds differently, or
    that is unfit to load, with its ``action`` (insert, update or reject) and the ``reasons`` of a
    rejection. Weights are numbers; a weight text that is more than a number is none."""
    columns = MARA.column_names
    latest = latest_material_versions(source).withColumn("ntgew", strict_number("ntgew"))
    near = near_miss_keys(source, target, "matnr").select(
        F.col("source_key").alias("matnr"), F.lit(True).alias("_near")).distinct()
    # all target rows of a key agree with a version if their lowest and highest row do
    row = F.struct(*[F.col(c) for c in columns if c != "matnr"])
    stored = target.where(F.col("matnr").isNotNull()).groupBy("matnr").agg(
        F.min(row).alias("_lowest"), F.max(row).alias("_highest"))
    reasons = reasons_column([
        *[(c.check_name, c.failure()) for c in (P.Q_MTART_NOT_NULL, P.Q_MTART_ALLOWED,
                                                P.Q_MEINS_NOT_NULL, P.Q_NTGEW_POSITIVE)],
        (NEAR_MISS, F.col("_near")),
        (ERSDA_VALID, ~F.coalesce(is_valid_iso_date("ersda"), F.lit(False))),
    ])
    same = row.eqNullSafe(F.col("_lowest")) & row.eqNullSafe(F.col("_highest"))
    action = (F.when(F.size("reasons") > 0, "reject")
              .when(F.col("_lowest").isNull(), "insert")
              .when(~same, "update"))
    return (latest.join(near, "matnr", "left").join(stored, "matnr", "left")
            .withColumn("reasons", reasons).withColumn("action", action)
            .where(F.col("action").isNotNull()).select(*columns, "action", "reasons"))


def target_correction_load(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """The repair of the material master: rows to insert or update so that the target agrees with
    the latest source version, and rows unfit to load.

    Writes ``insert`` and ``update`` in the target's schema, ready to load, and ``reject`` with the
    reasons, under ``out_dir``. Returns every row with its action."""
    out_dir = (out_dir or new_run_dir(spark, "corrections")).rstrip("/")
    t = MigrationTables(spark, data_dir)
    found = material_corrections(t.src_mara, t.mara)
    path = sinks.refresh_table(found, f"{out_dir}/all")
    found = spark.read.schema(found.schema).parquet(path)
    for action in ("insert", "update"):
        sinks.refresh_table(found.where(F.col("action") == action).select(*MARA.column_names),
                            f"{out_dir}/{action}")
    sinks.refresh_table(found.where(F.col("action") == "reject").drop("action"),
                        f"{out_dir}/reject")
    return found.select("matnr", "action", "mtart", "mbrsh", "matkl", "meins", "ntgew", "ersda")


_SAME_SQL = " AND ".join(f"t.{c} IS NOT DISTINCT FROM c.{c}" for c in MARA.column_names[1:])

TARGET_CORRECTION_LOAD_SQL = f"""
WITH c AS (
  SELECT matnr, mtart, mbrsh, matkl, meins, ersda,
         CASE WHEN regexp_full_match(trim(ntgew, ' '),
                '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(ntgew, ' ') AS DOUBLE) END AS ntgew
  FROM ({SOURCE_LATEST_SNAPSHOT_SQL})),
r AS (
  SELECT c.*, CASE
    WHEN matnr IN (SELECT source_matnr FROM ({NEAR_MISS_KEYS_SQL}))
      OR coalesce(trim(mtart, ' '), '') = '' OR coalesce(trim(meins, ' '), '') = ''
      OR mtart NOT IN ('FERT', 'HALB', 'ROH', 'HAWA', 'DIEN', 'VERP')
      OR ntgew IS NULL OR ntgew <= 0 OR ersda IS NULL
      OR ersda IN (SELECT ersda FROM ({ERSDA_DATE_VALIDITY_SQL})) THEN 'reject'
    WHEN NOT EXISTS (SELECT 1 FROM mara t WHERE t.matnr = c.matnr) THEN 'insert'
    WHEN EXISTS (SELECT 1 FROM {TYPED_MARA_SQL} t WHERE t.matnr = c.matnr AND NOT ({_SAME_SQL}))
      THEN 'update' END AS action
  FROM c)
SELECT matnr, action, mtart, mbrsh, matkl, meins, ntgew, ersda FROM r WHERE action IS NOT NULL
"""


# ---------------------------------------------------------------------------------------------
# Closed plants
# ---------------------------------------------------------------------------------------------

MIGRATION_START = "2026-03-02"


def closed_plant_assignments(spark: SparkSession, data_dir: str, start: str = MIGRATION_START
                             ) -> DataFrame:
    """Materials assigned to a plant that had closed before the migration began, with the number of
    open plants of the same company that have the material too.

    A material has at most one row per plant once repeats are gone, which bounds the lists."""
    t = MigrationTables(spark, data_dir)
    pairs = t.marc.select("matnr", "werks").dropna().distinct().join(t.plant_status, "werks")
    is_open = (F.col("valid_from") <= start) & (F.col("valid_to") >= start)
    closed = F.when(F.col("valid_to") < start, F.struct("werks", "valid_to"))
    return (pairs.groupBy("matnr", "bukrs")
            .agg(F.count_if(is_open).alias("open_plants"), F.collect_list(closed).alias("closed"))
            .select("matnr", "bukrs", "open_plants", F.explode("closed").alias("plant"))
            .select("matnr", "plant.werks", "bukrs", "plant.valid_to", "open_plants"))


CLOSED_PLANT_ASSIGNMENTS_SQL = f"""
WITH p AS (SELECT DISTINCT m.matnr, m.werks, s.bukrs, s.valid_from, s.valid_to
           FROM marc m JOIN plant_status s ON m.werks = s.werks WHERE m.matnr IS NOT NULL)
SELECT matnr, werks, bukrs, valid_to,
       (SELECT count(*) FROM p o WHERE o.matnr = p.matnr AND o.bukrs = p.bukrs
          AND o.valid_from <= '{MIGRATION_START}' AND o.valid_to >= '{MIGRATION_START}') AS open_plants
FROM p WHERE valid_to < '{MIGRATION_START}'
"""
