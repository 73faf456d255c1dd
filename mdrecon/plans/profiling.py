"""Profiling and defect-tracing jobs over the target tables and source extracts.

Every job takes ``(spark, data_dir)``; ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.functions.dates import is_valid_iso_date
from mdrecon.functions.text import is_blank
from mdrecon.operators import profiling as Pr
from mdrecon.operators.reconcile import distinct_keys, missing_in_target
from mdrecon.plans import presets as P
from mdrecon.plans.suite import TYPED_MARA_SQL
from mdrecon.sources.tables import KNA1, MAKT, MARA, MARC, TARGET_SPECS, MigrationTables

TOP_K = 5
TOP_VALUE_COLUMNS = ("mtart", "meins", "matkl")


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, blanks, distinct values and text lengths of every column of the target tables."""
    t = MigrationTables(spark, data_dir)
    parts = []
    for spec in TARGET_SPECS.values():
        text = [c for c, typ in spec.columns if typ == "string"]
        numeric = [c for c, typ in spec.columns if typ != "string"]
        parts.append(Pr.column_profile(getattr(t, spec.name), spec.name, text, numeric))
    return _union(parts)


def _profile_sql(table: str, col: str, numeric: bool) -> str:
    src = TYPED_MARA_SQL if table == "mara" else table
    if numeric:
        return f"""SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {col} IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks,
  count(DISTINCT {col}) AS distinct_values, CAST(NULL AS INTEGER) AS min_length,
  CAST(NULL AS INTEGER) AS max_length FROM {src}"""
    return f"""SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {col} IS NULL) AS nulls,
  count(*) FILTER (WHERE trim({col}, ' ') = '') AS blanks,
  count(DISTINCT {col}) AS distinct_values, CAST(min(length({col})) AS INTEGER) AS min_length,
  CAST(max(length({col})) AS INTEGER) AS max_length FROM {src}"""


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(spec.name, c, typ != "string")
    for spec in TARGET_SPECS.values()
    for c, typ in spec.columns
)


def top_values(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The most frequent material types, units and material groups of the material master."""
    return Pr.top_values(MigrationTables(spark, data_dir).mara, TOP_VALUE_COLUMNS, k)


TOP_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  SELECT '{c}' AS column_name,
         CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) AS INTEGER) AS rank,
         {c} AS value, count(*) AS frequency
  FROM mara WHERE {c} IS NOT NULL GROUP BY {c}) WHERE rank <= {TOP_K}"""
    for c in TOP_VALUE_COLUMNS
)


def domain_violation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct offending values behind the two domain checks, with their row counts."""
    t = MigrationTables(spark, data_dir)
    return Pr.domain_violations(t.mara, "mtart", P.MATERIAL_TYPES, P.MTART_ALLOWED).unionByName(
        Pr.domain_violations(t.marc, "beskz", P.PROCUREMENT_TYPES, P.BESKZ_ALLOWED)
    )


DOMAIN_VIOLATION_VALUES_SQL = """
SELECT 'MARA.MTART in allowed material types' AS check_name, mtart AS value,
       count(*) AS row_count
FROM mara WHERE mtart NOT IN ('FERT', 'HALB', 'ROH', 'HAWA', 'DIEN', 'VERP') GROUP BY mtart
UNION ALL
SELECT 'MARC.BESKZ in (E,F,X)', beskz, count(*) FROM marc
WHERE beskz NOT IN ('E', 'F', 'X') GROUP BY beskz
"""


def declared_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target text columns holding values longer than their declared length."""
    t = MigrationTables(spark, data_dir)
    return _union(
        [Pr.declared_length_violations(getattr(t, s.name), s.name, s.declared_lengths)
         for s in (MARA, MAKT, MARC, KNA1)]
    )


DECLARED_LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{s.name}' AS table_name, '{c}' AS column_name,
  CAST({n} AS INTEGER) AS declared_length,
  count(*) FILTER (WHERE length({c}) > {n}) AS rows_over,
  CAST(max(length({c})) AS INTEGER) AS max_length FROM {s.name}) WHERE rows_over > 0"""
    for s in (MARA, MAKT, MARC, KNA1)
    for c, n in s.declared_lengths.items()
)


def ersda_date_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation dates of the source material extract that are not valid YYYY-MM-DD dates."""
    src = MigrationTables(spark, data_dir).src_mara
    return (
        src.where(F.col("ersda").isNotNull() & ~is_valid_iso_date("ersda"))
        .groupBy("ersda")
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    )


ERSDA_DATE_VALIDITY_SQL = """
SELECT ersda, count(*) AS row_count FROM src_mara
WHERE ersda IS NOT NULL AND NOT coalesce(
  length(ersda) = 10 AND regexp_full_match(ersda, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND substring(ersda, 1, 4) <> '0000'
  AND try_strptime(ersda, '%Y-%m-%d') IS NOT NULL
  AND strftime(try_strptime(ersda, '%Y-%m-%d'), '%Y-%m-%d') = ersda, false)
GROUP BY ersda
"""


def materials_without_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target materials with no description row in any language."""
    t = MigrationTables(spark, data_dir)
    return distinct_keys(t.mara, ["matnr"]).join(distinct_keys(t.makt, ["matnr"]), "matnr",
                                                  "left_anti")


MATERIALS_WITHOUT_DESCRIPTION_SQL = """
SELECT DISTINCT matnr FROM mara a WHERE matnr IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM makt d WHERE d.matnr = a.matnr)
"""


def materials_without_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target materials assigned to no plant."""
    t = MigrationTables(spark, data_dir)
    return distinct_keys(t.mara, ["matnr"]).join(distinct_keys(t.marc, ["matnr"]), "matnr",
                                                  "left_anti")


MATERIALS_WITHOUT_PLANT_SQL = """
SELECT DISTINCT matnr FROM mara a WHERE matnr IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM marc c WHERE c.matnr = a.matnr)
"""


def description_language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description rows and described materials per language key, and the share of target
    materials that have a description in that language."""
    t = MigrationTables(spark, data_dir)
    per_lang = t.makt.groupBy("spras").agg(
        F.count(F.lit(1)).cast("long").alias("makt_rows"),
        F.countDistinct("matnr").cast("long").alias("materials"),
    )
    materials = distinct_keys(t.mara, ["matnr"])
    covered = (
        t.makt.select("spras", "matnr").where(F.col("matnr").isNotNull()).distinct()
        .join(materials, "matnr", "left_semi")
        .groupBy(F.col("spras").alias("_spras"))
        .agg(F.count(F.lit(1)).alias("_covered"))
    )
    total = materials.agg(F.count(F.lit(1)).alias("_all"))
    joined = per_lang.join(covered, per_lang["spras"].eqNullSafe(covered["_spras"]), "left")
    pct = F.round(
        F.lit(100.0) * F.coalesce(F.col("_covered"), F.lit(0)) / F.nullif(F.col("_all"), F.lit(0)),
        1,
    )
    return joined.crossJoin(total).select("spras", "makt_rows", "materials",
                                          pct.alias("pct_of_materials"))


DESCRIPTION_LANGUAGE_COVERAGE_SQL = """
WITH mats AS (SELECT DISTINCT matnr FROM mara WHERE matnr IS NOT NULL),
per_lang AS (SELECT spras, count(*) AS makt_rows, count(DISTINCT matnr) AS materials
             FROM makt GROUP BY spras),
covered AS (SELECT d.spras, count(DISTINCT d.matnr) AS n FROM makt d
            JOIN mats m ON d.matnr = m.matnr GROUP BY d.spras)
SELECT p.spras, p.makt_rows, p.materials,
       round(100.0 * coalesce(c.n, 0) / nullif((SELECT count(*) FROM mats), 0), 1)
         AS pct_of_materials
FROM per_lang p LEFT JOIN covered c ON p.spras IS NOT DISTINCT FROM c.spras
"""


def marc_werks_in_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant codes used in the target plant data that are missing from the plant list."""
    t = MigrationTables(spark, data_dir)
    plants = distinct_keys(t.t001w, ["werks"])
    return (
        t.marc.where(F.col("werks").isNotNull())
        .join(plants, "werks", "left_anti")
        .groupBy("werks")
        .agg(F.count(F.lit(1)).cast("long").alias("marc_rows"),
             F.countDistinct("matnr").cast("long").alias("materials"))
    )


MARC_WERKS_IN_PLANTS_SQL = """
SELECT werks, count(*) AS marc_rows, count(DISTINCT matnr) AS materials FROM marc c
WHERE werks IS NOT NULL AND NOT EXISTS (SELECT 1 FROM t001w p WHERE p.werks = c.werks)
GROUP BY werks
"""


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description and plant rows whose material is missing from the target master, per
    material, and whether the source extract still has that material."""
    t = MigrationTables(spark, data_dir)
    children = t.makt.select("matnr", F.lit(1).alias("_d"), F.lit(0).alias("_p")).unionByName(
        t.marc.select("matnr", F.lit(0).alias("_d"), F.lit(1).alias("_p"))
    )
    per_material = (
        children.where(F.col("matnr").isNotNull())
        .groupBy("matnr")
        .agg(F.sum("_d").cast("long").alias("makt_rows"),
             F.sum("_p").cast("long").alias("marc_rows"))
    )
    orphans = per_material.join(distinct_keys(t.mara, ["matnr"]), "matnr", "left_anti")
    in_source = distinct_keys(t.src_mara, ["matnr"]).withColumn("in_source", F.lit(True))
    return orphans.join(in_source, "matnr", "left").select(
        "matnr", "makt_rows", "marc_rows",
        F.coalesce(F.col("in_source"), F.lit(False)).alias("in_source"),
    )


ORPHAN_ROWS_SQL = """
WITH kids AS (SELECT matnr, 1 AS d, 0 AS p FROM makt UNION ALL SELECT matnr, 0, 1 FROM marc),
per AS (SELECT matnr, CAST(sum(d) AS BIGINT) AS makt_rows, CAST(sum(p) AS BIGINT) AS marc_rows
        FROM kids WHERE matnr IS NOT NULL GROUP BY matnr)
SELECT matnr, makt_rows, marc_rows,
       EXISTS (SELECT 1 FROM src_mara s WHERE s.matnr = per.matnr) AS in_source
FROM per WHERE NOT EXISTS (SELECT 1 FROM mara a WHERE a.matnr = per.matnr)
"""


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated key behind the three uniqueness checks, with its row count and how many
    different whole rows share it."""
    t = MigrationTables(spark, data_dir)
    return _union(
        [
            Pr.duplicate_key_groups(t.mara, "MARA", ["matnr"], MARA.column_names),
            Pr.duplicate_key_groups(t.makt, "MAKT", ["matnr", "spras"], MAKT.column_names),
            Pr.duplicate_key_groups(t.kna1, "KNA1", ["kunnr"], KNA1.column_names),
        ]
    )


DUPLICATE_KEY_GROUPS_SQL = f"""
SELECT 'MARA' AS table_name, matnr AS key1, CAST(NULL AS VARCHAR) AS key2,
       count(*) AS row_count,
       count(DISTINCT (mtart, mbrsh, matkl, meins, ntgew, ersda)) AS distinct_rows
FROM {TYPED_MARA_SQL} GROUP BY matnr HAVING count(*) > 1
UNION ALL
SELECT 'MAKT', matnr, spras, count(*), count(DISTINCT (maktx,))
FROM makt GROUP BY matnr, spras HAVING count(*) > 1
UNION ALL
SELECT 'KNA1', kunnr, NULL, count(*), count(DISTINCT (name1, land1, ort01))
FROM kna1 GROUP BY kunnr HAVING count(*) > 1
"""


def failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The individual failing records behind each row-level and key-lookup preset check, so
    each counted defect traces to its key. One row per failing row per check."""
    t = MigrationTables(spark, data_dir)
    row_level = _union(
        [
            Pr.failing_row_keys(t.mara, [P.Q_MTART_NOT_NULL, P.Q_MEINS_NOT_NULL,
                                         P.Q_MTART_ALLOWED, P.Q_NTGEW_POSITIVE],
                                "MARA", ["matnr"]),
            Pr.failing_row_keys(t.makt, [P.Q_MAKTX_NOT_NULL], "MAKT", ["matnr", "spras"]),
            Pr.failing_row_keys(t.marc, [P.Q_BESKZ_ALLOWED], "MARC", ["matnr", "werks"]),
            Pr.failing_row_keys(t.kna1, [P.Q_NAME1_NOT_NULL, P.Q_LAND1_TWO_CHARS], "KNA1",
                                ["kunnr"]),
        ]
    )

    def orphans(df: DataFrame, check: str, table: str, key2) -> DataFrame:
        labelled = df.select("matnr", F.lit(check).alias("check_name"),
                             F.lit(table).alias("table_name"), F.col("matnr").alias("key1"),
                             key2.cast("string").alias("key2"))
        return missing_in_target(labelled, t.mara, ["matnr"],
                                 ["check_name", "table_name", "key1", "key2"])

    lookups = _union(
        [
            orphans(t.makt, P.MAKT_IN_MARA, "MAKT", F.col("spras")),
            orphans(t.marc, P.MARC_IN_MARA, "MARC", F.col("werks")),
            orphans(t.src_mara, P.SOURCE_MARA_PRESENT, "MARA", F.lit(None)),
        ]
    )
    return row_level.unionByName(lookups)


FAILING_ROWS_SQL = f"""
SELECT 'MARA.MTART not null' AS check_name, 'MARA' AS table_name, matnr AS key1,
       CAST(NULL AS VARCHAR) AS key2 FROM mara WHERE mtart IS NULL OR trim(mtart, ' ') = ''
UNION ALL SELECT 'MARA.MEINS not null', 'MARA', matnr, NULL FROM mara
  WHERE meins IS NULL OR trim(meins, ' ') = ''
UNION ALL SELECT 'MAKT.MAKTX not null', 'MAKT', matnr, spras FROM makt
  WHERE maktx IS NULL OR trim(maktx, ' ') = ''
UNION ALL SELECT 'KNA1.NAME1 not null', 'KNA1', kunnr, NULL FROM kna1
  WHERE name1 IS NULL OR trim(name1, ' ') = ''
UNION ALL SELECT 'MARA.MTART in allowed material types', 'MARA', matnr, NULL FROM mara
  WHERE mtart NOT IN ('FERT', 'HALB', 'ROH', 'HAWA', 'DIEN', 'VERP')
UNION ALL SELECT 'MARA.NTGEW positive number', 'MARA', matnr, NULL FROM {TYPED_MARA_SQL}
  WHERE ntgew IS NULL OR ntgew <= 0
UNION ALL SELECT 'MARC.BESKZ in (E,F,X)', 'MARC', matnr, werks FROM marc
  WHERE beskz NOT IN ('E', 'F', 'X')
UNION ALL SELECT 'KNA1.LAND1 is 2-char ISO code', 'KNA1', kunnr, NULL FROM kna1
  WHERE length(trim(land1, ' ')) <> 2
UNION ALL SELECT 'MAKT.MATNR exists in MARA', 'MAKT', matnr, spras FROM makt d
  WHERE NOT EXISTS (SELECT 1 FROM mara a WHERE a.matnr = d.matnr)
UNION ALL SELECT 'MARC.MATNR exists in MARA', 'MARC', matnr, werks FROM marc c
  WHERE NOT EXISTS (SELECT 1 FROM mara a WHERE a.matnr = c.matnr)
UNION ALL SELECT 'Source MARA rows present in target', 'MARA', matnr, NULL FROM src_mara s
  WHERE NOT EXISTS (SELECT 1 FROM mara a WHERE a.matnr = s.matnr)
"""


REQUIRED_LANGUAGES = ("E", "D")


def makt_language_gaps(spark: SparkSession, data_dir: str,
                       languages: tuple[str, ...] = REQUIRED_LANGUAGES) -> DataFrame:
    """Target materials without a filled description in a required language, with the number of
    blank description rows they have in it."""
    t = MigrationTables(spark, data_dir)
    wanted = distinct_keys(t.mara, ["matnr"]).withColumn(
        "spras", F.explode(F.array(*map(F.lit, languages))))
    described = t.makt.where(F.col("spras").isin(*languages)).groupBy("matnr", "spras").agg(
        F.count_if(~is_blank("maktx")).alias("filled"), F.count("*").alias("described_rows"))
    return (wanted.join(described, ["matnr", "spras"], "left")
            .where(F.coalesce("filled", F.lit(0)) == 0)
            .select("matnr", "spras", F.coalesce("described_rows", F.lit(0)).alias("blank_rows")))


MAKT_LANGUAGE_GAPS_SQL = """
SELECT m.matnr, l.spras, count(d.spras) AS blank_rows
FROM (SELECT DISTINCT matnr FROM mara WHERE matnr IS NOT NULL) m
CROSS JOIN (VALUES ('E'), ('D')) l(spras)
LEFT JOIN makt d ON d.matnr = m.matnr AND d.spras = l.spras
GROUP BY m.matnr, l.spras
HAVING count(*) FILTER (trim(d.maktx, ' ') <> '') = 0
"""

SKEW_SHARE = 0.05


def marc_plant_skew_report(spark: SparkSession, data_dir: str, share: float = SKEW_SHARE
                           ) -> DataFrame:
    """Rows, row share and distinct materials of each plant, flagging plants whose share of the
    plant data would skew a join."""
    # one row per plant and material before the shuffle by plant, so a large plant stays light
    marc = MigrationTables(spark, data_dir).marc.groupBy("werks", "matnr").agg(
        F.count("*").alias("n"))
    plants = marc.groupBy("werks").agg(F.sum("n").alias("marc_rows"),
                                       F.count("matnr").alias("materials"))
    total = plants.agg(F.sum("marc_rows").alias("total"))
    return plants.crossJoin(total).select(
        "werks", "marc_rows", (F.col("marc_rows") / F.col("total")).alias("row_share"),
        "materials", (F.col("marc_rows") >= F.col("total") * share).alias("is_skewed"))


MARC_PLANT_SKEW_REPORT_SQL = """
SELECT werks, count(*) AS marc_rows, count(*) / (SELECT count(*) FROM marc) AS row_share,
       count(DISTINCT matnr) AS materials,
       count(*) >= 0.05 * (SELECT count(*) FROM marc) AS is_skewed
FROM marc GROUP BY werks
"""
