"""Full comparisons of target tables with the source: against the latest versions, and row by row."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.functions.numbers import as_number
from mdrecon.functions.text import rtrim_spaces
from mdrecon.operators.digests import copy_differences
from mdrecon.operators.extracts import latest_rows
from mdrecon.plans.reconciliation import DESCRIPTION_WIDTH
from mdrecon.plans.suite import TYPED_MARA_SQL, as_number_sql
from mdrecon.sources.tables import MARC, TARGET_SPECS, MigrationTables

#: Columns that are not compared as stored, with the forms of the source and the target value.
FORMS = {
    "ntgew": (as_number, F.col),
    "maktx": (lambda c: rtrim_spaces(F.substring(c, 1, DESCRIPTION_WIDTH)), rtrim_spaces),
}


def record_differences(source: DataFrame, target: DataFrame, keys: Sequence[str],
                       columns: Sequence[str],
                       forms: Mapping[str, tuple[Callable[[str], Column], Callable[[str], Column]]]
                       ) -> DataFrame:
    """``keys, difference, changed_columns`` of every key that is ``missing`` in the target, ``extra``
    there, or ``changed``. ``source`` has one row per key; the target may repeat keys, and each of its
    rows must agree. Rows with a NULL in the key are left out.

    All target rows of a key agree with a value if their smallest and largest one do and none is NULL.
    So the target is reduced to one row per key before the join, however often a key repeats.
    """
    form = lambda c, side: forms.get(c, (F.col, F.col))[side](c)
    ours = source.dropna(subset=list(keys)).select(
        *keys, F.lit(True).alias("_source"), *[form(c, 0).alias(f"_s_{c}") for c in columns])
    theirs = target.dropna(subset=list(keys)).groupBy(*keys).agg(
        F.lit(True).alias("_target"),
        *[f(form(c, 1)).alias(f"_{name}_{c}") for c in columns
          for name, f in (("min", F.min), ("max", F.max))],
        *[F.bool_or(F.isnull(c)).alias(f"_null_{c}") for c in columns])

    def agrees(c: str) -> Column:
        value, low, high = (F.col(f"_{part}_{c}") for part in ("s", "min", "max"))
        return F.when(value.isNull(), high.isNull()).otherwise(
            ~F.col(f"_null_{c}") & low.eqNullSafe(value) & high.eqNullSafe(value))

    both = F.col("_source").isNotNull() & F.col("_target").isNotNull()
    changed = F.array_compact(F.array(*[F.when(both & ~agrees(c), F.lit(c)) for c in sorted(columns)]))
    difference = (F.when(F.col("_target").isNull(), "missing").when(F.col("_source").isNull(), "extra")
                  .when(F.size("changed_columns") > 0, "changed"))
    return (ours.join(theirs, list(keys), "full").withColumn("changed_columns", changed)
            .withColumn("difference", difference).where(F.col("difference").isNotNull())
            .select(*keys, "difference", "changed_columns"))


def migration_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the four tables that is missing, extra or changed against its latest source
    version, with the columns that differ."""
    tables = MigrationTables(spark, data_dir)
    parts = []
    for name, spec in TARGET_SPECS.items():
        keys, columns = list(spec.keys), [c for c in spec.column_names if c not in spec.keys]
        source = latest_rows(getattr(tables, f"src_{name}"), keys, ["batch_id", "extracted_at"],
                             columns)
        found = record_differences(source, getattr(tables, name), keys, columns, FORMS)
        second = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
        parts.append(found.select(F.lit(spec.label).alias("table_name"), F.col(keys[0]).alias("key1"),
                                  second.alias("key2"), "difference", "changed_columns"))
    return reduce(DataFrame.unionByName, parts)


def _diff_sql(name: str) -> str:
    spec = TARGET_SPECS[name]
    keys, columns = spec.keys, [c for c in spec.column_names if c not in spec.keys]
    forms = {"ntgew": (as_number_sql("s.ntgew"), "t.ntgew"),
             "maktx": (f"rtrim(substring(s.maktx, 1, {DESCRIPTION_WIDTH}), ' ')",
                       "rtrim(t.maktx, ' ')")}
    target = TYPED_MARA_SQL if name == "mara" else name
    same = " AND ".join(f"s.{k} = t.{k}" for k in keys)
    filled = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    second = lambda side: f"{side}.{keys[1]}" if len(keys) > 1 else "CAST(NULL AS VARCHAR)"
    cells = "\nUNION ALL ".join(
        f"SELECT s.{keys[0]} AS key1, {second('s')} AS key2, '{c}' AS c FROM s JOIN t ON {same} "
        "WHERE {} IS DISTINCT FROM {}".format(*forms.get(c, (f"s.{c}", f"t.{c}"))) for c in columns)
    return f"""
SELECT '{spec.label}' AS table_name, * FROM (
  WITH t AS (SELECT * FROM {target} WHERE {filled}),
  s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY
          batch_id DESC, extracted_at DESC, {', '.join(f'{c} ASC NULLS FIRST' for c in columns)}) AS rn
        FROM src_{name} WHERE {filled}) WHERE rn = 1)
  SELECT key1, key2, 'changed' AS difference, list_sort(list(DISTINCT c)) AS changed_columns
  FROM ({cells}) GROUP BY key1, key2
  UNION ALL SELECT s.{keys[0]}, {second('s')}, 'missing', CAST([] AS VARCHAR[]) FROM s
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE {same})
  UNION ALL SELECT DISTINCT t.{keys[0]}, {second('t')}, 'extra', CAST([] AS VARCHAR[]) FROM t
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE {same}))"""


MIGRATION_DIFF_SQL = "\nUNION ALL ".join(map(_diff_sql, TARGET_SPECS))


def range_digest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant rows that the source extracts and the target don't hold equally often, with both counts:
    rows lost, changed or loaded twice. Key ranges with equal contents are compared by digest alone."""
    tables = MigrationTables(spark, data_dir)
    return copy_differences(tables.src_marc.select(*MARC.column_names), tables.marc, MARC.keys,
                            ("source_rows", "target_rows"))


RANGE_DIGEST_DIFF_SQL = """
SELECT matnr, werks, dismm, beskz, count(*) FILTER (s) AS source_rows, count(*) FILTER (NOT s) AS target_rows
FROM (SELECT matnr, werks, dismm, beskz, true AS s FROM src_marc
      UNION ALL SELECT matnr, werks, dismm, beskz, false FROM marc)
GROUP BY matnr, werks, dismm, beskz
HAVING count(*) FILTER (s) <> count(*) FILTER (NOT s)"""
