"""Checks worth adding to a suite, read off the data: rules that a column already almost keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.functions.numbers import pass_rate
from mdrecon.functions.text import trimmed_length
from mdrecon.operators.profiling import cells
from mdrecon.plans import presets as P
from mdrecon.sources.tables import TARGET_SPECS, MigrationTables

# A value belongs to a column's domain if it makes up at least this share of the filled cells,
# given in percent, so a domain never holds more than 100 values.
DOMAIN_PERCENT = 1
# Lowest pass rate of a rule worth proposing (the "ok" band).
MIN_PASS_RATE = 99.0

_KINDS = {"NotBlank": "not_blank", "InDomain": "domain", "TrimmedLength": "length"}


def suggest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks that the preset suite lacks, for every text column of the target tables: never
    blank, always of one length, or always one of a few values."""
    tables = MigrationTables(spark, data_dir)
    parts = []
    for name, spec in TARGET_SPECS.items():
        text = [c for c, kind in spec.columns if kind == "string"]
        parts.append(cells(getattr(tables, name), text).select(
            F.lit(name).alias("table_name"), "column_name", "value"))
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    column = ["table_name", "column_name"]

    filled = F.col("length").isNotNull()
    by_length = values.groupBy(*column, trimmed_length("value").alias("length")).agg(
        F.count(F.lit(1)).alias("n"))
    totals = by_length.groupBy(*column).agg(
        F.sum("n").alias("total_records"),
        F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled"),
        F.coalesce(F.sum(F.when(~filled | (F.col("length") == 0), F.col("n"))), F.lit(0))
        .alias("blank"),
        F.min(F.when(filled, F.struct((-F.col("n")).alias("n"), "length"))).alias("usual"),
    ).where(F.col("filled") > 0)
    domains = (
        values.where(F.col("value").isNotNull()).groupBy(*column, "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(totals.select(*column, "filled"), column)
        .where(F.col("n") * 100 >= F.col("filled") * DOMAIN_PERCENT)
        .groupBy(*column)
        .agg(F.sort_array(F.collect_list("value")).alias("allowed"), F.sum("n").alias("inside"))
    )
    no_values = F.lit(None).cast("array<string>")
    no_length = F.lit(None).cast("int")
    rules = F.array(
        F.struct(F.lit("not_blank").alias("kind"), no_length.alias("expected_length"),
                 no_values.alias("allowed_values"), F.col("blank").alias("failed_records")),
        F.struct(F.lit("length").alias("kind"), F.col("usual.length").alias("expected_length"),
                 no_values.alias("allowed_values"),
                 (F.col("filled") + F.col("usual.n")).alias("failed_records")),
        F.struct(F.lit("domain").alias("kind"), no_length.alias("expected_length"),
                 F.coalesce("allowed", F.array().cast("array<string>")).alias("allowed_values"),
                 (F.col("filled") - F.coalesce("inside", F.lit(0))).alias("failed_records")),
    )
    rated = totals.join(domains, column, "left").select(
        *column, "total_records", F.inline(rules)
    ).withColumn("pass_rate_pct", pass_rate("total_records", "failed_records"))
    covered = F.lit(False)
    for check in P.ROW_LEVEL_PRESETS:
        kind = _KINDS.get(type(check).__name__)
        if kind:
            covered |= ((F.col("table_name") == check.table) & (F.col("kind") == kind)
                        & (F.col("column_name") == check.column))
    return rated.where(~covered & (F.col("pass_rate_pct") >= MIN_PASS_RATE)).select(
        *column, "kind", "expected_length", "allowed_values", "total_records", "failed_records",
        "pass_rate_pct")


def _column_sql(table: str, column: str) -> str:
    v = f"(SELECT {column} AS v FROM {table})"
    filled = f"(SELECT count({column}) FROM {table})"
    usual = (f"(SELECT length(trim(v, ' ')) FROM {v} WHERE v IS NOT NULL GROUP BY 1 "
             f"ORDER BY count(*) DESC, 1 LIMIT 1)")
    allowed = f"(SELECT v FROM {v} WHERE v IS NOT NULL GROUP BY v HAVING count(*) * 100 >= {filled})"
    head = f"SELECT '{table}' AS table_name, '{column}' AS column_name"
    return f"""
{head}, 'not_blank' AS kind, NULL::INTEGER AS expected_length, NULL::VARCHAR[] AS allowed_values,
  count(*) AS total_records,
  count(*) FILTER (WHERE v IS NULL OR trim(v, ' ') = '') AS failed_records FROM {v}
UNION ALL {head}, 'length', {usual}::INTEGER, NULL, count(*),
  count(*) FILTER (WHERE length(trim(v, ' ')) <> {usual}) FROM {v}
UNION ALL {head}, 'domain', NULL, coalesce((SELECT list(v ORDER BY v) FROM {allowed}), []), count(*),
  count(*) FILTER (WHERE v IS NOT NULL AND v NOT IN {allowed}) FROM {v}"""


_ALL_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_column_sql(name, c)}) WHERE EXISTS (SELECT 1 FROM {name} WHERE {c} IS NOT NULL)"
    for name, spec in TARGET_SPECS.items() for c, kind in spec.columns if kind == "string")

SUGGEST_CHECKS_SQL = f"""
SELECT * FROM (
  SELECT *, round(100.0 * (total_records - failed_records) / total_records, 1) AS pass_rate_pct
  FROM ({_ALL_COLUMNS_SQL}))
WHERE pass_rate_pct >= 99
  AND NOT (kind = 'not_blank' AND column_name IN ('mtart', 'meins', 'maktx', 'name1'))
  AND NOT (kind = 'domain' AND column_name IN ('mtart', 'beskz'))
  AND NOT (kind = 'length' AND column_name = 'land1')
"""
