"""The structure of tables that nobody has documented: keys, references and dependent columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.functions.numbers import pass_rate
from mdrecon.operators import constraints as C
from mdrecon.sources.tables import T001W, TARGET_SPECS, MigrationTables

CONSTRAINT_SCHEMA = ("kind string, table_name string, column_names array<string>, ref_table string, "
                     "ref_column string, total_records bigint, failed_records bigint")


def infer_keys_and_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and references that the target tables and the plant list almost always keep, with their
    pass rates: proposals for uniqueness and reference checks."""
    tables = MigrationTables(spark, data_dir)
    frames = {name: getattr(tables, name) for name in (*TARGET_SPECS, T001W.name)}
    keys = {name: C.find_keys(df) for name, df in frames.items()}
    single = [(name, columns[0]) for name, found in keys.items() for columns, _, _ in found
              if len(columns) == 1]
    rows = [("key", name, list(columns), None, None, total, failed)
            for name, found in keys.items() for columns, total, failed in found]
    rows += [("reference", table, [column], ref_table, ref_column, total, failed)
             for table, column, ref_table, ref_column, total, failed in C.find_references(frames, single)]
    found = spark.createDataFrame(rows, CONSTRAINT_SCHEMA)
    return found.withColumn("pass_rate_pct", pass_rate("total_records", "failed_records"))


def column_dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that break a rule which the rest of their table keeps, such as a city with another country
    than it usually has. The rules are learned from the tables."""
    tables = MigrationTables(spark, data_dir)
    parts = [spark.createDataFrame([], "table_name string, determinant array<string>, "
                                       "determinant_values array<string>, dependent string, "
                                       "found_value string, usual_value string, row_count bigint")]
    for name in TARGET_SPECS:
        df = getattr(tables, name)
        rules = C.find_dependencies(df)
        if rules:
            parts.append(C.dependency_violations(df, rules).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
