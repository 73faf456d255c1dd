"""Reconciliation of a whole migration straight from extract files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.operators.reconcile import missing_in_target, weight_differences
from mdrecon.sources.files import read_source_csv, read_target_json
from mdrecon.sources.tables import TARGET_SPECS


def migration_defects(sources: Mapping[str, DataFrame], targets: Mapping[str, DataFrame]
                      ) -> DataFrame:
    """One row per defect of the four master-data tables: source rows whose key never arrived, and
    material weights that differ. Both mappings go from table name (``mara``, ...) to its rows."""
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    weights = weight_differences(sources["mara"], targets["mara"])
    found = weights.select(
        F.lit("MARA").alias("table_name"), F.lit("mismatch").alias("defect"),
        F.col("matnr").alias("key1"), no_text.alias("key2"), "source_weight", "target_weight")
    for name, spec in TARGET_SPECS.items():
        keys = list(spec.keys)
        second = F.col(keys[1]) if len(keys) > 1 else no_text
        missing = missing_in_target(sources[name], targets[name], keys, keys)
        found = found.unionByName(missing.select(
            F.lit(spec.label).alias("table_name"), F.lit("missing").alias("defect"),
            F.col(keys[0]).alias("key1"), second.alias("key2"),
            no_text.alias("source_weight"), no_number.alias("target_weight")))
    return found


def reconcile_files(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """:func:`migration_defects` of the CSV extracts ``source_dir/<table>`` and the JSON tables
    ``target_dir/<table>``, each a file or a folder of files."""
    return migration_defects(
        {n: read_source_csv(spark, f"{source_dir}/{n}", s) for n, s in TARGET_SPECS.items()},
        {n: read_target_json(spark, f"{target_dir}/{n}", s) for n, s in TARGET_SPECS.items()})
