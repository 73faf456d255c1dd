"""Approximate jobs: cheap answers from sketches or samples where an exact count is not needed.

Results carry bounded error rather than exact values, so there is no SQL statement for them;
the tests check them against exact counts within the stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.operators import sketches as S
from mdrecon.plans import presets as P
from mdrecon.sources.tables import TARGET_SPECS, MigrationTables

# Quantiles of the net weight reported per material type.
WEIGHT_QUANTILES = (0.25, 0.5, 0.75, 0.99)
# Share of all plant rows that makes a plant a heavy hitter.
HEAVY_HITTER_SHARE = 0.05


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys of every source and target table, without an exact distinct."""
    tables = MigrationTables(spark, data_dir).as_dict()
    parts = []
    for spec in TARGET_SPECS.values():
        for name in (spec.name, f"src_{spec.name}"):
            parts.append(
                S.distinct_key_estimate(tables[name], list(spec.keys)).select(
                    F.lit(name).alias("table_name"), "rows", "distinct_estimate"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_duplicate_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated surplus rows of the three uniqueness presets from distinct-count sketches."""
    tables = MigrationTables(spark, data_dir).as_dict()
    parts = [
        S.surplus_estimate(tables[c.table], list(c.keys)).select(
            F.lit(c.check_name).alias("check_name"), "total_records", "surplus_estimate"
        )
        for c in (P.Q_MATNR_UNIQUE, P.Q_MAKT_KEY_UNIQUE, P.Q_KUNNR_UNIQUE)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct source materials, target materials, their overlap and the source
    materials missing in the target, from theta sketches of the two key sets."""
    t = MigrationTables(spark, data_dir)
    return S.key_overlap_estimate(t.src_mara, t.mara, "matnr")


def approx_top_values(spark: SparkSession, data_dir: str,
                      share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Heavy-hitter plants of the plant data, to spot skew before joining on the plant."""
    return S.heavy_hitters(MigrationTables(spark, data_dir).marc, "werks", share)


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate net-weight quantiles per material type, for plausibility limits."""
    mara = MigrationTables(spark, data_dir).mara
    used = mara.where(F.col("mtart").isNotNull() & F.col("ntgew").isNotNull()
                      & (F.col("ntgew") > 0))
    return S.group_quantiles(used, "mtart", "ntgew", WEIGHT_QUANTILES).select(
        "mtart", F.col("q").cast("double"), F.col("value").cast("double")
    )
