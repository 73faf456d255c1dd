"""Customer duplicate detection over the target customer master.

Names are compared by their matching key (NFC, lower case, white-space runs collapsed), within
the same country and city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.operators import matching as M
from mdrecon.session import new_run_dir
from mdrecon.sources import sinks
from mdrecon.sources.tables import MigrationTables

BLOCK = ["land1", "ort01"]


def customer_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of customer numbers whose names match after normalisation in the same country
    and city."""
    kna1 = MigrationTables(spark, data_dir).kna1
    records = M.blocked_records(kna1, "kunnr", "name1", BLOCK)
    return M.duplicate_pairs(records, BLOCK).select(
        F.col("id_a").alias("kunnr_a"), F.col("id_b").alias("kunnr_b"), "name_key"
    )


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer numbers that likely denote the same firm, grouped by transitive linking of
    matching records (equal name keys, or one name extending the other by more words, in the
    same country and city). One row per customer in a cluster of two or more."""
    kna1 = MigrationTables(spark, data_dir).kna1
    records = M.blocked_records(kna1, "kunnr", "name1", BLOCK)
    components = M.connected_components(M.link_edges(records, BLOCK))
    return components.select(F.col("node").alias("kunnr"), F.col("component").alias("cluster_id"))


def merged_customers(kna1: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per firm: ``kunnr, name1, land1, ort01, merged_kunnrs``. ``clusters`` holds ``kunnr,
    cluster_id`` of the numbers that denote the same firm as others; its smallest number survives.

    Each column takes its value from the first number, in ascending order, that has it filled, so gaps
    of the surviving record are closed from those it replaces. Repeated numbers count once."""
    columns = ["name1", "land1", "ort01"]
    values = [F.min(F.when(F.trim(c) != "", F.col(c))).alias(c) for c in columns]
    numbers = kna1.where(F.col("kunnr").isNotNull()).groupBy("kunnr").agg(*values)
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct("kunnr", c)))[c].alias(c) for c in columns]
    return (numbers.join(clusters, "kunnr", "left")
            .groupBy(F.coalesce("cluster_id", "kunnr").alias("survivor"))
            .agg(*first, F.array_sort(F.collect_list("kunnr")).alias("merged_kunnrs"))
            .select(F.col("survivor").alias("kunnr"), *columns, "merged_kunnrs"))


def customer_master_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """The customer master without duplicates. Writes it to ``out_dir/customers``, and a list from
    each old number to the surviving one to ``out_dir/numbers``."""
    out_dir = out_dir or new_run_dir(spark, "customer-merge")
    kna1 = MigrationTables(spark, data_dir).kna1
    merged = merged_customers(kna1, customer_duplicate_clusters(spark, data_dir))
    sinks.refresh_table(merged, f"{out_dir}/customers")
    merged = spark.read.parquet(f"{out_dir}/customers")
    sinks.refresh_table(merged.select(F.explode("merged_kunnrs").alias("old_kunnr"), "kunnr"),
                        f"{out_dir}/numbers")
    return merged


_NAME_KEY_SQL = "trim(regexp_replace(lower(nfc_normalize(name1)), '\\s+', ' ', 'g'), ' ')"
_RECORDS_SQL = f"""
SELECT DISTINCT kunnr, {_NAME_KEY_SQL} AS nk, land1, ort01 FROM kna1
WHERE kunnr IS NOT NULL AND name1 IS NOT NULL AND land1 IS NOT NULL AND ort01 IS NOT NULL
"""

CUSTOMER_DUPLICATE_CANDIDATES_SQL = f"""
WITH r AS ({_RECORDS_SQL})
SELECT a.kunnr AS kunnr_a, b.kunnr AS kunnr_b, min(a.nk) AS name_key
FROM r a JOIN r b ON a.nk = b.nk AND a.land1 = b.land1 AND a.ort01 = b.ort01
WHERE a.kunnr < b.kunnr AND a.nk <> ''
GROUP BY a.kunnr, b.kunnr
"""

CUSTOMER_DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE r AS ({_RECORDS_SQL}),
e AS (
  SELECT DISTINCT a.kunnr AS src, b.kunnr AS dst FROM r a JOIN r b
    ON a.land1 = b.land1 AND a.ort01 = b.ort01 AND a.kunnr <> b.kunnr
  WHERE a.nk <> '' AND b.nk <> ''
    AND (a.nk = b.nk OR starts_with(a.nk, b.nk || ' ') OR starts_with(b.nk, a.nk || ' '))),
reach(node, label) AS (
  SELECT src, src FROM e
  UNION
  SELECT e.dst, reach.label FROM reach JOIN e ON e.src = reach.node)
SELECT node AS kunnr, min(label) AS cluster_id FROM reach GROUP BY node
"""

CUSTOMER_MASTER_MERGE_SQL = f"""
WITH c AS ({CUSTOMER_DUPLICATE_CLUSTERS_SQL}),
n AS (SELECT kunnr, min(name1) FILTER (WHERE trim(name1, ' ') <> '') AS name1,
             min(land1) FILTER (WHERE trim(land1, ' ') <> '') AS land1,
             min(ort01) FILTER (WHERE trim(ort01, ' ') <> '') AS ort01
      FROM kna1 WHERE kunnr IS NOT NULL GROUP BY kunnr),
g AS (SELECT n.*, coalesce(c.cluster_id, n.kunnr) AS survivor FROM n LEFT JOIN c USING (kunnr))
SELECT survivor AS kunnr, arg_min(name1, kunnr) FILTER (WHERE name1 IS NOT NULL) AS name1,
       arg_min(land1, kunnr) FILTER (WHERE land1 IS NOT NULL) AS land1,
       arg_min(ort01, kunnr) FILTER (WHERE ort01 IS NOT NULL) AS ort01,
       list_sort(list(kunnr)) AS merged_kunnrs
FROM g GROUP BY survivor
"""
