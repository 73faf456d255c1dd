"""Streaming jobs that watch deliveries: weights that change, and materials without a description.

Both results must not depend on the order of arrival, and late rows count like any others. So the
streams keep what they have seen in tables that grow by mergeable parts, and the result is read from
those. Every ``run_*`` function can be called again with the same output folder and then takes only
what arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.functions.numbers import as_number
from mdrecon.operators import extracts as E
from mdrecon.plans.extracts import MARA_FIELDS
from mdrecon.plans.suite import as_number_sql
from mdrecon.session import new_run_dir
from mdrecon.sources.tables import MAKT, MARA, table_path
from mdrecon.streaming import extracts as S
from mdrecon.streaming.jobs import STAGED_MARA_COLUMNS, STAGED_MARA_SCHEMA

MAX_DAYS = 7


def _latest_of_each_wave(rows: DataFrame) -> DataFrame:
    return E.latest_rows(rows, ["matnr", "batch_id"], ["extracted_at"], MARA_FIELDS).select(
        *STAGED_MARA_COLUMNS)


def run_weight_changes(spark: SparkSession, extract_path: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest row of each material and wave of the streamed extract, and report the changes of
    weight between waves."""
    stream = S.read_extract_stream(spark, extract_path, MARA, max_files_per_trigger)
    write = S.snapshot_writer(f"{out_dir}/waves", STAGED_MARA_SCHEMA, "matnr", _latest_of_each_wave)
    S.run_available(S.start_batches(stream, write, f"{out_dir}/checkpoint"))
    states = S.read_per_batch(spark, f"{out_dir}/waves/snapshot", STAGED_MARA_SCHEMA)
    return E.number_changes(states.withColumn("ntgew", as_number("ntgew")), "matnr", "ntgew").select(
        "matnr", "batch_id", F.col("old").alias("old_weight"), F.col("new").alias("new_weight"),
        "reverted")


def weight_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a material's net weight between extract waves, followed as the extract streams
    in, with changes back to an earlier weight marked."""
    return run_weight_changes(spark, table_path(data_dir, "src_mara"),
                              new_run_dir(spark, "stream-weights"))


WEIGHT_CHANGE_EVENTS_SQL = f"""
WITH s AS (SELECT matnr, batch_id, {as_number_sql('ntgew')} AS weight FROM (
    SELECT *, row_number() OVER (PARTITION BY matnr, batch_id ORDER BY extracted_at DESC,
      {', '.join(f'{c} ASC NULLS FIRST' for c in MARA_FIELDS)}) AS rn
    FROM src_mara WHERE matnr IS NOT NULL) WHERE rn = 1 AND ntgew IS NOT NULL),
c AS (SELECT *, lag(weight) OVER (PARTITION BY matnr ORDER BY batch_id) AS old_weight FROM s)
SELECT matnr, batch_id, old_weight, weight AS new_weight,
       EXISTS (SELECT 1 FROM s WHERE s.matnr = c.matnr AND s.batch_id < c.batch_id
               AND s.weight = c.weight) AS reverted
FROM c WHERE old_weight <> weight
"""


def _period(days: int):
    return F.floor(F.unix_micros("extracted_at") / (days * 86_400_000_000))


def without_partner(rows: DataFrame, spans: DataFrame, days: int) -> DataFrame:
    """The rows (``matnr, extracted_at`` and others) without a partner of the same material at most so
    many days before or after.

    ``spans`` holds the first and last partner of each material and period of that many days. A partner
    in a row's own period is always near enough; of the period before only the last one matters, and
    of the next one the first. So no row meets more than one row of partners."""
    near = lambda shift, **known: F.struct(
        (F.col("period") + shift).alias("period"),
        *[known.get(n, F.lit(None)).cast("timestamp").alias(n) for n in ("own", "before", "after")])
    around = (spans.groupBy("matnr", "period").agg(F.min("first").alias("first"),
                                                   F.max("last").alias("last"))
              .select("matnr", F.inline(F.array(near(0, own=F.col("first")),
                                                near(1, before=F.col("last")),
                                                near(-1, after=F.col("first")))))
              .groupBy("matnr", "period").agg(*[F.max(n).alias(n) for n in ("own", "before", "after")]))
    gap = F.make_dt_interval(F.lit(days))
    has_partner = (F.col("own").isNotNull() | (F.col("before") >= F.col("extracted_at") - gap)
                   | (F.col("after") <= F.col("extracted_at") + gap))
    named = (rows.where(F.col("matnr").isNotNull()).withColumn("period", _period(days))
             .join(around, ["matnr", "period"], "left")
             .where(~F.coalesce(has_partner, F.lit(False))).select(*rows.columns))
    return named.unionByName(rows.where(F.col("matnr").isNull()))


def run_undescribed_deliveries(spark: SparkSession, material_path: str, description_path: str,
                               out_dir: str, max_files_per_trigger: int | None = None,
                               days: int = MAX_DAYS) -> DataFrame:
    """Follow both extracts and report the materials delivered without a description within ``days``."""
    materials = S.read_extract_stream(spark, material_path, MARA, max_files_per_trigger)
    texts = S.read_extract_stream(spark, description_path, MAKT, max_files_per_trigger)
    spans = lambda batch: (batch.where(F.col("matnr").isNotNull())
                           .groupBy("matnr", _period(days).alias("period"))
                           .agg(F.min("extracted_at").alias("first"), F.max("extracted_at").alias("last")))
    S.run_available(S.start_batches(texts, S.per_batch_writer(f"{out_dir}/texts", spans),
                                    f"{out_dir}/checkpoint-texts"))
    S.run_available(S.start_file_sink(materials.select("matnr", "batch_id", "extracted_at"),
                                      f"{out_dir}/materials", f"{out_dir}/checkpoint-materials"))
    described = S.read_per_batch(spark, f"{out_dir}/texts",
                                 "matnr string, period bigint, first timestamp, last timestamp")
    return without_partner(spark.read.parquet(f"{out_dir}/materials"), described, days)


def undescribed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source materials for which no description was delivered within seven days, watched as both
    extracts stream in."""
    return run_undescribed_deliveries(spark, table_path(data_dir, "src_mara"),
                                      table_path(data_dir, "src_makt"),
                                      new_run_dir(spark, "stream-undescribed"))


UNDESCRIBED_DELIVERIES_SQL = f"""
SELECT matnr, batch_id, extracted_at FROM src_mara s
WHERE NOT EXISTS (SELECT 1 FROM src_makt d WHERE d.matnr = s.matnr
  AND d.extracted_at BETWEEN s.extracted_at - INTERVAL {MAX_DAYS} DAYS
                         AND s.extracted_at + INTERVAL {MAX_DAYS} DAYS)
"""
