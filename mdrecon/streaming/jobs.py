"""Streaming jobs over the source extracts, each runnable again after a stop.

``run_*`` functions take explicit locations (extract path, target data, output folder) and can
be called repeatedly with the same output folder: each call processes only what arrived since
the last committed micro-batch. ``max_files_per_trigger`` sets how many files a micro-batch takes;
with one file per wave, 1 commits every wave by itself. The ``(spark, data_dir)`` jobs run them once over a data folder
into a fresh run folder and return the final result read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.functions.numbers import as_number, nan_to_null
from mdrecon.operators.checks import pair_stats
from mdrecon.operators.reconcile import present_keys
from mdrecon.plans import presets as P
from mdrecon.plans.extracts import SOURCE_LATEST_SNAPSHOT_SQL, latest_material_versions
from mdrecon.plans.suite import TYPED_MARA_SQL, as_number_sql
from mdrecon.session import new_run_dir
from mdrecon.sources.tables import MARA, SOURCE_NAMES, TARGET_SPECS, MigrationTables, table_path
from mdrecon.streaming import extracts as S

MISSING_COLUMNS = ["matnr", "mtart", "batch_id", "extracted_at"]
STAGED_MARA_COLUMNS = [*MARA.column_names, "batch_id", "extracted_at"]
STAGED_MARA_SCHEMA = (
    "matnr string, mtart string, mbrsh string, matkl string, meins string, ntgew string, "
    "ersda string, batch_id bigint, extracted_at timestamp"
)


def _folders(out_dir: str) -> tuple[str, str]:
    base = out_dir.rstrip("/")
    return f"{base}/output", f"{base}/checkpoint"


# ---------------------------------------------------------------------------------------------
# Missing in target, as a stream
# ---------------------------------------------------------------------------------------------


def run_missing_in_target(spark: SparkSession, extract_path: str, target: DataFrame,
                          out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream source rows whose material is NULL or absent from the (fixed) target into a
    Parquet sink; late rows are kept. Returns the sink's committed contents."""
    sink, checkpoint = _folders(out_dir)
    stream = S.read_extract_stream(spark, extract_path, MARA, max_files_per_trigger)
    missing = stream.join(present_keys(target, ["matnr"]), "matnr", "left_anti").select(
        *MISSING_COLUMNS
    )
    S.run_available(S.start_file_sink(missing, sink, checkpoint))
    return spark.read.parquet(sink).select(*MISSING_COLUMNS)


def streaming_missing_in_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source material rows absent from the target, found by a checkpointed stream."""
    return run_missing_in_target(spark, table_path(data_dir, "src_mara"),
                                 MigrationTables(spark, data_dir).mara,
                                 new_run_dir(spark, "stream-missing"))


STREAMING_MISSING_IN_TARGET_SQL = """
SELECT s.matnr, s.mtart, s.batch_id, s.extracted_at FROM src_mara s
WHERE NOT EXISTS (SELECT 1 FROM mara t WHERE t.matnr = s.matnr)
"""


# ---------------------------------------------------------------------------------------------
# Consistency checks per wave
# ---------------------------------------------------------------------------------------------

WAVE_CHECKS_SCHEMA = (
    "batch_id bigint, check_name string, total_records bigint, failed_records bigint"
)


def wave_consistency(batch: DataFrame, target: DataFrame) -> DataFrame:
    """The presence and weight agreement checks of the rows of each wave in ``batch``."""
    stats = pair_stats(batch, target, ["matnr"], ["matnr"], as_number("ntgew"),
                       nan_to_null("ntgew"), by=["batch_id"])
    rows = F.array(
        F.struct(F.lit(P.SOURCE_MARA_PRESENT).alias("check_name"),
                 F.col("source_rows").alias("total_records"),
                 F.col("missing_rows").alias("failed_records")),
        F.struct(F.lit(P.NTGEW_MATCHES).alias("check_name"),
                 F.col("matched_pairs").alias("total_records"),
                 F.col("mismatched_pairs").alias("failed_records")),
    )
    return stats.select("batch_id", F.inline(rows))


def run_batch_scorecard(spark: SparkSession, extract_path: str, target: DataFrame,
                        out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Score every arriving micro-batch per wave and write its rows to the wave's own partition;
    the result sums the rows of all committed micro-batches per wave and check."""
    results, checkpoint = _folders(out_dir)
    stream = S.read_extract_stream(spark, extract_path, MARA, max_files_per_trigger)
    write = S.per_batch_writer(results, lambda b: wave_consistency(b, target), by=["batch_id"])
    S.run_available(S.start_batches(stream, write, checkpoint))
    return (
        S.read_per_batch(spark, results, WAVE_CHECKS_SCHEMA)
        .groupBy("batch_id", "check_name")
        .agg(F.sum("total_records").cast("long").alias("total_records"),
             F.sum("failed_records").cast("long").alias("failed_records"))
    )


def streaming_batch_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two material consistency checks per extract wave, computed as waves stream in."""
    return run_batch_scorecard(spark, table_path(data_dir, "src_mara"),
                               MigrationTables(spark, data_dir).mara,
                               new_run_dir(spark, "stream-scorecard"))


# ---------------------------------------------------------------------------------------------
# Incremental reconciliation of waves
# ---------------------------------------------------------------------------------------------

WAVE_RESULT_SCHEMA = "batch_id bigint, source_rows bigint, missing_rows bigint"


def run_incremental_reconciliation(spark: SparkSession, extract_path: str, target: DataFrame,
                                   out_dir: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Reconcile waves as they arrive against the target. Processed input is recorded in the
    checkpoint, and each micro-batch appends its per-wave counts to the output table, so a
    restart resumes after the last committed micro-batch without losing or repeating a wave.
    Returns one row per wave."""
    results, checkpoint = _folders(out_dir)
    stream = S.read_extract_stream(spark, extract_path, MARA, max_files_per_trigger)

    def counts(batch: DataFrame) -> DataFrame:
        return pair_stats(batch, target, ["matnr"], by=["batch_id"]).select(
            "batch_id", "source_rows", "missing_rows"
        )

    S.run_available(S.start_batches(stream, S.per_batch_writer(results, counts, by=["batch_id"]),
                                  checkpoint))
    return (
        S.read_per_batch(spark, results, WAVE_RESULT_SCHEMA)
        .groupBy("batch_id")
        .agg(F.sum("source_rows").cast("long").alias("source_rows"),
             F.sum("missing_rows").cast("long").alias("missing_rows"))
    )


def incremental_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract wave: source rows and rows whose material is missing in the target."""
    return run_incremental_reconciliation(spark, table_path(data_dir, "src_mara"),
                                          MigrationTables(spark, data_dir).mara,
                                          new_run_dir(spark, "stream-waves"))


INCREMENTAL_RECONCILIATION_SQL = """
SELECT batch_id, count(*) AS source_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM mara t WHERE t.matnr = s.matnr))
         AS missing_rows
FROM src_mara s GROUP BY batch_id
"""

STREAMING_BATCH_SCORECARD_SQL = f"""
WITH w AS ({INCREMENTAL_RECONCILIATION_SQL}),
p AS (
  SELECT s.batch_id, count(*) AS n,
         count(*) FILTER (WHERE {as_number_sql('s.ntgew')} <> t.ntgew) AS f
  FROM src_mara s JOIN {TYPED_MARA_SQL} t ON s.matnr = t.matnr GROUP BY s.batch_id)
SELECT batch_id, 'Source MARA rows present in target' AS check_name,
       source_rows AS total_records, missing_rows AS failed_records FROM w
UNION ALL
SELECT w.batch_id, 'MARA.NTGEW matches source', coalesce(p.n, 0), coalesce(p.f, 0)
FROM w LEFT JOIN p ON w.batch_id = p.batch_id
"""


# ---------------------------------------------------------------------------------------------
# Running row counts
# ---------------------------------------------------------------------------------------------

ROW_COUNT_SCHEMA = "table_name string, batch_id bigint, source_rows bigint"


def run_row_counts(spark: SparkSession, extract_paths: dict[str, str], out_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running row counts per table label and wave over several extract streams. The counts
    live in the stream's state; each micro-batch writes the counts it changed, and the latest
    (largest) count per table and wave is the result."""
    results, checkpoint = _folders(out_dir)
    streams = None
    for label, path in extract_paths.items():
        spec = TARGET_SPECS[label.lower()]
        s = S.read_extract_stream(spark, path, spec, max_files_per_trigger).select(
            F.lit(label).alias("table_name"), "batch_id"
        )
        streams = s if streams is None else streams.unionByName(s)
    counts = S.count_rows_stream(streams, "table_name", "batch_id")
    write = S.per_batch_writer(results, lambda b: b)
    S.run_available(S.start_batches(counts, write, checkpoint, output_mode="update"))
    return (
        S.read_per_batch(spark, results, ROW_COUNT_SCHEMA)
        .groupBy("table_name", "batch_id")
        .agg(F.max("source_rows").cast("long").alias("source_rows"))
    )


def streaming_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running source row counts per table and wave while the four extracts stream in."""
    paths = {name.upper(): table_path(data_dir, SOURCE_NAMES[name]) for name in TARGET_SPECS}
    return run_row_counts(spark, paths, new_run_dir(spark, "stream-counts"))


STREAMING_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n.upper()}' AS table_name, batch_id, count(*) AS source_rows "
    f"FROM src_{n} GROUP BY batch_id"
    for n in ("mara", "makt", "marc", "kna1")
)


# ---------------------------------------------------------------------------------------------
# Latest snapshot and de-duplication
# ---------------------------------------------------------------------------------------------


def run_latest_snapshot(spark: SparkSession, extract_path: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the streamed material extract into a snapshot table with one row per material.

    The latest version wins by one fixed order (greatest wave, then extract time, then smallest
    values), so an older version never replaces a newer one, whatever the arrival order."""
    output, checkpoint = _folders(out_dir)
    stream = S.read_extract_stream(spark, extract_path, MARA, max_files_per_trigger)
    write = S.snapshot_writer(output, STAGED_MARA_SCHEMA, "matnr", latest_material_versions)
    S.run_available(S.start_batches(stream, write, checkpoint))
    return read_snapshot(spark, out_dir)


def read_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The snapshot table that :func:`run_latest_snapshot` keeps under ``out_dir``."""
    output, _ = _folders(out_dir)
    return S.read_per_batch(spark, f"{output}/snapshot", STAGED_MARA_SCHEMA).select(
        *STAGED_MARA_COLUMNS)


def streaming_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version per material, maintained as the extract streams in."""
    return run_latest_snapshot(spark, table_path(data_dir, "src_mara"),
                               new_run_dir(spark, "stream-snapshot"))


STREAMING_LATEST_SNAPSHOT_SQL = SOURCE_LATEST_SNAPSHOT_SQL


def run_dedup(spark: SparkSession, extract_path: str, out_dir: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop exact repeated rows of the streamed material extract into a Parquet sink."""
    sink, checkpoint = _folders(out_dir)
    stream = S.read_extract_stream(spark, extract_path, MARA, max_files_per_trigger).select(
        *STAGED_MARA_COLUMNS)
    S.run_available(S.start_file_sink(S.unique_rows_stream(stream), sink, checkpoint))
    return spark.read.parquet(sink).select(*STAGED_MARA_COLUMNS)


def streaming_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The material extract without exact repeated rows, de-duplicated as it streams in."""
    return run_dedup(spark, table_path(data_dir, "src_mara"),
                     new_run_dir(spark, "stream-dedup"))


STREAMING_DEDUP_SQL = (
    "SELECT DISTINCT matnr, mtart, mbrsh, matkl, meins, ntgew, ersda, batch_id, extracted_at "
    "FROM src_mara"
)
