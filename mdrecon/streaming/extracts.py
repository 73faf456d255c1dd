"""Structured Streaming over source extracts arriving as files.

An extract location is a folder where waves land as Parquet files (or a single Parquet file).
Every stream keeps its progress in a checkpoint folder, so a stopped or failed query resumes
after the last committed micro-batch: nothing is skipped and nothing is counted twice.

Sinks are exactly-once in one of three ways:

* the Parquet file sink, whose metadata log lists only committed files;
* ``foreachBatch`` writing partitions that carry the micro-batch's number, so a micro-batch
  replayed after a failure replaces its own earlier attempt. Readers combine the partitions with an
  order-independent aggregate.
* ``foreachBatch`` merging each micro-batch into a snapshot table; merging the same rows again
  changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mdrecon.sources.tables import TableSpec, load_source


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def _is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_location(spark: SparkSession, path: str) -> str:
    """A folder stays as it is; a single file becomes an exact glob of itself, which a file
    stream source accepts (it needs a folder or a pattern)."""
    if _is_directory(spark, path):
        return path
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"


def read_extract_stream(spark: SparkSession, path: str, spec: TableSpec,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream an extract staged as text (as :func:`mdrecon.sources.tables.load_source`)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return load_source(spark, reader.parquet(stream_location(spark, path)), spec)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with the ``availableNow`` trigger has processed everything
    that was present when it started, and surface its failure if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def per_batch_writer(folder: str, transform: Callable[[DataFrame], DataFrame],
                     by: Sequence[str] = ()):
    """A ``foreachBatch`` function writing ``transform(batch)`` to partitions of ``folder``: one for
    each value of the columns ``by``, and in it one for the micro-batch. Partitions of an earlier
    attempt of the same micro-batch are replaced."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (transform(batch).withColumn("micro_batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by, "micro_batch").parquet(folder))

    return write


def read_per_batch(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Everything that micro-batches wrote to ``folder`` so far (empty if nothing yet)."""
    if not _is_directory(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def snapshot_writer(folder: str, schema: str, key: str, latest: Callable[[DataFrame], DataFrame],
                    buckets: int = 64):
    """A ``foreachBatch`` function merging rows into the table ``folder/snapshot``, which holds
    ``latest`` of all rows so far: one row per ``key``. ``schema`` names the columns.

    The table is split into ``buckets`` by the key's hash, and only buckets that a micro-batch
    touches are rewritten. Merged buckets are first written beside the table, then put into it. If
    the run stops in between, the replayed micro-batch finds them there, so no bucket is lost."""
    bucket = F.pmod(F.hash(key), F.lit(buckets)).alias("bucket")
    schema = f"{schema}, bucket int"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = f"{folder}/merged/{batch_id}"
        replayed = _exists(spark, f"{merged}/_SUCCESS")
        if not replayed:
            new = latest(batch)
            touched = [r["bucket"] for r in new.select(bucket).distinct().collect()]
            old = read_per_batch(spark, f"{folder}/snapshot", schema).where(
                F.col("bucket").isin(touched)).drop("bucket")
            (latest(old.unionByName(new)).select("*", bucket).repartition("bucket")
             .write.mode("overwrite").parquet(merged))
        (spark.read.schema(schema).parquet(merged).repartition("bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(f"{folder}/snapshot"))
        if not replayed:  # made just now, and no longer needed
            fs, path = _file_system(spark, merged)
            fs.delete(path, True)

    return write


def start_file_sink(df: DataFrame, sink: str, checkpoint: str, output_mode: str = "append"
                    ) -> StreamingQuery:
    """Append a stream to a Parquet file sink and run it over the available input."""
    return (
        df.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_batches(df: DataFrame, write, checkpoint: str, output_mode: str = "append"
                  ) -> StreamingQuery:
    """Hand each micro-batch to ``write`` and run over the available input."""
    return (
        df.writeStream.foreachBatch(write)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def unique_rows_stream(stream: DataFrame) -> DataFrame:
    """Exact duplicate rows dropped; every row ever seen is remembered in the state store."""
    return stream.dropDuplicates()


def count_rows_stream(stream: DataFrame, *group: str) -> DataFrame:
    """Running row counts per group (stateful, update mode)."""
    return stream.groupBy(*group).agg(F.count(F.lit(1)).cast("long").alias("source_rows"))
