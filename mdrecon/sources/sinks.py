"""Sinks: full-refresh table writes and report datasets.

Every write replaces what an earlier run left at the destination (``overwrite``), so a rerun on
the same input gives the same contents as a single run. Writes run on the executors; nothing
passes through the Spark driver. JSON datasets keep NULL fields as explicit nulls.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def refresh_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the dataset at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.save(path)
    return path


def read_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read a dataset written by :func:`refresh_table`, under ``schema`` when given."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def export_report(report: Mapping[str, DataFrame], path: str, fmt: str = "json"
                  ) -> dict[str, str]:
    """Write each dataset of a report to ``path/<name>``, replacing an earlier report there.
    Returns the dataset paths."""
    base = path.rstrip("/")
    return {name: refresh_table(df, f"{base}/{name}", fmt) for name, df in report.items()}
