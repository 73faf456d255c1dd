"""Extract files: CSV as delivered by old systems, and JSON records, read without guessing types.

CSV files have a header and double quotes; an empty field is NULL, a quoted empty field is ``''``.
Every column is read as text, so ``0001`` and ``8.00`` stay as written, and quotes, commas, line
breaks and outer spaces inside quotes survive. Since values may hold line breaks, one file is read
by one task: deliver large extracts as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mdrecon.sources.tables import TableSpec, load_target

_CSV = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Stands for NULL between the CSV parser and Spark only; no text file can hold it as a value.
_NULL_MARK = "\x00NULL\x00"


def read_source_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A source extract from CSV: the columns of ``spec``, all text. A header that names other
    columns, or the same in another order, is an error."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in spec.column_names])
    return (spark.read.schema(schema).options(**_CSV).option("multiLine", "true")
            .option("enforceSchema", "false").option("nullValue", _NULL_MARK)
            .option("emptyValue", "").option("mode", "FAILFAST").csv(path))


def write_source_csv(df: DataFrame, path: str) -> None:
    """Write text columns as CSV files that :func:`read_source_csv` reads back exactly."""
    (df.write.mode("overwrite").options(**_CSV).option("nullValue", "")
     .option("emptyValue", '""').csv(path))


def read_target_json(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """A target table from JSON records, one per line, under its declared types."""
    frame = spark.read.schema(spec.schema()).option("mode", "FAILFAST").json(path)
    return load_target(spark, frame, spec)
