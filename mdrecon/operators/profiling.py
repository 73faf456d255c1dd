"""Profiling operators: column statistics, frequent values, offending values and key groups.

Column-wise statistics unpivot a table into ``(column_name, value)`` cells and aggregate per
cell value first, so every statistic of every column comes out of one shuffle whose rows are
distinct values (a value held by a fifth of the rows is one row per map task).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mdrecon.functions.text import is_blank


def cells(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and text ``value`` (plus ``keys``)."""
    array = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
          for c in columns]
    )
    return df.select(*keys, F.inline(array))


def column_profile(df: DataFrame, table_name: str, text_columns: Sequence[str],
                   numeric_columns: Sequence[str] = ()) -> DataFrame:
    """Per column: rows, NULLs, blanks (text only), exact distinct non-NULL values, and the
    shortest and longest text value in code points (text only)."""
    columns = list(text_columns) + list(numeric_columns)
    numeric = F.col("column_name").isin(list(numeric_columns)) if numeric_columns else F.lit(False)
    for c in numeric_columns:  # adding zero makes -0.0 and 0.0 one value
        df = df.withColumn(c, F.col(c) + F.lit(0.0))
    per_value = cells(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    # one cell that counts for nothing, so that the columns of an empty table are listed too
    names = df.sparkSession.createDataFrame(
        [(c, None, 0) for c in columns], "column_name string, value string, _n long")
    per_value = per_value.unionByName(names)
    length = F.length("value")
    return per_value.groupBy("column_name").agg(
        F.lit(table_name).alias("table_name"),
        F.sum("_n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0))
        .cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(~numeric & F.col("value").isNotNull() & is_blank("value"),
                                F.col("_n"))), F.lit(0)).cast("long").alias("blanks"),
        F.count("value").cast("long").alias("distinct_values"),
        F.min(F.when(~numeric, length)).cast("int").alias("min_length"),
        F.max(F.when(~numeric, length)).cast("int").alias("max_length"),
    ).select("table_name", "column_name", "rows", "nulls", "blanks", "distinct_values",
             "min_length", "max_length")


def top_values(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """The ``k`` most frequent non-NULL values of each column, ranked by frequency descending
    then value ascending. The rank filter lets Spark keep a per-partition top-k before the
    window shuffle."""
    counts = (
        cells(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("long").alias("frequency"))
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int"), "value", "frequency")
    )


def domain_violations(df: DataFrame, column: str, allowed: Sequence[str], check_name: str
                      ) -> DataFrame:
    """Distinct non-NULL values outside ``allowed`` (exact text) with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .select(F.lit(check_name).alias("check_name"), "value", "row_count")
    )


def declared_length_violations(df: DataFrame, table_name: str, lengths: Mapping[str, int]
                               ) -> DataFrame:
    """Columns holding values longer than their declared length, from one aggregate."""
    aggs = []
    for c, n in lengths.items():
        aggs += [
            F.count_if(F.length(c) > n).alias(f"_over_{c}"),
            F.max(F.length(c)).alias(f"_max_{c}"),
        ]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(n).cast("int").alias("declared_length"),
                F.col(f"_over_{c}").cast("long").alias("rows_over"),
                F.col(f"_max_{c}").cast("int").alias("max_length"),
            )
            for c, n in lengths.items()
        ]
    )
    return (
        stats.select(F.inline(rows))
        .where(F.col("rows_over") > 0)
        .select(F.lit(table_name).alias("table_name"), "column_name", "declared_length",
                "rows_over", "max_length")
    )


def duplicate_key_groups(df: DataFrame, table_name: str, keys: Sequence[str],
                         row_columns: Sequence[str]) -> DataFrame:
    """Key groups with more than one row (NULL keys group together): their size and how many
    different whole rows they hold (1 means exact copies)."""
    key1 = F.col(keys[0]).alias("key1")
    key2 = (F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")).alias("key2")
    whole_row = F.struct(*[F.col(c) for c in row_columns])
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.countDistinct(whole_row).cast("long").alias("distinct_rows"),
        )
        .where(F.col("row_count") > 1)
        .select(F.lit(table_name).alias("table_name"), key1, key2, "row_count",
                "distinct_rows")
    )


def failing_row_keys(df: DataFrame, checks: Sequence, table_name: str, keys: Sequence[str]
                     ) -> DataFrame:
    """One row per failing input row per row-level check, from a single scan of the table."""
    names = F.array_compact(
        F.array(*[F.when(c.failure(), F.lit(c.check_name)) for c in checks])
    )
    key1 = F.col(keys[0]).cast("string")
    key2 = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")
    return df.select(
        F.explode(names).alias("check_name"),
        F.lit(table_name).alias("table_name"),
        key1.alias("key1"),
        key2.alias("key2"),
    )


def reasons_column(conditions: Sequence[tuple[str, Column]]) -> Column:
    """Sorted array of the labels whose condition is TRUE (empty when none holds)."""
    return F.array_sort(
        F.array_compact(F.array(*[F.when(cond, F.lit(label)) for label, cond in conditions]))
    )
