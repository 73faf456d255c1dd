"""Plausibility of net weights: robust outlier scores per group, and a learned expectation.

Exact medians come from counts per value, narrowed down to one range of values first, so no task
holds all values of a group. Expected weights use approximate medians with buffers of fixed size.
Group statistics are joined back to the rows; they are one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Ranges of values that a factor of two is divided into when a median is looked for.
RANGES_PER_DOUBLING = 64


def _range_of(value: str) -> Column:
    """Number of the range that a value lies in; greater values never have a smaller number."""
    x = F.col(value)
    return (F.when(x <= 0, -1_000_000)
            .when(x < float("inf"), F.floor(F.log2(x) * RANGES_PER_DOUBLING))
            .otherwise(1_000_000))


def lower_medians(df: DataFrame, group: Sequence[str], value: str, name: str) -> DataFrame:
    """Per non-NULL group its rows ``_n`` and, as ``name``, the value at position ceil(n/2) of its
    sorted values (repeats counted). Values must not be NULL or negative."""
    group = list(group)
    values = df.groupBy(*group, _range_of(value).alias("_range"), F.col(value).alias(name)).agg(
        F.count(F.lit(1)).alias("_c"))
    ranges = values.groupBy(*group, "_range").agg(F.sum("_c").alias("_c"))
    whole = Window.partitionBy(*group)

    def up_to(order: str) -> Column:
        return F.sum("_c").over(whole.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))

    middle = (
        ranges.select(*group, "_range", F.sum("_c").over(whole).alias("_n"),
                      (up_to("_range") - F.col("_c")).alias("_before"), "_c")
        .withColumn("_rank", F.expr("(_n + 1) div 2") - F.col("_before"))
        .where((F.col("_rank") >= 1) & (F.col("_rank") <= F.col("_c"))).drop("_c", "_before")
    )
    return (
        values.join(middle, [*group, "_range"]).withColumn("_up_to", up_to(name))
        .where((F.col("_up_to") >= F.col("_rank"))
               & (F.col("_up_to") - F.col("_c") < F.col("_rank")))
        .select(*group, "_n", name)
    )


def robust_outliers(df: DataFrame, group: Sequence[str], value: str, min_rows: int,
                    threshold: float) -> DataFrame:
    """Rows whose ``value`` lies more than ``threshold`` median absolute deviations from the
    lower median of their group. Only groups with at least ``min_rows`` rows and a positive
    deviation are scored. Adds ``group_median`` and ``robust_score``."""
    group = list(group)
    medians = lower_medians(df, group, value, "group_median").where(F.col("_n") >= min_rows)
    with_median = df.join(medians, group)
    deviation = F.abs(F.col(value) - F.col("group_median"))
    mads = lower_medians(with_median.withColumn("_dev", deviation).drop("_n"), group, "_dev",
                         "_mad").where(F.col("_mad") > 0).drop("_n")
    scored = with_median.join(mads, group).withColumn(
        "robust_score", (F.col(value) - F.col("group_median")) / F.col("_mad")
    )
    return scored.where(deviation > F.lit(threshold) * F.col("_mad")).drop("_n", "_mad")


def hierarchical_expectation(
    train: DataFrame,
    score: DataFrame,
    levels: Sequence[Sequence[str]],
    value: str,
    min_rows: int,
) -> DataFrame:
    """Expected ``value`` of each row of ``score``: the approximate median of the most specific level of
    ``levels`` whose group in ``train`` has at least ``min_rows`` rows, falling back level by
    level to the overall median. Adds ``expected`` and ``model_level`` (1 = most specific,
    ``len(levels) + 1`` = overall)."""
    out = score
    expected_cols = []
    for i, cols in enumerate(levels, start=1):
        stats = (
            train.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, 0.5).alias(f"_m{i}"))
            .where(F.col("_n") >= min_rows)
            .drop("_n")
        )
        out = out.join(stats, list(cols), "left")
        expected_cols.append(F.col(f"_m{i}"))
    overall = train.agg(F.percentile_approx(value, 0.5).alias(f"_m{len(levels) + 1}"))
    out = out.crossJoin(overall)
    expected_cols.append(F.col(f"_m{len(levels) + 1}"))
    level = F.lit(None).cast("int")
    for i in range(len(expected_cols), 0, -1):
        level = F.when(F.col(f"_m{i}").isNotNull(), F.lit(i)).otherwise(level)
    return out.select(
        *score.columns,
        F.coalesce(*expected_cols).alias("expected"),
        level.alias("model_level"),
    )
