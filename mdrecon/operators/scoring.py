"""Rollups of a scorecard: per check, per dimension, per table, overall, plus bands and KPIs.

A scorecard is any DataFrame in the five-column check shape. Rollups always rate the summed
counts (never an average of rates), and each check row counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdrecon.functions.numbers import pass_rate, quality_band

SCORECARD_VIEW = "DQ_SCORECARD"


def check_pass_rates(scorecard: DataFrame) -> DataFrame:
    """Every check with ``pass_rate_pct``, ordered by dimension and check name."""
    return scorecard.withColumn(
        "pass_rate_pct", pass_rate("total_records", "failed_records")
    ).orderBy("dimension", "check_name")


def _rollup(scorecard: DataFrame, *group: str) -> DataFrame:
    sums = [
        F.coalesce(F.sum("total_records"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.sum("failed_records"), F.lit(0)).cast("long").alias("failed_records"),
    ]
    rolled = scorecard.groupBy(*group).agg(*sums) if group else scorecard.agg(*sums)
    return rolled.withColumn("pass_rate_pct", pass_rate("total_records", "failed_records"))


def dimension_scores(scorecard: DataFrame) -> DataFrame:
    """Sums per dimension with their rate; worst first (NULL rate first), ties by name."""
    return _rollup(scorecard, "dimension").orderBy(
        F.asc_nulls_first("pass_rate_pct"), F.asc("dimension")
    )


def table_scores(scorecard: DataFrame) -> DataFrame:
    """Sums per table label with their rate, ordered by table label."""
    return _rollup(scorecard, "table_name").orderBy("table_name")


def overall_score(scorecard: DataFrame) -> DataFrame:
    """One row: the rate of all summed checks, NULL when there is nothing to check."""
    return _rollup(scorecard).select(F.col("pass_rate_pct").alias("overall_quality_pct"))


def all_levels(scorecard: DataFrame) -> DataFrame:
    """Every check, every dimension and the whole suite with their rates, from one pass over the
    scorecard. ``level`` is ``check``, ``dimension`` or ``overall``; labels above it are NULL."""
    labels = [F.col(c) for c in ("dimension", "check_name", "table_name")]
    level = F.when(F.grouping_id() == 0, "check").when(F.grouping("dimension") == 0, "dimension")
    return scorecard.groupingSets([labels, labels[:1], []], *labels).agg(
        level.otherwise("overall").alias("level"),
        F.sum("total_records").alias("total_records"),
        F.sum("failed_records").alias("failed_records"),
    ).select("level", "dimension", "check_name", "table_name", "total_records", "failed_records",
             pass_rate("total_records", "failed_records").alias("pass_rate_pct"))


def quality_bands(df: DataFrame, rate_column: str = "pass_rate_pct") -> DataFrame:
    """Add ``band`` (ok / warn / bad) for a rounded rate column."""
    return df.withColumn("band", quality_band(rate_column))


def check_status(scorecard: DataFrame) -> DataFrame:
    """Per check: counts, rate, and ``status`` ``ok`` only when nothing failed. The rate is
    ignored, so one failure in 10,000 rows is 100.0 yet ``bad``."""
    return scorecard.select(
        "check_name",
        "total_records",
        "failed_records",
        pass_rate("total_records", "failed_records").alias("pass_rate_pct"),
        F.when(F.col("failed_records") == 0, "ok").otherwise("bad").alias("status"),
    )


def publish_scorecard(scorecard: DataFrame, name: str = SCORECARD_VIEW) -> DataFrame:
    """Register the scorecard as a temporary view for ad-hoc SQL and return the view."""
    scorecard.createOrReplaceTempView(name)
    return scorecard.sparkSession.table(name)


def kpi_summary(
    scorecard: DataFrame,
    generated_at: str,
    missing: DataFrame | None = None,
    mismatches: DataFrame | None = None,
    missing_check: str | None = None,
    mismatch_check: str | None = None,
) -> DataFrame:
    """One KPI row: overall score and band, defect counts with statuses, checks run, run time.

    Defect counts come from the defect lists when given; otherwise from the failed records of
    the named presence and agreement checks, which count the same rows.
    """
    sums = scorecard.agg(
        F.coalesce(F.sum("total_records"), F.lit(0)).alias("_t"),
        F.coalesce(F.sum("failed_records"), F.lit(0)).alias("_f"),
        F.count(F.lit(1)).cast("long").alias("checks_run"),
        *(
            [F.coalesce(F.sum(F.when(F.col("check_name") == missing_check,
                                     F.col("failed_records"))), F.lit(0)).alias("_m")]
            if missing is None else []
        ),
        *(
            [F.coalesce(F.sum(F.when(F.col("check_name") == mismatch_check,
                                     F.col("failed_records"))), F.lit(0)).alias("_x")]
            if mismatches is None else []
        ),
    )
    if missing is not None:
        sums = sums.crossJoin(missing.agg(F.count(F.lit(1)).alias("_m")))
    if mismatches is not None:
        sums = sums.crossJoin(mismatches.agg(F.count(F.lit(1)).alias("_x")))
    rate = pass_rate("_t", "_f")
    return sums.select(
        rate.alias("overall_quality_pct"),
        quality_band(rate).alias("overall_band"),
        F.col("_m").cast("long").alias("missing_count"),
        F.when(F.col("_m") > 0, "bad").otherwise("ok").alias("missing_status"),
        F.col("_x").cast("long").alias("mismatch_count"),
        F.when(F.col("_x") > 0, "bad").otherwise("ok").alias("mismatch_status"),
        F.col("checks_run"),
        F.lit(generated_at).cast("string").alias("generated_at"),
    )
