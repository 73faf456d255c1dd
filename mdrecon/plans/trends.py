"""How the scorecard developed from one extract wave to the next."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mdrecon.functions.numbers import as_number, nan_to_null, pass_rate
from mdrecon.operators.checks import CHECK_COLUMNS, Check, References, RowCheck, UniqueKey
from mdrecon.operators.checks import pair_stats
from mdrecon.operators.sketches import distribution_shifts
from mdrecon.plans import presets as P
from mdrecon.sources.tables import MigrationTables


def _result(check: Check, total: Column, failed: Column) -> Column:
    return F.struct(*check.labels(), total.cast("long").alias("total_records"),
                    failed.cast("long").alias("failed_records"))


def _entry_results(source: DataFrame, key: str, targets: Mapping[str, DataFrame],
                   parent: str | None = None) -> DataFrame:
    """Check counts of the target rows that enter with each wave, the first that delivered their key
    (NULL: rows that no wave supplied).

    The keys of the source and of all targets are put below each other and counted once, so that no table
    is joined and a task holds one row of counts a key. Rows of one key enter together, so repeats and
    missing parents never change later."""
    parts = [source.where(F.col(key).isNotNull()).select(key, F.col("batch_id").alias("wave"))]
    results, sums = [], []
    for name, df in targets.items():
        checks = [c for c in P.PRESET_CHECKS if c.table == name]
        n, surplus = f"_{name}_n", f"_{name}_surplus"
        failures = {f"_{name}_f{i}": c for i, c in enumerate(checks) if isinstance(c, RowCheck)}
        unique = next((c.keys for c in checks if isinstance(c, UniqueKey)), (key,))
        if unique == (key,):
            parts.append(df.select(key, F.lit(1).alias(n), *[
                F.when(c.failure(), 1).alias(f) for f, c in failures.items()]))
            repeated = F.greatest(F.col(n) - 1, F.lit(0))
        else:
            parts.append(df.groupBy(*unique).agg(F.count(F.lit(1)).alias(n), *[
                F.count_if(c.failure()).alias(f) for f, c in failures.items()])
                .select(key, n, (F.col(n) - 1).alias(surplus), *failures))
            sums.append(surplus)
            repeated = F.col(surplus)
        sums += [n, *failures]
        columns = {c: F.col(f) for f, c in failures.items()}
        for c in checks:
            failed = columns.get(c, repeated)
            if isinstance(c, References):
                failed = F.when(F.col(key).isNull() | F.col(f"_{parent}_n").isNull(), F.col(n))
            results.append((c, F.col(n), failed))
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(key).agg(
        F.min("wave").alias("wave"), *[F.sum(c).alias(c) for c in sums])
    whole = lambda column: F.coalesce(F.sum(column), F.lit(0))
    waves = counts.groupBy("wave").agg(*[
        whole(v).alias(f"_{kind}{i}") for i, (_, *both) in enumerate(results)
        for kind, v in zip(("total", "failed"), both, strict=True)])
    return waves.select("wave", F.inline(F.array(*[
        _result(c, F.col(f"_total{i}"), F.col(f"_failed{i}")) for i, (c, *_) in enumerate(results)])))


def preset_results_by_entry(tables) -> DataFrame:
    """What each wave added to the counts of the fifteen preset checks. Target rows enter with the
    first wave that delivered their key; those that no wave delivered have a NULL ``wave``."""
    pairs = pair_stats(tables.src_mara, tables.mara, ["matnr"], ["matnr"], as_number("ntgew"),
                       nan_to_null("ntgew"), by=["batch_id"])
    consistency = pairs.select(F.col("batch_id").alias("wave"), F.inline(F.array(
        _result(P.Q_SOURCE_MARA_PRESENT, F.col("source_rows"), F.col("missing_rows")),
        _result(P.Q_NTGEW_MATCHES, F.col("matched_pairs"), F.col("mismatched_pairs")))))
    materials = {name: getattr(tables, name) for name in ("mara", "makt", "marc")}
    return (consistency.unionByName(_entry_results(tables.src_mara, "matnr", materials, parent="mara"))
            .unionByName(_entry_results(tables.src_kna1, "kunnr", {"kna1": tables.kna1})))


def quality_by_wave(tables) -> DataFrame:
    """The preset checks over waves 1 to n for every n. The windows run over one row per wave and
    check."""
    waves = tables.src_mara.select("batch_id").union(tables.src_kna1.select("batch_id")).distinct()
    nothing = waves.select(F.col("batch_id").alias("wave"), F.inline(F.array(
        *[_result(c, F.lit(0), F.lit(0)) for c in P.PRESET_CHECKS])))
    added = preset_results_by_entry(tables).unionByName(nothing).groupBy(
        "wave", *CHECK_COLUMNS[:3]).agg(F.sum("total_records").alias("total_records"),
                                        F.sum("failed_records").alias("failed_records"))
    so_far = Window.partitionBy("check_name").orderBy(F.asc_nulls_first("wave")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    state = added.select(
        F.col("wave").alias("up_to_wave"), *CHECK_COLUMNS[:3],
        F.sum("total_records").over(so_far).alias("total_records"),
        F.sum("failed_records").over(so_far).alias("failed_records"),
    ).where(F.col("up_to_wave").isNotNull())

    one_wave = Window.partitionBy("up_to_wave")
    total, failed = F.sum("total_records").over(one_wave), F.sum("failed_records").over(one_wave)
    rated = state.withColumn("_overall", (total - failed) / F.nullif(total, F.lit(0))).withColumn(
        "overall_quality_pct", pass_rate(total, failed))
    before = F.lag("_overall").over(Window.partitionBy("check_name").orderBy("up_to_wave"))
    change = F.col("_overall") - F.col("_before")
    return rated.withColumn("_before", before).select(
        "up_to_wave", *CHECK_COLUMNS,
        pass_rate("total_records", "failed_records").alias("pass_rate_pct"),
        "overall_quality_pct",
        F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "same")
        .alias("score_change"))


def wave_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen preset checks over waves 1 to n for every n, and whether wave n improved the
    overall score."""
    return quality_by_wave(MigrationTables(spark, data_dir))


def wave_weight_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the distribution of net weights moved from each extract wave to the next: near 0 for
    waves of a kind, near 1 for a wave delivered in another unit. An estimate, off by less than 0.01."""
    weights = MigrationTables(spark, data_dir).src_mara.select(
        "batch_id", as_number("ntgew").alias("weight")).where(F.col("weight") > 0)
    return distribution_shifts(weights, "batch_id", "weight").select(
        "batch_id", F.col("previous").alias("previous_batch_id"), F.col("count").alias("weights"),
        "shift")
