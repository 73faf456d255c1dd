"""Operators over extracts delivered in waves: latest version per key, changed values, late rows.

The latest version of a key is one aggregate, ``min`` over a struct whose leading fields are the
negated ordering columns and whose following fields are the tie-breakers. The aggregate merges
map-side, so a key delivered a million times reaches the reducer as one row per map task, and
the result does not depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mdrecon.operators.profiling import cells


def _descending(col: str, dtype: str) -> Column:
    c = F.col(col)
    if dtype.startswith("timestamp"):
        return -F.unix_micros(c)
    if dtype == "date":
        return -F.unix_date(c)
    return -c


def latest_rows(
    df: DataFrame,
    key: str | Sequence[str],
    newest_by: Sequence[str],
    ties_by: Sequence[str],
) -> DataFrame:
    """One row per ``key`` (a column or several, none of them NULL): greatest ``newest_by`` (in order), then smallest
    ``ties_by`` by code point with NULL lowest; exact tied copies give one row."""
    dtypes = dict(df.dtypes)
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in (*keys, *newest_by, *ties_by)]
    order = [_descending(c, dtypes[c]).alias(f"_o{i}") for i, c in enumerate(newest_by)]
    packed = F.struct(*order, *[F.col(c) for c in ties_by], *[F.col(c) for c in newest_by],
                      *[F.col(c) for c in rest])
    best = df.dropna(subset=keys).groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c not in keys])


def extend_history(history: DataFrame, rows: DataFrame, key: str, columns: Sequence[str],
                   newest_by: str, wave: str = "batch_id") -> DataFrame:
    """The versions that change a history of ``key, version, columns, from_batch, to_batch`` when the
    given rows of later waves are added: its current versions, brought up to date, and new ones.

    A key's state in a wave is its latest row there (``newest_by``, then the smallest ``columns``). A
    state that differs from the one before begins a version, NULL being a value like any other. Each
    key has at most one state per wave, which bounds the windows.
    """
    states = latest_rows(rows.select(key, *columns, newest_by, wave), [key, wave], [newest_by],
                         columns)
    current = history.where(F.col("to_batch").isNull())
    steps = states.select(key, *columns, F.col(wave).alias("from_batch"),
                          F.lit(None).cast("long").alias("version")).unionByName(
        current.select(key, *columns, "from_batch", "version"))
    ordered = Window.partitionBy(key).orderBy("from_batch")
    values = F.struct(*columns)
    begins = F.lag(values).over(ordered).isNull() | ~F.lag(values).over(ordered).eqNullSafe(values)
    first = F.first("version").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return (steps.withColumn("_first", F.coalesce(first, F.lit(1))).withColumn("_begins", begins)
            .where("_begins")
            .select(key, (F.col("_first") + F.row_number().over(ordered) - 1).cast("long")
                    .alias("version"), *columns, "from_batch",
                    F.lead("from_batch").over(ordered).alias("to_batch")))


def value_changes(df: DataFrame, key: str, columns: Sequence[str], wave: str) -> DataFrame:
    """Per non-NULL key and column holding more than one distinct value across its rows (NULL
    counting as one value): the number of values and of distinct waves of the key.

    Few keys change, so these are found first, by the smallest and largest value of each column; only
    their rows are taken apart by column and counted."""
    rows = df.select(key, wave, *columns).where(F.col(key).isNotNull())
    several = [(F.min(c) != F.max(c)) | F.count(c).between(1, F.count(F.lit(1)) - 1) for c in columns]
    changed = rows.groupBy(key).agg(F.coalesce(reduce(or_, several), F.lit(False)).alias("_changed"))
    per = (
        cells(rows.join(changed.where("_changed").select(key), key, "left_semi"), columns,
              keys=[key, wave])
        .groupBy(key, "column_name")
        .agg(
            (F.countDistinct("value") + F.max(F.col("value").isNull().cast("int")))
            .cast("long").alias("distinct_values"),
            F.countDistinct(wave).cast("long").alias("batches"),
        )
    )
    return per.where(F.col("distinct_values") > 1)


def wave_watermarks(df: DataFrame, wave: str, time: str, lag_days: int) -> DataFrame:
    """Per wave: the greatest ``time`` of all earlier waves minus ``lag_days`` days (NULL for
    the first wave). The window runs over one row per wave, never over the rows themselves."""
    per_wave = df.groupBy(wave).agg(F.max(time).alias("_latest"))
    earlier = Window.orderBy(wave).rowsBetween(Window.unboundedPreceding, -1)
    return per_wave.select(
        wave,
        (F.max("_latest").over(earlier) - F.make_dt_interval(F.lit(lag_days))).alias("watermark"),
    )


def late_rows(df: DataFrame, wave: str, time: str, lag_days: int) -> DataFrame:
    """Rows whose ``time`` is earlier than their wave's watermark, with the watermark."""
    marks = wave_watermarks(df, wave, time, lag_days)
    return df.join(marks, wave).where(F.col(time) < F.col("watermark"))


def number_changes(states: DataFrame, key: str, value: str, wave: str = "batch_id") -> DataFrame:
    """``key, wave, old, new, reverted`` wherever a number differs from that of the key's wave before.
    ``states`` has one row per key and wave; NULL values are passed over. ``reverted``: the key already
    had the new value in an earlier wave."""
    ordered = Window.partitionBy(key).orderBy(wave)
    earlier = F.collect_set("new").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    # adding 0 turns -0.0 into 0.0
    return (states.select(key, wave, (F.col(value) + 0.0).alias("new")).where(F.col("new").isNotNull())
            .withColumn("old", F.lag("new").over(ordered)).withColumn("_earlier", earlier)
            .where(F.col("old") != F.col("new"))
            .select(key, wave, "old", "new", F.array_contains("_earlier", F.col("new"))
                    .alias("reverted")))
