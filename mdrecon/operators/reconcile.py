"""Source-to-target reconciliation: records that never arrived, values that changed on the way,
row counts, and the key-level views around them.

Keys always match by exact text (case, spaces and leading zeros matter) and a NULL key matches
nothing. Lists are multisets: a repeated source row gives a row each time, and repeated keys
on both sides multiply matched pairs.

Plans: the target side of every join is first reduced to its distinct keys, or to counts per
key and value, so repeated target rows are combined map-side before the shuffle and a hot key
reaches the join as one row. The raw source side then streams through the join, where adaptive
execution splits a skewed partition. Where both sides are reduced, the output multiplicity is
restored with :func:`repeat_rows`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdrecon.functions.numbers import as_number, nan_to_null
from mdrecon.functions.text import key_normal_form


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def distinct_keys(df: DataFrame, keys: Sequence[str], as_names: Sequence[str] | None = None
                  ) -> DataFrame:
    """Distinct non-NULL keys of ``df``, renamed to ``as_names`` when given."""
    names = list(as_names or keys)
    return (
        df.select(*[F.col(k).alias(n) for k, n in zip(keys, names)])
        .where(_all_not_null(names))
        .distinct()
    )


def present_keys(df: DataFrame, keys: Sequence[str], as_names: Sequence[str] | None = None
                 ) -> DataFrame:
    """Non-NULL keys of ``df``, repeats included, for anti joins. Without an aggregate between
    shuffle and join, adaptive execution can split a skewed partition of the other side."""
    names = list(as_names or keys)
    return df.select(*[F.col(k).alias(n) for k, n in zip(keys, names)]).where(
        _all_not_null(names))


#: Copies that :func:`repeat_rows` makes of a row at a time.
REPEAT_CHUNK = 10_000


def repeat_rows(df: DataFrame, count: Column) -> DataFrame:
    """Each row ``count`` times (a multiset expansion of pre-aggregated rows). Counts are 64-bit,
    and a row is copied in chunks, so that no array of all its copies is ever built."""
    chunks = F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(REPEAT_CHUNK).cast("long"))
    copies = F.least(F.col("_copies") - F.col("_from"), F.lit(REPEAT_CHUNK)).cast("int")
    return (df.withColumn("_copies", count.cast("long")).where(F.col("_copies") > 0)
            .withColumn("_from", F.explode(chunks))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
            .drop("_copies", "_from", "_copy"))


# ---------------------------------------------------------------------------------------------
# Presence
# ---------------------------------------------------------------------------------------------


def missing_in_target(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    target_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Source rows whose key is NULL or equals no target key, projected to ``columns``.

    One direction only: rows that exist only in the target are not listed.
    """
    keys = list(keys)
    present = present_keys(target, target_keys or keys, keys)
    missing = source.where(_all_not_null(keys)).join(present, keys, "left_anti").select(*columns)
    # rows with a NULL key match nothing; joining them would gather them all in one partition
    return missing.unionByName(source.where(~_all_not_null(keys)).select(*columns))


def key_presence(
    source: DataFrame, target: DataFrame, key: str, target_key: str | None = None
) -> DataFrame:
    """Per distinct non-NULL key of either side: its source and target row counts and whether it
    is in ``both``, ``source_only`` or ``target_only``."""
    both = source.select(F.col(key).alias(key), F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    both = both.unionByName(
        target.select(F.col(target_key or key).alias(key), F.lit(0).alias("_s"),
                      F.lit(1).alias("_t"))
    )
    counts = (
        both.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("_s").cast("long").alias("source_rows"),
             F.sum("_t").cast("long").alias("target_rows"))
    )
    return counts.withColumn(
        "status",
        F.when((F.col("source_rows") > 0) & (F.col("target_rows") > 0), "both")
        .when(F.col("source_rows") > 0, "source_only")
        .otherwise("target_only"),
    )


def missing_key_groups(
    source: DataFrame, target: DataFrame, keys: Sequence[str], count_name: str = "source_rows"
) -> DataFrame:
    """Distinct non-NULL source keys absent from the target, with their source row counts."""
    keys = list(keys)
    groups = (
        source.where(_all_not_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("long").alias(count_name))
    )
    return groups.join(distinct_keys(target, keys), keys, "left_anti")


def near_miss_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """For source keys missing in the target, the target keys with the same normal form
    (spaces and leading zeros of numeric keys ignored). One row per distinct pair."""
    src = distinct_keys(source, [key], ["source_key"])
    tgt = distinct_keys(target, [key], ["target_key"])
    candidates = src.join(tgt, F.col("source_key") == F.col("target_key"), "left_anti")
    candidates = candidates.withColumn("_nf", key_normal_form("source_key"))
    targets = tgt.withColumn("_nf", key_normal_form("target_key"))
    return candidates.join(targets, "_nf").select("source_key", "target_key").distinct()


def row_counts(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Source and target row counts per table label, every row included."""
    parts = []
    for label, (source, target) in pairs.items():
        s = source.agg(F.count(F.lit(1)).cast("long").alias("source_count"))
        t = target.agg(F.count(F.lit(1)).cast("long").alias("target_count"))
        parts.append(s.crossJoin(t).select(F.lit(label).alias("table_name"), "source_count",
                                           "target_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------------
# Values
# ---------------------------------------------------------------------------------------------


def value_pairs(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    source_column: str,
    target_column: str,
) -> DataFrame:
    """Matched pairs of source rows and target rows on equal non-NULL keys, as
    ``keys, source_value, target_value, _ct``: each source row joined with every distinct target
    value of its key, ``_ct`` being how many target rows hold that value."""
    keys = list(keys)
    tgt = (
        target.select(*keys, F.col(target_column).alias("target_value"))
        .where(_all_not_null(keys))
        .groupBy(*keys, "target_value")
        .agg(F.count(F.lit(1)).alias("_ct"))
    )
    src = source.select(*keys, F.col(source_column).alias("source_value")).where(
        _all_not_null(keys)
    )
    return src.join(tgt, keys)


def weight_differences(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str] = ("matnr",),
    source_column: str = "ntgew",
    target_column: str = "ntgew",
    mode: str = "strict",
    tolerance: float = 0.0,
) -> DataFrame:
    """Matched pairs whose source text, read as a number, disagrees with the numeric target.

    ``mode``:

    * ``strict``: both values non-NULL and different as 64-bit floats;
    * ``tolerance``: both non-NULL and ``|s - t| > tolerance`` (adds ``abs_diff``);
    * ``null_safe``: different, or exactly one side NULL.

    A NaN target counts as NULL. Returns ``keys, source_weight`` (the text as delivered)
    and ``target_weight``.
    """
    pairs = value_pairs(
        source, target.withColumn(target_column, nan_to_null(target_column)), keys,
        source_column, target_column,
    )
    s = as_number("source_value")
    t = F.col("target_value")
    if mode == "strict":
        differs = s != t
    elif mode == "tolerance":
        differs = (s != t) & (F.abs(s - t) > F.lit(float(tolerance)))  # infinities may agree
    elif mode == "null_safe":
        differs = ~s.eqNullSafe(t)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    out = repeat_rows(pairs.where(differs), F.col("_ct"))
    cols = [*keys, F.col("source_value").alias("source_weight"),
            F.col("target_value").alias("target_weight")]
    if mode == "tolerance":
        cols.append(F.abs(s - t).alias("abs_diff"))
    return out.select(*cols)


def field_differences(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    source_form=None,
    target_form=None,
) -> DataFrame:
    """Per matched pair (equal non-NULL keys) and compared column, the values that differ.

    Values differ when exactly one is NULL or both are non-NULL and not identical (after the
    optional ``source_form`` / ``target_form`` column functions). Returns ``keys,
    column_name, source_value, target_value`` as stored, one row per differing pair. Both
    sides are reduced to counts per key and compared values before the join, so repeated rows
    and re-extractions with equal values are compared once. Whole rows are joined, and only
    differing values become rows of their own.
    """
    keys = list(keys)

    def counted(df: DataFrame, side: str) -> DataFrame:
        values = [F.col(c).cast("string").alias(f"_{side}_{c}") for c in columns]
        rows = df.where(_all_not_null(keys)).select(*keys, *values)
        return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(f"_n_{side}"))

    def difference(c: str) -> Column:
        s, t = F.col(f"_source_{c}"), F.col(f"_target_{c}")
        same = (source_form(s) if source_form else s).eqNullSafe(target_form(t) if target_form else t)
        return F.when(~same, F.struct(F.lit(c).alias("column_name"), s.alias("source_value"),
                                      t.alias("target_value")))

    pairs = counted(source, "source").join(counted(target, "target"), keys)
    cells = pairs.select(*keys, (F.col("_n_source") * F.col("_n_target")).alias("_n"),
                         F.array_compact(F.array(*map(difference, columns))).alias("_cells"))
    return repeat_rows(cells.select(*keys, "_n", F.inline("_cells")), F.col("_n")).select(
        *keys, "column_name", "source_value", "target_value")
