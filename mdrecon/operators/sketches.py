"""Approximate operators built on mergeable sketches (HLL, theta, frequent items, quantiles).

Each sketch is an aggregate with a fixed-size buffer that merges map-side, so these operators
read a table once, shuffle only sketches, and hold no group of rows anywhere. Sketches of
different tables can be combined afterwards (theta intersection and difference).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# HLL register count 2^16 and theta nominal entries 2^16: about 0.4% standard error each,
# with a fixed buffer of tens of kilobytes per task whatever the table size.
HLL_LG_K = 16
THETA_LG_K = 16


def key_token(keys: Sequence[str], nulls_as_values: bool = False) -> Column:
    """A sketchable value for a possibly composite key: a 64-bit hash of its parts, since
    sketches pass over empty text. With ``nulls_as_values`` a NULL part is a value of its own."""
    parts: list[Column] = []
    for k in keys:
        if nulls_as_values:
            parts.append(F.col(k).isNull())
        parts.append(F.col(k))
    return F.xxhash64(*parts)


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def distinct_key_estimate(df: DataFrame, keys: Sequence[str], lg_k: int = HLL_LG_K
                          ) -> DataFrame:
    """One row: exact ``rows`` and an HLL estimate of distinct keys whose parts are all
    non-NULL."""
    token = F.when(_all_not_null(keys), key_token(keys))
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(token, lg_k)).cast("double")
        .alias("distinct_estimate"),
    )


def surplus_estimate(df: DataFrame, keys: Sequence[str], lg_k: int = HLL_LG_K) -> DataFrame:
    """One row: exact ``total_records`` and the estimated surplus rows of the key (rows minus
    distinct keys, NULL key parts grouping as values), clamped to ``[0, total]``."""
    token = key_token(keys, nulls_as_values=True)
    stats = df.agg(
        F.count(F.lit(1)).cast("long").alias("total_records"),
        F.hll_sketch_estimate(F.hll_sketch_agg(token, lg_k)).alias("_distinct"),
    )
    surplus = F.greatest(F.lit(0), F.least(F.col("total_records"),
                                           F.col("total_records") - F.col("_distinct")))
    return stats.select("total_records", surplus.cast("long").alias("surplus_estimate"))


def key_overlap_estimate(source: DataFrame, target: DataFrame, key: str,
                         lg_k: int = THETA_LG_K) -> DataFrame:
    """Theta-sketch estimates of |S|, |T|, |S and T| and |S minus T| for the distinct non-NULL
    keys of two tables, from one sketch per table."""
    s = source.where(F.col(key).isNotNull()).agg(
        F.theta_sketch_agg(key_token([key]), lg_k).alias("_s"))
    t = target.where(F.col(key).isNotNull()).agg(
        F.theta_sketch_agg(key_token([key]), lg_k).alias("_t"))
    both = s.crossJoin(t)
    est = both.select(
        F.theta_sketch_estimate("_s").cast("double").alias("source_keys"),
        F.theta_sketch_estimate("_t").cast("double").alias("target_keys"),
        F.theta_sketch_estimate(F.theta_intersection("_s", "_t")).cast("double").alias("_common"),
        F.theta_sketch_estimate(F.theta_difference("_s", "_t")).cast("double").alias("_missing"),
    )
    return est.select(
        "source_keys",
        "target_keys",
        F.greatest(F.lit(0.0), F.least("_common", "source_keys", "target_keys"))
        .alias("common_keys"),
        F.greatest(F.lit(0.0), F.col("_missing")).alias("missing_keys"),
    )


def heavy_hitters(df: DataFrame, column: str, share: float, max_items: int = 10000
                  ) -> DataFrame:
    """Values holding at least about ``share`` of all rows, with estimated row counts, from a
    frequent-items sketch. Reported when the estimate reaches ``share`` less a tenth of it."""
    top = int(1.0 / (share * 0.9)) + 1
    stats = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k({column}, {top}, {max_items})").alias("_top"),
    )
    items = stats.select("_n", F.explode("_top").alias("_it"))
    return items.where(F.col("_it.count") >= F.lit(share * 0.9) * F.col("_n")).select(
        F.col("_it.item").cast("string").alias(column),
        F.col("_it.count").cast("long").alias("est_rows"),
    ).where(F.col(column).isNotNull())


def group_quantiles(df: DataFrame, group: str, value: str, quantiles: Sequence[float],
                    accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``group`` (values taken from the data), one row
    per group and quantile."""
    qs = [float(q) for q in quantiles]
    per_group = df.groupBy(group).agg(
        F.percentile_approx(value, qs, accuracy).alias("_v")
    )
    return per_group.select(
        group,
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                              F.col("_v").alias("value"))),
    )


def distribution_shifts(df: DataFrame, group: str, value: str, k: int = 4096, points: int = 1000
                        ) -> DataFrame:
    """``group, previous, count, shift`` for each group but the first: how far its values (doubles)
    moved from those of the group before, as the greatest difference between the two shares of values
    not above any limit.

    Each group is one mergeable quantile sketch of bounded size. With ``k`` at 4096 its ranks are off by
    about 0.001. It is read at ``points`` quantiles, and the share of values not above a limit is that
    of the quantiles not above it, which adds 1 / ``points``.
    """
    grid = F.array(*[F.lit(i / points) for i in range(1, points + 1)])
    in_order = Window.orderBy(group)  # over one row per group
    sketches = (df.groupBy(group).agg(F.count("*").alias("count"),
                                      F.kll_sketch_agg_double(value, F.lit(k)).alias("_own"))
                .withColumn("previous", F.lag(group).over(in_order))
                .withColumn("_before", F.lag("_own").over(in_order))
                .where(F.col("previous").isNotNull()))

    def steps(sketch: str, way: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(sketch, grid),
                           lambda x: F.struct(x.alias("limit"), F.lit(way).alias("way")))

    upto = Window.partitionBy(group).orderBy("limit")  # over the quantiles of two groups
    both = F.concat(steps("_own", 1), steps("_before", -1))
    return (sketches.select(group, "previous", "count", F.inline(both))
            .groupBy(group, "previous", "count", "limit").agg(F.sum("way").alias("way"))
            .withColumn("apart", F.abs(F.sum("way").over(upto)))
            .groupBy(group, "previous", "count").agg((F.max("apart") / points).alias("shift")))
