"""What failing rows have in common: frequent combinations of attribute values.

Rows are first counted per combination of all attributes. A value that is rare among the failing
rows can't be part of a frequent combination, so it is blanked, which leaves few distinct
combinations. Only these are broken down into their parts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdrecon.session import shared_root


def failure_patterns(rows: DataFrame, columns: Sequence[str], failed: str, min_percent: int = 1
                     ) -> DataFrame:
    """``(pattern, total_rows, failed_rows, lift)`` of every set of items that at least
    ``min_percent`` in a hundred failing rows hold.

    An item is ``column=value``, NULL giving none. ``failed`` names a boolean column. ``lift`` compares
    the pattern's share of failing rows with that of all rows. Without failing rows there is no output.
    """
    shared_root(rows.sparkSession)
    counts = (rows.select(failed, *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")).alias(c)
                                    for c in columns])
              .groupBy(*columns).agg(F.count("*").alias("total"), F.count_if(failed).alias("failing"))
              .checkpoint())
    whole = counts.agg(F.sum("total").alias("all_rows"), F.sum("failing").alias("all_failing"))
    often = F.col("failing") * 100 >= F.col("all_failing") * min_percent
    items = (counts.select("failing", F.explode(F.array_compact(F.array(*columns))).alias("item"))
             .groupBy("item").agg(F.sum("failing").alias("failing"))
             .join(F.broadcast(whole), F.lit(True)).where(often & (F.col("failing") > 0))
             # at most 100 / min_percent values of each column
             .agg(F.collect_set("item").alias("frequent")))
    slim = (counts.join(F.broadcast(items), F.lit(True))
            .select("total", "failing", *[
                F.when(F.array_contains("frequent", F.col(c)), F.col(c)).alias(c) for c in columns])
            .groupBy(*columns).agg(F.sum("total").alias("total"), F.sum("failing").alias("failing")))
    parts = [F.array_sort(F.array(*part)) for size in range(1, len(columns) + 1)
             for part in combinations(columns, size)]
    return (slim.select("total", "failing", F.explode(F.array(*parts)).alias("pattern"))
            .where(~F.exists("pattern", F.isnull))
            .groupBy("pattern").agg(F.sum("total").alias("total"), F.sum("failing").alias("failing"))
            .join(F.broadcast(whole), F.lit(True)).where(often & (F.col("failing") > 0))
            .select("pattern", F.col("total").alias("total_rows"),
                    F.col("failing").alias("failed_rows"),
                    ((F.col("failing") / F.col("total"))
                     / (F.col("all_failing") / F.col("all_rows"))).alias("lift")))
