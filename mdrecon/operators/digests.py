"""Comparison of two large copies of a table by digests of key ranges.

Two copies that should be equal mostly are, and a join would still shuffle all their rows. Here each copy
is first summed up by ranges: a row's digest is a hash of all its columns, and a range's digest is the sum
over its rows, so map tasks send one number per range and no rows. Ranges whose digests differ are split
into narrower ones, level by level, and only the rows of the last differing ranges are shuffled.

Ranges are of key hashes, not of keys, so they fill evenly whatever the keys look like.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdrecon.session import shared_root

#: Binary digits of the key hash that name a range, level by level.
LEVELS = (12, 20, 28)
#: A list of ranges is broadcast up to this length (8 bytes each), and joined as a table beyond it.
BROADCAST_RANGES = 1 << 20


def _hash(columns: Sequence[str], seed: int) -> Column:
    """Hash of a row. Spark's hash passes over NULL, so each column's NULL flag is hashed as well."""
    return F.xxhash64(F.lit(seed), *[x for c in columns for x in (F.isnull(c), F.col(c))])


def _range(keys: Sequence[str], bits: int) -> Column:
    return F.shiftrightunsigned(_hash(keys, 0), 64 - bits)


def _within(rows: DataFrame, ranges: tuple[DataFrame, int, int] | None, keys: Sequence[str]) -> DataFrame:
    """Rows whose key lies in one of the ranges; all rows where no ranges are given."""
    if ranges is None:
        return rows
    names, bits, count = ranges
    names = F.broadcast(names) if count <= BROADCAST_RANGES else names
    return rows.withColumn("_range", _range(keys, bits)).join(names, "_range", "left_semi").drop("_range")


def differing_ranges(both: DataFrame, keys: Sequence[str], columns: Sequence[str],
                     levels: Sequence[int] = LEVELS) -> tuple[DataFrame, int, int]:
    """The narrowest ranges in which the copies differ: a table ``_range``, the digits that name a range,
    and how many there are. ``both`` holds the rows of both copies, with ``_side`` 1 and -1."""
    shared_root(both.sparkSession)
    found = None
    for bits in levels:
        # 128 bits a row; a decimal sum can't overflow, however many rows one key has
        sums = [F.sum(F.col("_side") * _hash(columns, seed).cast("decimal(20,0)")) for seed in (1, 2)]
        digests = (_within(both, found, keys).groupBy(_range(keys, bits).alias("_range"))
                   .agg(F.sum("_side").alias("_rows"), *[s.alias(f"_d{k}") for k, s in enumerate(sums)]))
        ranges = digests.where("_rows != 0 or _d0 != 0 or _d1 != 0").select("_range").checkpoint()
        found = ranges, bits, ranges.count()
        if not found[2]:
            break
    return found


def copy_differences(left: DataFrame, right: DataFrame, keys: Sequence[str],
                     names: tuple[str, str] = ("left_rows", "right_rows"),
                     levels: Sequence[int] = LEVELS) -> DataFrame:
    """Rows that the two copies don't hold equally often, each once, with its count in either copy.

    Both need the same columns, in any order. NULL equals NULL, in keys too. Each level reads both copies
    once, so they should be tables rather than long computations; equal copies are read only once. The
    result is that of a full comparison, unless two different ranges have equal 128-bit digests.
    """
    columns = left.columns
    both = left.withColumn("_side", F.lit(1)).unionByName(right.withColumn("_side", F.lit(-1)))
    ranges = differing_ranges(both, keys, columns, levels)
    count = lambda side: F.count_if(F.col("_side") == side)
    return (_within(both, ranges, keys).groupBy(*columns)
            .agg(count(1).alias(names[0]), count(-1).alias(names[1]))
            .where(F.col(names[0]) != F.col(names[1])))
