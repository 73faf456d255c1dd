"""Data-quality checks in one five-column shape.

Every check yields exactly one row ``dimension, check_name, table_name, total_records,
failed_records``, also on empty input. A row fails only when its failure predicate is TRUE, so
an unknown (NULL) predicate passes.

Kinds:

* row-level: :class:`NotBlank`, :class:`InDomain`, :class:`Positive`, :class:`TrimmedLength`,
  :class:`CustomCheck`. All row-level checks of one table are fused into a single aggregate,
  so a suite scans each table once for them.
* key-level: :class:`UniqueKey` (surplus rows of a key), :class:`References` (child rows with no
  parent), :class:`PresentInTarget` (source rows whose key never arrived) and
  :class:`MatchesSource` (matched source/target pairs whose value differs).

The key-level checks never join raw rows. Each side is first aggregated to counts per key (and
per compared value), which the map-side combine shrinks before the shuffle; the joins then run
on one row per key and value. A key that holds a third of all rows therefore costs no more than
any other key, and the number of matched pairs, which multiplies with repeated keys, is computed
as a sum of count products instead of being materialised. Checks of a suite that need the keys of
the same table share one set of these counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdrecon.functions.cols import as_col
from mdrecon.functions.numbers import as_number, nan_to_null
from mdrecon.functions.text import is_blank, trimmed_length

CHECK_COLUMNS = ["dimension", "check_name", "table_name", "total_records", "failed_records"]
CHECK_SCHEMA = (
    "dimension string, check_name string, table_name string, "
    "total_records bigint, failed_records bigint"
)


@dataclass(frozen=True)
class Check:
    """Labels shared by every check; ``table`` names the input the check reads."""

    dimension: str
    check_name: str
    table_name: str
    table: str

    def labels(self) -> list[Column]:
        return [
            F.lit(self.dimension).alias("dimension"),
            F.lit(self.check_name).alias("check_name"),
            F.lit(self.table_name).alias("table_name"),
        ]


# ---------------------------------------------------------------------------------------------
# Row-level checks
# ---------------------------------------------------------------------------------------------


@dataclass(frozen=True)
class RowCheck(Check):
    def failure(self) -> Column:
        raise NotImplementedError


@dataclass(frozen=True)
class NotBlank(RowCheck):
    """Completeness: the value is NULL, empty or only U+0020 spaces."""

    column: str = ""

    def failure(self) -> Column:
        return is_blank(self.column)


@dataclass(frozen=True)
class InDomain(RowCheck):
    """Validity: a non-NULL value that is not exactly one of ``values`` (case-sensitive,
    untrimmed). NULL passes."""

    column: str = ""
    values: tuple[str, ...] = ()

    def failure(self) -> Column:
        return ~F.col(self.column).isin(list(self.values))


@dataclass(frozen=True)
class Positive(RowCheck):
    """Validity: the number is NULL, NaN, zero or negative. Positive infinity passes."""

    column: str = ""

    def failure(self) -> Column:
        x = nan_to_null(self.column)
        return x.isNull() | (x <= 0)


@dataclass(frozen=True)
class TrimmedLength(RowCheck):
    """Validity: a non-NULL value whose length after trimming U+0020 is not ``length``."""

    column: str = ""
    length: int = 0

    def failure(self) -> Column:
        return trimmed_length(self.column) != self.length


@dataclass(frozen=True)
class CustomCheck(RowCheck):
    """User-defined: rows where ``fails_when`` (a SQL expression or a Column) is TRUE."""

    fails_when: object = None

    def failure(self) -> Column:
        if isinstance(self.fails_when, str):
            return F.expr(self.fails_when)
        return as_col(self.fails_when)


def row_check_results(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Run row-level checks of one table in a single aggregate and return one row per check."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(c.failure()).alias(f"_failed_{i}") for i, c in enumerate(checks)]
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c.dimension).alias("dimension"),
            F.lit(c.check_name).alias("check_name"),
            F.lit(c.table_name).alias("table_name"),
            F.col("_total").cast("long").alias("total_records"),
            F.col(f"_failed_{i}").cast("long").alias("failed_records"),
        )
        for i, c in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------------------------------------
# Key-level checks
# ---------------------------------------------------------------------------------------------


@dataclass(frozen=True)
class UniqueKey(Check):
    """Uniqueness: surplus rows; a key seen k times adds k - 1. NULL key values group together."""

    keys: tuple[str, ...] = ()

    def result(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return unique_key_counts(tables[self.table], self.keys).select(
            *self.labels(), "total_records", "failed_records"
        )


def unique_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: all rows, and surplus rows over groups of equal ``keys`` (NULL as a value)."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("failed_records"),
    )


def pair_stats(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    target_keys: Sequence[str] | None = None,
    source_value: Column | None = None,
    target_value: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Presence and agreement counts of a source against a target, optionally per ``by``.

    Returns ``by`` columns plus:

    * ``source_rows``: source rows;
    * ``missing_rows``: source rows with a NULL key column or a key equal to no target key;
    * ``matched_pairs``: pairs of a source row and a target row with equal non-NULL keys
      (repeated keys multiply);
    * ``mismatched_pairs``: matched pairs whose values are both non-NULL and differ
      (only when values are given).

    Each side is reduced to counts per key and value before any join, so the work is linear
    in the input whatever the key multiplicities: ``mismatched = sum(ns * nt) - sum(equal)``
    where the equal pairs come from an equi-join on (key, value).
    """
    keys = list(keys)
    target_keys = list(target_keys or keys)
    by = list(by)
    with_values = source_value is not None
    sv = source_value if with_values else F.lit(None).cast("string")

    src = source.select(*by, *[F.col(k) for k in keys], sv.alias("_sv"))
    src_groups = src.groupBy(*by, *keys, "_sv").agg(F.count(F.lit(1)).alias("_cs"))

    tgt = target.select(*[F.col(t).alias(k) for t, k in zip(target_keys, keys)],
                        (target_value if with_values else F.lit(None).cast("string")).alias("_tv"))
    tgt = tgt.where(_all_not_null(keys))
    if with_values:
        tgt_values = tgt.groupBy(*keys, "_tv").agg(F.count(F.lit(1)).alias("_ct"))
        tgt_keys = tgt_values.groupBy(*keys).agg(
            F.sum("_ct").alias("_nt"),
            F.sum(F.when(F.col("_tv").isNotNull(), F.col("_ct"))).alias("_nnt"),
        )
    else:
        tgt_keys = tgt.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nt"))

    joined = src_groups.join(tgt_keys, keys, "left")
    if with_values:
        equal = (
            tgt_values.where(F.col("_tv").isNotNull())
            .withColumnRenamed("_tv", "_sv")
            .withColumnRenamed("_ct", "_eq")
        )
        joined = joined.join(equal, keys + ["_sv"], "left")

    cs = F.col("_cs")
    matched = F.col("_nt").isNotNull()
    aggs = [
        F.coalesce(F.sum(cs), F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce(F.sum(F.when(~matched, cs)), F.lit(0)).cast("long").alias("missing_rows"),
        F.coalesce(F.sum(cs * F.coalesce(F.col("_nt"), F.lit(0))), F.lit(0))
        .cast("long")
        .alias("matched_pairs"),
    ]
    if with_values:
        differing = cs * (F.col("_nnt") - F.coalesce(F.col("_eq"), F.lit(0)))
        aggs.append(
            F.coalesce(F.sum(F.when(matched & F.col("_sv").isNotNull(), differing)), F.lit(0))
            .cast("long")
            .alias("mismatched_pairs")
        )
    if by:
        return joined.groupBy(*by).agg(*aggs)
    return joined.agg(*aggs)


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


@dataclass(frozen=True)
class References(Check):
    """Referential integrity: child rows whose key is NULL or equals no parent key."""

    keys: tuple[str, ...] = ()
    parent: str = ""
    parent_keys: tuple[str, ...] = ()

    def result(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        stats = pair_stats(
            tables[self.table], tables[self.parent], self.keys, self.parent_keys or self.keys
        )
        return stats.select(
            *self.labels(),
            F.col("source_rows").alias("total_records"),
            F.col("missing_rows").alias("failed_records"),
        )


@dataclass(frozen=True)
class PresentInTarget(Check):
    """Consistency: source rows (``table``) whose key is NULL or absent from ``target``."""

    keys: tuple[str, ...] = ()
    target: str = ""
    target_keys: tuple[str, ...] = ()

    def result(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        stats = pair_stats(
            tables[self.table], tables[self.target], self.keys, self.target_keys or self.keys
        )
        return stats.select(
            *self.labels(),
            F.col("source_rows").alias("total_records"),
            F.col("missing_rows").alias("failed_records"),
        )


@dataclass(frozen=True)
class MatchesSource(Check):
    """Consistency over matched pairs of source (``table``) and ``target`` rows with equal
    non-NULL keys: pairs whose values are both non-NULL and differ. A NULL on either side is
    no failure but the pair counts in the total. Text compared with a numeric target column is
    read as a number first (:func:`mdrecon.functions.as_number`)."""

    keys: tuple[str, ...] = ()
    target: str = ""
    column: str = ""
    target_column: str = ""

    def values(self, source: DataFrame, target: DataFrame) -> tuple[Column, Column]:
        return compared_values(source, target, self.column, self.target_column or self.column)

    def result(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        source, target = tables[self.table], tables[self.target]
        sv, tv = self.values(source, target)
        stats = pair_stats(source, target, self.keys, self.keys, sv, tv)
        return stats.select(
            *self.labels(),
            F.col("matched_pairs").alias("total_records"),
            F.col("mismatched_pairs").alias("failed_records"),
        )


def compared_values(
    source: DataFrame, target: DataFrame, column: str, target_column: str
) -> tuple[Column, Column]:
    """Value expressions for a source/target comparison: numeric targets compare as doubles
    (NaN as NULL, source text read leniently), text compares as exact text."""
    t_type = dict(target.dtypes)[target_column]
    numeric = t_type in ("double", "float", "int", "bigint", "smallint", "tinyint")
    if numeric or t_type.startswith("decimal"):
        s_type = dict(source.dtypes)[column]
        sv = as_number(column) if s_type == "string" else nan_to_null(column)
        return sv, nan_to_null(target_column)
    return F.col(column).cast("string"), F.col(target_column).cast("string")


def _looked_up(check: Check) -> tuple[str, tuple[str, ...]] | None:
    """The table, and its key columns, whose keys a check needs; None for row-level checks."""
    if isinstance(check, UniqueKey):
        return check.table, tuple(check.keys)
    if isinstance(check, References):
        return check.parent, tuple(check.parent_keys or check.keys)
    if isinstance(check, PresentInTarget):
        return check.target, tuple(check.target_keys or check.keys)
    if isinstance(check, MatchesSource) and check.table != check.target:
        return check.target, tuple(check.keys)
    return None


def shared_key_results(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run checks that all need the keys of one table, at most one of them comparing values.

    The keys of that table and of all tables checked against it are put below each other and counted
    once, with a column of counts per table. Every result is a sum over these counts, so no table is
    scanned twice or joined, and a hot key is one row of each task.
    """
    target = _looked_up(checks[0])
    values = next((c for c in checks if isinstance(c, MatchesSource)), None)
    sides = list(dict.fromkeys([target, *((c.table, tuple(c.keys)) for c in checks)]))
    keys = [f"_k{i}" for i in range(len(target[1]))]
    compared = {}
    if values is not None:
        source_value, target_value = values.values(tables[values.table], tables[values.target])
        compared = {(values.table, tuple(values.keys)): source_value, target: target_value}

    def rows(side: tuple[str, tuple[str, ...]]) -> DataFrame:
        table, columns = side
        return tables[table].select(
            *[F.col(c).alias(k) for c, k in zip(columns, keys, strict=True)],
            compared.get(side, F.lit(None)).alias("_value"),
            *[F.lit(int(side == other)).alias(f"_n{i}") for i, other in enumerate(sides)])

    counts = reduce(DataFrame.unionByName, map(rows, sides))
    sums = [F.sum(f"_n{i}").alias(f"_n{i}") for i in range(len(sides))]
    if values is not None:
        counts = counts.groupBy(*keys, "_value").agg(*sums)
        of_source = F.col(f"_n{sides.index((values.table, tuple(values.keys)))}")
        filled = F.col("_value").isNotNull()
        sums += [F.sum(F.when(filled, of_source)).alias("_filled_source"),
                 F.sum(F.when(filled, F.col("_n0"))).alias("_filled_target"),
                 F.sum(F.when(filled, of_source * F.col("_n0"))).alias("_equal")]
    counts = counts.groupBy(*keys).agg(*sums)

    has_key = _all_not_null(keys)
    results = []
    for c in checks:
        n = F.col(f"_n{sides.index((c.table, tuple(c.keys)))}")
        if isinstance(c, UniqueKey):
            total, failed = n, F.greatest(n - 1, F.lit(0))
        elif isinstance(c, MatchesSource):
            total = F.when(has_key, n * F.col("_n0"))
            failed = F.when(has_key, F.col("_filled_source") * F.col("_filled_target")
                            - F.col("_equal"))
        else:
            total, failed = n, F.when(~has_key | (F.col("_n0") == 0), n)
        results.append((c, total, failed))
    whole = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    summed = counts.agg(*[whole(v).alias(f"_{kind}{i}") for i, (_, *both) in enumerate(results)
                          for kind, v in zip(("total", "failed"), both, strict=True)])
    return summed.select(F.inline(F.array(*[
        F.struct(*c.labels(), F.col(f"_total{i}").alias("total_records"),
                 F.col(f"_failed{i}").alias("failed_records"))
        for i, (c, _, _) in enumerate(results)])))


# ---------------------------------------------------------------------------------------------
# Running a suite
# ---------------------------------------------------------------------------------------------


def run_checks(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run a suite of checks and stack one result row per check (no deduplication).

    Row-level checks are fused per table, and key-level checks per table whose keys they need. A
    ready-made five-column DataFrame may be added with :func:`add_results`.
    """
    row_checks: dict[str, list[RowCheck]] = {}
    key_checks: dict[tuple, list[Check]] = {}
    alone: list[Check] = []
    for c in checks:
        target = _looked_up(c)
        if isinstance(c, RowCheck):
            row_checks.setdefault(c.table, []).append(c)
        elif target is None or isinstance(c, MatchesSource) and any(
                isinstance(other, MatchesSource) for other in key_checks.get(target, ())):
            alone.append(c)
        else:
            key_checks.setdefault(target, []).append(c)
    parts = [row_check_results(tables[table], group) for table, group in row_checks.items()]
    for group in key_checks.values():
        if len(group) > 1:
            parts.append(shared_key_results(group, tables))
        else:
            alone += group
    parts += [c.result(tables) for c in alone]

    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], CHECK_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*CHECK_COLUMNS)


def add_results(scorecard: DataFrame, extra: DataFrame) -> DataFrame:
    """Append ready-made check rows (any five-column DataFrame) to a scorecard unchanged."""
    return scorecard.unionByName(
        extra.select(
            F.col("dimension").cast("string"),
            F.col("check_name").cast("string"),
            F.col("table_name").cast("string"),
            F.col("total_records").cast("long"),
            F.col("failed_records").cast("long"),
        )
    )
