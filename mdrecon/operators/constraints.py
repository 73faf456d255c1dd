"""Finding the rules that tables keep, though nobody wrote them down: keys, references between columns,
and columns that decide others.

Column sets are searched level by level, small ones first. Once a set keeps a rule, larger sets that
contain it are of no interest. Only the decisions are made by the driver; every count is a Spark
aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Registers (as a power of two) of the estimates that rule out column sets, and the share by which an
#: estimate may be too low: six times its standard error.
SKETCH_LG_K = 14
MARGIN = 0.05
#: Values that one task counts at a time. There are as many tasks as that takes, so a task needs no more
#: memory for longer tables.
TASK_VALUES = 1 << 19


def _subsets(columns: Sequence[str]) -> list[tuple[str, ...]]:
    return [part for size in range(1, len(columns) + 1) for part in combinations(columns, size)]


def _tasks(values: int) -> int:
    return -(-values // TASK_VALUES) or 1


def find_keys(df: DataFrame, min_percent: int = 99) -> list[tuple[tuple[str, ...], int, int]]:
    """``(columns, rows, surplus rows)`` of every minimal set of columns whose values are distinct in at
    least ``min_percent`` in a hundred rows, NULLs counting as equal values.

    One scan estimates the distinct values of all column sets. The few that may be keys are counted
    exactly. Hardly any of their values repeat, so rows are dealt by value before they are counted."""
    sets = _subsets(sorted(df.columns))
    token = {c: f"isnull(`{c}`), `{c}`" for c in df.columns}
    estimates = df.agg(F.count("*"), *[F.expr(  # as text, since there are many
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64({', '.join(token[c] for c in s)}), {SKETCH_LG_K}))")
        for s in sets]).first()
    rows = estimates[0]
    likely = [s for s, n in zip(sets, estimates[1:], strict=True)
              if rows and 100 * n >= (1 - MARGIN) * min_percent * rows]
    found: list[tuple[tuple[str, ...], int, int]] = []
    for size in range(1, len(df.columns) + 1):
        level = [s for s in likely if len(s) == size
                 and not any(set(key) <= set(s) for key, _, _ in found)]
        if level:
            counts = reduce(DataFrame.unionByName, [
                df.select(F.xxhash64(*s).alias("_hash"), *s).repartition(_tasks(rows), "_hash")
                .groupBy("_hash", *s).count().agg(F.sum(F.col("count") - 1).alias("surplus"))
                .withColumn("of", F.lit(i)) for i, s in enumerate(level)])
            found += [(level[r["of"]], rows, r["surplus"]) for r in counts.orderBy("of").collect()
                      if 100 * (rows - r["surplus"]) >= min_percent * rows]
    return found


def find_references(tables: Mapping[str, DataFrame], keys: Sequence[tuple[str, str]],
                    min_percent: int = 99) -> list[tuple[str, str, str, str, int, int]]:
    """``(table, column, key table, key column, rows, failed rows)`` of every text column whose values
    almost all occur in a key column (``table, column``) of another table. NULL values fail.

    All columns are counted by value at once, so each table is read once however many columns there
    are to compare. Parts of each table are counted first, which leaves one row a part of a frequent
    value."""
    columns = [(t, c) for t, df in tables.items() for c, kind in df.dtypes if kind == "string"]
    cells = {t: [F.struct(F.lit(i).alias("of"), F.col(c).alias("value"))
                 for i, (name, c) in enumerate(columns) if name == t] for t in tables}
    tasks = {t: _tasks(df.count() * len(cells[t])) for t, df in tables.items() if cells[t]}
    # several parts a task, so that tasks are about equal
    counts = reduce(DataFrame.unionByName, [
        tables[t].withColumn("_part", F.pmod(F.xxhash64(*tables[t].columns), F.lit(16 * n)))
        .repartition(n, "_part").select("_part", F.inline(F.array(*cells[t])))
        .groupBy("_part", "of", "value").agg(F.count("*").alias("n")) for t, n in tasks.items()])
    in_column = [F.sum(F.when(F.col("of") == i, F.col("n"))).alias(f"n{i}") for i in range(len(columns))]
    by_value = counts.repartition(sum(tasks.values()), "value").groupBy("value").agg(*in_column)
    pairs = [(i, j) for i, (t, _) in enumerate(columns) for j, other in enumerate(columns)
             if other in keys and other[0] != t]
    known = F.col("value").isNotNull()
    sums = by_value.agg(
        *[F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(len(columns))],
        *[F.coalesce(F.sum(F.when(known & F.col(f"n{j}").isNotNull(), F.col(f"n{i}"))), F.lit(0))
          for i, j in pairs]).first()
    return [(*columns[i], *columns[j], sums[i], sums[i] - held)
            for (i, j), held in zip(pairs, sums[len(columns):], strict=True)
            if sums[i] and 100 * held >= min_percent * sums[i]]


def _filled(columns: Sequence[str]):
    return reduce(lambda a, b: a & b, [F.coalesce(F.trim(c) != "", F.lit(False)) for c in columns])


def _value_groups(df: DataFrame, rules: Sequence[tuple[tuple[str, ...], str]]) -> DataFrame:
    """``(rule, values, found, n)``: for each rule ``(columns, dependent column)`` how many rows have
    which values together."""
    cells = [F.when(_filled(of), F.struct(F.lit(i).alias("rule"), F.array(*of).alias("values"),
                                          F.col(b).alias("found")))
             for i, (of, b) in enumerate(rules)]
    return (df.select(F.inline(F.array_compact(F.array(*cells))))
            .groupBy("rule", "values", "found").agg(F.count("*").alias("n")))


def _usual_values(groups: DataFrame) -> DataFrame:
    """``(rule, values, rows, most, usual)`` of the values that occur on two rows or more: the most
    frequent dependent value, the smallest of equals, NULL last."""
    best = F.min(F.struct((-F.col("n")).alias("n"), F.isnull("found").alias("missing"), "found"))
    return (groups.groupBy("rule", "values").agg(F.sum("n").alias("rows"), best.alias("best"))
            .where("rows > 1").select("rule", "values", "rows", (-F.col("best.n")).alias("most"),
                                      F.col("best.found").alias("usual")))


def _possible(df: DataFrame, rules: Sequence[tuple[tuple[str, ...], str]], rows: int, min_tested: float,
              max_deviating: float) -> tuple[list[tuple[tuple[str, ...], str]], set[tuple[str, ...]]]:
    """The rules that may hold, by estimates of distinct values from one scan, and the column sets that
    surely test too few rows. What is ruled out has about as many groups as the table has rows, so counting
    it would be most of the work.

    Values on two rows or more are at most half as many as their rows. Each further dependent value that
    occurs with the same values takes a deviating row."""
    if not rules:
        return [], set()
    sets = list(dict.fromkeys(of for of, _ in rules))
    distinct = lambda of, *more: F.hll_sketch_estimate(F.hll_sketch_agg(
        F.when(_filled(of), F.xxhash64(*of, *[f(b) for b in more for f in (F.isnull, F.col)])), SKETCH_LG_K))
    estimates = df.agg(*[F.coalesce(distinct(of), F.lit(0)) for of in sets],
                       *[F.coalesce(distinct(of, b), F.lit(0)) for of, b in rules]).first()
    values = dict(zip(sets, estimates, strict=False))
    too_few = {of for of, n in values.items() if (1 - MARGIN) * n > (1 - min_tested / 2) * rows}
    return [(of, b) for (of, b), n in zip(rules, estimates[len(sets):], strict=True) if of not in too_few
            and (1 - MARGIN) * n <= (1 + MARGIN) * values[of] + max_deviating * rows], too_few


def find_dependencies(df: DataFrame, min_tested: float = 0.5, max_deviating: float = 0.1
                      ) -> list[tuple[tuple[str, ...], str]]:
    """``(columns, dependent column)`` of the text columns that decide another: rows with equal values in
    ``columns`` almost always agree in the other one.

    Rows are tested if all ``columns`` are filled and at least one more row has the same values. At least
    the share ``min_tested`` of all rows must be, and at most ``max_deviating`` of them may deviate from
    the usual value. Only minimal column sets are returned."""
    text = sorted(c for c, kind in df.dtypes if kind == "string")
    rows, found = df.count(), []
    level = [(c,) for c in text]
    while level and rows:
        rules = [(of, b) for of in level for b in text if b not in of
                 and not any(set(small) <= set(of) and c == b for small, c in found)]
        rules, too_few = _possible(df, rules, rows, min_tested, max_deviating)
        if rules:
            sums = (_usual_values(_value_groups(df, rules)).groupBy("rule")
                    .agg(F.sum("rows").alias("rows"), F.sum("most").alias("most")).collect())
            tested = {rules[r["rule"]]: (r["rows"], r["rows"] - r["most"]) for r in sums
                      if r["rows"] >= min_tested * rows}
            found += [rule for rule, (n, deviating) in tested.items() if deviating <= max_deviating * n]
            too_few |= {of for of, b in rules if (of, b) not in tested}
        # more columns never test more rows, so a set that tests too few isn't extended
        enough = set(level) - too_few
        level = [of for of in combinations(text, len(level[0]) + 1)
                 if all(part in enough for part in combinations(of, len(of) - 1))]
    return sorted(found)


def dependency_violations(df: DataFrame, rules: Sequence[tuple[tuple[str, ...], str]]) -> DataFrame:
    """``(determinant, determinant_values, dependent, found_value, usual_value, row_count)`` of the values
    that break a rule."""
    names = F.array(*[F.struct(F.array(*map(F.lit, of)).alias("of"), F.lit(b).alias("dependent"))
                      for of, b in rules])
    groups = _value_groups(df, rules)
    return (groups.join(_usual_values(groups), ["rule", "values"])
            .where(~F.col("found").eqNullSafe(F.col("usual")))
            .withColumn("name", F.get(names, "rule"))
            .select(F.col("name.of").alias("determinant"), F.col("values").alias("determinant_values"),
                    "name.dependent", F.col("found").alias("found_value"),
                    F.col("usual").alias("usual_value"), F.col("n").alias("row_count")))
