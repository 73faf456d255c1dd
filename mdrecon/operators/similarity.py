"""Matching of records by the likeness of their word sets, without comparing all pairs.

Two sets that share at least a given part of their words also share one of their few rarest words.
So records meet only at those (the prefix of a set, ordered from rare to common), sets whose sizes
differ too much are left out, and only what remains is compared. Records with equal sets go on as
one, so a text that thousands of records have costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_sets(texts: DataFrame, record: str, words: Column) -> DataFrame:
    """``(record, set)`` of each record with words: all distinct words of its rows, sorted and joined
    by a space. ``words`` gives those of one row; they hold no spaces."""
    return (texts.select(record, F.explode(words).alias("_word"))
            .groupBy(record).agg(F.array_sort(F.collect_set("_word")).alias("_words"))
            .select(record, F.array_join("_words", " ").alias("set")))


def _prefixes(sets: DataFrame, counts: DataFrame, least: float) -> DataFrame:
    """``(set, size, word)`` for the rarest words of each set: so many that any set with a likeness of
    ``least`` has one of them among its own."""
    rare_first = F.array_sort(F.collect_list(F.struct("words", "word")))
    size = F.size("ranked")
    return (sets.select("set", F.explode(F.split("set", " ")).alias("word"))
            .join(counts, "word").groupBy("set").agg(rare_first.alias("ranked"))
            .select("set", size.alias("size"), F.explode(F.slice(
                "ranked", F.lit(1), (size - F.ceil(size * least) + 1).cast("int"))).alias("rare"))
            .select("set", "size", F.col("rare.word").alias("word")))


def similar_sets(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """Pairs ``(left_set, right_set, similarity)`` of the distinct word sets of two sides with a
    Jaccard similarity of at least ``least`` (above 0)."""
    left, right = left.select("set").distinct(), right.select("set").distinct()
    counts = (left.unionByName(right).select(F.explode(F.split("set", " ")).alias("word"))
              .groupBy("word").agg(F.count("*").alias("words")))
    a, b = (_prefixes(side, counts, least).withColumnsRenamed(
        {"set": f"{name}_set", "size": f"{name}_size"})
        for side, name in ((left, "left"), (right, "right")))
    alike_in_size = ((F.col("left_size") >= F.col("right_size") * least)
                     & (F.col("right_size") >= F.col("left_size") * least))
    common = F.size(F.array_intersect(F.split("left_set", " "), F.split("right_set", " ")))
    return (a.join(b, "word").where(alike_in_size).drop("word").distinct()
            .withColumn("common", common)
            .withColumn("similarity", F.col("common")
                        / (F.col("left_size") + F.col("right_size") - F.col("common")))
            .where(F.col("similarity") >= least).select("left_set", "right_set", "similarity"))


def best_matches(left: DataFrame, right: DataFrame, record: str, least: float) -> DataFrame:
    """For each record of ``left`` the most similar one of ``right`` (both ``record, set``): ``record,
    match, similarity, equally_similar``. On ties the smallest match is taken; ``equally_similar``
    counts them all. Records with no match of at least ``least`` are left out."""
    held = right.groupBy("set").agg(F.min(record).alias("match"), F.count("*").alias("n"))
    found = (similar_sets(left, right, least)
             .join(held, F.col("right_set") == held["set"]).drop("set")
             .groupBy("left_set", "similarity")
             .agg(F.min("match").alias("match"), F.sum("n").alias("equally_similar"))
             .groupBy("left_set")
             .agg(F.max(F.struct("similarity", "match", "equally_similar")).alias("best")))
    return (left.join(found, F.col("set") == F.col("left_set"))
            .select(record, "best.match", "best.similarity", "best.equally_similar"))
