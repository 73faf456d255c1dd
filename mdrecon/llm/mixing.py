"""Mixing the sources of a corpus to target weights, with DataFrame operations only.

**Weights.** Each source's share of all tokens is raised to an exponent and the results are
normalised. Exponent 1 keeps the natural mix, 0 gives all sources the same weight. The exponent is
found by bisection: the largest one whose weights are as even as asked for (their entropy), or the
smallest one at which no source has to be repeated more often than allowed.

**Realisation.** A token budget is dealt out by these weights. A source whose budget exceeds its
tokens is passed over several times, in a new random order each time; one whose budget falls short
gives a random part of its documents. The mixture comes in blocks of equal size, and each block
holds every source in its proportion, so that any stretch of training sees the target mix.

No task ever holds a whole source. The random order of a pass is cut into bins of a few thousand
documents; running totals are taken over the bins' sums and then within each bin.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mdrecon.llm.tables import read_table
from mdrecon.session import shared_root

#: Rough size of a token, for budgets where no exact count is at hand.
BYTES_PER_TOKEN = 4
#: Evenness of the weights asked for: their entropy over that of equal weights.
TARGET_EVENNESS = 0.98
#: How often the tokens of a source may be repeated on average.
MAX_REPEATS = 4.0
#: Tokens in a block of the mixture.
BLOCK_TOKENS = 1 << 20
#: Documents in a bin of a source's random order, on average.
BIN_DOCUMENTS = 5000
#: Up to so many sources, their weights are broadcast.
BROADCAST_SOURCES = 50_000
#: Exponents tried in one pass over the sources; each pass narrows the bracket that many fold.
_TRIALS, _PASSES = 16, 5


def estimated_tokens(text: str | Column) -> Column:
    """Tokens of a text by its length, at least one, so that every document counts."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN),
                      F.lit(1)).cast("long")


def _narrow(shares: DataFrame, measure, enough) -> float:
    """The exponent between 0 and 1 at which ``enough`` of the measure turns from true (towards 0)
    to false; 0 if it never holds, 1 if it always does."""
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        tried = [low + (high - low) * k / _TRIALS for k in range(_TRIALS + 1)]
        found = shares.agg(*(measure(x).alias(f"m{k}") for k, x in enumerate(tried))).first()
        if enough(found[-1]):
            return tried[-1]
        best = max((k for k, m in enumerate(found) if enough(m)), default=0)
        low, high = tried[best], tried[min(best + 1, _TRIALS)]
    return low


def mixing_exponent(sources: DataFrame, total: float, budget: float,
                    evenness: float | None = TARGET_EVENNESS,
                    max_repeats: float | None = MAX_REPEATS) -> float:
    """The exponent for sources with columns ``source`` and ``tokens``.

    The limit on repeats takes precedence over the evenness. If even the natural mix repeats too
    often, because the budget is that large, the exponent is 1.
    """
    share = F.col("tokens") / total
    shares = sources.select(share.alias("p"), F.log(share).alias("log_p"))
    count = sources.count()
    exponent = 1.0
    if evenness is not None and count > 1:
        def entropy(x: float) -> Column:
            power = F.exp(F.col("log_p") * x)
            return F.log(F.sum(power)) - F.sum(power * F.col("log_p")) * x / F.sum(power)

        exponent = _narrow(shares, entropy, lambda h: h >= evenness * math.log(count) - 1e-12)
    if max_repeats is not None:
        def repeats(x: float) -> Column:
            power = F.exp(F.col("log_p") * x)
            return F.max(power / F.col("p")) / F.sum(power) * (budget / total)

        too_even = _narrow(shares, repeats, lambda r: r > max_repeats)
        if too_even > 0 or shares.agg(repeats(0.0)).first()[0] > max_repeats:
            exponent = max(exponent, min(1.0, too_even + _TRIALS ** -_PASSES))
    return exponent


def mix_sources(docs: DataFrame, budget: int | None = None,
                evenness: float | None = TARGET_EVENNESS,
                max_repeats: float | None = MAX_REPEATS, block_tokens: int = BLOCK_TOKENS,
                seed: int = 0, tokens: str | None = None) -> DataFrame:
    """The mixture as rows ``(doc_id, source, tokens, weight, epoch, block, place)``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. A document comes up once for each epoch
    (pass over its source) that uses it. Reading the blocks in order, and each block by ``place``,
    gives the training order. ``budget`` is in tokens and defaults to those of all documents.
    ``tokens`` names a column of exact token counts; without it, and where it is null, they are
    estimated from the text's bytes, which favours scripts with several bytes per character.
    Documents without a source make up a source of their own; a null text counts as one token.
    Equal rows are documents in their own right. No documents give an empty mixture.
    """
    shared_root(docs.sparkSession)
    size = estimated_tokens("text")
    if tokens is not None:
        size = F.greatest(F.coalesce(F.col(tokens).cast("long"), size), F.lit(1))
    slim = docs.select("doc_id", "source", size.alias("tokens")).checkpoint()
    sources = slim.groupBy("source").agg(F.sum("tokens").alias("source_tokens"),
                                         F.count("*").alias("documents")).checkpoint()
    total, count = sources.agg(F.sum("source_tokens"), F.count("*")).first()
    total = total or 0
    budget = total if budget is None else budget
    exponent = mixing_exponent(sources.select("source", F.col("source_tokens").alias("tokens")),
                               total, budget, evenness, max_repeats) if count else 1.0
    power = F.pow(F.col("source_tokens") / max(total, 1), F.lit(exponent))
    norm = sources.agg(F.sum(power)).first()[0] or 1.0
    plan = sources.select(
        F.col("source").alias("of"), "source_tokens", (power / norm).alias("weight"),
        (power / norm * budget).alias("source_budget"),
        F.ceil(F.col("documents") / BIN_DOCUMENTS).alias("bins"))
    if count <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)

    last_epoch = F.greatest(F.ceil(F.col("source_budget") / F.col("source_tokens")) - 1, F.lit(0))
    order = F.xxhash64(F.lit(seed), "epoch", "doc_id")
    dealt = (slim.join(plan, slim["source"].eqNullSafe(plan["of"])).drop("of")
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int"))))
             .withColumn("place", order)
             .withColumn("bin", F.pmod(F.shiftrightunsigned("place", 20), F.col("bins"))))
    bins = dealt.groupBy("source", "epoch", "bin").agg(F.sum("tokens").alias("bin_tokens"))
    by_source = (Window.partitionBy("source", "epoch").orderBy("bin")
                 .rowsBetween(Window.unboundedPreceding, -1))
    bins = bins.select(F.col("source").alias("of"), F.col("epoch").alias("in_epoch"),
                       F.col("bin").alias("in_bin"),
                       F.coalesce(F.sum("bin_tokens").over(by_source), F.lit(0)).alias("before"))
    in_bin = (Window.partitionBy("source", "epoch", "bin").orderBy("place", "doc_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    placed = dealt.withColumn("upto", F.sum("tokens").over(in_bin))
    start = F.col("epoch") * F.col("source_tokens") + F.col("before") + F.col("upto") - F.col("tokens")
    blocks = max(1, math.ceil(budget / block_tokens))
    return (placed.join(bins, placed["source"].eqNullSafe(bins["of"])
                        & (placed["epoch"] == bins["in_epoch"]) & (placed["bin"] == bins["in_bin"]))
            .withColumn("start", start).where(F.col("start") < F.col("source_budget"))
            .select("doc_id", "source", "tokens", "weight", "epoch",
                    F.floor(F.col("start") / F.col("source_budget") * blocks).alias("block"),
                    F.xxhash64("place").alias("place")))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed to even weights of their sources, as the order of a training run."""
    return mix_sources(read_table(spark, data_dir, "documents"))
