"""Preparation of a training corpus, stage by stage.

``STAGES`` lists the stages in order. Each takes the documents that its predecessor kept, applies
its operator to all of them, and returns the documents that go on. The last stage returns the
mixture to train on. ``run`` takes the table ``documents`` through all of them; each stage's
result is written to the shared folder of the session and read again, so that a lost executor
never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.llm.contamination import contaminated
from mdrecon.llm.mixing import mix_sources
from mdrecon.llm.quality import MIN_SCORE, labelled_quality_model, score_quality
from mdrecon.llm.repeats import remove_repeats
from mdrecon.llm.simhash import near_duplicates
from mdrecon.llm.tables import read_table
from mdrecon.session import new_run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def document_key() -> Column:
    """Tells documents apart where ids are null or repeat, by 128 bits. Rows with the same id and
    text share it."""
    return F.concat(F.hex(F.xxhash64("doc_id", "text")), F.lit("-"),
                    F.hex(F.xxhash64("text", "doc_id")))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = labelled_quality_model(spark, sf_dir, read_table(spark, sf_dir, "documents"))
    scored = score_quality(docs.select(COLUMNS), model)
    return scored.where(F.col("score") >= MIN_SCORE).select(COLUMNS)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id. Documents
    without an id give way to those with one. Of rows with the same id and text one is kept."""
    keyed = docs.select(*COLUMNS, document_key().alias("key"))
    groups = near_duplicates(keyed, doc_id="key").select(F.col("doc_id").alias("key"),
                                                         "component_id").distinct()
    kept = (keyed.select("key", "doc_id").distinct().join(groups, "key").groupBy("component_id")
            .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("least"))
            .select("least.key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(COLUMNS)


def repeat_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once. A document that loses
    nothing keeps its text as it is."""
    kept = remove_repeats(docs, keep=COLUMNS)
    changed = F.col("n_removed") > 0
    return kept.select(
        "doc_id", F.when(changed, F.col("kept_text")).otherwise(F.col("text")).alias("text"),
        "lang", "source",
        F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col("n_chars"))
        .alias("n_chars"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = docs.select(document_key().alias("doc_id"), "text")
    leaks = contaminated(keyed, read_table(spark, sf_dir, "benchmark")).select(
        F.col("doc_id").alias("key")).distinct()
    return (docs.select(*COLUMNS, document_key().alias("key")).join(leaks, "key", "left_anti")
            .select(COLUMNS))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the order in which to train on them, with sources in their target weights.
    One that comes up in several epochs has a row for each."""
    keyed = docs.select(*COLUMNS, document_key().alias("key"))
    order = mix_sources(keyed.select(F.col("key").alias("doc_id"), "source", "text"))
    texts = keyed.select("key", "doc_id", "text").dropDuplicates(["key"])
    return (texts.join(order.withColumnRenamed("doc_id", "key"), "key")
            .select("doc_id", "source", "text", "tokens", "weight", "epoch", "block", "place"))


STAGES = [
    ("quality", quality),
    ("near_duplicate_removal", near_duplicate_removal),
    ("repeat_removal", repeat_removal),
    ("decontamination", decontamination),
    ("mixture", mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
