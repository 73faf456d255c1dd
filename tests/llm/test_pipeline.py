"""The stages in a row, on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mdrecon.llm.simhash import near_duplicates

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_the_columns_and_only_remove(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small).checkpoint()
        assert kept.columns == docs.columns
        ids = kept.select("doc_id")
        assert ids.distinct().count() == ids.count() > 0.5 * docs.count(), name
        assert ids.exceptAll(docs.select("doc_id")).count() == 0
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf_small).count() > 0


def test_repeated_rows_and_null_ids_go_through_once(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES[:3])

    def through(docs):
        for stage in stages.values():
            docs = stage(spark, docs, sf_small).checkpoint()
        return docs

    plain = through(docs)
    alone = near_duplicates(docs).groupBy("component_id").count().where("count = 1")
    some = [r.doc_id for r in plain.join(alone, F.col("doc_id") == F.col("component_id"))
            .where("n_chars > 400").orderBy("doc_id").limit(6).collect()]
    twice, nameless = F.col("doc_id").isin(some[:3]), F.col("doc_id").isin(some[3:])
    odd = docs.unionByName(docs.where(twice)).withColumn(
        "doc_id", F.when(~nameless, F.col("doc_id")))
    expected = plain.withColumn("doc_id", F.when(~nameless, F.col("doc_id")))
    kept = through(odd)
    assert kept.where("doc_id is null").count() == 3
    assert kept.exceptAll(expected).count() == expected.exceptAll(kept).count() == 0
