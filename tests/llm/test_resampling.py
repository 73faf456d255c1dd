"""Resampling agrees with a slow version that builds every feature as a string."""

from __future__ import annotations

import hashlib
import math
import random
import re
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from made_up import made_up_text
from mdrecon.llm.resampling import document_resampling, resample

CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))
    return len(words), [crc32(" ".join(words[i:i + k]).encode()) % 10_000
                        for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def expected_rows(texts: list, target: list, percent: int = 5) -> dict:
    ours, theirs = [0] * 10_000, [0] * 10_000
    for counts, many in ((ours, texts), (theirs, target)):
        for t in many:
            for bucket in features(t)[1]:
                counts[bucket] += 1
    a, b = sum(ours) + 10_000, sum(theirs) + 10_000
    gains = [math.floor(1000 * math.log((t + 1) * a / ((s + 1) * b)))
             for s, t in zip(ours, theirs, strict=True)]
    rows, able = {}, []
    for k, text in enumerate(texts):
        n_words, found = features(text)
        weight = sum(gains[f] for f in found)
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows[k] = [len(found), weight, score, None]
        if n_words >= 20:
            able.append((-score, k))
    for rank, (_, k) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        rows[k][3] = rank
    return rows


@pytest.fixture(scope="module")
def texts(odd_texts):
    rng = random.Random(8)
    made = [made_up_text(rng, rng.randint(0, 60), "abcDE12é") for _ in range(300)]
    return [*odd_texts, *made, *made[:40], "One-two, THREE\x00four; 5", "ÀB àb"]


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_rows_equal_the_slow_version(spark, corpus, texts, write_tables, tmp_path, coalesce):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesce)  # one partition of scores, or several
    target = texts[60:90]
    folder = write_tables(tmp_path, documents=corpus(texts), benchmark=corpus(target))
    result = document_resampling(spark, folder)
    assert result.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r["doc_id"]: list(r)[1:] for r in result.collect()} == expected_rows(texts, target)
    spark.conf.set(setting, before)


def test_documents_like_the_target_are_drawn(corpus):
    rng = random.Random(9)
    texts = [made_up_text(rng, 50, "abcde" if k % 10 else "vwxyz") for k in range(400)]
    drawn = resample(corpus(texts), corpus([made_up_text(rng, 500, "vwxyz")]), percent=10)
    ids = [r["doc_id"] for r in drawn.where("rank is not null").collect()]
    assert len(ids) == 40 and sum(k % 10 == 0 for k in ids) >= 30


def test_empty_tables_null_ids_and_clashing_columns(corpus, texts):
    docs = corpus(texts).withColumn("rank", F.lit("other")).withColumn("row", F.lit(1))
    empty = docs.limit(0)
    assert resample(empty, docs).count() == 0
    assert resample(docs, empty).where("rank is not null").count() > 0
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    ranks = [r["rank"] for r in resample(unnamed, docs).where("rank is not null").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1)) and ranks
