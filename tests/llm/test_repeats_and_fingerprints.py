"""Repeated passages, phrase fingerprints and mixing on small corpora, against slow versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from made_up import made_up_text
from mdrecon.llm import mixing, phrases, repeats


def slow_removal(texts, window):
    words = [(t or "").encode().split() for t in texts]
    starts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        covered = set()
        for i in range(len(w) - window + 1):
            if starts[tuple(w[i:i + window])] > 1:
                covered.update(range(i, i + window))
        out.append((len(w), len(covered), b" ".join(
            x for i, x in enumerate(w) if i not in covered).decode()))
    return out


@pytest.mark.parametrize("window", [12, 35])
def test_repeated_passages(corpus, odd_texts, window):
    rng = random.Random(window)
    shared, text = made_up_text(rng, 60), made_up_text(rng, 300)
    texts = [*odd_texts, text, text, f"{made_up_text(rng, 40)} {shared} {made_up_text(rng, 40)}",
             f"{shared}\n{made_up_text(rng, 50)}", "again and " * 50, "word " * 36,
             " ".join(text.split()[100:100 + window]), " ".join(text.split()[:window - 1]),
             *(f"{made_up_text(rng, 5)} {shared} {made_up_text(rng, 5)}" for _ in range(40))]
    rows = sorted(repeats.remove_repeats(corpus(texts), window).collect())
    assert [tuple(r)[1:] for r in rows] == slow_removal(texts, window)


def test_rows_that_are_equal_throughout_count_as_copies(spark, corpus):
    rng = random.Random(6)
    text, other = made_up_text(rng, 300), made_up_text(rng, 90)
    same = spark.range(3000).select(F.lit(7).alias("doc_id"), F.lit(text).alias("text"))
    docs = (same.unionByName(corpus([other]).select("doc_id", "text"))
            .withColumn("key", F.lit("k")).withColumn("check", F.lit(1)))
    rows = repeats.remove_repeats(docs, keep=["doc_id", "key", "check"]).collect()
    assert len(rows) == 3001
    assert {tuple(r) for r in rows} == {(7, "k", 1, 300, 300, ""), (0, "k", 1, 90, 0, other)}


def test_frequent_groups_only_change_the_buckets(corpus, monkeypatch):
    rng = random.Random(2)
    notice = made_up_text(rng, 50)
    texts = [f"{made_up_text(rng, 30)} {notice} {made_up_text(rng, 30)}" for _ in range(80)]
    assert len(repeats.frequent_groups(corpus(texts))) > 0
    rows = sorted(repeats.remove_repeats(corpus(texts)).collect())
    assert [tuple(r)[1:] for r in rows] == slow_removal(texts, 35)


def test_large_buckets_are_split(spark, corpus, monkeypatch):
    rng = random.Random(3)
    notice = made_up_text(rng, 36)
    texts = [f"{made_up_text(rng, 30)} {notice} {made_up_text(rng, 30)}" for _ in range(60)]
    large, count_buckets = spark.sparkContext.accumulator(0), repeats._count_buckets

    def watched(window):
        def run(batches):
            batches = list(batches)
            strings = {(r["minimiser"], r["packed"]) for b in batches for r in b.to_pylist()}
            large.add(sum(n > 20 for n in Counter(m for m, _ in strings).values()))
            yield from count_buckets(window)(iter(batches))

        return run

    monkeypatch.setattr(repeats, "FREQUENT", 1.0)
    monkeypatch.setattr(repeats, "LARGE_BUCKET", 20)
    monkeypatch.setattr(repeats, "_count_buckets", watched)
    rows = sorted(repeats.remove_repeats(corpus(texts)).collect())
    assert [tuple(r)[1:] for r in rows] == slow_removal(texts, 35)
    assert large.value == 0


def test_parse_gives_new_phrases_only():
    text = b"abababababcabcabcabc"
    found = phrases.parse(text)
    assert found[:4] == [b"a", b"b", b"ab", b"aba"]
    assert len(set(found)) == len(found) and text.startswith(b"".join(found))
    assert phrases.parse(text, found[:3]) == found


def test_edited_copies_stay_close(spark, corpus, odd_texts, write_tables, tmp_path):
    texts = [*odd_texts, *(made_up_text(random.Random(k), 300) for k in range(30))]
    folder = write_tables(tmp_path, documents=corpus(texts))
    rows = {r.doc_id: r for r in phrases.document_fingerprints(spark, folder).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        text, after = text or "", texts[k - 1] or ""
        changed = len(text) // 3
        edited = text[:len(text) - changed] + after[:changed]
        assert rows[k].n_chars == len(text)
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[k].edited_fingerprint == phrases.signature(phrases.parse(edited.encode()))
    assert rows[5].fingerprint == rows[6].fingerprint and rows[6].near_next == 1
    assert all(rows[k].near_edited > rows[k].near_next + 0.1 for k in range(len(odd_texts) + 1,
                                                                             len(texts)))


def test_mixture_has_the_weights_and_keeps_passes_whole(spark, corpus):
    large = corpus([made_up_text(random.Random(k), 60) for k in range(900)], "large")
    small = corpus([made_up_text(random.Random(k), 60) for k in range(60)], "small")
    lost = corpus([None, "", "no source"], None)
    docs = large.unionByName(small).unionByName(lost)
    rows = mixing.mix_sources(docs, evenness=0.8, max_repeats=3, block_tokens=9000).toPandas()
    assert not rows.duplicated(["source", "doc_id", "epoch"]).any()
    got = rows.groupby("source", dropna=False).agg({"tokens": "sum", "weight": "first"})
    total = docs.agg(F.sum(mixing.estimated_tokens("text"))).first()[0]
    assert ((got["tokens"] / total - got["weight"]).abs() < 0.01).all()
    assert rows[rows["source"] == "small"].groupby("epoch").size().iloc[0] == 60
    blocks = rows[rows["source"] == "large"].groupby("block")["tokens"].sum()
    assert blocks.max() - blocks.min() < 0.1 * blocks.mean()


def test_exact_token_counts_decide_the_shares(corpus):
    docs = corpus(["ab" * 20] * 30, "latin").unionByName(corpus(["日本" * 20] * 30, "kana"))
    rows = mixing.mix_sources(docs.withColumn("n", F.lit(20)), evenness=None, tokens="n").collect()
    assert {(r.source, r.tokens, r.weight) for r in rows} == {("latin", 20, 0.5), ("kana", 20, 0.5)}


def test_limit_on_repeats_takes_precedence(spark):
    sources = spark.createDataFrame([("a", 1000), ("b", 10)], "source string, tokens long")
    for limit in (2, 5):
        x = mixing.mixing_exponent(sources, 1010, 1010, evenness=1.0, max_repeats=limit)
        share = 10 ** x / (10 ** x + 1000 ** x)
        assert share * 1010 / 10 == pytest.approx(limit, rel=1e-2)
    assert mixing.mixing_exponent(sources, 1010, 1010, evenness=1.0, max_repeats=None) == 0


def test_empty_tables(corpus):
    nothing = corpus(["a"]).limit(0)
    assert repeats.remove_repeats(nothing).count() == 0
    assert mixing.mix_sources(nothing).count() == 0
