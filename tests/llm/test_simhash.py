"""Fingerprints and groups agree with a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from made_up import made_up_text
from mdrecon.llm import simhash as S


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, distance):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_fingerprints(odd_texts):
    assert [S.fingerprint(t) for t in odd_texts] == [slow_fingerprint(t) for t in odd_texts]


def test_anchors_are_the_code_words_within_two_bits():
    words = np.random.default_rng(1).integers(0, 1 << S.CODE_BITS, 50, dtype=np.uint64)
    found = list(S.anchors(words))
    for k, word in enumerate(words):
        own = {int(f[k]) for f in found}
        assert all((int(word) ^ a).bit_count() <= 2 for a in own)
        assert not S._syndromes(np.array(sorted(own), dtype=np.uint64)).any()
        assert len(own) in (1, 16)


@pytest.mark.parametrize("distance", [1, 4])
def test_links_join_exactly_what_all_pairs_join(spark, distance):
    rng, prints = random.Random(distance), []
    for _ in range(60):  # families of prints a few bits apart, and chains of them
        p = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            prints.append(p)
            for bit in rng.sample(range(64), rng.randint(0, 6)):
                p ^= 1 << bit
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in set(signed)], "print long")
    place = {p: k for k, p in reversed(list(enumerate(signed)))}
    group = list(range(len(prints)))
    for r in S.fingerprint_links(df, distance).collect():
        assert (prints[place[r.a]] ^ prints[place[r.b]]).bit_count() <= distance
        a, b = sorted((group[place[r.a]], group[place[r.b]]))
        group = [a if g == b else g for g in group]
    assert [group[place[p]] for p in signed] == [
        slow_groups(prints, distance)[place[p]] for p in signed]


def test_groups_of_documents(corpus, odd_texts):
    rng = random.Random(8)
    text = made_up_text(rng, 400)
    near = " ".join([*text.split()[:-1], "changed"])
    texts = [*odd_texts, text, text.upper(), near, made_up_text(rng, 400)]
    rows = sorted(S.near_duplicates(corpus(texts)).collect())
    prints = [slow_fingerprint(t) for t in texts]
    assert [r.print % (1 << 64) for r in rows] == prints
    assert [r.component_id for r in rows] == slow_groups(prints, 4)


def test_empty_table(corpus):
    assert S.near_duplicates(corpus(["a"]).limit(0)).count() == 0
