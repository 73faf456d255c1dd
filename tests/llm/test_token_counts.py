"""Token counts agree with the tokenizer's library at every prefix."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from mdrecon.llm.token_counts import PrefixCounter, fitting_prefix, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["'", "re", "s", "ll", " ", "  ", "\n", "\t", "a", "th", "ing", "é", "ß", "日", "😀", "1",
         "23", "!", "<|endoftext|>", "=", "-", "the", "ing "]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def counter():
    with open(FILE, encoding="utf-8") as f:
        return PrefixCounter(f.read())


def test_every_prefix_counts_as_if_it_were_encoded(library, counter):
    rng = random.Random(3)
    for _ in range(400):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 14)))
        prefixes = [text[:k] for k in range(len(text) + 1)]
        expected = [len(e) for e in library.encode_batch(prefixes, add_special_tokens=False)]
        assert counter.counts(text).tolist() == expected, text


def test_longest_fitting_prefix(counter):
    counts = counter.counts("one two three four")
    assert fitting_prefix(counts, 2) == len("one two")
    assert fitting_prefix(counts, 99) == len("one two three four")
    assert fitting_prefix(counts, 0) == 0


def test_odd_texts_and_other_columns(corpus, odd_texts, library):
    docs = corpus(odd_texts).withColumnRenamed("source", "n_tokens")
    rows = token_counts(docs, FILE, limit=10, keep_prefixes=True).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        assert r["n_tokens"] == "a"
        expected = len(library.encode(r.text or "", add_special_tokens=False))
        assert r.tokens.n_tokens == expected == r.tokens.prefix_counts[-1]


def test_empty_table(corpus):
    assert token_counts(corpus(["a"]).limit(0), FILE, limit=10).count() == 0
