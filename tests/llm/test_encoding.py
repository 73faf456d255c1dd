"""Encoding agrees with the tokenizer's library, and decoding restores the text."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mdrecon.llm.encoding import SHORT, Codec, decode, decode_ids, document_encodings
from mdrecon.llm.encoding import encode_texts, token_bytes

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "the", " the", "ing", "'s", "'ll", "'", " ", "  ", "\n", "\t", "\x0b", "\xa0", "　",
         "\x85", "\x1c", "1", "2024", ".", "!?", "é", "¶", "日本", "ß", "😀", "́", "\x00", "<|",
         "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def codec():
    with open(PATH, encoding="utf-8") as f:
        return Codec(f.read())


@pytest.fixture(scope="module")
def tokens():
    with open(PATH, encoding="utf-8") as f:
        return token_bytes(f.read())


def test_ids_equal_those_of_the_library(library, codec, tokens, odd_texts):
    rng = random.Random(11)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(5000)]
    texts += [t or "" for t in odd_texts] + ["a" * 30_000, "xy" * SHORT, " " * 9_999, "\n\t" * 999]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False),
                              strict=True):
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == expected.ids, repr(text[:80])
        assert decode(packed, tokens) == text


def test_ids_that_cut_a_character_decode_as_the_library_does(library, tokens):
    rng = random.Random(12)
    for _ in range(2000):
        ids = [rng.randrange(50_257) for _ in range(6)]
        expected = library.decode(ids, skip_special_tokens=False)
        assert decode(np.array(ids, "<u4").tobytes(), tokens) == expected


def test_no_token_spans_a_certain_cut(codec):
    for token in codec.ids:
        assert all(pair in codec.joined for pair in zip(token, token[1:], strict=False))


def test_operator_keeps_other_columns_and_takes_odd_rows(spark, corpus, odd_texts):
    docs = corpus(odd_texts).withColumn("n_tokens", F.lit("other"))
    back = decode_ids(encode_texts(docs, PATH), PATH, text="restored")
    assert back.columns == [*docs.columns, "ids", "restored"]
    rows = back.collect()
    assert len(rows) == len(odd_texts)
    assert all(r["restored"] == (r["text"] or "") and r["ids"] is not None for r in rows)
    assert encode_texts(docs.limit(0), PATH).count() == 0


def test_job_gives_digests_of_ids_and_text(corpus, odd_texts, write_tables, library, tmp_path):
    folder = write_tables(tmp_path, documents=corpus(odd_texts))
    result = document_encodings(corpus([""]).sparkSession, folder)
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    for r in result.collect():
        text = odd_texts[r["doc_id"]] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
