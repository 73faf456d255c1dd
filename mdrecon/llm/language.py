"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language gets a Zstandard
raw-content dictionary, cut from sample texts. A text is compressed with every dictionary, piece
by piece, so that the dictionary counts throughout a long text and not only at its start; case
is ignored. The
language with the smallest total wins. If the runner-up comes close, the answer is unsure.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.llm.tables import in_fold, read_table, sample_by_class

UNDETERMINED = "und"
#: Bytes of sample text in each dictionary.
DICTIONARY_BYTES = 64 << 10
#: Bytes compressed at a time.
PIECE_BYTES = 4 << 10
#: Compression level; lower ones overlook the short matches that tell short texts apart.
LEVEL = 6
#: Documents per language that a dictionary is cut from.
SAMPLE_PER_LANGUAGE = 200
#: Share of the runner-up's size by which the winner must be smaller to be sure.
MARGIN = 0.01


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    out = []
    for content in dictionaries:
        out.append(zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=PIECE_BYTES, dict_size=DICTIONARY_BYTES)))
    return out


def build_dictionary(texts: Sequence[str]) -> bytes:
    """Equal shares of the texts, laid end to end up to the size of a dictionary."""
    share = max(256, DICTIONARY_BYTES // max(len(texts), 1))
    return "\n".join(t[:share] for t in texts).lower().encode()[:DICTIONARY_BYTES].ljust(8)


def identify(text: str | None, languages: Sequence[str], dictionaries: tuple[bytes, ...]
             ) -> tuple[str, float, bool]:
    """Language, score and whether it is sure. A text that is null or has no letter is
    undetermined, with score 0. Of equally small languages the first one wins."""
    if not text or not dictionaries or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, False
    data = text.lower().encode()
    pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    sizes = [sum(len(c.compress(p)) for p in pieces) for c in _compressors(dictionaries)]
    best = int(np.argmin(sizes))
    rest = min((s for k, s in enumerate(sizes) if k != best), default=2 * sizes[best])
    margin = 1 - sizes[best] / rest
    return languages[best], float(0.5 + 0.5 * min(1.0, margin / (10 * MARGIN))), margin >= MARGIN


def learn_dictionaries(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE
                       ) -> dict[str, bytes]:
    """A dictionary for each non-null value of ``lang``, from at most ``per_language`` documents
    (those with the lowest id hashes)."""
    known = docs.where(F.col("lang").isNotNull() & (F.trim("text") != ""))
    texts: dict[str, list[str]] = {}
    for r in sample_by_class(known, known.select("doc_id", F.col("lang").alias("label")), per_language):
        texts.setdefault(r["label"], []).append(r["text"])
    return {x: build_dictionary(texts[x]) for x in sorted(texts)}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
                       column: str = "language") -> DataFrame:
    """Add a struct ``(lang, score, sure)`` to each document. The score rises from 0.5, where two
    languages compress a text equally well, to 1. An existing column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)  # of fixed size a language

    @F.pandas_udf("lang string, score double, sure boolean")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, contents = list(shared.value), tuple(shared.value.values())
        for texts in batches:
            yield pd.DataFrame([identify(t, names, contents) for t in texts],
                               columns=["lang", "score", "sure"])

    return docs.withColumn(column, best(F.col(text)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from documents outside the held-out fold. The column
    ``sure`` is false where two languages compress a text about equally well."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", folds=4, fold=2)
    dictionaries = learn_dictionaries(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.sure").alias("sure"))
