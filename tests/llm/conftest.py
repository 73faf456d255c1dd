"""Small corpora that the tests build, with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

from made_up import made_up_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark):
    """Make a documents table from texts, numbered from 0."""
    def make(texts, source="a"):
        rows = [(k, t, "en", source, len(t or "")) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one letter, no letter, repeated and very long texts."""
    long = made_up_text(random.Random(5), 20_000)
    return [None, "", " \n\t ", "x", "12 %%", "same text here", "same text here", long, "ß日本語 é"]


@pytest.fixture(scope="session")
def write_tables(spark):
    """Write tables as a data folder."""
    def write(folder, **tables):
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        return str(folder)

    return write
