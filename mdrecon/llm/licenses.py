"""License notices in documents.

Notices are found in two steps. MinHash bands over short, overlapping windows of a text tell which
notices it may hold and where; then the notice's word shingles are looked up in the text around
that place, and the share found there decides.

The bands are set for the hardest case, a notice of a single shingle in a window of eight: with 96
bands of one hash each the two meet in at least one band with a probability above 0.99999. A longer
notice fills more of its windows and lies in several of them.

Notices of different versions of a license share most of their shingles. Each place in a text counts
for the notice that fits it best, and of equally good ones for the longest.

Source files often name their license in a tag, ``SPDX-License-Identifier: GPL-2.0-or-later OR MIT``. Such
a tag is too short for shingles and has a fixed form, so it is read as it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mdrecon.llm.tables import read_table
from mdrecon.llm.words import Words, groups, hash_words, mix

#: Licenses and their notices, as their authors ask for them to be written.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a "
            "copy of this software and associated documentation files"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it "
            "under the terms of the GNU General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License"),
]

#: Names of licenses, as they follow one of the ``PHRASES``. Those without a version stand for
#: texts that give none, or one that is not listed.
LICENSES = {
    "MIT": ["the MIT License", "an MIT License", "the terms of the MIT License"],
    "Apache": ["the Apache License", "the terms of the Apache License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0",
                   "the Apache 2.0 License", "Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License",
                     "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License",
                     "the New BSD License", "the Modified BSD License"],
    "ISC": ["the ISC License"],
    "Zlib": ["the zlib License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "Unlicense": ["the terms of the Unlicense", "the Unlicense License"],
    "WTFPL": ["the terms of the WTFPL"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal", "Creative Commons Zero"],
    "EPL-1.0": ["the Eclipse Public License 1.0", "the Eclipse Public License, version 1.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0", "the Eclipse Public License, version 2.0"],
    "MPL": ["the Mozilla Public License"],
    **{f"MPL-{v}": [f"the Mozilla Public License{by}{v}" for by in (" ", ", version ", ", v. ")]
       for v in ("1.1", "2.0")},
    **{short: [f"the GNU {name}", f"the {name}", f"the terms of the GNU {name}"]
       for short, name in (("GPL", "General Public License"),
                           ("LGPL", "Lesser General Public License"),
                           ("AGPL", "Affero General Public License"))},
    **{f"{short}-{v}": [f"the {gnu}{form}{by}{number}" for gnu in ("GNU ", "")
                        for form, by in ((name, ", version "), (name, " v"), (name, " "),
                                         (short, " version "), (short, " v"), (short, " "))
                        for number in dict.fromkeys((v, v.removesuffix(".0")))]
       for short, name, versions in (("GPL", "General Public License", ("2.0", "3.0")),
                                     ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
                                     ("AGPL", "Affero General Public License", ("3.0",)))
       for v in versions},
    **{f"CC-{short}-{v}": [f"CC {short} {v}", f"a CC {short} {v} License",
                           *(f"{a}Creative Commons {name} {v}" for a in ("", "a ", "the "))]
       for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                           ("BY-NC", "Attribution-NonCommercial"),
                           ("BY-ND", "Attribution-NoDerivatives"),
                           ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
       for v in ("2.0", "2.5", "3.0", "4.0")},
}
PHRASES = ("licensed under", "released under", "distributed under", "available under",
           "published under", "provided under", "covered by")

_GNU = ("is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
        "as published by the Free Software Foundation, either version {} of the License")
#: Passages of license texts and of the longer notices.
PASSAGES = [
    *((f"{short}-{v}", _GNU.format(name, v.removesuffix(".0")))
      for short, name, v in (("GPL", "General Public License", "2.0"),
                             ("GPL", "General Public License", "3.0"),
                             ("LGPL", "Lesser General Public License", "2.1"),
                             ("LGPL", "Lesser General Public License", "3.0"),
                             ("AGPL", "Affero General Public License", "3.0"))),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "has dedicated the work to the public domain by waiving all of his or her rights to "
                "the work worldwide under copyright law"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without "
                     "specific prior written permission"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization "
                "obtaining a copy of the software and accompanying documentation covered by this "
                "license"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including "
             "commercial applications, and to alter it and redistribute it freely"),
]

#: A tag with its expression: identifiers joined by AND and OR, with exceptions after WITH.
TAG = re.compile(rb"(?i:SPDX-License-Identifier):[ \t]*"
                 rb"((?:\([ \t]*)*[\w.+:-]+(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+[\w.+:-]+)*)")
_EXCEPTION = re.compile(rb"\bWITH[ \t(]+[\w.+:-]+")
_IDENTIFIER = re.compile(rb"[\w.+:-]+")

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Shingles in half a window; windows overlap by half.
HALF_WINDOW = 4
BANDS, ROWS = 96, 1
_TABLE_BITS = 16


def meeting_probability(overlap: float, bands: int = BANDS, rows: int = ROWS) -> float:
    """Probability that two shingle sets of a given Jaccard similarity agree in some band."""
    return 1 - (1 - overlap ** rows) ** bands


def _multipliers() -> np.ndarray:
    return np.random.default_rng(17).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a batch of texts and the word each begins at. A shingle never
    spans two texts."""
    n = max(len(words.hashes) - SHINGLE_WORDS + 1, 0)
    owner, out = words.texts(), np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words.hashes[k:n + k]
    at = np.flatnonzero(owner[:n] == owner[SHINGLE_WORDS - 1:])
    return mix(out[at]), at


@dataclass
class Notices:
    """Shingle sets of the notices and, for each band, which notices have which min-hash."""

    names: list[str]
    shingles: list[np.ndarray]
    bands: list[dict[int, list[int]]]
    tables: np.ndarray


def known_notices() -> list[tuple[str, str]]:
    """All notices as ``(license, text)``; a license has several."""
    named = [(name, f"{phrase} {form}") for name, forms in LICENSES.items() for form in forms
             for phrase in PHRASES]
    long_enough = [(name, text) for name, text in named
                   if len(hash_words([text.encode()], plain=True).hashes) >= SHINGLE_WORDS]
    return [*NOTICES, *PASSAGES, *long_enough]


_SPELLING = {name.lower(): name for name, _ in known_notices()}


def index_notices(notices: Iterable[tuple[str, str]]) -> Notices:
    names, shingles = [], []
    for name, text in notices:
        found = np.unique(_shingles(hash_words([text.encode()], plain=True))[0])
        if not len(found):
            raise ValueError(f"the notice {name!r} has fewer than {SHINGLE_WORDS} words")
        names.append(name)
        shingles.append(found)
    bands: list[dict[int, list[int]]] = []
    tables = np.zeros((BANDS, 1 << _TABLE_BITS), dtype=bool)
    for band, factor in enumerate(_multipliers()):
        own: dict[int, list[int]] = {}
        for k, found in enumerate(shingles):
            own.setdefault(int((found * factor).min()), []).append(k)
        bands.append(own)
        keys = np.array(list(own), dtype=np.uint64)
        tables[band, (keys & np.uint64((1 << _TABLE_BITS) - 1)).astype(np.int64)] = True
    return Notices(names, shingles, bands, tables)


def _meetings(hashes: np.ndarray, index: Notices) -> set[tuple[int, int]]:
    """``(window, notice)`` pairs that agree in a band. A window is two neighbouring halves."""
    found, starts = set(), np.arange(0, len(hashes), HALF_WINDOW)
    low = np.uint64((1 << _TABLE_BITS) - 1)
    for band, factor in enumerate(_multipliers()):
        least = np.minimum.reduceat(hashes * factor, starts)
        least[:-1] = np.minimum(least[:-1], least[1:])
        for window in np.flatnonzero(index.tables[band, (least & low).astype(np.int64)]).tolist():
            found.update((window, k) for k in index.bands[band].get(int(least[window]), ()))
    return found


def find_notices(texts: Sequence[bytes], index: Notices,
                 min_containment: float = MIN_CONTAINMENT) -> dict[tuple[int, str], tuple]:
    """``(text, license) -> (containment, first word)`` of the best place of each license."""
    words = hash_words(texts, plain=True)
    hashes, at = _shingles(words)
    if not len(hashes):
        return {}
    owner, places = words.texts()[at], {}
    for window, k in sorted(_meetings(hashes, index)):
        notice = index.shingles[k]
        low = max(0, window * HALF_WINDOW - len(notice))
        high = window * HALF_WINDOW + 2 * HALF_WINDOW + len(notice)
        near, of = hashes[low:high], owner[low:high]
        for text in np.unique(of[np.isin(near, notice)]).tolist():
            hits = low + np.flatnonzero(np.isin(near, notice) & (of == text))
            share = len(np.unique(hashes[hits])) / len(notice)
            if share >= min_containment:
                places[-share, -len(notice), int(hits[0]), k, len(hits)] = (text, hits)
    taken, found = {}, {}
    for (share, _, first, k, _), (text, hits) in sorted(places.items(), key=lambda p: p[0]):
        name = index.names[k]
        if all(taken.get(h, name) == name for h in hits.tolist()):
            taken.update(dict.fromkeys(hits.tolist(), name))
            found.setdefault((text, name), (-share, int(at[first] - words.first[text])))
    return found


def tagged_licenses(text: bytes) -> dict[str, int]:
    """Licenses named in the tags of a text, with the byte at which the first tag of each begins.

    Versions count, but not whether later ones are allowed too: ``GPL-2.0-or-later``, ``GPL-2.0-only`` and
    ``GPL-2.0+`` are ``GPL-2.0``. Licenses that have no notice here are named as in the tag.
    """
    found: dict[str, int] = {}
    for tag in TAG.finditer(text):
        for name in _IDENTIFIER.findall(_EXCEPTION.sub(b"", tag[1])):
            plain = re.sub(r"(-or-later|-only|\+)$", "", name.decode().rstrip(".:-"), flags=re.IGNORECASE)
            if plain.upper() not in ("", "AND", "OR", "NONE", "NOASSERTION"):
                found.setdefault(_SPELLING.get(plain.lower(), plain), tag.start())
    return found


def license_notices(docs: DataFrame, notices: dict[str, str] | None = None,
                    min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Rows ``(doc_id, license, containment, first_word)`` for each license in each document.

    Case and ASCII punctuation don't matter. ``first_word`` counts words from 0 at the best place;
    of equally good ones the first is given. A license named only in a tag has containment 1 and the
    place of its tag; tags are left alone if ``notices`` are given. Null and empty texts hold no notice.
    """
    index = docs.sparkSession.sparkContext.broadcast(
        index_notices(known_notices() if notices is None else notices.items()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in groups([t or b"" for t in
                                 batch.column("text").cast(pa.binary()).to_pylist()]):
                found = find_notices(texts, index.value, min_containment)
                for k, text in enumerate(texts if notices is None else ()):
                    for name, start in tagged_licenses(text).items():
                        if found.get((k, name), (0,))[0] < 1:
                            before = hash_words([text[:start]], plain=True)
                            found[k, name] = 1.0, len(before.hashes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([at + t for t, _ in found], pa.int64())),
                     pa.array([name for _, name in found], pa.string()),
                     pa.array([share for share, _ in found.values()], pa.float64()),
                     pa.array([first for _, first in found.values()], pa.int64())],
                    names=["doc_id", "license", "containment", "first_word"])
                at += len(texts)

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, license string, containment double, first_word long")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in every document."""
    return license_notices(read_table(spark, data_dir, "documents"))
