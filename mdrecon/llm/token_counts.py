"""Token counts at every prefix of a text, for byte-level BPE tokenizers.

Byte pair encoding has a prefix property: the encoding of a prefix is the encoding of a shorter
prefix plus one last token, and a last token is right exactly when it stays separate from the
token before it. So one pass over a text gives the token count of *every* prefix. Questions such
as "does this text fit the limit" or "where must it be cut" are then lookups, and no text is
encoded a second time.

The pass works piece by piece (a piece is what the tokenizer's split pattern finds: a word with
its leading space, a number, punctuation). Pieces repeat, and so do the chunks between spaces that
they make up, so each worker keeps the results of those it has seen, as the change of the count at
each code point.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.llm.tables import read_table

#: The split pattern of byte-level BPE vocabularies of this family.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space before a word gives its last character to the word.
_RUN_BEFORE_WORD = re.compile(r"\s{2,}(?=\S)")
#: A piece always begins at a space before a word, so texts can be cut there.
_WORD_SPACE = re.compile(r" (?=\S)")
_WIDE_SPACE = re.compile(r" (?!\S)")
#: Pieces, or token pairs, that a worker remembers before it starts afresh.
CACHE_ENTRIES = 1 << 19
#: Bytes by which the tokens that can end at a place are looked up.
ENDING = 4


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable bytes stand for
    themselves, the others follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixCounter(dict):
    """Token counts of all prefixes of a text.

    As a mapping: a chunk between spaces -> the changes of the count over the space before it and
    each of its code points.
    """

    def __init__(self, spec: str) -> None:
        super().__init__()
        model = json.loads(spec)
        kind = model["model"].get("type"), (model.get("pre_tokenizer") or {}).get("type")
        if kind != ("BPE", "ByteLevel") or model.get("normalizer"):
            raise ValueError(f"a byte-level BPE tokenizer is needed, not {kind}")
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        special = [t["content"] for t in model["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(merges)}
        #: token -> the rank of the merge that makes it, and its two parts
        self.made = {bytes([b]): (-1, b"", b"") for b in range(256)}
        for (a, b), rank in self.ranks.items():
            self.made.setdefault(a + b, (rank, a, b))
        #: the last bytes of a text -> lengths of the tokens that may end there, longest first
        self.lengths: dict[bytes, list[int]] = {}
        self.long_tokens = defaultdict(set)
        for t in self.made:
            if len(t) > ENDING:
                self.long_tokens[t[-ENDING:]].add(len(t))
        self.separate: dict[tuple[bytes, bytes], bool] = {}
        self.pieces: dict[str, bytes] = {}

    def _stay_separate(self, left: bytes, right: bytes) -> bool:
        """Whether two adjacent tokens are what their joint bytes are encoded as.

        Merges happen in order of rank, leftmost first. So their history is walked backwards: at
        each moment two parts touch at the border, and they would have merged if their own merge
        came before the ones that really took them up.
        """
        left_taken = right_taken = len(self.ranks)
        while True:
            rank = self.ranks.get((left, right), len(self.ranks))
            if rank < left_taken and rank <= right_taken:
                return False
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                self.made[left], self.made[right])
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                left, left_taken = inner_left, left_rank
            else:
                right, right_taken = inner_right, right_rank

    def _lengths(self, ending: bytes) -> list[int]:
        short = [n for n in range(len(ending), 0, -1) if ending[-n:] in self.made]
        known = self.lengths[ending] = sorted(self.long_tokens.get(ending, ()), reverse=True) + short
        return known

    def _piece_counts(self, piece: bytes, shared: int, last: list, counts: list) -> None:
        """Set the last token and the token count after each byte of a piece, given those of its
        first ``shared`` bytes."""
        made, separate, lengths = self.made, self.separate, self.lengths
        del last[shared + 1:], counts[shared + 1:]
        for end in range(shared + 1, len(piece) + 1):
            ending = piece[end - ENDING if end > ENDING else 0:end]
            for length in lengths.get(ending) or self._lengths(ending):
                start = end - length
                if start < 0:
                    continue
                token = piece[start:end]
                if length > ENDING and token not in made:
                    continue
                if start:
                    pair = last[start], token
                    apart = separate.get(pair)
                    if apart is None:
                        apart = separate[pair] = self._stay_separate(*pair)
                    if not apart:
                        continue
                last.append(token)
                counts.append(counts[start] + 1)
                break

    def _learn_pieces(self, pieces: set[str]) -> None:
        """Remember the changes of the count at each code point of the pieces. In sorted order a
        piece shares its first bytes, and what holds for them, with the piece before."""
        before, last, counts = b"", [b""], [0]
        for piece in sorted(pieces):
            data = piece.encode()
            shared, most = 0, min(len(data), len(before))
            while shared < most and data[shared] == before[shared]:
                shared += 1
            self._piece_counts(data, shared, last, counts)
            before, own = data, counts
            if len(data) != len(piece):
                own = [counts[e] for e in accumulate((len(c.encode()) for c in piece), initial=0)]
            if piece in ("'re", "'ve", "'ll"):
                own = [0, 1, 2, own[3]]  # cut after its first letter, it isn't one piece yet
            self.pieces[piece] = array("h", map(sub, own[1:], own)).tobytes()

    def learn(self, texts: Iterable[str]) -> None:
        """Prepare for these texts at once, which is much faster than one by one."""
        for cache in (self, self.pieces, self.separate):
            if len(cache) >= CACHE_ENTRIES:
                cache.clear()
        chunks = set()
        for text in texts:
            chunks.update(text.split(" "))
        found = {c: PIECES.findall(" " + c) for c in chunks.difference(self)}
        self._learn_pieces({p for pieces in found.values() for p in pieces}.difference(self.pieces))
        for chunk, pieces in found.items():
            self[chunk] = b"".join([self.pieces[p] for p in pieces])

    def _changes(self, piece: str) -> bytes:
        if piece not in self.pieces:
            self._learn_pieces({piece})
        return self.pieces[piece]

    def __missing__(self, chunk: str) -> bytes:
        changes = self[chunk] = b"".join(map(self._changes, PIECES.findall(" " + chunk)))
        return changes

    def _plain(self, text: str) -> np.ndarray:
        chunks = text.split(" ") if not _WIDE_SPACE.search(text) else _WORD_SPACE.split(text)
        changes = b"".join([*map(self._changes, PIECES.findall(chunks[0])),
                            *map(self.__getitem__, chunks[1:])])
        counts = np.zeros(len(text) + 1, dtype=np.int32)
        np.cumsum(np.frombuffer(changes, dtype=np.int16), out=counts[1:])
        for run in _RUN_BEFORE_WORD.finditer(text):  # up to here, the run is one piece
            whole = np.frombuffer(self._changes(run.group()), dtype=np.int16).sum()
            counts[run.end()] = counts[run.start()] + whole
        return counts

    def counts(self, text: str) -> np.ndarray:
        """``counts[k]``: the number of tokens of the first k code points of the text."""
        found = list(self.special.finditer(text)) if self.special else []
        if not found:
            return self._plain(text)
        parts, at, base = [np.zeros(1, dtype=np.int32)], 0, 0
        for m in found:  # a special string is plain text until its last character
            part = self._plain(text[at:m.end() - 1])[1:] + base
            before = base if m.start() == at else int(self._plain(text[at:m.start()])[-1]) + base
            base, at = before + 1, m.end()
            parts += [part, np.array([base], dtype=np.int32)]
        return np.concatenate([*parts, self._plain(text[at:])[1:] + base])


@lru_cache(maxsize=2)
def _counter(spec: str) -> PrefixCounter:
    return PrefixCounter(spec)


def fitting_prefix(counts: np.ndarray, limit: int) -> int:
    """Code points of the longest prefix that has at most ``limit`` tokens."""
    return len(counts) - 1 - int((counts[::-1] <= limit).argmax())


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int, text: str = "text",
                 keep_prefixes: bool = False) -> DataFrame:
    """Add a column ``tokens`` to the documents: a struct of ``n_tokens``, ``fitting_chars`` (the
    code points of the longest prefix within ``limit`` tokens) and, if ``keep_prefixes``,
    ``prefix_counts`` (item k: the tokens of the first k code points).

    A null or empty text has no tokens. Special strings inside a text count as one token each, as
    the tokenizer's library counts them; nothing is added at the ends, cut or padded. Columns of
    the input stay as they are, except that an existing ``tokens`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = "n_tokens long, fitting_chars long" + ", prefix_counts array<int>" * keep_prefixes

    @F.pandas_udf(kind)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _counter(spec.value)
        for texts in batches:
            rows, texts = [], [t or "" for t in texts]
            counter.learn(texts)
            for t in texts:
                counts = counter.counts(t)
                row = (int(counts[-1]), fitting_prefix(counts, limit))
                rows.append((*row, counts) if keep_prefixes else row)
            names = ["n_tokens", "fitting_chars", "prefix_counts"][:2 + keep_prefixes]
            yield pd.DataFrame(rows, columns=names)

    return docs.withColumn("tokens", count(F.col(text)))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds the token limit, and where it would
    have to be cut to meet it. ``tokenizer_file`` defaults to the byte-level vocabulary in the
    folder that the environment variable TOKENIZER_DIR names."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts(docs, path, limit).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("tokens.n_tokens").alias("n_tokens"),
        (F.col("tokens.n_tokens") > limit).alias("over_limit"),
        F.col("tokens.fitting_chars").alias("fitting_chars"),
    )
