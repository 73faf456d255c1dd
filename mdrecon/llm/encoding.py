"""Encoding of texts as token ids and back, for byte-level BPE tokenizers.

A token never spans two neighbouring bytes that no vocabulary token has side by side. Such byte
pairs are certain cuts: whatever merges happen on one side can't touch the other, so the fragments
between cuts are encoded independently and their ids joined.

The commonest certain cut is the one before a space that a word follows: no token has a letter and
then a space, and the tokenizer's split pattern gives the space to the word. Texts are cut there
first, without looking at single bytes. What remains is split by that pattern, then at every other
forbidden pair. Fragments are short and few, so each worker keeps the ids of those it has seen.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.llm.tables import read_table
from mdrecon.llm.token_counts import PIECES, _byte_letters

#: Chunks or fragments that a worker remembers before it starts afresh.
CACHE_ENTRIES = 1 << 19
#: Longer chunks and fragments hardly ever repeat and are not remembered.
SHORT = 100
#: Bytes of an id.
ID_BYTES = 4
#: A space before a word begins a piece of its own, whatever stands before it.
_WORD_SPACE = re.compile(r" (?=\S)")
_WIDE_SPACE = re.compile(r" (?!\S)")


def _as_bytes(token: str, letters: dict[str, int]) -> bytes:
    return bytes(letters[c] for c in token)


@lru_cache(maxsize=2)
def token_bytes(spec: str) -> dict[int, bytes]:
    """The bytes of each token id, special ones included."""
    model, letters = json.loads(spec), _byte_letters()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    tokens = {i: _as_bytes(t, letters) for t, i in model["model"]["vocab"].items() if t not in special}
    return tokens | {i: t.encode() for t, i in special.items()}


def decode(ids: bytes, tokens: dict[int, bytes]) -> str:
    """The text of packed ids. Bytes that form no character become U+FFFD; unknown ids are skipped."""
    return b"".join([tokens.get(i, b"") for i in array("I", ids)]).decode("utf-8", "replace")


class Codec(dict):
    """Encodes texts as the tokenizer's library does, with nothing added at the ends, cut or padded. Ids
    are packed as little-endian unsigned 32-bit integers.

    As a mapping: a chunk between two spaces -> the ids of the first space and the chunk.
    """

    def __init__(self, spec: str) -> None:
        super().__init__()
        model = json.loads(spec)
        kind = model["model"].get("type"), (model.get("pre_tokenizer") or {}).get("type")
        if kind != ("BPE", "ByteLevel") or model.get("normalizer"):
            raise ValueError(f"a byte-level BPE tokenizer is needed, not {kind}")
        letters = _byte_letters()
        as_bytes = lambda token: _as_bytes(token, letters)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.find_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        vocabulary = {t: i for t, i in model["model"]["vocab"].items() if t not in self.special}
        self.ids = {as_bytes(t): i for t, i in vocabulary.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(merges)}
        #: the byte pairs that some token has side by side; all others are certain cuts
        self.joined = {pair for t in self.ids for pair in zip(t, t[1:], strict=False)}
        self.fragments: dict[bytes, bytes] = {}

    def _merge(self, fragment: bytes) -> list[bytes]:
        """The tokens of a fragment: of all pairs side by side the one of the lowest rank merges
        first, the leftmost of equals."""
        rank, none = self.ranks.get, len(self.ranks)
        parts = [fragment[i:i + 1] for i in range(len(fragment))]
        ranks = [rank(pair, none) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            merged = parts[i] = parts[i] + parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], merged), none)
            if i < len(ranks):
                ranks[i] = rank((merged, parts[i + 1]), none)
        return parts

    def _merge_long(self, fragment: bytes) -> list[bytes]:
        """The same for long fragments, in time that grows hardly faster than their length."""
        parts = [fragment[i:i + 1] for i in range(len(fragment))]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        ranks, end = self.ranks, len(parts)
        waiting = [(ranks[pair], i, pair) for i, pair in enumerate(zip(parts, parts[1:], strict=False))
                   if pair in ranks]
        heapify(waiting)
        while waiting:
            _, i, (left, right) = heappop(waiting)
            j = after[i]
            if parts[i] != left or j == end or parts[j] != right:
                continue  # one of the two has merged since
            parts[i], parts[j] = left + right, b""
            after[i] = j = after[j]
            if j < end:
                before[j] = i
                if (pair := (parts[i], parts[j])) in ranks:
                    heappush(waiting, (ranks[pair], i, pair))
            if (h := before[i]) >= 0 and (pair := (parts[h], parts[i])) in ranks:
                heappush(waiting, (ranks[pair], h, pair))
        return [p for p in parts if p]

    def _fragment(self, fragment: bytes) -> bytes:
        """The ids of a stretch of bytes without a certain cut."""
        found = self.fragments.get(fragment)
        if found is None:
            short = len(fragment) <= SHORT
            tokens = self._merge(fragment) if short else self._merge_long(fragment)
            found = array("I", [self.ids[t] for t in tokens]).tobytes()
            if short:
                self.fragments[fragment] = found
        return found

    def _piece(self, piece: str) -> bytes:
        """The ids of what the split pattern keeps together, fragment by fragment."""
        data, joined = piece.encode(), self.joined
        cuts = [i for i, pair in enumerate(zip(data, data[1:], strict=False), 1) if pair not in joined]
        if not cuts:
            return self._fragment(data)
        return b"".join([self._fragment(data[start:end])
                         for start, end in zip([0, *cuts], [*cuts, len(data)], strict=True)])

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self._piece, PIECES.findall(text)))

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.isascii() and chunk.isalpha()
        ids = self._piece(" " + chunk) if word else self._pieces(" " + chunk)
        if len(chunk) <= SHORT:
            self[chunk] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        first, *rest = _WORD_SPACE.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        return self._pieces(first) + b"".join(map(self.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """The ids of a text. Special strings inside it become their special ids."""
        for cache in (self, self.fragments):
            if len(cache) >= CACHE_ENTRIES:
                cache.clear()
        out, at = [], 0
        for m in self.find_special.finditer(text):
            out += [self._plain(text[at:m.start()]), array("I", [self.special[m.group()]]).tobytes()]
            at = m.end()
        return b"".join([*out, self._plain(text[at:])])


@lru_cache(maxsize=2)
def _codec(spec: str) -> Codec:
    return Codec(spec)


def _spec(docs: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids",
                 restored: str | None = None) -> DataFrame:
    """Add the column ``ids``: the token ids of a text, packed as little-endian unsigned 32-bit
    integers, the form in which training reads them. ``restored`` names a further column for the text
    decoded from these ids, by which the encoding can be verified in the same pass.

    A null or empty text has no ids (an empty value, never null). Other columns stay as they are; those
    already called like a result are replaced.
    """
    spec = _spec(docs, tokenizer_file)

    @F.pandas_udf("ids binary, restored string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        codec = _codec(spec.value)
        packed = [codec.encode(t or "") for t in texts]
        tokens = token_bytes(spec.value) if restored else {}
        return pd.DataFrame({"ids": pd.Series(packed, dtype=object), "restored": pd.Series(
            [decode(p, tokens) if restored else None for p in packed], dtype=object)})

    # Spark may compute a deterministic column again for each of its uses, which would double the work
    both = docs.select("*", encode.asNondeterministic()(F.col(text)).alias("_encoded"))
    added = {ids: F.col("_encoded.ids")} | ({restored: F.col("_encoded.restored")} if restored else {})
    return both.withColumns(added).drop("_encoded")


def decode_ids(docs: DataFrame, tokenizer_file: str, ids: str = "ids",
               text: str = "text") -> DataFrame:
    """Add the column ``text``: the text that packed token ids stand for, special ids included. Null
    ids give an empty text. A column already called ``text`` is replaced."""
    spec = _spec(docs, tokenizer_file)

    @F.pandas_udf("string")
    def restore(packed: pd.Series) -> pd.Series:
        tokens = token_bytes(spec.value)
        return pd.Series([decode(p or b"", tokens) for p in packed], dtype=object)

    return docs.withColumn(text, restore(F.col(ids)))


def document_encodings(spark: SparkSession, data_dir: str,
                       tokenizer_file: str | None = None) -> DataFrame:
    """Every document encoded as token ids and decoded again: the number of tokens, and digests by
    which the ids and the restored text can be compared with those of another tokenizer.
    ``tokenizer_file`` defaults to the byte-level vocabulary in the folder that the environment
    variable TOKENIZER_DIR names."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, path, restored="decoded").select(
        "doc_id",
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
