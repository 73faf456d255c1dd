"""Word hashes of many texts at once, computed on whole byte buffers with numpy.

Several operators need a 64-bit hash for every word of every text. Splitting a text into Python
strings costs far more than the hashing itself, so the texts of a batch are laid end to end in
one byte buffer and all word hashes follow from one running sum: a word's bytes, each weighted
by a power of an odd base modulo 2**64, sum to a difference of two prefix sums, and the weight
of the word's start is divided out by the inverse power.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Bytes that part words: space and the control characters tab to carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes hashed in one step; bounds the temporary arrays to a few tens of MB.
BLOCK_BYTES = 1 << 20

#: Texts are worked on in groups of about so many bytes.
GROUP_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(WHITE_SPACE)] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
_PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in _LOWER], dtype=np.uint8)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = _powers(_BASE, n)
            self.down = _powers(pow(_BASE, -1, 1 << 64), n)
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a multiply-and-shift hash)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of a batch of texts in reading order.

    ``hashes[k]`` belongs to the word at bytes ``starts[k]:ends[k]`` of ``buffer``; the words of
    text ``i`` are those from ``first[i]`` up to ``first[i + 1]``. ``stems`` holds, for each
    prefix length asked for, the hash of the word's first bytes.
    """

    buffer: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    stems: list[np.ndarray]

    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _blocks(buffer: np.ndarray, space: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``BLOCK_BYTES`` that end at white space, so that no word is cut."""
    at, n = 0, len(buffer)
    while at < n:
        end = min(n, at + BLOCK_BYTES)
        while end < n and not space[end]:
            gap = space[end:end + BLOCK_BYTES]
            end = end + int(gap.argmax()) if gap.any() else min(n, end + BLOCK_BYTES)
        yield at, end
        at = end


def hash_words(texts: Sequence[bytes | None], plain: bool = False,
               stem_bytes: Sequence[int] = ()) -> Words:
    """Hash every word of the given UTF-8 texts; a null text has no words.

    ``plain`` folds A-Z and takes ASCII punctuation for white space. Equal words have equal hashes
    in every batch and process.
    """
    texts = [t or b"" for t in texts]
    buffer = b"\n".join(texts)
    data = np.frombuffer(buffer, dtype=np.uint8)
    if plain:
        data = _PLAIN[data]
    space = _SPACE[data]
    parts: list[list[np.ndarray]] = [[], [], [], *([] for _ in stem_bytes)]
    for at, end in _blocks(data, space):
        inside = np.empty(end - at + 2, dtype=bool)
        inside[0] = inside[-1] = False
        np.logical_not(space[at:end], out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        up, down = _POWERS.upto(end - at + 1)
        sums = np.zeros(end - at + 1, dtype=np.uint64)
        np.cumsum((data[at:end].astype(np.uint64) + np.uint64(1)) * up[:end - at], out=sums[1:])
        base, scale = sums[starts], down[starts]
        parts[0].append(starts + at)
        parts[1].append(ends + at)
        parts[2].append(mix((sums[ends] - base) * scale))
        for k, length in enumerate(stem_bytes):
            stop = np.minimum(starts + length, ends)
            parts[3 + k].append(mix((sums[stop] - base) * scale + np.uint64(length)))
    kinds = [np.int64, np.int64, *[np.uint64] * (1 + len(stem_bytes))]
    starts, ends, hashes, *stems = (
        np.concatenate(p) if p else np.empty(0, dtype=kind)
        for p, kind in zip(parts, kinds, strict=True)
    )
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(buffer, starts, ends, hashes, np.searchsorted(starts, begins), stems)


def groups(texts: Sequence[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, in groups of about ``GROUP_BYTES``."""
    group, size = [], 0
    for t in texts:
        group.append(t)
        size += len(t)
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group
