"""Words of many texts as arrays of 64-bit hashes.

A word is a run of ASCII letters and digits and of non-ASCII characters; A-Z
count as a-z. All work is on whole UTF-8 buffers, so the cost per text is small
and no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 1 << 20
MAX_DOCS = 4096

_CODE = np.zeros(256, np.uint8)
for _b in range(256):
    if chr(_b).isalnum() and _b < 128 or _b >= 128:
        _CODE[_b] = ord(chr(_b).lower()) if _b < 128 else _b

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(kind)
    if have is None or len(have) < n:
        size = max(n, CHUNK_BYTES + (CHUNK_BYTES >> 2))
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= 4 * CHUNK_BYTES:
            _powers[kind] = have
    return have[:n]


@dataclass
class Words:
    """Words of consecutive texts; those of text i are at ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def doc_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.bounds))

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``prefix`` bytes."""
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        h = (self.sums[ends] - self.sums[self.starts]) * _power("inverse", _INVERSE, len(self.data) + 1)[self.starts]
        return mixed(h + np.uint64(prefix or 0))


def words_of(texts: list[str]) -> Words:
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    offsets = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=offsets[1:])
    code = _CODE[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = code != 0
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(code * _power("base", _BASE, len(data)), out=sums[1:])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), sums)


def slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into slices (first, end) of bounded size; a longer text is a slice of its own or ends one."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= CHUNK_BYTES or i + 1 - first >= MAX_DOCS or i + 1 == len(texts):
            yield first, i + 1
            first, size = i + 1, 0


def chunks(texts: list[str | None]) -> Iterator[tuple[int, int, Words]]:
    """The words of a list of texts in slices of bounded size: (first, end, words)."""
    for first, end in slices(texts):
        yield first, end, words_of([x or "" for x in texts[first:end]])


def hash_of(word: str, prefix: int | None = None) -> int:
    """The hash that ``Words.hashes`` gives a single word."""
    return int(words_of([word]).hashes(prefix)[0])


def shingles(w: Words, h: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, hash) of every run of ``size`` words; a shorter text is one shingle of all its words."""
    counts = np.diff(w.bounds)
    keep = np.repeat(np.maximum(counts - size + 1, 0), counts) > np.arange(len(h)) - np.repeat(w.bounds[:-1], counts)
    first = np.flatnonzero(keep)
    value = np.zeros(len(first), np.uint64)
    for k in range(size):
        value = value * _BASE + h[first + k]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        rest = []
        for d in short:
            v = np.zeros(1, np.uint64)
            for x in h[w.bounds[d] : w.bounds[d + 1]]:
                v = v * _BASE + x
            rest.append(v[0])
        first, value = np.concatenate([first, w.bounds[short]]), np.concatenate([value, np.array(rest, np.uint64)])
        order = np.argsort(first, kind="stable")
        first, value = first[order], value[order]
    return np.searchsorted(w.bounds, first, side="right") - 1, first, mixed(value)


class HashIndex:
    """Finds the few words of a text that belong to a known set of hashes."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.first_bits = np.zeros(1 << 16, bool)
        self.first_bits[keys >> np.uint64(48)] = True

    def find(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``h``, position in the given keys) of every match."""
        at = np.flatnonzero(self.first_bits[h >> np.uint64(48)])
        if not len(self.keys) or not len(at):
            return at[:0], at[:0]
        near = np.minimum(np.searchsorted(self.keys, h[at]), len(self.keys) - 1)
        hit = self.keys[near] == h[at]
        return at[hit], self.order[near[hit]]
