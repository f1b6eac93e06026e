"""Byte-level BPE encoding and decoding with a given rank file.

The distinct words of a batch are encoded together by folding the ranked merges
over their byte arrays, and each worker remembers them; a text is the concatenation of its words' ids. Decoding concatenates
the byte strings of the ids.
"""

from __future__ import annotations

import heapq
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.llm.tables import filled_id, with_null_ids
from chargeline.llm.tokens import SPLIT, ranks

#: Distinct words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 100_000
LONG_WORD = 64
GROUP = 4096
_NONE = 1 << 30

#: The vocabulary's split pattern in Python's own matcher, which is faster. It
#: agrees with the original unless a text has one of ``_RARE``: numbers that are
#: not decimal digits, and control characters that only Python counts as space.
_QUICK = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_EXACT = regex.compile(SPLIT)
_RARE = frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("No", "Nl") or "\x1c" <= c <= "\x1f")


def split(text: str) -> list[str]:
    """The words that are merged separately; together they are the text."""
    return (_QUICK if text.isascii() and text.isprintable() or _RARE.isdisjoint(text) else _EXACT).findall(text)


class Merges:
    """All pairs of ids that merge, as a sorted array of keys with the rank of each, which is also the merged id."""

    def __init__(self, rank: dict[bytes, int]):
        pairs = (
            (a << 32 | b, merged)
            for piece, merged in rank.items()
            for i in range(1, len(piece))
            if (a := rank.get(piece[:i])) is not None and (b := rank.get(piece[i:])) is not None
        )
        found = np.fromiter(pairs, np.dtype([("key", np.int64), ("merged", np.int64)]))
        found.sort(order="key")
        keys, merged = found["key"], found["merged"]
        self.keys, self.merged = np.append(keys, -1), np.append(merged, _NONE)
        self.single = np.array([rank[bytes([b])] for b in range(256)], np.int64)

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a << 32 | b
        at = np.searchsorted(self.keys[:-1], key)
        return np.where(self.keys[at] == key, self.merged[at], _NONE)

    def fold(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word. Every step merges, in all words at once, the pair of lowest rank, the leftmost first."""
        sizes = np.array([len(w) for w in words])
        n, width = len(words), int(sizes.max()) + 1
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        spot = np.arange(width)
        ids = np.where(spot < sizes[:, None], self.single[raw], -1)
        pairs = np.where(spot[1:] < sizes[:, None], self.ranks(ids[:, :-1], ids[:, 1:]), _NONE)
        rows = np.arange(n)
        while len(rows):
            best = pairs[rows].argmin(axis=1)
            merged = pairs[rows, best]
            going = merged < _NONE
            rows, best, merged = rows[going], best[going], merged[going]
            take = np.minimum(spot + (spot > best[:, None]), width - 1)
            part = np.take_along_axis(ids[rows], take, axis=1)
            part[np.arange(len(rows)), best] = merged
            near = np.take_along_axis(pairs[rows], np.minimum(take[:, :-1], width - 2), axis=1)
            near[:, -1] = _NONE
            for left in (best - 1, best):
                at = np.flatnonzero((left >= 0) & (left < width - 1))
                a, b = part[at, left[at]], part[at, left[at] + 1]
                near[at, left[at]] = np.where(b >= 0, self.ranks(a, b), _NONE)
            ids[rows], pairs[rows] = part, near
        out, sizes = ids.astype("<u4").tobytes(), (ids >= 0).sum(axis=1)
        return [out[4 * width * i : 4 * (width * i + k)] for i, k in enumerate(sizes.tolist())]


def merge_long(word: bytes, rank: dict[bytes, int]) -> list[bytes]:
    """The same merges for one long word, from a heap of pairs, in n log n steps for n bytes."""
    n = len(word)
    part: list[bytes | None] = [word[i : i + 1] for i in range(n)]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, 2) for i in range(n - 1) if (r := rank.get(word[i : i + 2])) is not None]
    heapq.heapify(heap)

    def offer(i: int) -> None:
        if i >= 0 and after[i] < n and (r := rank.get(part[i] + part[after[i]])) is not None:
            heapq.heappush(heap, (r, i, len(part[i]) + len(part[after[i]])))

    while heap:
        _, i, size = heapq.heappop(heap)
        j = after[i]
        if part[i] is None or j >= n or len(part[i]) + len(part[j]) != size:
            continue
        part[i], part[j], after[i] = part[i] + part[j], None, after[j]
        if after[j] < n:
            before[after[j]] = i
        offer(before[i])
        offer(i)
    return [p for p in part if p is not None]


class WordIds(dict):
    """Words and their ids as little-endian unsigned 32-bit integers; long words are worked out anew each time."""

    def __init__(self, rank: dict[bytes, int]):
        super().__init__()
        self.rank, self.merges = rank, Merges(rank)

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet, those of similar length together."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = sorted((w for w in words if w not in self and len(w) <= LONG_WORD), key=len)
        for at in range(0, len(new), GROUP):
            group = new[at : at + GROUP]
            self.update(zip(group, self.merges.fold([w.encode("utf-8", "surrogatepass") for w in group]), strict=True))

    def __missing__(self, word: str) -> bytes:
        return b"".join(self.rank[p].to_bytes(4, "little") for p in merge_long(word.encode("utf-8", "surrogatepass"), self.rank))


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(ranks(path))


@lru_cache(maxsize=2)
def _pieces(path: str) -> list[bytes]:
    known = ranks(path)
    pieces = [b""] * (max(known.values()) + 1)
    for piece, rank in known.items():
        pieces[rank] = piece
    return pieces


def _encoded(texts: list[str | None], known: WordIds) -> list[bytes]:
    words = [split(t or "") for t in texts]
    known.learn(set().union(*words))
    return [b"".join(map(known.__getitem__, w)) for w in words]


def _decoded(ids: bytes, pieces: list[bytes]) -> bytes:
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, ranks_path: str, with_decoded: bool = False) -> DataFrame:
    """``doc_id`` and the text's token ids, as little-endian unsigned 32-bit integers in one binary value.

    Null texts count as empty; an empty text has no ids. ``with_decoded`` adds
    what ``decode`` gives for the ids, without another pass.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _word_ids(ranks_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                found = {"doc_id": part["doc_id"].to_numpy(), "ids": _encoded(part["text"].tolist(), known)}
                if with_decoded:
                    found["decoded"] = [_decoded(ids, _pieces(ranks_path)) for ids in found["ids"]]
                yield pd.DataFrame(found)

    schema = "doc_id long, ids binary" + ", decoded binary" * with_decoded
    return with_null_ids(docs.select(filled_id("doc_id"), "text").mapInPandas(run, schema), "doc_id")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with the UTF-8 bytes that its ``ids`` stand for, as column ``decoded``."""

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_decoded(ids, _pieces(ranks_path)) for ids in batch], dtype=object)

    return encoded.withColumn("decoded", run("ids"))


def bpe_round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the text decoded from them."""
    return encode(docs, ranks_path, with_decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
