"""Packing tokenized documents into training sequences by fitted length patterns.

Documents become pieces of at most ``capacity`` tokens. The histogram of piece
lengths (at most ``capacity`` numbers, whatever the corpus size) is fitted by
non-negative least squares over patterns of a few lengths that fill a sequence;
the repeat counts are rounded down, patterns are filled with real lengths, and
what a pattern size leaves over is packed longest first. The plan is a short list of runs, "this
combination of lengths, n times", which tasks then apply to the pieces by their
rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.llm.tables import filled_id, stored, with_null_ids
from chargeline.llm.tokens import fast_encoder

CAPACITY = 2048
SEPARATOR = 0
BINS = 64
MAX_PARTS = 4
ROWS_PER_SLOT = 100_000

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
])


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The tokens of each document, a separator token after them, in pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes the remainder. Null
    texts count as empty. ``ids`` holds little-endian unsigned 32-bit token ids.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = fast_encoder(ranks_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                part = batch.iloc[at : at + 256]
                for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                    ids = encoder.encode_ordinary(text or "")
                    ids.append(SEPARATOR)
                    raw, n = np.array(ids, "<u4").tobytes(), len(ids)
                    edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    rows += [(doc_id, k, a, b - a, raw[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
                yield pd.DataFrame(rows, columns=PIECES.names)

    return with_null_ids(docs.select(filled_id("doc_id"), "text").mapInPandas(cut, PIECES), "doc_id")


@lru_cache(maxsize=4)
def patterns(bins: int = BINS, parts: int = MAX_PARTS) -> list[tuple[int, ...]]:
    """All ways to fill ``bins`` units with at most ``parts`` whole numbers, largest first."""

    def split(rest: int, most: int, left: int) -> Iterator[tuple[int, ...]]:
        if rest == 0:
            yield ()
        elif left:
            for x in range(min(rest, most), (rest - 1) // left, -1):
                for tail in split(rest - x, x, left - 1):
                    yield (x, *tail)

    return list(split(bins, bins, parts))


def nnls(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least squares with non-negative coefficients, by the active-set method."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(gradient.argmax())
        if gradient[best] <= 1e-9 * max(1.0, b.sum()):
            break
        active[best] = True
        while True:
            s = np.zeros_like(x)
            s[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            bad = active & (s <= 0)
            if not bad.any():
                x = s
                break
            step = (x[bad] / np.maximum(x[bad] - s[bad], 1e-300)).min()
            x = np.where(active, x + step * (s - x), 0)
            dropped = active & (x <= 1e-12)
            active &= ~(dropped if dropped.any() else bad)
            x[~active] = 0
    return x


def plan_runs(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Runs (repeats, lengths) that use every piece of a length histogram once.

    Each run exhausts a length or a pattern, so their number is bounded by
    lengths plus patterns.
    """
    left = {int(k): int(v) for k, v in counts.items() if v}
    lengths = sorted(left)
    width = capacity / BINS
    histogram = np.zeros(BINS)
    for length, n in left.items():
        histogram[int(np.ceil(length / width)) - 1] += n
    ways = patterns()
    matrix = np.zeros((BINS, len(ways)))
    for j, way in enumerate(ways):
        for x in way:
            matrix[x - 1, j] += 1
    repeats = np.floor(nnls(matrix, histogram)).astype(np.int64)
    runs: list[tuple[int, list[int]]] = []

    def longest(most: int, used: Counter) -> int | None:
        at = bisect_right(lengths, most) - 1
        while at >= 0 and left[lengths[at]] <= used[lengths[at]]:
            at -= 1
        return lengths[at] if at >= 0 else None

    def place(wanted: tuple[int, ...], most: int | None) -> int:
        """Fill one combination, larger wishes first, and repeat it as often as the pieces allow."""
        free, used = capacity, Counter()
        for k, x in enumerate(wanted):
            last = k == len(wanted) - 1
            length = longest(free if last else min(free, int(x * width)), used)
            if length is None or not last and length <= (x - 1) * width:
                return 0
            used[length] += 1
            free -= length
        while (length := longest(free, used)) is not None:
            used[length] += 1
            free -= length
        times = min(left[x] // n for x, n in used.items())
        times = times if most is None else min(times, most)
        for x, n in used.items():
            left[x] -= n * times
            if not left[x]:
                lengths.remove(x)
        runs.append((times, sorted(used.elements(), reverse=True)))
        return times

    for largest in range(BINS, 0, -1):
        for j in sorted((j for j in np.flatnonzero(repeats) if ways[j][0] == largest), key=lambda j: ways[j], reverse=True):
            rest = int(repeats[j])
            while rest and (done := place(ways[j], rest)):
                rest -= done
        while lengths and lengths[-1] > (largest - 1) * width:  # residuals, while short pieces can still fill them up
            place((BINS,), None)
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset``; other columns stay as they are.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``). It is read
    three times, so pass a stored table. Sequences are filled from offset 0
    without gaps. An empty input gives an empty result.
    """
    total = pieces.count()
    slots = 1 + total // ROWS_PER_SLOT
    keyed = pieces.withColumn("_slot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slots)))
    sizes = keyed.groupBy("length", "_slot").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}

    keys, sequences, offsets, done, sequence = [], [], [], Counter(), 0
    for times, lengths in plan_runs(counts, capacity):
        at = 0
        for x in lengths:
            keys.append((x << 50) + done[x])
            sequences.append(sequence)
            offsets.append(at)
            done[x] += times
            at += x
        sequence += times
    order = np.argsort(np.array(keys, np.int64))
    keys, sequences, offsets = (np.array(v, np.int64)[order] for v in (keys, sequences, offsets))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy(np.int64) << 50) + rank.to_numpy(np.int64)
        run = np.searchsorted(keys, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + key - keys[run], "offset": offsets[run]})

    before = Window.partitionBy("length").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_slot", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = keyed.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_slot").orderBy("doc_id", "piece")) - 1)
    placed = ranked.join(sizes, ["length", "_slot"]).withColumn("_at", place("length", F.col("_rank") + F.col("_before")))
    return placed.select(*[F.col(c) for c in pieces.columns], "_at.sequence_id", "_at.offset")


def packed_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Every piece of every document with its place in the sequences and a CRC-32 of its ids."""
    pieces = token_pieces(docs, ranks_path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "token-pieces"))


def sequences(pieces: DataFrame) -> DataFrame:
    """The token ids of each packed sequence, from pieces that still carry ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.unhex(F.array_join(F.transform("parts", lambda p: p["ids"]), "")).alias("ids")
    )
