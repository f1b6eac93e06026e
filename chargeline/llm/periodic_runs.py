"""Periodic runs: stretches of a text in which a few words come again and again.

A run is a stretch of consecutive words with smallest period q, at least four
periods and six words long, that no neighbouring word extends. Runs are found
through string synchronising sets, one for each scale t = 8, 16, 32, ...:

* A position is selected if the hash of the t words from it, or from t words
  further on, is the least of the t + 1 hashes in between. That depends on the
  next 2t words alone, so equal stretches select equal positions.
* Two successive selected positions with the same 2t words propose their
  distance as a period. A run with a period from t to 2t has such a pair among
  its first words.
* Words in a region with a period of t/4 or less hold too many equal hashes and
  are never selected at that scale. Such regions were found before: periods
  below 8 by comparing every word with the words just after it, others at the
  scales below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeline.llm.words import mixed, slices

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Periods below this are found by direct comparison; it is also the first scale.
FIRST_SCALE = 8
RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUN_LIST = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, end) of every stretch of true values."""
    padded = np.zeros(len(flags) + 2, np.int8)
    padded[1:-1] = flags
    edges = np.diff(padded)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _covered(n: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """True for each of n positions that lies in one of the ranges."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, first, 1)
    np.add.at(depth, end, -1)
    return np.cumsum(depth[:-1]) > 0


def _paired(h: np.ndarray, distance: int) -> np.ndarray:
    """Hashes of twice the length, from those of each position and of the one ``distance`` further on."""
    after = mixed(np.arange(len(h), dtype=np.uint64) + _STEP)
    after[: len(h) - distance] = h[distance:]
    return mixed(h * _STEP + after)


def _window_least(h: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values; windows end with the array."""
    rows = -(-(len(h) + width) // width)
    blocks = np.full(rows * width, _NEVER)
    blocks[: len(h)] = h
    blocks = blocks.reshape(rows, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[: len(h)], from_left[width - 1 : width - 1 + len(h)])


def _agreeing(codes: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, block: int) -> np.ndarray:
    """How many positions from ``at`` on, going by ``step``, equal those one period later."""
    count = np.zeros(len(at), np.int64)
    open_ = np.arange(len(at))
    while len(open_):
        x = (at[open_] + step * count[open_])[:, None] + step * np.arange(block)
        y = x + period[open_][:, None]
        inside = (x >= 0) & (y < len(codes))
        same = inside & (codes[np.where(inside, x, 0)] == codes[np.where(inside, y, 0)])
        whole = same.all(axis=1)
        count[open_] += np.where(whole, block, same.argmin(axis=1))
        open_ = open_[whole]
    return count


def _proposed(codes: np.ndarray, h: np.ndarray, scale: int, periodic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of the runs that equal contexts of one scale propose; ``h`` hashes ``scale`` words."""
    none = np.zeros(0, np.int64)
    key = np.where(periodic, _NEVER, h)
    least = _window_least(key, scale + 1)
    later = np.full(len(key), _NEVER)
    later[: len(key) - scale] = key[scale:]
    chosen = np.flatnonzero((least != _NEVER) & ((key == least) | (later == least)))
    context = _paired(h, scale)[chosen]
    order = np.argsort(context, kind="stable")
    place, context = chosen[order], context[order]
    distance = np.diff(place)
    pair = (context[1:] == context[:-1]) & (distance >= scale) & (distance < 2 * scale)
    at, period = place[:-1][pair], distance[pair]
    if not len(at):
        return none, none, none
    # Pairs of one run overlap: keep the first and the last of each chain.
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(period) != 0) | (np.diff(at) > 2 * scale)
    first, last, period = at[new[:-1]], at[new[1:]], period[new[:-1]]
    start = first - _agreeing(codes, first - 1, period, -1, scale)
    end = last + _agreeing(codes, last, period, 1, 4 * scale) + period
    return start, end, period


def find_runs(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of every run, by start and period.

    ``codes`` holds one number for each word. Text i stands at
    ``bounds[i]:bounds[i + 1] - 1``, followed by a number found nowhere else.
    """
    found = []

    def keep(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([start[long], end[long], period[long]]))

    for q in range(1, min(FIRST_SCALE, len(codes))):
        first, end = _stretches(codes[:-q] == codes[q:])
        keep(first, end + q, np.full(len(first), q))
    sizes, own, origin = np.diff(bounds), codes, np.arange(len(codes))
    h, scale = mixed(codes.astype(np.uint64) + _STEP), 1
    while True:
        long = sizes > LEAST_PERIODS * max(scale, FIRST_SCALE)
        if not long.any():
            break
        if not long.all():
            kept = np.repeat(long, sizes)
            sizes, own, origin, h = sizes[long], own[kept], origin[kept], h[kept]
        if scale >= FIRST_SCALE:
            start, end, period = np.concatenate(found, axis=1)
            at = np.minimum(np.searchsorted(origin, start), len(origin) - 1)
            dense = (period <= scale // 4) & (end - start >= scale) & (origin[at] == start)
            periodic = _covered(len(own), at[dense], at[dense] + (end - start)[dense] - scale + 1)
            start, end, period = _proposed(own, h, scale, periodic)
            keep(origin[start], origin[start] + end - start, period)
        h, scale = _paired(h, scale), 2 * scale
    start, end, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    # A run is also found with multiples of its smallest period.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _runs_of_texts(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, str]]:
    """(number of words, run bounds and periods, text without the repetitions) of each text."""
    # bytes.split() cuts at exactly the six ASCII white-space characters.
    words = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    flat = np.empty(bounds[-1], object)
    for w, at in zip(words, bounds):
        flat[at : at + len(w)] = w
    codes = pd.factorize(flat)[0].astype(np.int64)
    codes[bounds[1:] - 1] = -1 - np.arange(len(texts))
    start, end, period = find_runs(codes, bounds)
    repeated = _covered(len(codes), start + period, end)
    first = np.searchsorted(start, bounds)
    for i, w in enumerate(words):
        own = slice(first[i], first[i + 1])
        if own.start < own.stop:
            w = flat[bounds[i] : bounds[i + 1] - 1][~repeated[bounds[i] : bounds[i + 1] - 1]]
        runs = np.stack([start[own] - bounds[i], end[own] - start[own], period[own]])
        yield len(words[i]), runs, b" ".join(w).decode("utf-8", "surrogatepass")


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for first, end in slices(texts):
            counts, runs, collapsed = zip(*_runs_of_texts(texts[first:end]))
            fields = [pa.array(x) for x in np.concatenate(runs, axis=1)]
            offsets = np.concatenate([[0], np.cumsum([r.shape[1] for r in runs])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(_RUN_LIST.value_type)))
            ids = batch.column("doc_id").slice(first, end - first)
            yield pa.RecordBatch.from_arrays([ids, pa.array(counts, pa.int64()), lists, pa.array(collapsed, pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs and its text without the repetitions.

    Words are separated by ASCII white space and numbered from 0. ``collapsed``
    leaves out each word that some run holds after its first period, and joins
    the others by one space. A null text has no words. Rows come back one for
    one, repeated and null ids included.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_batches, RUNS)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; the first of equal ones; null if there is none."""
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    return F.aggregate(runs, none, lambda best, r: F.when(more(best, r), r).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest run and digests of all runs and of the collapsed text, per document."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    best = F.col("best")
    return periodic_runs(docs).withColumn("best", strongest_run(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.encode(F.array_join(F.transform("runs", line), ""), "utf-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "utf-8"), 256).alias("collapsed_sha256"),
    )
