"""Quality classifier: boosted trees over statistics of a document's characters, words and lines.

Trees are grown on binned statistics by summing gradients into histograms, and
kept as flat arrays, so that a batch of documents walks a tree with a few numpy
look-ups per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeline.llm.labelled import held_out, training_rows
from chargeline.llm.words import Words, chunks, shingles

#: Labelled documents the trees are fitted on, at most.
TRAINING_ROWS = 20_000
TREES, DEPTH, RATE, BINS, L2 = 80, 4, 0.15, 64, 1.0
THRESHOLD = 0.5

_KINDS = ["upper", "lower", "digit", "blank", "line", "stop", "mark", "bar", "sign", "other"]
_KIND = np.full(256, _KINDS.index("other"), np.uint8)
for _b in range(128):
    _c = chr(_b)
    _KIND[_b] = _KINDS.index(
        "upper" if _c.isupper() else "lower" if _c.islower() else "digit" if _c.isdigit() else "line" if _c == "\n"
        else "blank" if _c.isspace() else "stop" if _c in ".,;:'\"()-" else "mark" if _c in "!?" else "bar" if _c == "|" else "sign"
    )


def _distinct(doc: np.ndarray, value: np.ndarray, docs: int) -> np.ndarray:
    """Number of different values of each document."""
    keys = np.sort((doc.astype(np.uint64) << np.uint64(52)) | (value >> np.uint64(12)))
    new = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    return np.bincount((new >> np.uint64(52)).astype(np.int64), minlength=docs)


def statistics(w: Words) -> np.ndarray:
    """One row of scale-free statistics for each text; zeros where a text has nothing to measure."""
    n = w.texts
    kind, size = _KIND[w.data], np.diff(w.offsets)
    shares = [np.add.reduceat((kind == k).astype(np.int64), w.offsets[:-1]) for k in range(len(_KINDS))]
    h, doc = w.hashes(), w.doc_of_words()
    count = np.bincount(doc, minlength=n)
    per_word = np.maximum(count, 1)
    length = (w.ends - w.starts).astype(float)
    mean = np.bincount(doc, length, n) / per_word
    spread = np.sqrt(np.maximum(np.bincount(doc, length**2, n) / per_word - mean**2, 0))
    same = (h[1:] == h[:-1]) & (doc[1:] == doc[:-1])
    runs_doc, _, runs = shingles(w, h)
    breaks = np.flatnonzero(w.data == 10)
    begins = np.r_[0, breaks[:-1] + 1]
    line_doc = np.searchsorted(w.offsets, begins, side="right") - 1
    line_sum = np.add.reduceat(np.r_[h, np.uint64(0)], np.minimum(np.searchsorted(w.starts, begins), len(h)))
    full = np.searchsorted(w.starts, breaks) > np.searchsorted(w.starts, begins)
    lines = np.maximum(np.bincount(line_doc[full], minlength=n), 1)
    letters = np.maximum(shares[0] + shares[1], 1)
    columns = [
        *(s / size for s in shares), shares[0] / letters, np.log1p(count), mean, spread,
        _distinct(doc, h, n) / per_word, np.bincount(doc[1:][same], minlength=n) / per_word,
        _distinct(runs_doc, runs, n) / np.maximum(np.bincount(runs_doc, minlength=n), 1),
        _distinct(line_doc[full], line_sum[full], n) / lines, np.log1p(count / lines),
    ]
    return np.column_stack(columns).astype(np.float32)


@dataclass
class Trees:
    """Complete binary trees in heap order: row t holds tree t, node i has children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boost ``trees`` trees for 0/1 labels; without rows or with one class the score is constant."""
    prior = (y.sum() + 0.5) / (len(y) + 1)
    model = Trees(
        np.zeros((trees, 2**depth - 1), np.int64), np.full((trees, 2**depth - 1), np.inf, np.float32),
        np.zeros((trees, 2**depth)), float(np.log(prior / (1 - prior))),
    )
    if not len(y) or y.min() == y.max():
        return model
    n, width = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(np.float32)
    codes = np.column_stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(width)])
    cells = np.arange(width) * BINS + codes
    total = np.full(n, model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend, node = p - y, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            at = (node[:, None] * (width * BINS) + cells).ravel()
            shape = (2**level, width, BINS)
            g, h = (np.bincount(at, np.repeat(v, width), np.prod(shape)).reshape(shape).cumsum(axis=2) for v in (slope, bend))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + L2) + (all_g - g) ** 2 / (all_h - h + L2) - all_g**2 / (all_h + L2)
            gain = np.where((h > 1) & (all_h - h > 1), gain, 0)[:, :, :-1].reshape(2**level, -1)
            best = gain.argmax(axis=1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            split = gain.max(axis=1) > 1e-6
            first = 2**level - 1
            model.feature[t, first : first + 2**level] = feature
            model.threshold[t, first : first + 2**level] = np.where(split, cuts[cut, feature], np.inf)
            node = 2 * node + (split[node] & (codes[np.arange(n), feature[node]] > cut[node]))
        g, h = np.bincount(node, slope, 2**depth), np.bincount(node, bend, 2**depth)
        model.leaf[t] = -RATE * g / (h + L2)
        total += model.leaf[t][node]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees on at most ``rows`` labelled documents; only their statistics reach the driver."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, y = batch["text"].tolist(), batch["y"].to_numpy()
            for a, b, w in chunks(texts):
                yield pd.DataFrame({"x": list(statistics(w)), "y": y[a:b]})

    found = training_rows(docs, labels, "quality", rows).mapInPandas(measure, "x array<float>, y int").toPandas()
    x = np.array(found["x"].tolist(), np.float32) if len(found) else np.zeros((0, 1), np.float32)
    return fit_trees(x, found["y"].to_numpy(float))


def quality_of(text: str, model: Trees) -> Column:
    """The quality score from 0 to 1 of a text column. Null and empty texts are scored from their all-zero statistics."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.score(statistics(w)) for _, _, w in chunks(texts.tolist())]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1: worth keeping)."""
    scored = docs.select("doc_id", quality_of("text", train_quality(docs, labels)).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
