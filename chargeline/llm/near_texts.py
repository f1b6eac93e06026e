"""Near-duplicate documents by consistent weighted sampling.

Documents are weighted sets of five-word shingles: occurrences times the mean
inverse document frequency of the words, taken over the whole corpus in hashed
word buckets. Improved consistent weighted sampling draws samples that two
documents share with a probability equal to their weighted Jaccard similarity;
documents that share a band of samples are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.llm.components import LocalSets, connected_components
from chargeline.llm.tables import filled_id, stored, with_null_ids
from chargeline.llm.words import Words, chunks, mixed, shingles

SIMILARITY = 0.8
#: Two documents of similarity s share a band with probability 1 - (1 - s^ROWS)^BANDS: 0.999 at 0.8.
BANDS, ROWS = 10, 3
WORD_BITS = 16
#: Documents of one group that a task compares with as many others at a time.
BLOCK = 256
ROWS_PER_TASK_GROUP = 1000

_LOG = -np.log((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)
_SEEDS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def word_weights(docs: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency (1 to 2) of every hashed word bucket, over all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, texts = np.zeros(1 << WORD_BITS, np.int64), 0
        for batch in batches:
            for a, b, w in chunks(batch["text"].tolist()):
                keys = np.unique(w.doc_of_words() << WORD_BITS | (w.hashes() >> np.uint64(64 - WORD_BITS)).astype(np.int64))
                total += np.bincount(keys & ((1 << WORD_BITS) - 1), minlength=len(total))
                texts += b - a
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"word": np.append(seen, -1), "docs": np.append(total[seen], texts)})

    counts = docs.select("text").mapInPandas(count, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs")).toPandas()
    n = counts.loc[counts["word"] == -1, "docs"].sum()
    frequency = np.zeros(1 << WORD_BITS)
    words = counts[counts["word"] >= 0]
    frequency[words["word"]] = words["docs"]
    return (1 + np.log((n + 1) / (frequency + 1)) / np.log(n + 2)).astype(np.float32)


def weighted_shingles(w: Words, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, occurrences, weight of one occurrence) of the different shingles of each text, ordered by text."""
    h = w.hashes()
    doc, first, value = shingles(w, h)
    total = np.append(0, np.cumsum(weights[(h >> np.uint64(64 - WORD_BITS)).astype(np.int64)], dtype=np.float64))
    last = np.minimum(first + 5, w.bounds[doc + 1])
    weight = (total[last] - total[first]) / np.maximum(last - first, 1)
    key = (doc.astype(np.uint64) << np.uint64(52)) | (value >> np.uint64(12))
    order = np.argsort(key)
    key = key[order]
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    times = np.diff(np.append(new, len(key)))
    return doc[order][new], key[new] & np.uint64((1 << 52) - 1), times, np.round(weight[order][new], 3)


def samples(shingle: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of consistent weighted samples for every seed, one column for each set that begins at ``starts``.

    A sample is known by its smallest hash value, which depends only on the
    chosen shingle and its quantised weight.
    """
    out = np.empty((len(_SEEDS), len(starts)), np.float32)
    log_weight = np.log(weight).astype(np.float32)
    for k, seed in enumerate(_SEEDS):
        h = shingle * seed
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        u = h.view(np.uint16).reshape(-1, 4)
        rate = _LOG[u[:, 0]] + _LOG[u[:, 1]]
        shift = ((h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.float32) / np.float32(1 << 16)
        step = np.floor(log_weight / rate + shift)
        out[k] = np.minimum.reduceat(np.log(_LOG[u[:, 2]] + _LOG[u[:, 3]]) - rate * (step - shift + 1), starts)
    return out


def band_keys(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, a digest of the text and the keys of its bands; texts without words have none."""

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, digests = batch["doc_id"].to_numpy(), batch["digest"].to_numpy()
            for a, b, w in chunks(batch["text"].tolist()):
                doc, shingle, times, weight = weighted_shingles(w, weights)
                have, starts = np.unique(doc, return_index=True)
                keys = np.empty((b - a), object)
                keys[:] = [[]] * (b - a)
                if len(have):
                    drawn = samples(shingle, times * weight, starts).view(np.uint32).astype(np.uint64).reshape(BANDS, ROWS, -1)
                    key = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(have), axis=1)
                    for r in range(ROWS):
                        key = mixed(key * np.uint64(31) + drawn[:, r])
                    for d, row in zip(have, np.ascontiguousarray(key.T).view(np.int64), strict=True):
                        keys[d] = row
                yield pd.DataFrame({"doc_id": ids[a:b], "digest": digests[a:b], "bands": keys})

    texts = docs.select(filled_id("doc_id"), F.md5(F.coalesce("text", F.lit(""))).alias("digest"), "text")
    return with_null_ids(texts.mapInPandas(draw, "doc_id long, digest string, bands array<long>"), "doc_id")


def _linked(texts: list[str], groups: np.ndarray, weights: np.ndarray, similarity: float) -> np.ndarray:
    """For each row the first row that it is linked to, directly or not, within its group; rows come ordered by group."""
    keys, sizes, totals = [], [], []
    for a, b, w in chunks(texts):
        doc, shingle, times, weight = weighted_shingles(w, weights)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        each, doc = np.repeat(weight, times), np.repeat(doc, times)
        key = mixed(np.repeat(shingle, times) + (nth.astype(np.uint64) << np.uint64(52)))
        cuts = np.searchsorted(doc, np.arange(1, b - a))
        keys += np.split(key, cuts)
        sizes += np.split(each, cuts)
        totals.append(np.bincount(doc, each, b - a))
    total, sets = np.concatenate(totals), LocalSets(len(texts))
    edges = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True])
    for a, b in zip(edges, edges[1:], strict=False):
        if b - a < 2:
            continue
        found, at = np.unique(np.concatenate(keys[a:b]), return_inverse=True)
        row = np.repeat(np.arange(b - a), [len(k) for k in keys[a:b]])
        common = np.bincount(at) > 1
        weight = np.zeros(len(found))
        weight[at] = np.concatenate(sizes[a:b])
        column = np.cumsum(common) - 1
        row, at = row[common[at]], column[at[common[at]]]
        weight, shared = weight[common], np.zeros((b - a, b - a))
        order = np.argsort(at, kind="stable")
        row, at = row[order], at[order]
        for c in range(0, len(weight), 4096):
            part = slice(*np.searchsorted(at, [c, c + 4096]))
            has = np.zeros((b - a, min(4096, len(weight) - c)), np.float32)
            has[row[part], at[part] - c] = 1
            shared += (has * weight[c : c + 4096].astype(np.float32)) @ has.T
        i, j = np.nonzero(np.triu(shared >= similarity * (total[a:b, None] + total[None, a:b] - shared) - 1e-6, 1))
        sets.link(i + a, j + a)
    return sets.label


def similar_links(docs: DataFrame, banded: DataFrame, weights: np.ndarray, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) that connect all documents of at least ``similarity`` that share a band.

    Groups of documents with a common band are cut into blocks, and every pair
    of blocks is compared in one task, so a large group is spread over many
    tasks. A task returns at most one link for each of its documents.
    """
    rows = banded.select("doc_id", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("least"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
    # Groups of the same documents, found by several bands, are compared once.
    groups = stored(sizes.where("n > 1").groupBy("n", "least", "who").agg(F.min("band").alias("band")).select("band", "n"), "bands")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    members = (
        rows.join(groups, "band")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", other)
        .select("doc_id", F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("group"))
    )
    total = groups.agg(F.sum(F.col("n") * blocks)).first()[0] or 0
    bins = 1 + total // ROWS_PER_TASK_GROUP

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["group", "doc_id"])
        ids = part["doc_id"].to_numpy()
        first = _linked(part["text"].tolist(), part["group"].to_numpy(), weights, similarity)
        linked = first != np.arange(len(first))
        return pd.DataFrame({"a": ids[linked], "b": ids[first[linked]]})

    texts = docs.select("doc_id", "text")
    return members.join(texts, "doc_id").groupBy(F.pmod("group", F.lit(bins)).alias("bin")).applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per document: doc_id, class_id (the smallest doc_id of its near-duplicates) and kept (it is that one).

    Equal texts are always in one class, also empty ones; null counts as empty.
    Texts of fewer than five words are one shingle. ``doc_id`` should be
    unique. Rows that repeat one or have none go by the smallest id among all rows
    of the same text; if there is none, their class is null.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    weights = word_weights(docs)
    banded = stored(band_keys(docs, weights), "band-keys")
    copies = banded.groupBy("digest").agg(F.min("doc_id").alias("first"))
    members = stored(banded.select("doc_id", "digest").join(copies, "digest").select("doc_id", "first"), "copies")
    different = members.where("doc_id = first").select("doc_id").distinct()
    links = similar_links(docs, banded.join(different, "doc_id"), weights, similarity)
    classes = connected_components(links).select(F.col("id").alias("first"), F.col("component"))
    return members.join(classes, "first", "left").select(
        "doc_id", F.coalesce("component", "first").alias("class_id"),
    ).withColumn("kept", F.col("doc_id") == F.col("class_id"))
