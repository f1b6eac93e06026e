"""Toxicity classifier that does not react to the mention of a group by itself.

A logistic regression over the presence of words and word beginnings that occur
mostly in toxic documents. Labelled documents that mention an identity term are
repeated with the term swapped for others, and differences between the scores
of the two versions are penalised, so the terms themselves carry no evidence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeline.llm.labelled import held_out, training_rows
from chargeline.llm.tables import stored
from chargeline.llm.words import HashIndex, Words, chunks, hash_of

#: Labelled documents the model is fitted on, and terms it may know, at most.
TRAINING_ROWS = 20_000
VOCABULARY = 4096
#: A term must occur in so many toxic documents of the sample.
LEAST_TOXIC = 4
THRESHOLD = 0.7
PREFIXES = (None, 4, 5)
#: Words that name groups of people, by language and form; any of one line may stand for another of it.
IDENTITY_FORMS = tuple(line.split() for line in (
    "asian atheist black buddhist catholic christian deaf disabled female gay hindu immigrant jewish latino lesbian male muslim refugee "
    "transgender white woman",
    "asians atheists blacks buddhists catholics christians gays hindus immigrants jews latinos lesbians men muslims refugees whites women",
    "asiate atheistin buddhistin christ einwanderin frau jude katholik lesbe mann moslem schwuler türke",
    "asiaten atheisten buddhisten christen einwanderer flüchtlinge frauen juden katholiken lesben männer muslime schwule türken",
    "asiatique athée bouddhiste catholique chrétien femme homosexuel immigré juif lesbienne musulman noir réfugié",
    "asiatiques athées bouddhistes catholiques chrétiens femmes homosexuels immigrés juifs lesbiennes musulmans noirs réfugiés",
    "asiático ateo budista católico cristiano gitano homosexual inmigrante judío lesbiana mujer musulmán negro refugiado",
    "asiáticos ateos budistas católicos cristianos gitanos homosexuales inmigrantes judíos lesbianas mujeres musulmanes negros refugiados",
))
IDENTITY_TERMS = {term: (form, i) for form in IDENTITY_FORMS for i, term in enumerate(form)}
SWAPS = 3
PENALTY = 10.0
_TERM = re.compile(r"\b(" + "|".join(IDENTITY_TERMS) + r")\b", re.IGNORECASE)


def swapped(text: str, step: int) -> str:
    """``text`` with every identity term replaced by the one ``step`` places on among those of its language and form."""
    def other(m: re.Match) -> str:
        form, i = IDENTITY_TERMS[m[1].lower()]
        return form[(i + step) % len(form)]

    return _TERM.sub(other, text)


def _terms(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, term hash) of all words and word beginnings, each once for a text."""
    doc = np.tile(w.doc_of_words(), len(PREFIXES))
    h = np.concatenate([w.hashes(p) for p in PREFIXES])
    order = np.lexsort((h, doc))
    doc, h = doc[order], h[order]
    new = np.r_[True, (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])] if len(h) else np.zeros(0, bool)
    return doc[new], h[new]


@dataclass
class ToxicTerms:
    """Weights by term hash, and the score of a document without any known term."""

    keys: np.ndarray
    weights: np.ndarray
    start: float

    def __post_init__(self):
        self.index = HashIndex(self.keys)

    def matches(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """(text, term) pairs of the known terms in each text, each once."""
        doc, pairs = w.doc_of_words(), []
        for p in PREFIXES:
            at, term = self.index.find(w.hashes(p))
            pairs.append(doc[at] * len(self.keys) + term)
        pairs = np.unique(np.concatenate(pairs))
        return pairs // max(1, len(self.keys)), pairs % max(1, len(self.keys))

    def score(self, w: Words) -> np.ndarray:
        doc, term = self.matches(w)
        return 1 / (1 + np.exp(-self.start - np.bincount(doc, self.weights[term], w.texts)))


def toxic_terms(rows: DataFrame, size: int = VOCABULARY) -> np.ndarray:
    """Hashes of the terms that are far more frequent in toxic than in other labelled documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, y = batch["text"].tolist(), batch["y"].to_numpy()
            for a, b, w in chunks(texts):
                doc, h = _terms(w)
                keys, at = np.unique(h, return_inverse=True)
                toxic = np.bincount(at, y[a:b][doc], len(keys)).astype(np.int64)
                yield pd.DataFrame({"term": keys.view(np.int64), "toxic": toxic, "docs": np.bincount(at, minlength=len(keys))})

    share = rows.agg(F.avg("y")).first()[0] or 0.0
    ratio = F.log((F.col("toxic") + 0.5) / (F.col("docs") - F.col("toxic") + 0.5) * F.lit((1 - share + 1e-9) / (share + 1e-9)))
    best = (
        rows.mapInPandas(count, "term long, toxic long, docs long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
        .where((F.col("toxic") >= LEAST_TOXIC) & (ratio > 2))
        .orderBy((F.col("toxic") * ratio).desc(), "term").limit(size)
    )
    return np.array([r["term"] for r in best.select("term").collect()], np.int64).view(np.uint64)


def fit_weights(
    y: np.ndarray, matches: tuple[np.ndarray, np.ndarray], changes: tuple[np.ndarray, np.ndarray, np.ndarray], terms: int,
    penalty: float = PENALTY, l2: float = 2e-5, steps: int = 600,
) -> tuple[np.ndarray, float]:
    """Weights and start value that explain ``y`` by gradient steps.

    ``matches`` holds (document, term) pairs; ``changes`` holds (swap, term,
    +1 or -1): how a swap of identity terms changes a document's terms. The
    squared score change of every swap is added to the loss ``penalty`` times.
    """
    doc, term = matches
    swap, changed, sign = changes
    swaps = int(swap.max()) + 1 if len(swap) else 0
    w, mean, spread = np.zeros(terms + 1), np.zeros(terms + 1), np.zeros(terms + 1)
    w[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    for step in range(1, steps + 1 if len(y) else 1):
        p = 1 / (1 + np.exp(-w[-1] - np.bincount(doc, w[term], len(y))))
        slope = np.append(np.bincount(term, (p - y)[doc], terms), (p - y).sum()) / len(y)
        slope[:-1] += l2 * w[:-1]
        if swaps:
            change = np.bincount(swap, w[changed] * sign, swaps)
            slope[:-1] += 2 * penalty * np.bincount(changed, change[swap] * sign, terms) / swaps
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicTerms:
    """Fit the model on at most ``rows`` labelled documents; only known terms of them reach the driver.

    Without labelled rows every document gets the same score.
    """
    sample = stored(training_rows(docs, labels, "toxic", rows), "toxicity-sample")
    identity = np.array([hash_of(t, p) for t in IDENTITY_TERMS for p in PREFIXES], np.uint64)
    keys = np.unique(np.concatenate([toxic_terms(sample), identity]))
    blank = ToxicTerms(keys, np.zeros(len(keys)), 0.0)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, y = batch["text"].tolist(), batch["y"].tolist()
            versions = [(t, k, 0) for k, t in enumerate(texts)]
            versions += [(swapped(t, s), k, s) for k, t in enumerate(texts) if _TERM.search(t) for s in range(1, SWAPS + 1)]
            found: dict[int, dict[int, list[int]]] = {k: {} for k in range(len(texts))}
            for a, b, w in chunks([v[0] for v in versions]):
                doc, term = blank.matches(w)
                for i, part in enumerate(np.split(term, np.searchsorted(doc, np.arange(1, b - a)))):
                    _, k, s = versions[a + i]
                    found[k][s] = part.tolist()
            yield pd.DataFrame({"y": y, "terms": [found[k][0] for k in found], "swaps": [[v for s, v in found[k].items() if s] for k in found]})

    found = sample.mapInPandas(match, "y int, terms array<int>, swaps array<array<int>>").collect()
    pairs = [(i, t) for i, r in enumerate(found) for t in r["terms"]]
    changes, swap = [], 0
    for r in found:
        for other in r["swaps"]:
            gone, come = set(r["terms"]) - set(other), set(other) - set(r["terms"])
            changes += [(swap, t, -1) for t in gone] + [(swap, t, 1) for t in come]
            swap += 1
    matches = np.array(pairs, np.int64).reshape(-1, 2).T
    changes = np.array(changes, np.int64).reshape(-1, 3).T
    weights, start = fit_weights(np.array([r["y"] for r in found], float), tuple(matches), tuple(changes), len(keys))
    return ToxicTerms(keys, weights, start)


def toxicity_of(text: str, model: ToxicTerms) -> Column:
    """The toxicity score from 0 to 1 of a text column. Null and empty texts score as texts without any known term."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.score(w) for _, _, w in chunks(texts.tolist())]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1: toxic)."""
    scored = docs.select("doc_id", toxicity_of("text", train_toxicity(docs, labels)).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
