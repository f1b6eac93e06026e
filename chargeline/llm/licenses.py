"""License scans: wording templates compiled to automata over word hashes.

A template is plain wording with three kinds of mark-up. Words between
``<<optional>>`` and ``<</optional>>`` may be missing; ``<<any 1-3>>`` stands
for one to three words of any kind, and ``one|other`` for either word. Everything else must appear word for word,
with straight or typographic quotes and dashes. The folder ``license_texts``
holds the wording of whole licenses, list numbers optional.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.llm.tables import filled_id, with_null_ids
from chargeline.llm.words import HashIndex, chunks, words_of

#: License names, reported wherever their words stand one after the other.
NAMES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: Notices that put a work under a license.
NOTICES = [
    ("mit-notice", "<<optional>>released<</optional>> <<optional>>licensed<</optional>> under <<optional>>the terms of<</optional>> the mit license"),
    ("apache-2.0-notice", "licensed under the apache license version 2 0 <<optional>>the license<</optional>>"),
    ("gpl-notice", "licensed under <<optional>>the terms of<</optional>> the gnu <<optional>>lesser<</optional>> general public license version <<any 1-1>>"),
    ("cc-by-nc-notice", "licensed under <<optional>>a creative commons<</optional>> <<optional>>cc<</optional>> by nc <<any 1-2>>"),
]

MATCHES = "n_words long, matches array<struct<label: string, start: long, end: long>>"
#: Licenses whose whole mandatory wording must stand in a text.
TEXTS = ["mit-text", "isc-text", "bsd-text", "apache-2.0-text", "mpl-2.0-text", "gpl-2-text", "gpl-3-text", "lgpl-2.1-text", "lgpl-3-text"]
_PART = re.compile(r"<<(/?optional|any (\d+)-(\d+))>>|((?:(?!<<)\S)+)")
#: Count as words if they stand alone, as a quote after a full stop does; they may stand where a template has punctuation.
MARKS = "“”‘’–—•·"
_CHOICE = re.compile(r"[a-z0-9]+(?:\|[a-z0-9]+)+")
_WORD = re.compile(r"[a-z0-9\x80-\U0010ffff]+")


@dataclass
class Automaton:
    """State i reads a word of ``token[i]`` and goes on by as many states as stand there; None reads any word and goes on by one.

    ``skips[i]`` lists states reached without a word.
    """

    label: str
    token: list[dict[int, int] | None] = field(default_factory=list)
    skips: dict[int, list[int]] = field(default_factory=dict)

    def reach(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.skips.get(todo.pop(), []):
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return seen

    def first_words(self) -> set[int]:
        return {w for s in self.reach({0}) if s < len(self.token) for w in self.token[s] or ()}

    def match(self, words: np.ndarray, start: int, end: int) -> int | None:
        """The end of the longest accepted run of words from ``start`` on, or None."""
        states, found = self.reach({0}), None
        for at in range(start, end + 1):
            if len(self.token) in states:
                found = at
            if at == end or not states:
                break
            word = int(words[at])
            steps = [(s, self.token[s]) for s in states if s < len(self.token)]
            states = self.reach({s + (1 if t is None else t[word]) for s, t in steps if t is None or word in t})
        return found


def _spellings(part: str) -> list[dict[str, int]]:
    """For each word of a piece without spaces, the words that may stand there and how many of the piece they make up."""
    part = part.lower()
    if _CHOICE.fullmatch(part):
        return [dict.fromkeys(part.split("|"), 1)]
    words = _WORD.findall(part)
    found = [{w: 1} for w in words]
    curly = re.sub(r"(?<![a-z0-9])'", "‘", re.sub(r'(?<![a-z0-9])"', "“", part)).replace('"', "”").replace("'", "’")
    for other in (curly, curly.replace("“", "‘").replace("”", "’"), part.replace("--", "—"), part.replace("-", "")):
        others = _WORD.findall(other)
        if len(others) == len(words):
            for have, w in zip(found, others, strict=True):
                have[w] = 1
        elif words and len(others) == 1:
            found[0][others[0]] = len(words)
    return found


def compile_template(label: str, template: str) -> Automaton:
    """Turn a template into an automaton. Templates must begin with fixed or optional words."""
    a, opened = Automaton(label), []
    tokens: list[dict[str, int] | None] = []
    for m in _PART.finditer(template):
        tag, least, most, part = m.groups()
        if part:
            tokens += _spellings(part)
            if not part[-1].isalnum():
                a.skips.setdefault(len(tokens), []).append(len(tokens) + 1)
                tokens.append(dict.fromkeys(MARKS, 1))
        elif tag == "optional":
            opened.append(len(tokens))
        elif tag == "/optional":
            a.skips.setdefault(opened.pop(), []).append(len(tokens))
        else:
            begin = len(tokens)
            tokens += [None] * int(most)
            for s in range(begin + int(least), len(tokens)):
                a.skips.setdefault(s, []).append(len(tokens))
    words = sorted({w for t in tokens for w in t or ()})
    hashes = dict(zip(words, words_of([" ".join(words)]).hashes().tolist(), strict=True))
    a.token = [None if t is None else {hashes[w]: n for w, n in t.items()} for t in tokens]
    return a


def license_texts() -> list[tuple[str, str]]:
    """The templates of whole licenses."""
    folder = resources.files("chargeline.llm") / "license_texts"
    return [(label, (folder / f"{label}.txt").read_text("utf-8")) for label in TEXTS]


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id`` with its number of words and every place where a template's wording stands.

    Places are half-open word ranges, the longest for each template and start.
    Null and empty texts have no words and no matches.
    """
    wanted = NAMES + NOTICES + license_texts() if templates is None else templates

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automata = [compile_template(*t) for t in wanted]
        begins = sorted({w for a in automata for w in a.first_words()})
        index = HashIndex(np.array(begins, np.uint64))
        by_word = [[a for a in automata if w in a.first_words()] for w in begins]
        for batch in batches:
            counts, found = [], []
            for a, b, w in chunks(batch["text"].tolist()):
                h, rows = w.hashes(), [[] for _ in range(a, b)]
                at, word = index.find(h)
                doc = np.searchsorted(w.bounds, at, side="right") - 1
                for p, k, d in zip(at.tolist(), word.tolist(), doc.tolist(), strict=True):
                    for automaton in by_word[k]:
                        end = automaton.match(h, p, int(w.bounds[d + 1]))
                        if end is not None:
                            first = int(w.bounds[d])
                            rows[d].append({"label": automaton.label, "start": p - first, "end": end - first})
                counts.append(np.diff(w.bounds))
                found += rows
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": np.concatenate(counts) if counts else [], "matches": found})

    return with_null_ids(docs.select(filled_id("doc_id"), "text").mapInPandas(scan, f"doc_id long, {MATCHES}"), "doc_id")


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: counts and places of license names, all labels, and a score.

    The score is 1 where a whole notice or license text stands, 0.5 where only a
    license is named, else 0.
    """
    names = [label for label, _ in NAMES]
    base = F.filter("matches", lambda m: m["label"].isin(names))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return scan_licenses(docs).withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform("base", lambda m: m["start"])).alias("last_word"),
        labels("base").alias("base_labels"), labels("matches").alias("labels"),
        F.when(F.size("matches") > F.size("base"), 1.0).when(F.size("base") > 0, 0.5).otherwise(0.0).alias("score"),
    )
