"""Term counts and divergences against plain SQL over the same rows. All texts are made up for the tests."""

import random
from collections import Counter
from importlib import resources

import duckdb
import pytest
from pyspark.sql import functions as F

from chargeline.llm.source_divergence import source_divergence, term_counts

WORDS = ["the", "Über", "naïveté", "eightlet", "ninechars", "sixteen" + "x" * 9, "seventeen" + "y" * 8, "z" * 40, "日本語", "don't", "a1b2"]


def invented(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None, "é"])
        words = [*WORDS, *(f"{source}{'k' * k}" for k in range(1, 20))]
        rows.append((i, " ".join(rng.choices(words, k=rng.randrange(60))), lang, source))
    rows += [(None, None, "fr", "a"), (None, "", "fr", "b"), (None, None, "it", None), (3, "W" * 100000 + " the", "en", "a"), (3, "the the", "en", "a")]
    return rows


def by_sql(rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", rows)
    return con.execute(resources.files("chargeline.llm").joinpath("source_divergence.sql").read_text()).fetchall()


@pytest.mark.parametrize("size", [40, 900])
def test_divergence_equals_sql(spark, size):
    rows = invented(size, size)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({c: F.lit("clash") for c in ("term", "n", "docs", "block", "total")})
    assert sorted(map(tuple, source_divergence(docs).collect())) == sorted(by_sql(rows))


def test_terms_of_every_length_are_counted(spark):
    text = " ".join("q" * n for n in range(1, 70) for _ in range(n % 3 + 1))
    rows = spark.createDataFrame([(text.upper(), "en", "a"), ("q-Q1q", "en", "a"), ("q", "en", "b")], "text string, lang string, source string").coalesce(1)
    found = {(r["source"], r["term"]): (r["n"], r["docs"]) for r in term_counts(rows).collect()}
    want = Counter({"q" * n: n % 3 + 1 for n in range(1, 70)})
    assert found.pop(("b", "q")) == (1, 1)
    assert found.pop(("a", "q")) == (want.pop("q") + 3, 2)
    assert found == {("a", t): (n, 1) for t, n in want.items()}


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
