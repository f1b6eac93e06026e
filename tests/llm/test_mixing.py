"""Source mixing: targets against step-by-step sharing, and the words taken. All texts are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chargeline.llm.mixing import mixed_sources, source_targets


def shared_step_by_step(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        left = share * sum(sizes.values()) - sum(target.values())
        offer = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if offer[s] > most * sizes[s]}
        target |= {s: most * sizes[s] for s in above} if above else offer
        open_ = open_ - above if above else set()
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_step_by_step_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, 10, 500, 500, 20000]) for s in [None, "", *(f"s{i}" for i in range(rng.randrange(1, 15)))]}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    want = shared_step_by_step(sizes, (3, 1, 2), 1.5, 2)
    assert {r["source"]: r["target"] for r in found} == pytest.approx(want)


def corpus(spark, n=4000):
    rng = random.Random(3)
    rows = [(i, "word " * int(rng.paretovariate(1.2) * 10), "big" if i % 3 else f"s{i % 7}") for i in range(n)]
    rows += [(None, None, None), (None, "a b", None), (5, "c " * 30, None), (5, "c " * 30, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({c: F.lit("clash") for c in ("size", "rank", "range", "row", "u", "of")})


def test_words_taken_come_near_the_targets(spark):
    docs = corpus(spark)
    rows = mixed_sources(docs).collect()
    assert len(rows) == docs.count()
    taken, target = Counter(), {}
    for r in rows:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    for source in target.keys() - {None}:
        assert taken[source] == pytest.approx(target[source], rel=0.01)
    assert sorted(map(str, rows)) == sorted(map(str, mixed_sources(docs.repartition(5)).collect()))
    assert sorted(map(str, rows)) != sorted(map(str, mixed_sources(docs, seed=1).collect()))


def test_preferred_documents_are_taken_more_often(spark):
    docs = spark.createDataFrame([(i, f"word {i}", "s") for i in range(4000)], "doc_id long, text string, source string")
    even = F.col("doc_id") % 2 == 0
    rows = mixed_sources(docs, total_share=0.5, preference=F.when(even, 9.0).otherwise(1.0)).groupBy(even.alias("even")).agg(F.sum("taken").alias("n")).collect()
    n = {r["even"]: r["n"] for r in rows}
    assert n[True] + n[False] == 4000
    # Odds that are nine times as high put three quarters of the half-size sample on one side.
    assert n[True] == pytest.approx(3000, rel=0.05)


def test_empty_tables_and_texts(spark):
    schema = "doc_id long, text string, source string"
    assert mixed_sources(spark.createDataFrame([], schema)).count() == 0
    rows = mixed_sources(spark.createDataFrame([(1, None, "a"), (2, "", None)], schema)).collect()
    assert [(r["size"], r["target"], r["taken"]) for r in rows] == [(0, 0.0, 0)] * 2
