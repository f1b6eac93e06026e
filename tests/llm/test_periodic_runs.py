"""Periodic runs against a search of all periods, word by word. All texts are made up for the tests."""

import hashlib
import random
from fractions import Fraction

from chargeline.llm.periodic_runs import periodic_runs, run_report
from chargeline.llm.words import slices

ODD = [None, "", " \t\n", "one", "a " * 6, "a " * 5, "a b " * 3 + "a b", "x y " * 9, "Über über " * 20, "a" * 9000, "ab " * 60000, "a " * 6]


def all_runs(words):
    """(start, period, length) by the definition: every period is tried at every word."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, q, e - s) for (s, e), q in found.items())


def repetitive(rng):
    words = []
    for _ in range(rng.randrange(1, 5)):
        variety = rng.choice([1, 2, 4, 60])
        words += [f"w{rng.randrange(variety)}" for _ in range(rng.randrange(40))]
        base = [f"w{rng.randrange(variety + 1)}" for _ in range(rng.randrange(1, rng.choice([4, 14, 40, 90])))]
        words += (base * 9)[: int(len(base) * rng.uniform(2, 9))]
    return " ".join(words)


def test_runs_equal_a_search_of_all_periods(spark):
    rng = random.Random(5)
    texts = [repetitive(rng) for _ in range(600)] + [t for t in ODD if t is None or len(t) < 10000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in periodic_runs(rows).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = all_runs(words)
        assert [(r["start"], r["period"], r["length"]) for r in found[i]["runs"]] == runs
        again = {x for s, q, n in runs for x in range(s + q, s + n)}
        assert found[i]["collapsed"] == b" ".join(w for x, w in enumerate(words) if x not in again).decode()
        assert found[i]["n_words"] == len(words)


def test_report_picks_the_strongest_run(spark):
    texts = ["a b a b a b a b . c c c c c c c c", "a b a b a b a b . c d c d c d c d", "no run here", None]
    rows = run_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [(2, 9, 8, 1, 8000), (2, 0, 8, 2, 4000), (0, None, None, None, None), (0, None, None, None, None)]
    assert rows[0]["runs_sha256"] == hashlib.sha256(b"0,8,2\n9,8,1\n").hexdigest()
    assert rows[3]["runs_sha256"] == rows[3]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert Fraction(rows[0]["length"], rows[0]["period"]) == 8


def test_odd_tables(spark):
    rows = spark.createDataFrame([(None, t, "x", "y") for t in ODD], "doc_id long, text string, runs string, period string").coalesce(1)
    assert sorted(r["n_runs"] for r in run_report(rows).collect()) == sorted([0, 0, 0, 0, 1, 0, 1, 1, 1, 0, 1, 1])
    assert run_report(rows.limit(0)).count() == 0
    assert list(slices([])) == []
