"""Ranks and pages over ranges equal a plain sort."""

import random

from pyspark.sql import functions as F

from chargeline.operators.ranges import ranked, rows_between


def rows(spark):
    rng = random.Random(2)
    values = [("big" if i % 10 else f"g{i % 3}", rng.choice([None, 1.5, 2.5, rng.random()]), i) for i in range(5000)]
    return values, spark.createDataFrame(values, "g string, v double, id long").repartition(6)


def test_ranks_equal_a_sort_of_each_group(spark):
    values, df = rows(spark)
    found = {r["id"]: r["rank"] for r in ranked(df, ["g"], [F.col("v").desc(), F.col("id")], "rank").collect()}
    for group in {g for g, _, _ in values}:
        order = sorted((r for r in values if r[0] == group), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        assert [found[i] for _, _, i in order] == list(range(1, len(order) + 1))
    assert len(found) == len(values)


def test_pages_hold_their_rows_only(spark):
    values, df = rows(spark)
    order = sorted(values, key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
    for after, upto in ((0, 3), (2490, 2510), (4990, 5100), (6000, 6010)):
        page = rows_between(df, [F.col("v"), F.col("id")], after, upto, "n").orderBy("n").collect()
        assert [(r["n"], r["id"]) for r in page] == [(i + 1, r[2]) for i, r in enumerate(order)][after:upto]
    assert rows_between(df.limit(0), [F.col("v"), F.col("id")], 0, 5, "n").count() == 0
