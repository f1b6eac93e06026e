"""The day-bucketed windows give the same answers as one window per entity, whatever the bucket size."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import types as T

from chargeline.operators.history import mark_runs
from chargeline.operators.neighbours import with_neighbour

SCHEMA = T.StructType([
    T.StructField("network", T.StringType()), T.StructField("entity", T.StringType()),
    T.StructField("observed_at", T.TimestampType()), T.StructField("segment", T.LongType()),
    T.StructField("code", T.StringType()),
])


def made_up_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    base = dt.datetime(2026, 5, 4)
    rows, seen = [], set()
    for _ in range(n):
        entity = rng.choice(["a", "b", "c"])
        second = rng.randrange(0, 4 * 3600)
        if (entity, second) in seen:
            continue
        seen.add((entity, second))
        rows.append(("n1", entity, base + dt.timedelta(seconds=second), second // 3000,
                     rng.choice(["1", "1", "6", None])))
    return rows


def brute_force_starts(rows):
    df = pd.DataFrame(rows, columns=["network", "entity", "observed_at", "segment", "code"])
    df = df.sort_values(["entity", "observed_at"])
    out = {}
    for _, g in df.groupby("entity"):
        prev, run = None, None
        for r in g.itertuples():
            start = prev is None or prev.segment != r.segment or prev.code != r.code
            if start:
                run = r.observed_at
            out[(r.entity, r.observed_at)] = (start, run)
            prev = r
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_run_marks_match_brute_force_for_any_bucket(spark, seed):
    rows = made_up_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    want = brute_force_starts(rows)
    for bucket in (86_400_000_000, 600_000_000, 7_000_000):
        got = mark_runs(df, ["network", "entity"], "code", bucket_micros=bucket).collect()
        assert len(got) == len(want)
        for r in got:
            start, run = want[(r["entity"], r["observed_at"])]
            assert (r["is_run_start"], r["run_started_at"]) == (start, run), bucket


def test_neighbour_lookup_matches_plain_lag(spark):
    rows = made_up_rows(7)
    df = spark.createDataFrame(rows, SCHEMA)
    expected = {}
    for entity in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == entity), key=lambda r: r[2])
        for prev, cur in zip([None] + ordered[:-1], ordered):
            expected[(entity, cur[2])] = prev[2] if prev else None
    for bucket in (86_400_000_000, 5_000_000):
        got = with_neighbour(df, ["network", "entity"], "observed_at", ["observed_at"], "previous",
                             bucket_micros=bucket).collect()
        assert {(r["entity"], r["observed_at"]): r["prev_observed_at"] for r in got} == expected
