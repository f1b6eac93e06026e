"""Jobs over all networks, compared with brute force on random rows and with hand-worked ones."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from chargeline.operators import live, nearest

T0 = dt.datetime(2026, 5, 4)


def at(minutes):
    return None if minutes is None else T0 + dt.timedelta(minutes=minutes)


def kilometres(a, b):
    (la, lo), (lb, mo) = ([math.radians(v) for v in p] for p in (a, b))
    points = [(math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)) for p, q in ((la, lo), (lb, mo))]
    return round(2 * 6371 * math.asin(min(1.0, math.dist(*points) / 2)), 3)


STATION = "network string, station_id string, latitude double, longitude double, current_status string, available_connectors long"


@pytest.mark.parametrize("crowded", [nearest.CROWDED, 1])
def test_nearest_free_stations_equal_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(nearest, "CROWDED", crowded)
    rng = random.Random(5)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(80)]
    places += [(40 + rng.uniform(-0.05, 0.05), 44 + rng.uniform(-0.05, 0.05)) for _ in range(200)]
    places += [(10.0, 180.0), (10.0, -180.0), (90.0, 0.0), (90.0, 120.0), (10.0, 180.0)]
    rows = [(rng.choice("ab"), str(i), lat, lon, rng.choice(["available", "busy", "unknown", None]), i) for i, (lat, lon) in enumerate(places)]
    unknown_place = [("a", "zero", 0.0, 0.0, "busy", 0), ("a", "none", None, 1.0, "available", 1), ("a", "far", 91.0, 1.0, "available", 1)]
    found = nearest.nearest_free_stations(spark.createDataFrame(rows + unknown_place, STATION), k=4).collect()
    free = [r for r in rows if r[4] == "available"]
    want = {}
    for r in rows:
        if r[4] != "available":
            near = sorted((kilometres(r[2:4], f[2:4]), f[0], f[1], f[5]) for f in free)[:4]
            want |= {(r[0], r[1], i): n for i, n in enumerate(near, 1)}
    got = {(r["network"], r["station_id"], r["rank"]): (r["distance_km"], r["free_network"], r["free_station_id"], r["free_connectors"]) for r in found}
    assert got.keys() == want.keys()
    for key, (distance, *station) in want.items():
        assert got[key][0] == pytest.approx(distance, abs=0.0011), key
        assert list(got[key][1:]) == station or distance == pytest.approx(0, abs=0.001), key


def test_fewer_free_stations_than_asked_for(spark):
    rows = [("a", "1", 10.0, 10.0, "busy", 0), ("a", "2", -10.0, -170.0, "available", 2)]
    found = nearest.nearest_free_stations(spark.createDataFrame(rows, STATION)).collect()
    assert [(r["rank"], r["free_station_id"], r["distance_km"]) for r in found] == [(1, "2", round(math.pi * 6371, 3))]
    assert nearest.nearest_free_stations(spark.createDataFrame(rows[:1], STATION)).count() == 0


LIVE = "network string, connector_id string, seen_at timestamp, station_id string, status string, raw_status string, power_kw double, price double"


def test_live_status_is_the_same_in_two_runs(spark):
    rng = random.Random(1)
    rows = [("a", str(c), at(m), "S", s, s.upper(), float(m), None) for c in range(12) for m in range(8)
            if rng.random() < 0.8 for s in [rng.choice(["busy", "charging"])]]
    rows += [("a", "gone", at(0), "S", "busy", "busy", None, 1.0), ("a", "1", None, "S", "busy", "busy", None, 1.0)]
    older = [r for r in rows if r[2] is None or r[2] < at(4)]
    newer = [r for r in rows if r not in older]
    once = live.live_status(spark.createDataFrame(rows, LIVE)).collect()
    twice = live.live_status(spark.createDataFrame(newer, LIVE), live.live_status(spark.createDataFrame(older, LIVE))).collect()
    assert set(once) == set(twice)
    for r in once:
        own = sorted((x for x in rows if x[1] == r["connector_id"] and x[2]), key=lambda x: x[2])
        held = next(i for i in range(len(own)) if all(x[4] == own[-1][4] for x in own[i:]))
        assert (r["since"], r["seen_at"], r["status"], r["power_kw"]) == (own[held][2], own[-1][2], own[-1][4], own[-1][6])


def test_feeds_share_their_statuses(spark):
    texts = {" Charging_suspended ": "charging", "AVAILABLE": "available", "Preparing": "busy", "offline": "maintenance", "not available": "unknown", None: "unknown"}
    rows = spark.createDataFrame([(t,) for t in texts], "raw string").select("raw", live.common_status(F.col("raw")).alias("s"))
    assert {r["raw"]: r["s"] for r in rows.collect()} == texts
