"""Packed snapshots give the same runs and current attributes as every single observation, from far fewer rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from chargeline.operators import current, history, observations, packed, polls

START = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
KEYS = ["network", "connector_id"]


def _tables(spark, shuffled_ids: bool):
    """Made-up polls of two networks that share one sequence of attempt ids, with failures, a gap, absences and repeats."""
    rng = random.Random(7)
    ids = list(range(1000, 1400))
    if shuffled_ids:
        rng.shuffle(ids)
    attempts, connectors, stations = [], [], []
    state = {}
    for n, attempt in enumerate(ids):
        network = "ab"[n % 2]
        at = START + dt.timedelta(seconds=30 * n + (600 if n > 250 else 0))
        attempts.append((attempt, network, at, at, rng.random() > 0.03))
        for c in range(4):
            key = (network, c)
            if key not in state or rng.random() < 0.05:
                state[key] = (rng.choice("1246"), rng.choice([None, 0.0, 20.0, 55.0]))
            if rng.random() < 0.05:
                continue
            rows = [state[key]] + ([("4", 1.0)] if rng.random() < 0.05 else [])
            for extra, (code, battery) in enumerate(rows):
                connectors.append((attempt, network, at, f"{network}{c // 2}", c + 10 * extra, f"{network}{c}", code, battery))
        stations += [(attempt, network, at, f"{network}{s}", f"name {n // 150}") for s in range(2) for _ in range(1 + (n % 9 == 0))]
    frame = spark.createDataFrame
    rows = frame(connectors, "attempt_id long, network string, observed_at timestamp, station_id string, item_pos int, connector_id string, "
                             "status_code string, state_of_battery double")
    rows = rows.selectExpr("*", "'e' evse_id", "1 connector_number", "'CCS2' connector_type", "'DC' connector_type_group", "50D power_kw",
                           "1D price", "concat('code ', status_code) status_description", "false is_preparing")
    places = frame(stations, "attempt_id long, network string, observed_at timestamp, station_id string, name string").selectExpr(
        "*", "'street' address", "'phone' phone", "1D latitude", "2D longitude", "true is_public", "'1' source_status_code")
    return frame(attempts, "attempt_id long, network string, attempted_at timestamp, observed_at timestamp, ok boolean"), rows, places


def _same(a, b):
    return sorted(map(str, a.select(*b.columns).collect())) == sorted(map(str, b.collect()))


@pytest.mark.parametrize("shuffled_ids", [False, True])
def test_packed_snapshots_give_the_same_history(spark, shuffled_ids):
    attempts, connectors, stations = _tables(spark, shuffled_ids)
    timeline = polls.poll_timeline(attempts)
    every = observations.timeline_connector_observations(connectors, timeline)
    turns = packed.turning_points(packed.packed_connectors(connectors, history.CONNECTOR_RUN_COLUMNS), timeline, KEYS, "status_code", "state_of_battery")
    assert _same(history.connector_runs(turns, timeline), history.connector_runs(every, timeline))
    turns = packed.connector_turns(connectors, timeline)
    assert _same(history.connector_runs(turns, timeline), history.connector_runs(every, timeline))
    if not shuffled_ids:
        assert turns.count() < every.count() / 3

    attrs = current.CONNECTOR_ATTRIBUTE_COLUMNS
    last = packed.last_changes(packed.packed_connectors(connectors, attrs), timeline, KEYS, attrs)
    assert _same(current.current_connectors(last), current.current_connectors(every))
    newest = packed.since_last_change(connectors, timeline, KEYS, attrs)
    last = packed.last_changes(packed.packed_connectors(newest, attrs), timeline, KEYS, attrs)
    assert _same(current.current_connectors(last), current.current_connectors(every))

    seen = observations.station_observations(stations, every, attempts, timeline)
    turns = packed.turning_points(packed.packed_stations(stations, connectors), timeline, ["network", "station_id"], "derived_status")
    assert _same(history.station_runs(turns, timeline), history.station_runs(seen, timeline))
    attrs = observations.STATION_ATTRIBUTE_COLUMNS
    last = packed.last_changes(packed.packed_stations(stations, connectors, attrs), timeline, ["network", "station_id"], [*attrs, "derived_status"])
    assert _same(current.current_stations(last), current.current_stations(seen))


def test_connectors_pack_alike_wherever_a_poll_lists_them(spark):
    """Made-up polls in which every other one lists a station more, which moves the connectors after it."""
    rows = [(64 + poll, "a", f"c{c}", 10 + c + poll % 2, "1") for poll in range(64) for c in range(20)]
    far, near = (70, "a", "c3", 1013, "2"), (71, "a", "c3", 15, "4")
    schema = "attempt_id long, network string, connector_id string, item_pos int, status_code string"

    def codes(extra):
        found = packed.packed_connectors(spark.createDataFrame(rows + extra, schema), ["status_code"]).collect()
        seen = {(r["status_code"], 64 + bit) for r in found if r["connector_id"] == "c3" for bit in range(64) if r["seen"] >> bit & 1}
        return len(found), sorted(x for x in seen if x[0] != "1"), len(seen)

    assert codes([]) == (20, [], 64)
    assert codes([far]) == (21, [("2", 70)], 64)
    # Another row of the same poll, close by: the larger position counts, here the repeat's.
    assert codes([far, near])[1:] == ([("2", 70), ("4", 71)], 64)


def test_old_snapshots_are_left_out_of_the_latest_values(spark):
    """Made-up polls of one connector that last changes in the tenth of twenty words, and of one that never does."""
    at = "timestamp_seconds(1777852800 + 60 * id)"
    timeline = polls.poll_timeline(spark.range(64 * 20).selectExpr("id attempt_id", "'a' network", f"{at} observed_at", "true ok"))
    rows = spark.range(64 * 20).selectExpr("id attempt_id", "'a' network", f"{at} observed_at", "explode(array('x', 'y')) connector_id", "id").selectExpr(
        "*", "if(connector_id = 'x' AND id >= 600, 2, 1) price")
    kept = packed.since_last_change(rows, timeline, KEYS, ["price"]).groupBy("connector_id").agg({"id": "min"}).collect()
    assert dict(map(tuple, kept)) == {"x": 576, "y": 0}


def test_runs_that_reach_past_an_instant_need_few_older_snapshots(spark):
    attempts, connectors, _ = _tables(spark, shuffled_ids=False)
    timeline = polls.poll_timeline(attempts)
    # Words with failed polls or repeated connectors never show a change for sure.
    connectors = connectors.filter("item_pos < 10").join(attempts.filter("ok"), "attempt_id", "left_semi")
    since = F.lit(START + dt.timedelta(seconds=30 * 330 + 600))
    kept = packed.since_last_change(connectors, timeline, KEYS, ["status_code"], since)
    assert kept.count() < connectors.count()
    late = [history.connector_runs(packed.connector_turns(rows, timeline), timeline).filter(F.col("ended_at").isNull() | (F.col("ended_at") >= since))
            for rows in (kept, connectors)]
    assert late[1].count() > 0 and _same(*late)
