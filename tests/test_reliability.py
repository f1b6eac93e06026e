"""Faults, suspicious rests, sound stored histories, and the use of stations over time, on hand-worked rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from chargeline.operators import charging_time, reliability

T0 = dt.datetime(2026, 5, 4)


def at(hours):
    return None if hours is None else T0 + dt.timedelta(hours=hours)


def intervals(spark, rows):
    return spark.createDataFrame(
        [(n, c, f"S{i}", s, at(a), at(b), at(e)) for i, (n, c, s, a, b, e) in enumerate(rows)],
        "network string, connector_id string, station_id string, status string, started_at timestamp, last_confirmed_at timestamp, ended_at timestamp")


def state(spark, **last):
    return spark.createDataFrame([(n, at(h), None) for n, h in last.items()], "network string, last_success_at timestamp, last_error string")


def test_unknown_time_does_not_end_a_fault(spark):
    rows = intervals(spark, [
        ("a", "1", "available", 0, 1, 2), ("a", "1", "maintenance", 2, 4, 4), ("a", "1", "unknown", 4, 4, 6), ("a", "1", "maintenance", 6, 7, 8),
        ("a", "1", "busy", 8, 9, 10), ("a", "1", "maintenance", 10, 10, None),
        ("a", "2", "maintenance", 0, 1, 1), ("a", "2", "unknown", 1, 1, None), ("a", "3", "charging", 0, 0, None),
    ])
    got = reliability.connector_faults(rows, state(spark, a=20)).orderBy("connector_id", "started_at").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("1", at(2), "S1", at(1), at(7), at(8), 2, 6.0), ("1", at(10), "S5", at(9), at(20), None, 1, 10.5), ("2", at(0), "S6", None, at(1), None, 1, 1.0),
    ]


def test_rests_are_judged_by_earlier_use(spark):
    rows = intervals(spark, [
        ("a", "1", "available", 0, 3, 4), ("a", "1", "charging", 4, 5, 6), ("a", "1", "available", 6, 7, 8), ("a", "1", "maintenance", 8, 9, 18),
        ("a", "1", "available", 18, 18, None), ("a", "never", "available", 0, 0, None), ("a", "busy", "busy", 0, 0, None), ("b", "1", "available", 0, 0, None),
    ])
    got = {(r["network"], r["connector_id"]): tuple(r)[2:] for r in reliability.suspect_connectors(rows, state(spark, a=20, b=20)).collect()}
    # One charge in 4 available hours before; 28 available hours in the whole network.
    assert got["a", "1"] == ("S4", at(6), 4.0, 0.25, pytest.approx(math.exp(-1)))
    assert got["a", "never"] == ("S5", at(0), 20.0, pytest.approx(1 / 28), pytest.approx(math.exp(-20 / 28)))
    assert got["b", "1"] == ("S7", at(0), 20.0, 0.0, 1.0)
    assert len(got) == 3


def stored(spark, entity, rows):
    return spark.createDataFrame([(i, n, e, at(a), at(b), at(c)) for i, (n, e, a, b, c) in enumerate(rows)],
                                 f"interval_id long, network string, {entity} string, started_at timestamp, last_confirmed_at timestamp, ended_at timestamp")


def test_every_broken_rule_of_a_stored_history_is_found(spark):
    connectors = stored(spark, "connector_id", [
        ("a", "1", 0, 1, 2), ("a", "1", 2, 3, None), ("a", "1", 2, 3, 30), ("a", "1", 29, 28, 31), ("a", "2", 0, 5, 4), ("b", "1", 0, 0, None),
    ])
    stations = stored(spark, "station_id", [("a", "S", 0, 0, 1), ("a", "S", 1, 1, None)])
    broken = reliability.broken_intervals(connectors, "connector_id")
    assert {r["interval_id"]: r["rules"] for r in broken.collect()} == {
        1: ["superseded", "runs_into_next"], 2: ["runs_into_next"], 3: ["times_out_of_order"], 4: ["times_out_of_order"]}
    outages = spark.createDataFrame([("g", "a"), ("g", "a"), ("h", "only_outages")], "gap_id string, network string")
    report = reliability.stored_history_report(stations, connectors, state(spark, a=10), outages, broken, at(10) + dt.timedelta(seconds=60))
    assert [tuple(r) for r in report.orderBy("network").collect()] == [
        ("a", "healthy", 60.0, 1, 2, 2, 5, 2, 1, 4, False), ("b", "initializing", None, 0, 1, 0, 1, 1, 0, 0, True),
        ("only_outages", "initializing", None, 0, 0, 0, 0, 0, 1, 0, True),
    ]


def test_expected_charging_time_is_a_median_of_whole_charges(spark):
    rows = intervals(spark, [("a", str(i), "charging", 0, h, h) for i, h in enumerate([1, 2, 9])] + [
        ("a", "late", "charging", 0, 50, 50), ("a", "cut", "charging", 0, 30, 30), ("a", "cut", "unknown", 30, 30, 31), ("a", "idle", "available", 0, 40, 40)])
    basis = F.when(F.col("status") == "unknown", charging_time.BASIS_AUTOMATIC_GAP)
    known = charging_time.finished_charges(rows.withColumn("metadata_basis", basis), at(45))
    assert sorted(r["minutes"] for r in known.collect()) == [60, 120, 540]
    networks = spark.createDataFrame([("a",), ("new",)], "network string")
    assert {r["network"]: r["predicted_minutes"] for r in charging_time.usual_minutes(known, networks).collect()} == {"a": pytest.approx(120), "new": 120}
    nothing = charging_time.usual_minutes(known.limit(0), networks).collect()
    assert {r["predicted_minutes"] for r in nothing} == {charging_time.UNLEARNED_MINUTES}
