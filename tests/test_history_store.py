"""A history stored by day answers every report, map job and lookup as the snapshots do."""

import datetime as dt

import pytest

from chargeline.operators import days
from chargeline.plans import history_jobs, lookup_jobs, map_jobs, recent_jobs
from chargeline.plans.history_store import store_history
from frames import assert_same_rows

BY_STATION = ["network", "station_id"]
PAST = {"as_of": "2026-05-06 09:30:00", "hours": 20}
JOBS = [
    (history_jobs.station_analytics, {}, BY_STATION),
    (history_jobs.connector_analytics, {}, ["network", "connector_id"]),
    (map_jobs.clip_intervals, {"window_start": "2026-05-05 23:00:00", "window_end": "2026-05-06 00:30:00"}, ["network", "connector_id", "first_observed_at"]),
    (map_jobs.windowed_station_metrics, {"hours": 30}, BY_STATION),
    (map_jobs.map_analytics, {}, ["network"]),
    (recent_jobs.recent_summary, {}, ["network"]),
    (recent_jobs.recent_report, PAST, ["network"]),
    (lookup_jobs.collector_health, {}, ["network"]),
    (lookup_jobs.station_history, PAST, [*BY_STATION, "started_at"]),
    (lookup_jobs.list_gaps, {}, ["network", "gap_id"]),
]


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("history") / "built")
    rows = store_history(spark, sf001, folder).collect()
    assert {r["table"] for r in rows if r["day"]} == {"connector_intervals", "station_intervals", "connector_days", "station_days"}
    return folder


@pytest.mark.parametrize("job, asked, keys", JOBS, ids=lambda v: getattr(v, "__name__", None))
def test_a_stored_history_answers_as_the_snapshots_do(spark, sf001, stored, job, asked, keys):
    got = job(spark, sf001, **asked, history_dir=stored)
    assert not [f for f in got.inputFiles() if "snapshots" in f or "collector_polls" in f]
    assert_same_rows(got.toPandas(), job(spark, sf001, **asked).toPandas(), keys)


def test_a_window_opens_only_its_own_days(spark, sf001, stored):
    got = recent_jobs.recent_charging_intervals(spark, sf001, as_of="2026-05-06 09:30:00", hours=8, history_dir=stored)
    plan = got._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "connector_intervals" in line and "PartitionFilters" in line)
    pruned = scan.split("PartitionFilters: [")[1].split("]")[0]
    assert "<= 2026-05-06" in pruned and ">= 2026-05-06" in pruned


def test_days_hold_what_ended_in_them_and_what_ran_on(spark):
    def at(day, hour):
        return dt.datetime(2026, 5, day, hour)

    rows = [("a", at(1, 5), at(1, 9), None), ("b", at(1, 22), at(3, 2), None), ("c", at(2, 1), None, at(1, 20)), ("d", at(3, 0), at(3, 1), at(2, 22))]
    intervals = spark.createDataFrame(rows, "id string, started_at timestamp, ended_at timestamp, prev_confirmed_at timestamp")
    last = dt.date(2026, 5, 3)
    by_day = days.intervals_by_day(intervals, last)
    found = sorted((r["day"].day, r["id"], r["runs_on"]) for r in by_day.collect())
    # The estimated start of c is still the first, that of d the second.
    assert found == [(1, "a", False), (1, "b", True), (1, "c", True), (2, "b", True), (2, "c", True), (2, "d", True), (3, "b", False), (3, "c", True), (3, "d", False)]
    assert sorted(r["id"] for r in days.in_days(by_day, last).collect()) == ["a", "b", "c", "d"]
    assert sorted(r["id"] for r in days.in_days(by_day, last, until=days.F.lit(at(1, 12))).collect()) == ["a", "b", "c"]
    assert sorted(r["id"] for r in days.in_days(by_day, last, since=days.F.lit(at(2, 12)), until=days.F.lit(at(2, 13))).collect()) == ["b", "c", "d"]
