"""Hand-worked scenarios of one station with one DC connector (48 kW, price 7.5)."""

import os

import pytest

from chargeline.plans import lookup_jobs, map_jobs, repair_jobs
from chargeline.plans.feed_a import FeedA
from chargeline.session import shared_dir
from scenarios import at, write_script

HOUR = 3600.0


def naive(seconds):
    return at(seconds).replace(tzinfo=None)


def rows(df, *order):
    return [r.asDict() for r in (df.orderBy(*order) if order else df).collect()]


def test_unchanged_polls_give_one_interval(spark):
    d = write_script([(0, "1"), (30, "1")])
    a = FeedA(spark, d)
    (c,) = rows(a.connector_intervals, "started_at")
    (s,) = rows(a.station_intervals, "started_at")
    assert (c["started_at"], c["last_confirmed_at"], c["ended_at"]) == (naive(0), naive(0), None)
    assert s["status"] == "available" and s["ended_at"] is None
    (state,) = rows(a.state)
    assert state["poll_count"] == 2
    (h,) = rows(lookup_jobs.station_history(spark, d, as_of="2026-05-04 00:01:00", hours=1))
    assert h["last_confirmed_at"] == naive(30)


def test_change_closes_with_both_bounds(spark):
    d = write_script([(0, "1"), (30, "1"), (60, "6")])
    a = FeedA(spark, d)
    first, second = rows(a.connector_intervals, "started_at")
    assert (first["status"], first["last_confirmed_at"], first["ended_at"]) == ("available", naive(30), naive(60))
    assert second["status"] == "charging" and second["ended_at"] is None
    (station,) = rows(a.current_stations)
    assert station["current_status"] == "busy"


def test_midpoint_hours_energy_and_revenue(spark):
    d = write_script([(0, "1"), (30, "1"), (60, "6"), (90, "6"), (120, "1")])
    a = FeedA(spark, d)
    (st,) = rows(a.station_analytics)
    assert st["busy_hours"] == pytest.approx(60 / HOUR, abs=1e-6)
    assert st["charging_hours"] == pytest.approx(60 / HOUR, abs=1e-6)
    assert st["rated_energy_ceiling_kwh"] == pytest.approx(0.8, abs=1e-6)
    assert st["rated_power_revenue_ceiling"] == pytest.approx(6.0, abs=1e-6)
    assert st["scenario_revenue"] == pytest.approx(3.0, abs=1e-6)
    busy = [r for r in rows(a.station_midpoints, "first_observed_at") if r["status"] == "busy"]
    assert busy[0]["transition_uncertainty_minutes"] == pytest.approx(0.5)


def test_gap_is_unknown_and_excluded(spark):
    d = write_script([(0, "1"), (30, "1"), (330, "6"), (360, "6")])
    a = FeedA(spark, d)
    (gap,) = rows(a.gaps)
    assert gap["reason"] == "collector_restart_or_suspension"
    assert gap["duration_seconds"] == pytest.approx(300, abs=1e-3)
    assert gap["station_intervals_marked"] == 1 and gap["connector_intervals_marked"] == 1
    (st,) = rows(a.station_analytics)
    assert st["unknown_hours"] == pytest.approx(300 / HOUR, abs=1e-6)
    assert st["known_hours"] == pytest.approx(60 / HOUR, abs=1e-6)
    assert st["coverage_percent"] == pytest.approx(1 / 6, abs=1e-6)
    assert st["busy_percent"] == pytest.approx(0.5, abs=1e-6)
    (area,) = rows(map_jobs.grid_areas(spark, d, hours=None))
    assert area["busy_percent"] == pytest.approx(0.5, abs=1e-6)
    (portfolio,) = rows(map_jobs.portfolio_metrics(spark, d, hours=None))
    assert portfolio["busy_percent"] == pytest.approx(0.5, abs=1e-6)


def test_gap_with_failures_has_failure_reason(spark):
    d = write_script([(0, "1"), (30, "1"), (330, "6")], failures=[100, 200])
    (gap,) = rows(FeedA(spark, d).gaps)
    assert gap["reason"] == "poll_failures"


def test_battery_in_and_out(spark):
    d = write_script([(0, "1"), (30, "6", 20.0), (60, "6", 55.0), (90, "6", 80.0), (120, "1")])
    (c,) = rows(FeedA(spark, d).connector_analytics)
    assert c["cars_served"] == 1
    assert (c["avg_battery_at_start"], c["avg_battery_at_end"], c["avg_battery_gain"]) == (20.0, 80.0, 60.0)
    assert c["scenario_revenue"] == pytest.approx(c["rated_power_revenue_ceiling"] / 2, abs=1e-6)


def test_zero_battery_placeholder_is_skipped(spark):
    d = write_script([(0, "1", 0.0), (30, "6", 0.0), (60, "6", 40.0), (90, "6", 70.0), (120, "6", 90.0),
                      (150, "1", 0.0)])
    (c,) = rows(FeedA(spark, d).connector_analytics)
    assert (c["avg_battery_at_start"], c["avg_battery_at_end"]) == (40.0, 90.0)


def test_one_hour_window(spark):
    d = write_script([(0, "1"), (30, "6"), (60, "6")])
    (m,) = rows(map_jobs.windowed_station_metrics(spark, d, hours=1))
    assert m["busy_hours"] == pytest.approx(45 / HOUR, abs=1e-6)
    assert m["busy_percent"] == pytest.approx(0.75, abs=1e-6)
    assert m["scenario_revenue"] == pytest.approx(2.25, abs=1e-6)


def test_gap_threshold_is_strict(spark):
    d = write_script([(0, "1"), (120, "1")])
    a = FeedA(spark, d)
    assert a.gaps.count() == 0
    assert a.connector_intervals.count() == 1


def test_absence_does_not_break_a_run(spark):
    d = write_script([(0, "1"), (30, None), (60, "6")])
    first, _ = rows(FeedA(spark, d).connector_intervals, "started_at")
    assert (first["started_at"], first["last_confirmed_at"], first["ended_at"]) == (naive(0), naive(30), naive(60))


def test_gap_inside_a_charge_counts_two_cars(spark):
    d = write_script([(0, "6"), (30, "6"), (330, "6"), (360, "6")])
    statuses = [r["status"] for r in rows(FeedA(spark, d).connector_intervals, "started_at")]
    assert statuses == ["charging", "unknown", "charging"]
    (c,) = rows(FeedA(spark, d).connector_analytics)
    assert c["cars_served"] == 2


def test_entity_absent_at_recovery_leaves_a_hole(spark):
    d = write_script([(0, "1"), (300, None), (330, None), (360, "1")])
    a = FeedA(spark, d)
    history = rows(a.connector_intervals, "started_at")
    assert [r["status"] for r in history] == ["available", "unknown", "available"]
    assert history[1]["ended_at"] == naive(300)
    last = [r for r in rows(a.connector_midpoints, "first_observed_at")][-1]
    assert last["first_observed_at"] == naive(360)
    assert last["estimated_started_at"] == naive(330)


def test_outage_repair_splits_and_refuses_a_second_application(spark, tmp_path):
    # A made-up outage filed by an operator over [100, 500] while the connector was available.
    script = [(s, "1") for s in range(0, 901, 30)] + [(930, "6")]
    d = write_script(script, outages=[("g1", 100, 500, "planned maintenance")])
    assert repair_jobs.validate_outages(spark, d).count() == 0
    repaired = rows(repair_jobs.repair_outages(spark, d, out_dir=str(tmp_path / "r1")), "started_at")
    spans = [(r["started_at"], r["last_confirmed_at"], r["ended_at"], r["status"]) for r in repaired]
    assert spans[:3] == [
        (naive(0), naive(100), naive(100), "available"),
        (naive(100), naive(500), naive(500), "unknown"),
        (naive(500), naive(900), naive(930), "available"),
    ]
    assert repaired[1]["metadata_basis"] == "manual_collector_gap"
    assert repaired[1]["status_description"] == "planned maintenance"
    again = rows(repair_jobs.repair_outages(spark, d, out_dir=str(tmp_path / "r2")), "started_at")
    assert again == repaired
    assert spark.read.parquet(os.path.join(shared_dir(spark), "outage_audits", "*")).filter("gap_id = 'g1'").count() == 1


def test_two_outages_in_one_interval_and_overlap_rejection(spark, tmp_path):
    # Made-up operator outages: two separate ones inside one interval, and two that overlap.
    script = [(s, "1") for s in range(0, 1801, 30)] + [(1830, "6")]
    outages = [("a", 100, 200, "first"), ("b", 400, 500, "second")]
    d = write_script(script, outages=outages)
    repaired = rows(repair_jobs.repair_outages(spark, d, out_dir=str(tmp_path / "r")), "started_at")
    spans = [(r["started_at"], r["last_confirmed_at"], r["ended_at"], r["status"]) for r in repaired][:5]
    assert spans == [
        (naive(0), naive(100), naive(100), "available"),
        (naive(100), naive(200), naive(200), "unknown"),
        (naive(200), naive(400), naive(400), "available"),
        (naive(400), naive(500), naive(500), "unknown"),
        (naive(500), naive(1800), naive(1830), "available"),
    ]
    (check,) = rows(repair_jobs.verify_repair(spark, d).filter("gap_id = 'a'"))
    assert check["passed"] and check["expected_unknown"] == 1
    overlapping = write_script(script, outages=[("a", 100, 300, "x"), ("b", 200, 500, "y"), ("c", 900, 900, "z")])
    rules = {(r["gap_id"], r["rule"]) for r in repair_jobs.validate_outages(spark, overlapping).collect()}
    assert rules == {("a", "overlaps_other_outage"), ("b", "overlaps_other_outage"), ("c", "empty_or_reversed")}
