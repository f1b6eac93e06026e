"""Poll-log sessions and time-of-use pricing on hand-worked inputs."""

import json

import pytest

from chargeline.plans import log_jobs, recent_jobs
from scenarios import at, write_poll_log, write_script


def b_line(seconds, status, battery=None, connector="P1"):
    element = {"station_id": "S", "station_name": "Depot", "address": "1 Road", "city": "Town",
               "station_type": "public", "connector_id": connector, "connector_type": "CCS2",
               "connector_type_group": "DC", "power_kw": 120.0, "voltage": None, "amperage": None, "price": 100.0,
               "free_parking_minutes": None, "parking_price": None, "reservation_price": None, "status": status,
               "active_charge_percent": battery}
    return ("dolen", json.dumps({"polled_at": at(seconds).isoformat(), "connectors": [element]}))


AS_OF = "2026-05-04 06:00:00"


def test_session_midpoints_and_early_rounding(spark):
    d = write_poll_log([b_line(0, "available"), b_line(30, "available"), b_line(60, "Charging"),
                        b_line(90, "charging"), b_line(120, "available")])
    (s,) = [r.asDict() for r in log_jobs.charging_sessions(spark, d, as_of=AS_OF).collect()]
    assert s["session_start"] == at(45).replace(tzinfo=None)
    assert s["session_end"] == at(105).replace(tzinfo=None)
    assert s["duration_hours"] == 0.017
    (summary,) = log_jobs.session_summary_b(spark, d, as_of=AS_OF).collect()
    assert summary["revenue_default"] == 102.0


def test_absence_does_not_split_a_session(spark):
    # Made-up log lines: the second poll lists another connector only.
    d = write_poll_log([b_line(0, "charging"), b_line(30, "available", connector="P2"), b_line(3600, "charging")])
    sessions = [r.asDict() for r in log_jobs.charging_sessions(spark, d, as_of=AS_OF).collect()
                if r["connector_id"] == "P1"]
    assert len(sessions) == 1 and sessions[0]["duration_hours"] == 1.0


def test_bad_lines_are_quarantined_not_fatal(spark):
    # Made-up broken lines: truncated JSON, an error line and a time without offset.
    good = b_line(0, "charging")
    d = write_poll_log([good, ("dolen", good[1][:40]), ("dolen", '{"polled_at": "2026-05-04T00:00:00+00:00", '
                        '"error": "timeout"}'), ("dolen", '{"polled_at": "2026-05-04T00:00:00", "connectors": []}'),
                        ("dolen", ""), good])
    kept = log_jobs.read_poll_logs(spark, d).collect()
    assert [r["line_id"] for r in kept] == [1]


def charge(start, end, closed=True):
    polls = [(s, "6") for s in range(start, end, 60)]
    if closed:
        polls.append((end, "1"))
    return polls


def test_time_of_use_split_at_local_boundaries(spark):
    # Local 00:30-08:30 in Asia/Yerevan (UTC+4) is 20:30-04:30 UTC.
    d = write_script(charge(-12600, 16200), power_kw=100.0)
    pieces = sorted((r["piece_hours"], r["unit_price"]) for r in
                    recent_jobs.split_by_tariff(spark, d, as_of=AS_OF, hours=24).collect())
    assert [p for _, p in pieces] == [120.0, 120.0, 100.0]
    assert [h for h, _ in pieces] == pytest.approx([0.5, 0.5, 7.0])
    revenue = {r["load_factor"]: r["revenue"] for r in
               recent_jobs.time_of_use_revenue(spark, d, as_of=AS_OF, hours=24).collect()}
    assert revenue == {0.5: 41000.0, 0.3: 24600.0}


def test_open_charge_counts_hours_but_no_revenue(spark):
    d = write_script(charge(-12600, 16260, closed=False), power_kw=100.0)
    as_of = "2026-05-04 04:30:00"
    (summary,) = recent_jobs.recent_summary(spark, d, as_of=as_of, hours=24).collect()
    assert summary["charging_hours"] == 8.0 and summary["dc_kwh"] == 800.0
    revenue = {r["load_factor"]: r["revenue"] for r in
               recent_jobs.time_of_use_revenue(spark, d, as_of=as_of, hours=24).collect()}
    assert revenue == {0.5: 0.0, 0.3: 0.0}
