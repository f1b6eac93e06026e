"""Hourly use, its forecast and the comparison of networks, on hand-worked rows."""

import pytest

from chargeline.operators import busy_hours


def midpoints(spark, rows):
    text = spark.createDataFrame(rows, "network string, station_id string, status string, s string, e string")
    return text.selectExpr("network", "station_id", "status", "timestamp(s) AS estimated_started_at", "timestamp(e) AS estimated_ended_at")


def zones(spark, **by_network):
    return spark.createDataFrame(list(by_network.items()), "network string, time_zone string")


def test_hours_follow_the_local_clock(spark):
    history = midpoints(spark, [
        # Chicago sets its clocks back at 07:00 UTC: the local hour 1 comes twice.
        ("c", "S", "busy", "2026-11-01 06:30:00", "2026-11-01 07:15:00"),
        ("c", "S", "available", "2026-11-01 07:15:00", "2026-11-01 08:00:00"),
        ("c", "S", "unknown", "2026-11-01 08:00:00", "2026-11-01 08:00:00"),
        # In Kolkata full hours lie at half past in UTC.
        ("k", "T", "unknown", "2026-11-01 00:00:00", "2026-11-01 01:00:00"),
    ])
    rows = busy_hours.hourly_utilization(history, zones(spark, c="America/Chicago", k="Asia/Kolkata"))
    got = [(str(r["hour_start"])[11:16], r["local_hour"], r["available_hours"], r["busy_hours"], r["unknown_hours"], r["busy_percent"])
           for r in rows.orderBy("network", "hour_start").collect()]
    assert got == [
        ("06:00", 1, 0.0, 0.5, 0.0, 1.0), ("07:00", 1, 0.75, 0.25, 0.0, 0.25),
        ("23:30", 5, 0.0, 0.0, 0.5, 0.0), ("00:30", 6, 0.0, 0.0, 0.5, 0.0),
    ]


def test_clocks_may_move_by_half_an_hour(spark):
    history = midpoints(spark, [
        # Lord Howe sets its clocks from 2:00 to 1:30 at 15:00 UTC in April, and from 2:00 to 2:30 at 15:30 UTC in October.
        ("l", "S", "busy", "2026-04-04 14:00:00", "2026-04-04 17:00:00"),
        ("l", "S", "busy", "2026-10-03 14:00:00", "2026-10-03 17:00:00"),
        ("l", "long", "busy", "2026-04-01 14:00:00", "2026-11-01 14:00:00"),
    ])
    rows = busy_hours.hourly_utilization(history, zones(spark, l="Australia/Lord_Howe")).orderBy("hour_start").collect()
    got = [(str(r["hour_start"])[5:16], r["local_hour"], r["busy_hours"]) for r in rows if r["station_id"] == "S"]
    assert got == [("04-04 14:00", 1, 1.5), ("04-04 15:30", 2, 1.0), ("04-04 16:30", 3, 0.5),
                   ("10-03 13:30", 0, 0.5), ("10-03 14:30", 1, 1.0), ("10-03 15:30", 2, 0.5), ("10-03 16:00", 3, 1.0)]
    assert sum(r["busy_hours"] for r in rows if r["station_id"] == "long") == 214 * 24


def test_forecast_draws_each_hour_towards_the_station_share(spark):
    history = midpoints(spark, [
        ("u", "S", "busy", "2026-05-06 08:00:00", "2026-05-06 09:00:00"),
        ("u", "S", "available", "2026-05-06 09:00:00", "2026-05-06 12:00:00"),
        ("u", "unseen", "unknown", "2026-05-06 09:00:00", "2026-05-06 12:00:00"),
    ])
    networks = zones(spark, u="UTC")
    hourly = busy_hours.hourly_utilization(history, networks)
    got = busy_hours.forecast_busy_share(hourly, networks, "2026-05-07 00:00:00").orderBy("hour_start").collect()
    prior = busy_hours.PRIOR_HOURS
    assert len(got) == 24 and {r["station_id"] for r in got} == {"S"}
    assert got[0]["predicted_busy_percent"] == pytest.approx(0.25)
    assert got[8]["predicted_busy_percent"] == pytest.approx((1 + 0.25 * prior) / (1 + prior))
    assert got[9]["predicted_busy_percent"] == pytest.approx(0.25 * prior / (1 + prior))
