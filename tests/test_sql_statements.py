"""Queries compared with plain SQL statements of the same rules, run by DuckDB over the same tables."""

from importlib import resources

import pytest

from chargeline.plans import history_jobs, log_jobs, map_jobs, recent_jobs
from conftest import duck
from frames import assert_same_rows


def sql_statement(name: str) -> str:
    return resources.files("chargeline.sql").joinpath(f"{name}.sql").read_text()


CASES = [
    ("collector_state", history_jobs.collector_state, ["network"]),
    ("late_polls", history_jobs.late_polls, ["attempt_id"]),
    ("current_connectors", history_jobs.current_connectors, ["network", "connector_id"]),
    ("collector_gaps", history_jobs.detect_collector_gaps, ["network", "started_at"]),
    ("station_history", history_jobs.build_station_history, ["network", "station_id", "started_at"]),
]


def test_station_analytics_matches_sql_over_histories(spark, sf001):
    con = duck(sf001)
    con.execute(f"CREATE VIEW station_intervals AS {sql_statement('station_history')}")
    con.execute(f"CREATE VIEW connector_intervals AS {sql_statement('connector_history')}")
    want = con.execute(sql_statement("station_analytics_from_histories")).df()
    got = history_jobs.station_analytics(spark, sf001).select(*want.columns).toPandas()
    assert_same_rows(got, want, ["network", "station_id"], tol=1e-5)


def test_connector_analytics_matches_sql_over_history(spark, sf001):
    con = duck(sf001)
    con.execute(f"CREATE VIEW connector_intervals AS {sql_statement('connector_history')}")
    want = con.execute(sql_statement("connector_analytics_from_histories")).df()
    got = history_jobs.connector_analytics(spark, sf001).select(*want.columns).toPandas()
    assert_same_rows(got, want, ["network", "connector_id"], tol=1e-5)


def test_recent_summary_matches_sql_over_history(spark, sf001):
    con = duck(sf001)
    con.execute(f"CREATE VIEW connector_intervals AS {sql_statement('connector_history')}")
    con.execute(f"CREATE VIEW current_connectors AS {sql_statement('current_connectors')}")
    want = con.execute(sql_statement("recent_summary_from_history")).df()
    got = recent_jobs.recent_summary(spark, sf001).toPandas()
    assert_same_rows(got, want, ["network"], tol=1e-6)


def test_charging_sessions_match_sql_over_logs(spark, sf001):
    want = duck(sf001).execute(sql_statement("charging_sessions_from_logs")).df()
    got = log_jobs.charging_sessions(spark, sf001).toPandas()
    assert_same_rows(got, want, ["network", "connector_id", "session_start"], tol=1e-9)


def test_windowed_station_metrics_match_sql_over_histories(spark, sf001):
    con = duck(sf001)
    con.execute(f"CREATE VIEW station_intervals AS {sql_statement('station_history')}")
    con.execute(f"CREATE VIEW connector_intervals AS {sql_statement('connector_history')}")
    want = con.execute(sql_statement("windowed_station_metrics_from_histories")).df()
    got = map_jobs.windowed_station_metrics(spark, sf001).select(*want.columns).toPandas()
    assert_same_rows(got, want, ["network", "station_id"], tol=1e-5)


def test_poll_cadence_matches_sql_over_logs(spark, sf001):
    want = duck(sf001).execute(sql_statement("poll_cadence_from_logs")).df()
    got = log_jobs.poll_cadence(spark, sf001).toPandas()
    assert_same_rows(got, want, ["network"], tol=1e-9)
