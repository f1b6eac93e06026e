"""Tiny stored tables written from compact poll scripts for scenario tests.

A script is a list of ``(seconds, code)`` or ``(seconds, code, battery)`` polls
of one network with one station ('S1') holding one DC connector ('C1', 48 kW,
price 7.5). A code of None means the poll succeeded but the connector was
absent. Times count from 2026-05-04 00:00:00 UTC.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
NETWORK = "alpha"


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _write(folder: str, name: str, rows: list[dict], schema: pa.Schema) -> None:
    table = pa.Table.from_pylist(rows, schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


TS = pa.timestamp("us", tz="UTC")
POLL_SCHEMA = pa.schema([("attempt_id", pa.int64()), ("network", pa.string()), ("attempted_at", TS),
                         ("observed_at", TS), ("ok", pa.bool_()), ("http_status", pa.int32()),
                         ("error", pa.string()), ("response_hash", pa.string()), ("landed_at", TS)])
STATION_SCHEMA = pa.schema([("attempt_id", pa.int64()), ("network", pa.string()), ("observed_at", TS),
                            ("station_id", pa.string()), ("name", pa.string()), ("address", pa.string()),
                            ("phone", pa.string()), ("latitude", pa.float64()), ("longitude", pa.float64()),
                            ("is_public", pa.bool_()), ("source_status_code", pa.string())])
CONNECTOR_SCHEMA = pa.schema([("attempt_id", pa.int64()), ("network", pa.string()), ("observed_at", TS),
                              ("station_id", pa.string()), ("item_pos", pa.int32()), ("connector_id", pa.string()),
                              ("evse_id", pa.string()), ("connector_number", pa.int32()),
                              ("connector_type", pa.string()), ("connector_type_group", pa.string()),
                              ("power_kw", pa.float64()), ("price", pa.float64()), ("status_code", pa.string()),
                              ("status_description", pa.string()), ("state_of_battery", pa.float64()),
                              ("is_preparing", pa.bool_())])
NETWORK_SCHEMA = pa.schema([("network", pa.string()), ("display_name", pa.string()), ("payload_shape", pa.string()),
                            ("time_zone", pa.string()), ("poll_interval_seconds", pa.int32()),
                            ("currency", pa.string()), ("onboarded_at", TS)])
OUTAGE_SCHEMA = pa.schema([("gap_id", pa.string()), ("network", pa.string()), ("started_at", TS),
                           ("ended_at", TS), ("reason", pa.string()), ("reported_at", TS)])


def write_script(script, failures=(), outages=(), latitude=-33.4, station_name="Station One",
                 power_kw=48.0) -> str:
    """Write the stored tables for one script into a fresh folder and return it."""
    folder = tempfile.mkdtemp(prefix="scenario-", dir=os.environ.get("TMPDIR", "/tmp"))
    polls, stations, connectors = [], [], []
    for i, poll in enumerate(script, start=1):
        seconds, code = poll[0], poll[1]
        battery = poll[2] if len(poll) > 2 else 0.0
        t = at(seconds)
        polls.append(dict(attempt_id=i, network=NETWORK, attempted_at=t, observed_at=t, ok=True, http_status=200,
                          error=None, response_hash=f"h{i}", landed_at=t))
        stations.append(dict(attempt_id=i, network=NETWORK, observed_at=t, station_id="S1", name=station_name,
                             address="1 Test Road", phone=None, latitude=latitude, longitude=150.2, is_public=True,
                             source_status_code="1"))
        if code is not None:
            connectors.append(dict(attempt_id=i, network=NETWORK, observed_at=t, station_id="S1", item_pos=0,
                                   connector_id="C1", evse_id="E1", connector_number=1, connector_type="CCS2",
                                   connector_type_group="DC", power_kw=power_kw, price=7.5, status_code=code,
                                   status_description=None, state_of_battery=battery, is_preparing=False))
    for j, seconds in enumerate(failures, start=1000):
        t = at(seconds)
        polls.append(dict(attempt_id=j, network=NETWORK, attempted_at=t, observed_at=None, ok=False,
                          http_status=None, error="timeout", response_hash=None, landed_at=t))
    _write(folder, "collector_polls", polls, POLL_SCHEMA)
    _write(folder, "station_snapshots", stations, STATION_SCHEMA)
    _write(folder, "connector_snapshots", connectors, CONNECTOR_SCHEMA)
    _write(folder, "networks", [dict(network=NETWORK, display_name="Alpha", payload_shape="A",
                                     time_zone="Asia/Yerevan", poll_interval_seconds=30, currency="AMD",
                                     onboarded_at=T0)], NETWORK_SCHEMA)
    _write(folder, "outage_reports", [dict(gap_id=g, network=NETWORK, started_at=at(a), ended_at=at(b),
                                           reason=r, reported_at=at(b)) for g, a, b, r in outages], OUTAGE_SCHEMA)
    return folder


LOG_SCHEMA = pa.schema([("line_id", pa.int64()), ("network", pa.string()), ("line", pa.string())])


def write_poll_log(lines: list[tuple[str, str]]) -> str:
    """Write a poll-log table of ``(network, line)`` pairs plus the network list into a fresh folder."""
    folder = tempfile.mkdtemp(prefix="logs-", dir=os.environ.get("TMPDIR", "/tmp"))
    _write(folder, "poll_logs", [dict(line_id=i, network=n, line=t) for i, (n, t) in enumerate(lines, start=1)],
           LOG_SCHEMA)
    nets = [("alpha", "A"), ("dolen", "B"), ("estra", "C")]
    _write(folder, "networks", [dict(network=n, display_name=n, payload_shape=s, time_zone="Asia/Yerevan",
                                     poll_interval_seconds=30, currency="AMD", onboarded_at=T0) for n, s in nets],
           NETWORK_SCHEMA)
    return folder
