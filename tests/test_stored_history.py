"""Stored histories: continuing them with new polls and repairing them for outages."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from chargeline.plans import lookup_jobs, repair_jobs
from chargeline.plans.history_store import store_history
from frames import assert_same_rows
from scenarios import OUTAGE_SCHEMA, TS, at, write_script


def write_stored(folder, outages):
    """Made-up stored tables: one station with one connector, a superseded copy and a forgotten open row."""
    def rows(entity, extra):
        spans = [(1, "available", 0, 0, None), (2, "available", 0, 900, 1000), (3, "busy", 1000, 1000, None), (4, "available", 2000, 2000, None)]
        return [dict(interval_id=i, network="alpha", status=s, started_at=at(b), last_confirmed_at=at(c), ended_at=None if e is None else at(e),
                     **{entity: "X"}, **extra) for i, s, b, c, e in spans]

    base = [("interval_id", pa.int64()), ("network", pa.string()), ("status", pa.string()), ("started_at", TS), ("last_confirmed_at", TS), ("ended_at", TS)]
    texts = [(c, pa.string()) for c in ("status_code", "status_description", "metadata_basis")]
    numbers = [(c, pa.float64()) for c in ("power_kw", "price", "battery_at_start", "battery_at_end")]
    stations = pa.schema([*base, ("station_id", pa.string())])
    connectors = pa.schema([*base, ("connector_id", pa.string()), ("station_id", pa.string()), *texts, *numbers])
    pq.write_table(pa.Table.from_pylist(rows("station_id", {}), schema=stations), folder / "stored_station_intervals.parquet")
    pq.write_table(pa.Table.from_pylist(rows("connector_id", {"station_id": "X"}), schema=connectors), folder / "stored_connector_intervals.parquet")
    filed = [dict(gap_id=g, network="alpha", started_at=at(a), ended_at=at(b), reason="made up", reported_at=at(b)) for g, a, b in outages]
    pq.write_table(pa.Table.from_pylist(filed, schema=OUTAGE_SCHEMA), folder / "stored_outages.parquet")
    return str(folder)


def spans(df):
    def seconds(t):
        return None if t is None else int((t - at(0).replace(tzinfo=None)).total_seconds())

    return [(seconds(r["started_at"]), r["status"], seconds(r["last_confirmed_at"]), seconds(r["ended_at"])) for r in df.orderBy("started_at").collect()]


def test_station_repair_applies_valid_outages_once(spark, tmp_path):
    # "b" contains a change of status, so it is rejected; "a" is filed twice.
    d = write_stored(tmp_path, [("a", 100, 300), ("a", 100, 300), ("b", 900, 1100), ("c", 2100, 2500)])
    audit = str(tmp_path / "audit")
    repaired = spans(repair_jobs.station_repair(spark, d, str(tmp_path / "first"), audit))
    assert repaired == [
        (0, "available", 100, 100), (100, "unknown", 300, 300), (300, "available", 900, 1000), (1000, "busy", 1000, 2000),
        (2000, "available", 2100, 2100), (2100, "unknown", 2500, 2500), (2500, "available", 2500, None),
    ]
    for entity in ("station_id", "connector_id"):
        checks = spark.read.parquet(str(tmp_path / "first" / "verification" / entity)).collect()
        assert len(checks) == 2 and all(c["passed"] for c in checks)
    marked = {r["gap_id"]: (r["station_intervals_marked"], r["connector_intervals_marked"]) for r in spark.read.parquet(audit).collect()}
    assert marked == {"a": (1, 1), "c": (1, 1)}
    untouched = spans(repair_jobs.station_repair(spark, d, str(tmp_path / "second"), audit))
    assert [r[1] for r in untouched] == ["available", "busy", "available"]
    assert spark.read.parquet(audit).count() == 2


def test_history_lookups_read_a_stored_build_instead_of_snapshots(spark, tmp_path):
    day = 86_400
    d = write_script([(0, "1"), (60, "6"), (120, "1"), (2 * day, "6"), (2 * day + 60, "1"), (2 * day + 120, "2")])
    built = str(tmp_path / "built")
    store_history(spark, d, built)
    for lookup, key, entity in ((lookup_jobs.station_history, "station_id", "S1"), (lookup_jobs.connector_history, "connector_id", "C1")):
        asked = {"as_of": str(at(2 * day + 180))[:19], "hours": 1, "ids": [entity]}
        got = lookup(spark, d, **asked, history_dir=built)
        assert not [f for f in got.inputFiles() if "snapshots" in f]
        want = lookup(spark, d, **asked)
        assert want.count() == 4
        assert_same_rows(got.toPandas(), want.toPandas(), ["network", key, "started_at"])
