"""Raw map tiles and station responses become connector rows; all bodies here are made up."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq

from chargeline.plans import feed_jobs
from chargeline.sources import poll_logs
from scenarios import TS, at

TILES = pa.schema([("response_id", pa.int64()), ("network", pa.string()), ("polled_at", TS), ("tile", pa.int32()),
                   ("http_status", pa.int32()), ("body", pa.string())])
ANSWERS = pa.schema([("response_id", pa.int64()), ("network", pa.string()), ("polled_at", TS), ("kind", pa.string()),
                     ("station_id", pa.int64()), ("http_status", pa.int32()), ("body", pa.string())])


def write(folder, name, schema, rows):
    names = schema.names
    pq.write_table(pa.Table.from_pylist([dict(zip(names, r)) for r in rows], schema=schema), folder / f"{name}.parquet")
    return str(folder)


def plug(pid, status="Free", components=(), **extra):
    return {"id": pid, "status": status, "plugType": {"type": "CCS2", "powerType": "dc"}, "plugTypeVariant": {"power": 50},
            "tariff": {"components": list(components)}, **extra}


def tile(*stations):
    return json.dumps({"data": {"stations": list(stations)}})


def test_overlapping_tiles_merge_and_a_failed_tile_drops_its_poll(spark, tmp_path):
    prices = [{"type": "Charge", "price": 90}, {"type": "Parking", "price": 5}, None, {"type": "Charge", "price": None},
              {"type": "Reservation", "price": 7}, {"price": 1}]
    first = tile({"id": "S", "name": "old", "plugs": [plug("gone"), plug("P")]}, {"_id": "T", "plugs": [plug("no id")]}, "junk")
    second = tile({"id": "S", "name": "new", "plugs": [plug("P", "Busy"), plug("P", "Last", prices), plug("")]},
                  {"id": "", "_id": "U", "plugs": [plug("V")]}, {"id": "U", "plugs": None})
    third = tile({"id": "W", "plugs": [plug("X", plugType=None)]}, {"_id": "W", "plugs": [plug("X")]})
    d = write(tmp_path, "tile_responses", TILES, [
        (2, "dolen", at(0), 2, 200, second), (1, "dolen", at(0), 1, 200, first), (3, "dolen", at(60), 1, 200, first),
        (4, "dolen", at(60), 2, 200, second + " trailing"), (5, "dolen", at(120), 1, 200, third), (6, "dolen", at(180), 1, None, None),
    ])
    rows = feed_jobs.ingest_tile_responses(spark, d, out_dir=str(tmp_path / "out"))
    (row,) = rows.collect()
    assert (row["station_id"], row["station_name"], row["connector_id"], row["status"]) == ("S", "new", "P", "Last")
    assert (row["price"], row["parking_price"], row["reservation_price"], row["power_kw"]) == (None, 5.0, 7.0, 50.0)
    assert row["connector_type_group"] == "DC" and row["address"] is None
    bad = {r["response_id"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()}
    assert bad == {4: "invalid_json", 6: "http_status"}


def test_the_written_poll_log_reads_back(spark, tmp_path):
    d = write(tmp_path, "tile_responses", TILES, [
        (1, "dolen", at(0), 1, 200, tile({"id": "S", "plugs": [plug("A", "free"), plug("B", "busy")]}))])
    rows = feed_jobs.ingest_tile_responses(spark, d, out_dir=str(tmp_path / "out"))
    lines = spark.read.parquet(str(tmp_path / "out" / "poll_log")).selectExpr("1L AS line_id", "network", "line")
    back = poll_logs.normalize_feed_b(poll_logs.read_poll_logs(lines)).select(*rows.columns)
    assert sorted(back.collect()) == sorted(rows.collect()) and back.count() == 2


def test_details_count_when_their_station_is_listed(spark, tmp_path):
    def detail(sid, *connectors):
        return json.dumps({"id": sid, "name": f"N{sid}", "geo": {"lat": 1, "lon": 2}, "connectors": list(connectors)})

    full = {"id": 0, "type": 25, "status": 3, "chargePercentage": "41.5", "rates": {"energy": {"price": 9}, "parking": None}}
    listing = json.dumps([{"id": 1}, {"id": 2}, {"online": True}, {"id": 1}, {"id": 4}])
    d = write(tmp_path, "station_responses", ANSWERS, [
        (1, "estra", at(0), "listing", None, 200, listing),
        (2, "estra", at(0), "detail", 1, 200, detail(1, {"id": 9})),
        (3, "estra", at(0), "detail", 1, 200, detail(1, full, {"id": 1, "type": 99, "chargePercentage": "n/a"}, {"id": None})),
        (4, "estra", at(0), "detail", 2, 200, "null"), (5, "estra", at(0), "detail", 3, 200, detail(3, full)),
        (6, "estra", at(0), "detail", 4, 500, detail(4, full)),
        (7, "estra", at(60), "listing", None, 200, listing), (8, "estra", at(60), "listing", None, 200, "{}"),
        (9, "estra", at(60), "detail", 1, 200, detail(1, full)), (10, "estra", at(90), "detail", 1, 200, detail(1, full)),
    ])
    got = feed_jobs.ingest_station_responses(spark, d, out_dir=str(tmp_path / "out")).collect()
    shown = {r["connector_id"]: (r["connector_type"], r["status"], r["active_charge_percent"], r["price"]) for r in got}
    assert len(got) == 2 and got[0]["polled_at"] == at(0).astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert shown == {"1:0": ("CHAdeMO", "charging", 41.5, 9.0), "1:1": ("type_99", "status_None", None, None)}
