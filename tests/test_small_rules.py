"""Rules of single operators on hand-worked rows. All rows and log lines are made up for the tests."""

import json

from chargeline.operators import feeds, map_view, repair, sessions
from chargeline.plans import history_jobs, log_jobs
from scenarios import at, write_poll_log, write_script


def naive(seconds):
    return at(seconds).replace(tzinfo=None)


def test_the_last_tile_wins_and_the_later_place_in_it(spark):
    rows = [(1, 0, "a", None, "old"), (2, 0, "a", None, "first"), (2, 5, "a", None, "last"), (1, 1, "", "b", "by other id"), (3, 0, "", None, "nobody")]
    tiles = spark.createDataFrame([("n", at(0), *r) for r in rows], "network string, polled_at timestamp, tile int, pos int, id string, alt_id string, name string")
    found = {r["station_key"]: (r["name"], r["copies"]) for r in feeds.dedupe_tiles(tiles).collect()}
    assert found == {"a": ("last", 3), "b": ("by other id", 1)}


def test_details_need_a_listing_of_their_own_poll(spark):
    keys = "network string, polled_at timestamp, station_id long"
    listing = spark.createDataFrame([("n", at(0), 1), ("n", at(0), 1), ("n", at(60), 2), ("n", at(0), 3)], keys)
    details = spark.createDataFrame([("n", at(0), 1, True, "x"), ("n", at(60), 1, True, "x"), ("n", at(60), 2, True, "y"), ("n", at(0), 3, False, None)], keys + ", ok boolean, name string")
    assert sorted((r["station_id"], r["polled_at"]) for r in feeds.resolve_station_details(listing, details).collect()) == [(1, naive(0)), (2, naive(60))]


def test_an_interval_that_ends_with_the_outage_needs_one_successor(spark):
    # Both connectors span the outage and end with it; only the first has a row that starts there.
    rows = [("C1", 0, 200), ("C1", 200, None), ("C2", 0, 200), ("C2", 300, None)]
    rows = [("n", "connector", c, at(s), at(s), None if e is None else at(e)) for c, s, e in rows]
    history = spark.createDataFrame(rows, "network string, kind string, entity_id string, started_at timestamp, last_confirmed_at timestamp, ended_at timestamp")
    outage = spark.createDataFrame([("n", "g", at(100), at(200), "x")], "network string, gap_id string, g0 timestamp, g1 timestamp, reason string")
    assert [(r["rule"], r["count"]) for r in repair.validate_outages(history, outage).collect()] == [("missing_successor", 1)]


def test_windows_never_start_before_the_first_row_and_clip_what_crosses_them(spark):
    state = spark.createDataFrame([("a", at(7200)), ("b", at(90000)), ("new", None)], "network string, last_success_at timestamp")
    spans = [("a", "C1", 0, 7200), ("b", "C1", 0, 5000), ("b", "C2", 3000, 4000), ("b", "C3", 86400, 90000)]
    rows = spark.createDataFrame([(n, c, at(s), at(e)) for n, c, s, e in spans], "network string, connector_id string, estimated_started_at timestamp, estimated_ended_at timestamp")
    window = map_view.observation_window(state, rows, state, hours=24)
    assert {r["network"]: (r["window_start"], r["window_end"], r["coverage_hours"]) for r in window.collect()} == {
        "a": (naive(0), naive(7200), 2.0), "b": (naive(3600), naive(90000), 24.0), "new": (None, None, 0.0)}
    clipped = map_view.clip_to_window(rows, window).filter("network = 'b'").collect()
    assert sorted((r["connector_id"], r["clipped_start"], round(r["clipped_hours"] * 3600)) for r in clipped) == [
        ("C1", naive(3600), 1400), ("C2", naive(3600), 400), ("C3", naive(86400), 3600)]


def test_polls_report_what_they_opened(spark):
    d = write_script([(0, "1"), (60, "1"), (120, "6"), (600, None), (660, "6")], failures=[300])
    found = history_jobs.poll_change_counts(spark, d).orderBy("observed_at").collect()
    assert [(r["stations"], r["connectors"], r["station_intervals_opened"], r["connector_intervals_opened"], r["gaps_created"]) for r in found] == [
        (1, 1, 1, 1, 0), (1, 1, 0, 0, 0), (1, 1, 1, 1, 0), (1, 0, 1, 0, 1), (1, 1, 1, 1, 0)]


def test_battery_averages_leave_out_connectors_without_readings(spark):
    usage = spark.createDataFrame([("dolen", 2, 10.0, 50.0, 40.0), ("dolen", 1, 20.0, 20.0, None), ("dolen", 0, None, None, None)],
                                  "network string, readings long, first_battery double, last_battery double, gain double")
    networks = spark.createDataFrame([("dolen", "B"), ("estra", "C"), ("alpha", "A")], "network string, payload_shape string")
    assert sorted(map(tuple, sessions.poll_battery_summary(usage, networks).collect())) == [("dolen", 2, 15.0, 35.0, 40.0, 1), ("estra", 0, None, None, None, 0)]


def line(minute, *elements):
    return json.dumps({"polled_at": f"2026-05-04T10:{minute:02}:00+04:00", "connectors": list(elements)})


def test_compacted_logs_read_back_as_the_same_rows(spark, tmp_path):
    b = [{"station_id": "S", "connector_id": f"p{i}", "status": " Charging ".strip(), "power_kw": i, "price": None} for i in range(3)]
    c = {"station_id": 7, "connector_id": "7:1", "status": "status_9", "latitude": "40.5", "power_kw": None}
    logged = [("dolen", line(0, b[0], b[1])), ("dolen", line(0, b[2], b[0])), ("dolen", line(1, b[0])), ("estra", line(0, c, 5, {"connector_id": ""})), ("estra", "{cut")]
    d = write_poll_log(logged)
    rows = log_jobs.normalize_feed_c(spark, d).collect()
    assert [(r["station_id"], r["connector_id"], r["status"], r["latitude"], r["power_kw"]) for r in rows] == [("7", "7:1", "status_9", 40.5, None)]
    written = log_jobs.compact_poll_logs(spark, d, str(tmp_path / "out")).collect()
    assert sorted((r["network"], r["connectors"], r["first_line_id"], r["last_line_id"]) for r in written) == [("dolen", 1, 3, 3), ("dolen", 3, 1, 2), ("estra", 1, 4, 4)]
    lines = spark.read.text(str(tmp_path / "out" / "lines")).select("network", "value").collect()
    again = write_poll_log([(r["network"], r["value"]) for r in lines])
    for job in (log_jobs.normalize_feed_b, log_jobs.normalize_feed_c):
        before, after = (sorted(map(str, job(spark, folder).drop("line_id", "element_pos").collect())) for folder in (d, again))
        assert before == after and before
