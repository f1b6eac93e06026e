"""Lookups, rankings and reports on hand-worked rows with ties, nulls and wildcards."""

import datetime as dt

import pytest

from chargeline.operators import lookups, map_view, repair, sessions

NOON = dt.datetime(2026, 5, 7, 12)


def ago(minutes):
    return NOON - dt.timedelta(minutes=minutes)


def values(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


@pytest.fixture(scope="module")
def stations(spark):
    rows = [("n", "s1", "Alpha_1", "Main 50% Road", "busy"), ("n", "s2", "alphaX1", None, "available"), ("n", "s3", None, "Side Way", "busy"),
            ("n", "s4", "Alpha_1", "North", "busy"), ("m", "s5", "Beta", "Main Road", "unknown")]
    df = spark.createDataFrame(rows, "network string, station_id string, name string, address string, current_status string")
    return df.selectExpr("*", "1.0D AS latitude", "2.0D AS longitude", f"timestamp'{NOON}' AS updated_at")


@pytest.fixture(scope="module")
def connectors(spark):
    rows = [("n", "s1", "c1", "E2", 1, "available"), ("n", "s1", "c2", "E1", 2, "charging"), ("n", "s1", "c3", "E1", None, "available"),
            ("n", "s1", "c0", None, 1, "unknown"), ("n", "s2", "c9", "E1", 1, "maintenance")]
    df = spark.createDataFrame(rows, "network string, station_id string, connector_id string, evse_id string, connector_number int, status string")
    return df.selectExpr("*", "'CCS2' AS connector_type", "50.0D AS power_kw", "9.0D AS price", "null AS state_of_battery", f"timestamp'{NOON}' AS updated_at")


@pytest.fixture(scope="module")
def state(spark):
    rows = [("n", ago(1), ago(1), 7, 0, None), ("m", ago(0), ago(3), 5, 2, "timeout"), ("new", ago(0), None, 0, 4, "timeout")]
    return spark.createDataFrame(rows, "network string, last_attempt_at timestamp, last_success_at timestamp, poll_count long, "
                                       "consecutive_failures int, last_error string")


@pytest.fixture(scope="module")
def gaps(spark):
    rows = [("n", "g1", ago(90), ago(60)), ("n", "g2", ago(50), ago(10)), ("m", "g3", ago(6000), ago(5000))]
    df = spark.createDataFrame(rows, "network string, gap_id string, started_at timestamp, ended_at timestamp")
    return df.selectExpr("*", "1.0D AS duration_seconds", "'poll_failures' AS reason", "1L AS station_intervals_marked", "2L AS connector_intervals_marked")


def test_search_takes_wildcards_and_literal_text(stations, connectors):
    counts = lookups.station_connector_counts(stations, connectors)
    assert sorted(values(counts, "station_id", "total_connectors", "available_connectors")) == [
        ("s1", 4, 2), ("s2", 1, 0), ("s3", 0, 0), ("s4", 0, 0), ("s5", 0, 0)]

    def found(**wanted):
        return sorted(r[0] for r in values(lookups.search_stations(counts, **wanted), "station_id"))

    assert found(query="ALPHA_1") == ["s1", "s2", "s4"] and found(query="a.pha") == []
    assert found(query="main%road") == ["s1", "s5"] and found(status="busy", query="s") == ["s3"]


def test_pages_follow_name_network_and_id(stations, connectors):
    counts = lookups.station_connector_counts(stations, connectors)
    assert values(lookups.page_stations(counts, limit=3), "position", "station_id") == [(1, "s1"), (2, "s4"), (3, "s5")]
    assert values(lookups.page_stations(counts, limit=3, offset=3), "position", "station_id") == [(4, "s2"), (5, "s3")]


def test_station_detail_orders_connectors_with_nulls_last(stations, connectors):
    nested = {r["station_id"]: [c["connector_id"] for c in r["connectors"]] for r in lookups.station_detail(stations, connectors).collect()}
    assert nested == {"s1": ["c2", "c3", "c1", "c0"], "s2": ["c9"], "s3": [], "s4": [], "s5": []}


def test_status_counts_and_report(spark, stations, connectors, state):
    counts = {r[:3]: r[3] for r in values(lookups.status_summary(stations, connectors, state), "network", "kind", "status", "count")}
    assert counts[("n", "station", "busy")] == 3 and counts[("n", "connector", "available")] == 2 and len(counts) == 7
    zones = spark.createDataFrame([("n", "Asia/Yerevan"), ("m", "UTC"), ("new", "UTC")], "network string, time_zone string")
    report = {r["network"]: r for r in lookups.status_report(state, stations, connectors, zones, str(NOON), busy_limit=2).collect()}
    n = report["n"]
    assert (n["stations_busy"], n["stations_maintenance"], n["stations_total"], n["connectors_total"]) == (3, 0, 4, 5)
    assert (n["updated_local"], n["age_minutes"], n["busy_stations"]) == ("2026-05-07 15:59", 1, ["Alpha_1", "Alpha_1"])
    assert report["new"]["busy_stations"] == [] and report["new"]["stations_total"] == 0


def test_collector_health_and_gaps(state, stations, connectors, gaps):
    health = lookups.collector_health(state, stations, connectors, stations, connectors, gaps, str(NOON))
    assert sorted(values(health, "network", "health", "stale", "gaps", "latest_gap_id", "data_age_seconds"), key=str) == [
        ("m", "degraded", True, 1, "g3", 180.0), ("n", "healthy", False, 2, "g2", 60.0), ("new", "initializing", True, 0, None, None)]
    assert sorted(values(lookups.latest_gap(gaps), "network", "gap_id")) == [("m", "g3"), ("n", "g2")]
    assert sorted(values(lookups.list_gaps(gaps, str(NOON), hours=1), "gap_id")) == [("g1",), ("g2",)]


def test_connector_history_shows_the_last_success_for_open_rows(spark, state):
    rows = [("n", "c", ago(300), ago(200), ago(190)), ("n", "c", ago(190), ago(70), ago(60)), ("n", "c", ago(60), ago(60), None)]
    history = spark.createDataFrame(rows, "network string, connector_id string, started_at timestamp, last_confirmed_at timestamp, ended_at timestamp")
    history = history.selectExpr("*", "'s' AS station_id", "'1' AS status_code", "'available' AS status", "'d' AS status_description")
    got = lookups.connector_history(history, state, str(NOON), hours=1, ids=["c"]).orderBy("started_at")
    assert values(got, "last_confirmed_at", "confirmed_duration_seconds") == [(ago(70), 130 * 60), (ago(1), 59 * 60)]


def test_backfill_tags_only_filled_rows_without_a_basis(spark, connectors):
    rows = [("n", "c1", None, 1.0, None), ("n", "c2", None, None, "seen"), ("n", "gone", None, None, None), ("n", "c3", 2.0, 3.0, None)]
    history = spark.createDataFrame(rows, "network string, connector_id string, power_kw double, price double, metadata_basis string")
    got = {r["connector_id"]: tuple(r)[2:] for r in lookups.backfill_interval_metadata(history, connectors).collect()}
    assert got == {"c1": (50.0, 1.0, "backfilled_from_current_connector"), "c2": (50.0, 9.0, "seen"), "gone": (None, None, None), "c3": (2.0, 3.0, None)}


def test_overlaps_need_a_predecessor_that_has_not_ended(spark):
    rows = [("n", "a", ago(9), ago(5)), ("n", "a", ago(6), ago(4)), ("n", "a", ago(4), None), ("n", "a", ago(2), None), ("n", "b", ago(3), None)]
    history = spark.createDataFrame(rows, "network string, connector_id string, started_at timestamp, ended_at timestamp")
    assert sorted(values(repair.overlapping_intervals(history), "started_at", "previous_started_at")) == [(ago(6), ago(9)), (ago(2), ago(4))]


@pytest.fixture(scope="module")
def metrics(spark):
    # name, address, status, latitude, busy, known, observed, maintenance, charging, revenue, rated energy, rated revenue
    rows = [("a", "B", "X 1", "busy", 0.011, 4.0, 8.0, 10.0, 1.0, 2.0, 50.0, 10.0, 500.0), ("b", "A", None, "available", 0.019, 4.0, 8.0, 10.0, 2.0, 2.0, 70.0, 0.0, 0.0),
            ("c", None, "x 2", "busy", -0.001, 1.0, 2.0, 2.0, 0.0, 0.5, 5.0, 4.0, 8.0), ("d", "D", "y", "unknown", None, None, 0.0, 0.0, 0.0, 0.0, 0.0, None, None)]
    names = ("station_id string, name string, address string, current_status string, latitude double, busy_hours double, known_hours double, observed_hours double, "
             "maintenance_hours double, charging_hours double, scenario_revenue double, rated_energy_ceiling_kwh double, rated_power_revenue_ceiling double")
    return spark.createDataFrame(rows, names).selectExpr("'n' AS network", "*", "latitude AS longitude", "busy_hours / 10 AS busy_percent", "0.5D AS coverage_percent")


def test_map_filters_cells_and_colours(metrics):
    chosen = map_view.filter_station_metrics(metrics, status="busy", query=" X ")
    assert sorted(values(chosen, "station_id")) == [("a",), ("c",)]
    cells = map_view.filtered_grid_areas(map_view.filter_station_metrics(metrics), 0.02).orderBy("cell_lat")
    assert values(cells, "cell_lat", "cell_lon", "station_count", "busy_hours", "busy_percent", "busiest_station") == [
        (-1, -1, 1, 1.0, 0.5, None), (0, 0, 2, 8.0, 0.5, "A")]
    assert sorted(values(map_view.metric_intensity(metrics), "station_id", "share", "band")) == [
        ("a", 1.0, 4), ("b", 1.0, 4), ("c", 0.25, 1), ("d", None, None)]
    assert values(map_view.rank_by_metric(metrics, k=3).orderBy("rank"), "rank", "station_id") == [(1, "b"), (2, "a"), (3, "c")]


def test_a_station_without_a_name_comes_last_in_a_tie(metrics):
    tied = metrics.filter("station_id = 'a'").unionByName(metrics.filter("station_id = 'a'").selectExpr("* EXCEPT (name)", "null AS name"))
    assert values(map_view.filtered_grid_areas(map_view.filter_station_metrics(tied), 0.02), "station_count", "busiest_station") == [(2, "B")]


def test_log_session_summaries(spark):
    networks = spark.createDataFrame([("b", "B"), ("c", "C"), ("quiet", "C")], "network string, payload_shape string")
    rows = [("c", "S", "x", 1.0, 60.0, True, 10.0, 50.0), ("c", "S", "x", 2.0, None, False, None, 40.0), ("c", "R", None, 3.0, 60.0, True, 20.0, 30.0),
            ("b", "T", "y", 1.0, 22.0, False, None, None), ("b", "U", "y", 1.0, 22.0, False, None, None)]
    found = spark.createDataFrame(rows, "network string, station_name string, address string, duration_hours double, power_kw double, is_dc boolean, "
                                        "battery_in double, battery_out double").selectExpr("*", "10.0D AS price")
    summary = {r["network"]: r for r in sessions.session_summary_c(found, networks).collect()}
    c = summary["c"]
    assert (c["sessions"], c["total_hours"], c["ac_hours"], c["dc_hours"], c["revenue_default"]) == (3, 6.0, 2.0, 4.0, 1200.0)
    assert (c["battery_in_avg"], c["battery_out_avg"], c["battery_gain_avg"]) == (15.0, 40.0, 25.0) and summary["quiet"]["sessions"] == 0
    tiers = sessions.hours_by_power_tier(found)
    assert sorted(values(tiers, "network", "current_class", "power_kw", "hours", "sessions")) == [("b", "AC", 22.0, 2.0, 2), ("c", "AC", 0.0, 2.0, 1), ("c", "DC", 60.0, 4.0, 2)]
    by_station = sessions.sessions_by_station(found)
    assert ("c", "S", 2, 3.0) in values(by_station, "network", "station_name", "cars_served", "hours")
    top = sorted(values(sessions.top_stations(by_station, networks), "network", "measure", "rank", "station_name"))
    assert top == [("b", "cars", 1, "T"), ("b", "cars", 2, "U"), ("b", "hours", 1, "T"), ("b", "hours", 2, "U"),
                   ("c", "cars", 1, "S"), ("c", "cars", 2, "R"), ("c", "hours", 1, "R"), ("c", "hours", 2, "S")]
