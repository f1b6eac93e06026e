"""Only whole JSON texts of the right types count. All lines and bodies are made up for the tests."""

from chargeline.operators import gaps, observations, repair
from chargeline.sources import poll_logs
from scenarios import at

GOOD = '{"polled_at":"2026-05-04T10:00:00+04:00","connectors":[]}'


def test_malformed_log_lines_get_their_first_reason(spark):
    lines = {
        GOOD: None, f"  {GOOD} ": None, None: "blank", " \t": "blank", f"{GOOD} trailing": "invalid_json", GOOD + GOOD: "invalid_json",
        GOOD[:-4]: "invalid_json", "[1]": "not_object", '{"polled_at":"2026-05-04","connectors":[]}': "bad_time",
        '{"polled_at":"2026-05-04T10:00:00","connectors":[]}': "bad_time", '{"polled_at":5,"connectors":[]}': "bad_time",
        '{"polled_at":"2026-05-04T10:00:00Z","connectors":{}}': "no_connectors", f'{GOOD},"x":{GOOD}': "invalid_json",
    }
    table = spark.createDataFrame([(i, "n", t) for i, t in enumerate([*lines, "[1]"])], "line_id long, network string, line string")
    found = {r["line_id"]: r["reason"] for r in poll_logs.quarantined_poll_lines(table).collect()}
    assert found == {i: r for i, r in enumerate([*lines.values(), "not_object"]) if r}
    assert sorted(r["line_id"] for r in poll_logs.read_poll_logs(table).collect()) == [0, 1]


def test_successful_poll_without_observed_time_keeps_its_rows(spark):
    snapshot = {c: None for c in observations.CONNECTOR_OBSERVATION_COLUMNS} | {"attempt_id": 1, "connector_id": "c", "item_pos": 0}
    kinds = {"attempt_id": "long", "item_pos": "int", "observed_at": "timestamp"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in snapshot)
    rows = spark.createDataFrame([tuple(snapshot.values())], schema)
    polls = spark.createDataFrame([(1, "n", None, True)], "attempt_id long, network string, observed_at timestamp, ok boolean")
    assert observations.clean_connector_observations(rows, polls).count() == 1
    assert observations.quarantined_connector_snapshots(rows, polls).count() == 0


def test_intervals_meet_outages_once_whatever_days_they_share(spark):
    day = 86400
    rows = [("a", at(0), at(5 * day)), ("b", at(2 * day), None), ("c", at(0), at(day)), ("d", at(3 * day), at(3 * day + 5))]
    table = spark.createDataFrame([("n", *r) for r in rows], "network string, entity_id string, started_at timestamp, ended_at timestamp")
    outages = spark.createDataFrame([("n", "g", at(2 * day + 10), at(4 * day), "x"), ("m", "h", at(0), at(day), "x")],
                                    "network string, gap_id string, g0 timestamp, g1 timestamp, reason string")
    met = repair.with_near_outages(table, outages).select("entity_id", "gap_id").collect()
    assert sorted(map(tuple, met)) == [("a", "g"), ("b", "g"), ("d", "g")]


def test_gap_reason_names_failures_only_inside_the_gap(spark):
    timeline = spark.createDataFrame([("n", at(0), at(300), True), ("n", at(600), at(1000), True)],
                                     "network string, prev_poll_at timestamp, observed_at timestamp, gap_before boolean")
    polls = spark.createDataFrame([(1, "n", at(100), False), (2, "n", at(500), False)],
                                  "attempt_id long, network string, attempted_at timestamp, ok boolean")
    closed = spark.createDataFrame([], "network string, closed_by_gap boolean, gap_last_poll_at timestamp")
    found = gaps.collector_gaps(timeline, polls, closed, closed).orderBy("started_at").collect()
    assert [r["reason"] for r in found] == [gaps.REASON_FAILURES, gaps.REASON_RESTART]
