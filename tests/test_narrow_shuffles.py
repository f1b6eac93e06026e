"""Observations and packed snapshots stay the same while only little of them is shuffled."""

from pyspark.sql import functions as F

from chargeline.operators import observations, packed
from chargeline.plans import history_jobs
from chargeline.plans.feed_a import FeedA
from chargeline.sources import poll_logs


def _snapshots(spark):
    """Made-up polls: connector c1 comes twice in attempt 65, three times in 70, and as an exact copy in 130."""
    rows = [(attempt, f"c{c}", c, "1") for attempt in (64, 65, 66, 70, 130, 131) for c in range(3)]
    rows += [(65, "c1", 9, "2"), (70, "c1", 8, "4"), (70, "c1", 7, "6"), (130, "c1", 1, "1"), (131, None, 5, "1"), (131, None, 6, "1")]
    frame = spark.createDataFrame(rows, "attempt_id long, connector_id string, item_pos int, status_code string")
    return frame.selectExpr(
        "*", "'a' network", "timestamp_seconds(1777852800 + attempt_id) observed_at", "'s' station_id", "'e' evse_id", "1 connector_number",
        "'CCS2' connector_type", "'DC' connector_type_group", "50D power_kw", "1D price", "'' status_description", "0D state_of_battery", "false is_preparing")


def test_only_repeated_connectors_are_compared(spark):
    snapshots = _snapshots(spark)
    polls = spark.createDataFrame([(64, True), (65, True), (70, True), (130, True), (131, True), (66, False)], "attempt_id long, ok boolean").withColumn(
        "observed_at", F.expr("timestamp_seconds(1777852800 + attempt_id)"))
    repeated = observations.repeated_connectors(snapshots)
    # c1 in the four attempts that share a word with the threefold one, its copy in 130, and the two without an id.
    assert repeated.count() == 6
    for rows in (observations.clean_connector_observations, observations.quarantined_connector_snapshots):
        narrow, whole = rows(snapshots, polls, repeated), rows(snapshots, polls)
        assert sorted(map(str, narrow.collect())) == sorted(map(str, whole.collect()))


def test_clean_observations_are_written_where_they_are(spark, sf001, monkeypatch):
    """Whole rows are neither gathered nor sorted for the partitioned table."""
    plans = []
    write = history_jobs.write_in_place

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, *args)

    monkeypatch.setattr(history_jobs, "write_in_place", noted)
    assert history_jobs.clean_connector_observations(spark, sf001).count() > 0
    assert len(plans) == 1 and "Rebalance" not in plans[0] and "LeftAnti" in plans[0]


def test_numbers_keep_equality_order_and_nulls_of_texts(spark):
    rows = spark.createDataFrame([("b", "é"), ("a", None), ("B", "b"), (None, "")], "station_id string, name string")
    numbers = packed.numbered_texts(rows).localCheckpoint()
    coded = packed.with_numbers(rows, numbers)
    assert coded.dtypes == [("station_id", "bigint"), ("name", "bigint")]
    assert sorted(map(str, packed.with_texts(coded, numbers).collect())) == sorted(map(str, rows.collect()))
    assert [r.text for r in numbers.orderBy("number").collect()] == ["", "B", "a", "b", "é"]


def test_repeats_are_found_from_few_rows_where_polls_show_many_connectors(spark):
    """Made-up polls that show 640 connectors; the fourth repeats one of them."""
    rows = spark.range(8 * 640).selectExpr("id div 640 attempt_id", "'a' network", "concat('c', id % 640) connector_id", "id % 640 item_pos")
    rows = rows.union(spark.createDataFrame([(3, "a", "c77", 900)], rows.schema))
    numbers = packed.numbered_texts(rows).localCheckpoint()
    coded, places = packed.with_numbers(rows, numbers), packed.connector_places(numbers).localCheckpoint()
    assert places.agg(F.count_distinct(F.shiftright("place", 6))).first()[0] <= 10 + places.rdd.getNumPartitions()
    repeated = observations.repeated_in_places(coded, places)
    assert repeated.count() == 1
    found = packed.with_texts(observations.shown_again(coded, repeated).filter("shown IS NOT NULL"), numbers)
    assert sorted(found.select("attempt_id", "connector_id", "item_pos").collect()) == [(3, "c77", 77), (3, "c77", 900)]


def test_the_repeats_of_a_bundle_are_looked_for_once(spark, sf001, monkeypatch):
    """Connectors and stations are packed from the snapshots several times, but share their repeats and status codes."""
    calls = []
    for module, name in ((observations, "repeated_in_places"), (packed, "station_codes")):
        monkeypatch.setattr(module, name, lambda *args, f=getattr(module, name), name=name: (calls.append(name), f(*args))[1])
    a = FeedA(spark, sf001)
    assert a.current_stations.columns and a.current_connectors.columns and a.station_runs.columns
    assert sorted(calls) == ["repeated_in_places", "station_codes"]


def test_poll_lines_are_not_moved_to_find_copies(spark):
    """Made-up lines, one of which comes three times in one network and once in another."""
    texts = [(1, "b", "x"), (2, "b", "y"), (3, "b", "x"), (4, "b", "x"), (5, "c", "x"), (6, "c", None), (7, "c", None)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        first = poll_logs._first_copies(spark.createDataFrame(texts, "line_id long, network string, line string"))
        assert "SortMergeJoin" not in first._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.line_id for r in first.collect()) == [1, 2, 5, 6]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
