"""Jobs that build and describe the feed-A history tables.

Every job takes the Spark session and the folder holding the stored tables and
returns a DataFrame. Jobs that maintain a stored table write it under a fresh
folder in the shared working folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.operators import gaps, history, observations, packed, polls, stored_history
from chargeline.plans.feed_a import FeedA
from chargeline.plans.history_store import feed_a
from chargeline.plans.io import join_path, write_and_read, write_in_place, write_parquet
from chargeline.session import new_output_dir


def clean_connector_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated, de-duplicated connector observations, plus a quarantine of rejected rows.

    Both tables are written, the clean one partitioned by network and poll date.
    """
    a = FeedA(spark, data_dir)
    out_dir = out_dir or new_output_dir(spark, "connector_observations")
    snapshots = a.tables.connector_snapshots
    repeated = write_and_read(observations.repeated_connectors(snapshots), join_path(new_output_dir(spark, "stages"), "repeated"))
    repeated = observations.few_hashes(repeated)
    write_parquet(observations.quarantined_connector_snapshots(snapshots, a.polls, repeated), join_path(out_dir, "quarantine"))
    columns = observations.CONNECTOR_OBSERVATION_COLUMNS
    clean = observations.clean_connector_observations(snapshots, a.polls, repeated).withColumn("poll_date", F.to_date("observed_at"))
    write_in_place(clean, join_path(out_dir, "clean"), ["network", "poll_date"])
    return spark.read.parquet(join_path(out_dir, "clean")).select(*columns)


def build_connector_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Connector status intervals, also written to ``out_dir``."""
    out_dir = out_dir or new_output_dir(spark, "connector_intervals")
    return write_and_read(FeedA(spark, data_dir).connector_intervals, join_path(out_dir, "connector_intervals"), ["network"])


def extend_connector_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored connector history, continued with the polls that came after it.

    Writes the extended intervals, the collector state from which the next run
    continues, and the gaps found among the new polls.
    """
    a = FeedA(spark, data_dir)
    t = a.tables
    out_dir = out_dir or new_output_dir(spark, "extended_history")
    a.also_numbered.append(t.stored_connector_intervals)
    stored = stored_history.newest_versions(packed.with_numbers(t.stored_connector_intervals, a.numbers), stored_history.KEYS)
    extension = stored_history.Extension(stored, t.stored_collector_state, a.numbered_connectors, t.collector_polls, a.repeated)
    write_parquet(extension.collector_state(), join_path(out_dir, "collector_state"))
    extension.seen = write_and_read(extension.seen, join_path(out_dir, "new_turns"))
    # The runs feed both the intervals and the gap counts.
    extension.runs = write_and_read(extension.runs, join_path(out_dir, "new_runs"))
    found = gaps.collector_gaps(extension.timeline, extension.new_attempts, extension.runs, None)
    write_parquet(found, join_path(out_dir, "collector_gaps"))
    return write_and_read(packed.with_texts(extension.intervals(), a.numbers), join_path(out_dir, "connector_intervals"))


def build_station_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Station status intervals, also written to ``out_dir``."""
    out_dir = out_dir or new_output_dir(spark, "station_intervals")
    return write_and_read(FeedA(spark, data_dir).station_intervals, join_path(out_dir, "station_intervals"), ["network"])


def detect_collector_gaps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gap audit rows with the number of station and connector rows each gap marked."""
    a = FeedA(spark, data_dir)
    out_dir = out_dir or new_output_dir(spark, "collector_gaps")
    return write_and_read(a.gaps, join_path(out_dir, "collector_gaps"))


def current_connectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    a = FeedA(spark, data_dir)
    out_dir = out_dir or new_output_dir(spark, "current_connectors")
    return write_and_read(a.current_connectors, join_path(out_dir, "connectors"))


def current_stations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    a = FeedA(spark, data_dir)
    out_dir = out_dir or new_output_dir(spark, "current_stations")
    return write_and_read(a.current_stations, join_path(out_dir, "stations"))


def collector_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedA(spark, data_dir).state


def late_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.late_polls(FeedA(spark, data_dir).polls)


def poll_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful poll: entities seen, intervals opened and whether a gap came before it."""
    a = FeedA(spark, data_dir)
    keys = ["network", "observed_at"]
    good = polls.distinct_attempts(a.polls).filter("ok").select("attempt_id", "network", "observed_at")
    stations = a.station_snapshots.groupBy("attempt_id").agg(F.countDistinct("station_id").alias("stations"))
    connectors = a.connector_snapshots.groupBy("attempt_id").agg(F.countDistinct("connector_id").alias("connectors"))
    s_opened = a.station_runs.groupBy("network", F.col("started_at").alias("observed_at")).agg(
        F.count("*").alias("station_intervals_opened")
    )
    c_opened = a.connector_runs.groupBy("network", F.col("started_at").alias("observed_at")).agg(
        F.count("*").alias("connector_intervals_opened")
    )
    out = (
        good.join(a.timeline.select("attempt_id", "gap_before"), "attempt_id", "left")
        .join(stations, "attempt_id", "left")
        .join(connectors, "attempt_id", "left")
        .join(s_opened, keys, "left")
        .join(c_opened, keys, "left")
    )
    return out.select(
        "attempt_id",
        "network",
        "observed_at",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("stations", "connectors", "station_intervals_opened", "connector_intervals_opened")
        ],
        F.coalesce(F.col("gap_before").cast("int"), F.lit(0)).alias("gaps_created"),
    )


def connector_midpoint_history(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    return feed_a(spark, data_dir, history_dir).connector_midpoints


def station_midpoint_history(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    return feed_a(spark, data_dir, history_dir).station_midpoints


def station_analytics(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    return feed_a(spark, data_dir, history_dir).station_analytics


def connector_analytics(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    return feed_a(spark, data_dir, history_dir).connector_analytics
