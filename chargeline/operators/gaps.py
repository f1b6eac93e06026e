"""Collector gap audit rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeline.functions.timecols import add_micros, micros, seconds_between, utc_iso_text
from chargeline.operators.polls import distinct_attempts

REASON_FAILURES = "poll_failures"
REASON_RESTART = "collector_restart_or_suspension"


def gap_id(started_at, ended_at):
    """Lowercase hex SHA-256 of 'S|E' with both bounds as UTC ISO-8601 text."""
    return F.sha2(F.concat(utc_iso_text(started_at), F.lit("|"), utc_iso_text(ended_at)), 256)


def collector_gaps(
    timeline: DataFrame, polls: DataFrame, closed_connector_runs: DataFrame, closed_station_runs: DataFrame | None
) -> DataFrame:
    """One audit row per gap between successive successful polls, with the interval rows it marked.

    Without station runs the number of marked station intervals is null.
    """
    gaps = timeline.filter("gap_before").select(
        "network",
        F.col("prev_poll_at").alias("_p"),
        add_micros(F.col("prev_poll_at"), 1).alias("started_at"),
        F.col("observed_at").alias("ended_at"),
    )
    # One pass over failures and gap ends in time order: a gap has failures when the last one before its end is after its start.
    failures = distinct_attempts(polls).filter(~F.col("ok")).select("network", F.col("attempted_at").alias("_at"), F.col("attempted_at").alias("_failure"))
    before = Window.partitionBy("network").orderBy(micros(F.col("_at"))).rangeBetween(Window.unboundedPreceding, -1)
    failed_between = (
        gaps.withColumn("_at", F.col("ended_at")).unionByName(failures, allowMissingColumns=True)
        .withColumn("_failure", F.max("_failure").over(before))
        .filter(F.col("_failure") > F.col("_p"))
        .select("network", "started_at", F.lit(True).alias("_failed"))
    )

    def marked(closed: DataFrame, name: str) -> DataFrame:
        return (
            closed.filter("closed_by_gap")
            .groupBy("network", add_micros(F.col("gap_last_poll_at"), 1).alias("started_at"))
            .agg(F.count("*").alias(name))
        )

    out = gaps.join(failed_between, ["network", "started_at"], "left").join(
        marked(closed_connector_runs, "connector_intervals_marked"), ["network", "started_at"], "left"
    )
    stations = F.lit(None)
    if closed_station_runs is not None:
        out = out.join(marked(closed_station_runs, "station_intervals_marked"), ["network", "started_at"], "left")
        stations = F.coalesce(F.col("station_intervals_marked"), F.lit(0))
    return out.select(
        "network",
        gap_id(F.col("started_at"), F.col("ended_at")).alias("gap_id"),
        "started_at",
        "ended_at",
        seconds_between(F.col("started_at"), F.col("ended_at")).alias("duration_seconds"),
        F.when(F.col("_failed"), REASON_FAILURES).otherwise(REASON_RESTART).alias("reason"),
        F.col("ended_at").alias("detected_at"),
        stations.cast("long").alias("station_intervals_marked"),
        F.coalesce(F.col("connector_intervals_marked"), F.lit(0)).cast("long").alias("connector_intervals_marked"),
    )
