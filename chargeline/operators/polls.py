"""Collector polls: the poll timeline, collector state and late arrivals.

Feed-A polls are the clock of every history: an interval closes at the
network's previous successful poll, and a stretch longer than the gap threshold
between two successful polls is a collector gap. One row per poll is small next
to the observations (one per entity per poll), so per-network windows here hold
a bounded number of rows however many stations a network has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeline.functions.timecols import MICROS_PER_SECOND, micros

GAP_THRESHOLD_SECONDS = 120
ERROR_TEXT_LIMIT = 1_000


def distinct_attempts(polls: DataFrame) -> DataFrame:
    """One row per attempt; attempt rows logged twice are identical copies."""
    return polls.dropDuplicates(["attempt_id"])


def successful_polls(polls: DataFrame) -> DataFrame:
    return distinct_attempts(polls).filter(F.col("ok") & F.col("observed_at").isNotNull()).select(
        "network", "attempt_id", "observed_at", "attempted_at", "landed_at", "response_hash"
    )


def poll_timeline(polls: DataFrame, gap_seconds: int = GAP_THRESHOLD_SECONDS) -> DataFrame:
    """Successful polls in event-time order with their neighbours and segment number.

    Columns: network, attempt_id, observed_at, prev_poll_at, next_poll_at,
    gap_before, gap_after, segment. A gap lies between successive successful polls
    more than ``gap_seconds`` apart (strictly); ``segment`` counts the gaps before a
    poll, so the polls between two gaps share one segment number.
    """
    threshold = gap_seconds * MICROS_PER_SECOND
    w = Window.partitionBy("network").orderBy("observed_at", "attempt_id")
    # Copies of an attempt are identical rows and sort next to each other, so they
    # are dropped inside the same window instead of by a separate shuffle.
    t = polls.filter(F.col("ok") & F.col("observed_at").isNotNull()).select("network", "attempt_id", "observed_at")
    t = t.withColumn("_copy", F.coalesce(F.lag("attempt_id").over(w) == F.col("attempt_id"), F.lit(False)))
    t = t.filter(~F.col("_copy")).drop("_copy")
    t = t.withColumn("prev_poll_at", F.lag("observed_at").over(w)).withColumn(
        "next_poll_at", F.lead("observed_at").over(w)
    )
    t = t.withColumn(
        "gap_before",
        F.coalesce(micros(F.col("observed_at")) - micros(F.col("prev_poll_at")) > threshold, F.lit(False)),
    ).withColumn(
        "gap_after",
        F.coalesce(micros(F.col("next_poll_at")) - micros(F.col("observed_at")) > threshold, F.lit(False)),
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return t.withColumn("segment", F.sum(F.col("gap_before").cast("long")).over(running))


def segment_gaps(timeline: DataFrame) -> DataFrame:
    """One row per gap: the segment it closes, its last poll p and the next poll t."""
    return timeline.filter("gap_after").select(
        "network",
        "segment",
        F.col("observed_at").alias("gap_last_poll_at"),
        F.col("next_poll_at").alias("gap_next_poll_at"),
    )


def collector_state(polls: DataFrame) -> DataFrame:
    """Per network: last attempt and success, success count, last hash, trailing failures and last error."""
    a = distinct_attempts(polls)
    last_success = a.groupBy("network").agg(
        F.max("attempted_at").alias("last_attempt_at"),
        F.max(F.when(F.col("ok"), F.col("observed_at"))).alias("last_success_at"),
        F.max(F.when(F.col("ok"), F.col("attempted_at"))).alias("_last_success_attempt"),
        F.count_if(F.col("ok")).alias("poll_count"),
        F.max_by(F.when(F.col("ok"), F.col("response_hash")), F.when(F.col("ok"), F.col("observed_at"))).alias(
            "last_response_hash"
        ),
    )
    failures = (
        a.filter(~F.col("ok"))
        .join(F.broadcast(last_success.select("network", "_last_success_attempt")), "network")
        .filter(F.col("_last_success_attempt").isNull() | (F.col("attempted_at") > F.col("_last_success_attempt")))
        .groupBy("network")
        .agg(
            F.count("*").cast("int").alias("consecutive_failures"),
            F.max_by(F.col("error"), F.col("attempted_at")).alias("last_error_full"),
        )
    )
    return (
        last_success.join(failures, "network", "left")
        .select(
            "network",
            "last_attempt_at",
            "last_success_at",
            F.col("poll_count").cast("long").alias("poll_count"),
            "last_response_hash",
            F.coalesce(F.col("consecutive_failures"), F.lit(0)).cast("int").alias("consecutive_failures"),
            F.substring(F.col("last_error_full"), 1, ERROR_TEXT_LIMIT).alias("last_error"),
        )
    )


def late_polls(polls: DataFrame) -> DataFrame:
    """Successful attempts that landed after a later poll of the same network had already landed.

    A poll is late when its observed_at is at or before the largest observed_at
    among successful attempts of the network with a strictly earlier landed_at.
    """
    ok = successful_polls(polls)
    # A range frame needs a numeric order key, so order by landed_at in microseconds;
    # the frame then excludes attempts that landed at the same instant.
    ok = ok.withColumn("_landed_us", micros(F.col("landed_at")))
    w = Window.partitionBy("network").orderBy("_landed_us").rangeBetween(Window.unboundedPreceding, -1)
    ok = ok.withColumn("_ahead", F.max("observed_at").over(w))
    return ok.filter(F.col("observed_at") <= F.col("_ahead")).select(
        "attempt_id",
        "network",
        "observed_at",
        "landed_at",
        ((micros(F.col("_ahead")) - micros(F.col("observed_at"))) / F.lit(float(MICROS_PER_SECOND))).alias(
            "behind_seconds"
        ),
    )
