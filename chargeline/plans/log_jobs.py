"""Jobs over the feed-B and feed-C poll logs: scanning, normalizing, sessions and poll statistics."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.functions.timecols import utc_iso_text
from chargeline.operators import sessions as ops
from chargeline.plans.io import join_path, write_and_read, write_parquet
from chargeline.session import new_output_dir, use_utc
from chargeline.sources import poll_logs as logs
from chargeline.sources.tables import Tables

# The reporting instant used when none is given: the end of the stored span.
DEFAULT_AS_OF = "2026-05-08 00:00:00"


class PollLogs:
    """The poll-log pipeline of one data folder as lazy DataFrames."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = use_utc(spark)
        self.tables = Tables(spark, data_dir)

    @cached_property
    def networks(self) -> DataFrame:
        return self.tables.networks

    def _lines_of(self, shape: str) -> DataFrame:
        names = self.networks.filter(F.col("payload_shape") == shape).select("network")
        return self.tables.poll_logs.join(F.broadcast(names), "network", "left_semi")

    @cached_property
    def feed_b(self) -> DataFrame:
        return logs.normalize_feed_b(logs.read_poll_logs(self._lines_of("B")))

    @cached_property
    def feed_c(self) -> DataFrame:
        return logs.normalize_feed_c(logs.read_poll_logs(self._lines_of("C")))

    def rows(self, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
        """Element rows of both feeds inside the lookback, filtered before anything else."""
        b = ops.in_lookback(self.feed_b, as_of, hours)
        c = ops.in_lookback(self.feed_c, as_of, hours)
        return ops.log_rows(b, c, self.networks)

    def rows_and_cadence(self, as_of, hours) -> tuple[DataFrame, DataFrame]:
        """The rows of the lookback and the cadence found in them; stored first, so that the lines are parsed once."""
        rows = write_and_read(self.rows(as_of, hours), join_path(new_output_dir(self.spark, "log_rows"), "rows"))
        return rows, ops.poll_cadence(rows, self.networks)

    def sessions(self, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
        return ops.charging_sessions(ops.one_row_per_poll(self.rows(as_of, hours)))

    def cadence(self, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
        return ops.poll_cadence(self.rows(as_of, hours), self.networks)


def read_poll_logs(spark: SparkSession, data_dir: str, cutoff=None, out_dir: str | None = None) -> DataFrame:
    """Good poll lines (one row each) after writing the quarantine of malformed lines."""
    t = Tables(use_utc(spark), data_dir)
    out_dir = out_dir or new_output_dir(spark, "poll_log_quarantine")
    write_parquet(logs.quarantined_poll_lines(t.poll_logs), join_path(out_dir, "quarantine"))
    return logs.read_poll_logs(t.poll_logs, cutoff).select("line_id", "network", "polled_at", "connector_count")


def normalize_feed_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return PollLogs(spark, data_dir).feed_b


def normalize_feed_c(spark: SparkSession, data_dir: str) -> DataFrame:
    return PollLogs(spark, data_dir).feed_c


def charging_sessions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    return PollLogs(spark, data_dir).sessions(as_of, hours)


def session_summary_b(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    p = PollLogs(spark, data_dir)
    return ops.session_summary_b(p.sessions(as_of, hours), p.networks)


def session_summary_c(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    p = PollLogs(spark, data_dir)
    return ops.session_summary_c(p.sessions(as_of, hours), p.networks)


def hours_by_power_tier(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    return ops.hours_by_power_tier(PollLogs(spark, data_dir).sessions(as_of, hours))


def sessions_by_station(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    return ops.sessions_by_station(PollLogs(spark, data_dir).sessions(as_of, hours))


def top_stations(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    p = PollLogs(spark, data_dir)
    return ops.top_stations(ops.sessions_by_station(p.sessions(as_of, hours)), p.networks)


def poll_cadence(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    return PollLogs(spark, data_dir).cadence(as_of, hours)


def poll_hours_by_status(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    p = PollLogs(spark, data_dir)
    return ops.poll_hours_by_status(*p.rows_and_cadence(as_of, hours))


def poll_usage_by_connector(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                            hours: float = 24) -> DataFrame:
    p = PollLogs(spark, data_dir)
    rows, cadence = p.rows_and_cadence(as_of, hours)
    return ops.poll_usage_by_connector(ops.one_row_per_poll(rows), cadence)


def poll_battery_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    p = PollLogs(spark, data_dir)
    rows, cadence = p.rows_and_cadence(as_of, hours)
    usage = ops.poll_usage_by_connector(ops.one_row_per_poll(rows), cadence)
    return ops.poll_battery_summary(usage, p.networks)


def compact_poll_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite both logs as one JSON line per poll holding every element seen at that poll time.

    Lines are written as gzip text partitioned by network; the returned rows describe
    each written line.
    """
    p = PollLogs(spark, data_dir)
    out_dir = out_dir or new_output_dir(spark, "compacted_poll_logs")
    elements = []
    for rows, columns in ((p.feed_b, logs.FEED_B_COLUMNS), (p.feed_c, logs.FEED_C_COLUMNS)):
        elements.append(rows.select(
            "network", "polled_at", "line_id", "element_pos",
            F.to_json(F.struct(*columns)).alias("element"),
        ))
    allrows = elements[0].unionByName(elements[1])
    polls = allrows.groupBy("network", "polled_at").agg(
        F.array_sort(F.collect_list(F.struct("line_id", "element_pos", "element"))).alias("_items"),
        F.count("*").alias("connectors"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )
    text = F.concat(
        F.lit('{"polled_at":"'), utc_iso_text(F.col("polled_at")), F.lit('","connectors":['),
        F.array_join(F.transform(F.col("_items"), lambda x: x["element"]), ","), F.lit("]}"),
    )
    # Stored by column, the long and repetitive lines take a small part of their size.
    polls = write_and_read(polls.select("network", "polled_at", "connectors", "first_line_id", "last_line_id", text.alias("value")),
                           join_path(out_dir, "polls"))
    polls.select("network", "value").write.partitionBy("network").option("compression", "gzip").text(join_path(out_dir, "lines"))
    return polls.select("network", "polled_at", F.col("connectors").cast("long").alias("connectors"),
                        "first_line_id", "last_line_id")


def poll_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed poll-log line with the reason why it cannot be used."""
    return logs.quarantined_poll_lines(PollLogs(spark, data_dir).tables.poll_logs).select("line_id", "network", "reason", "line")
