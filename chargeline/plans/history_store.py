"""A feed-A history kept by day, from which every report can be answered without the snapshots.

The folder holds

* ``connector_intervals`` and ``station_intervals`` by day (see ``operators.days``),
* ``connector_days`` and ``station_days``, sums per entity and day,
* ``state``, ``gaps``, ``current_connectors`` and ``current_stations``,
* ``revisions``: days written anew since, and ``revised_days``, which names the
  revision that counts for each of them. Files once written never change.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chargeline.operators import days, map_view, midpoint, utilization
from chargeline.plans.feed_a import FeedA
from chargeline.plans.io import join_path, read_if_written, write_parquet
from chargeline.session import new_output_dir

INTERVALS = ("connector_intervals", "station_intervals")
SUMS = ("connector_days", "station_days")
TABLES = ("state", "gaps", "current_connectors", "current_stations")


def last_day(state: DataFrame) -> dt.date | None:
    """The day of the last successful poll of any network; ``state`` has one row per network."""
    return state.agg(F.to_date(F.max("last_success_at"))).first()[0]


class Revision:
    """Days of a stored history written anew; they count once the revision is published."""

    def __init__(self, spark: SparkSession, history_dir: str, number: int):
        self.spark, self.history_dir, self.number = spark, history_dir, number
        self.folder = f"{number:06d}-{uuid.uuid4().hex[:12]}"

    def path(self, *parts: str) -> str:
        return join_path(self.history_dir, "revisions", self.folder, *parts)

    def publish(self, revised: Iterable[dt.date]) -> None:
        rows = [(day, self.number, self.folder) for day in revised]
        table = self.spark.createDataFrame(rows, "day date, number int, folder string").coalesce(1)
        table.write.mode("append").parquet(join_path(self.history_dir, "revised_days"))


class StoredFeedA(FeedA):
    """The feed-A tables as an earlier ``store_history`` wrote them.

    Intervals are read from the days between ``since`` and ``until`` only.
    """

    def __init__(self, spark: SparkSession, data_dir: str, history_dir: str, since: Column | None = None, until: Column | None = None):
        super().__init__(spark, data_dir)
        self.history_dir, self.since, self.until_at = history_dir, since, until

    @cached_property
    def revised_days(self) -> list[Row]:
        """(day, number, folder) of every published revision; a row per revised day."""
        published = read_if_written(self.spark, join_path(self.history_dir, "revised_days"))
        return [] if published is None else published.collect()

    def stored(self, name: str) -> DataFrame:
        """One stored table, with every day as its latest revision left it."""
        rows = self.spark.read.parquet(join_path(self.history_dir, name))
        newest = {r["day"]: r["folder"] for r in sorted(self.revised_days, key=lambda r: r["number"])}
        if not newest or name not in (*INTERVALS, *SUMS):
            return rows
        current = rows.filter(~F.col("day").isin(list(newest)))
        for folder in set(newest.values()):
            revised = self.spark.read.schema(rows.schema).parquet(join_path(self.history_dir, "revisions", folder, name))
            current = current.unionByName(revised.filter(F.col("day").isin([day for day, f in newest.items() if f == folder])))
        return current

    def revision_tables(self, name: str) -> DataFrame | None:
        """The table of that name from all published revisions together."""
        folders = {r["folder"] for r in self.revised_days}
        return self.spark.read.parquet(*[join_path(self.history_dir, "revisions", f, name) for f in folders]) if folders else None

    def new_revision(self) -> Revision:
        return Revision(self.spark, self.history_dir, 1 + max((r["number"] for r in self.revised_days), default=0))

    def intervals(self, name: str, since: Column | None, until: Column | None) -> DataFrame:
        rows = self.stored(name)
        return rows.drop("day", "runs_on").limit(0) if self.last_day is None else days.in_days(rows, self.last_day, since, until)

    @cached_property
    def last_day(self) -> dt.date | None:
        return last_day(self.state)

    @cached_property
    def state(self) -> DataFrame:
        return self.stored("state")

    @cached_property
    def gaps(self) -> DataFrame:
        return self.stored("gaps")

    @cached_property
    def current_connectors(self) -> DataFrame:
        return self.stored("current_connectors")

    @cached_property
    def current_stations(self) -> DataFrame:
        return self.stored("current_stations")

    @cached_property
    def station_details(self) -> DataFrame:
        return self.current_stations

    @cached_property
    def connector_history(self) -> DataFrame:
        return self.intervals("connector_intervals", self.since, self.until_at)

    @cached_property
    def station_history(self) -> DataFrame:
        return self.intervals("station_intervals", self.since, self.until_at)

    @cached_property
    def station_analytics(self) -> DataFrame:
        return utilization.station_analytics(
            self.current_stations, days.station_totals(self.stored("station_days")), days.charging_totals(self.stored("connector_days"))
        )

    @cached_property
    def connector_analytics(self) -> DataFrame:
        return utilization.connector_analytics(self.current_connectors, self.current_stations, days.connector_totals(self.stored("connector_days")))

    def window(self, hours=24) -> DataFrame:
        first = self.stored("station_days").select("network", F.col("observation_start").alias("estimated_started_at"))
        return map_view.observation_window(self.state, first, self.state, hours)

    def midpoints_in_window(self, hours=24) -> tuple[DataFrame, DataFrame, DataFrame]:
        window = self.window(hours)
        # One row per network, so the bounds of all windows are found at once and then prune the days.
        since, until = window.agg(F.min("window_start"), F.max("window_end")).first()
        bounds = [None if t is None else F.lit(t) for t in (since, until)]
        stations = midpoint.station_midpoint_history(self.intervals("station_intervals", *bounds), self.state)
        return stations, midpoint.connector_midpoint_history(self.intervals("connector_intervals", *bounds), self.state), window


def feed_a(spark: SparkSession, data_dir: str, history_dir: str | None = None, since: Column | None = None, until: Column | None = None, **kept) -> FeedA:
    """The stored history in ``history_dir``, or without one a history built from the snapshots."""
    return StoredFeedA(spark, data_dir, history_dir, since, until) if history_dir else FeedA(spark, data_dir, since=since, **kept)


def store_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the whole feed-A history and store it by day; returns the number of rows per table and day.

    Tables without days have a null day. Pass ``out_dir`` as ``history_dir`` to
    the reports, map jobs and lookups.
    """
    out_dir = out_dir or new_output_dir(spark, "history")
    a = FeedA(spark, data_dir)
    a.materialize(*FeedA.SHARED_STAGES)
    for name in TABLES:
        write_parquet(getattr(a, name), join_path(out_dir, name))
    end = last_day(a.state) or dt.date(1970, 1, 1)
    for name, rows in zip(INTERVALS, (a.connector_history, a.station_history)):
        write_parquet(days.intervals_by_day(rows, end), join_path(out_dir, name), ["day", "runs_on"])
    for name, rows in zip(SUMS, (days.connector_days(a.connector_midpoints), days.station_days(a.station_midpoints))):
        write_parquet(rows, join_path(out_dir, name), ["day"])
    counted = None
    for name in (*INTERVALS, *SUMS, *TABLES):
        stored = spark.read.parquet(join_path(out_dir, name))
        day = F.col("day") if "day" in stored.columns else F.lit(None).cast("date")
        rows = stored.groupBy(day.alias("day")).agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "day", "rows")
        counted = rows if counted is None else counted.unionByName(rows)
    return counted
