"""A status history laid out by UTC day, and sums per day that add up to the whole.

A day holds the intervals that ended in it and those that ran on past its end.
So a window needs the days it touches and no others: whatever overlaps it ended
in one of them or ran on past the last. A new poll changes its own day only, apart
from an interval that changes at midnight.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeline.functions.mathcols import zero_if_null
from chargeline.functions.timecols import MICROS_PER_HOUR, micros
from chargeline.operators.midpoint import estimated_start
from chargeline.operators.neighbours import with_neighbour


def _days(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(F.to_date(first), F.greatest(F.to_date(first), F.to_date(last))))


def intervals_by_day(intervals: DataFrame, last_day: dt.date) -> DataFrame:
    """Every interval once for the day it ended in and once, with ``runs_on``, for each earlier day it touches.

    ``intervals`` carry ``prev_confirmed_at``, so a day also holds the estimated
    start of its rows. Open intervals run on past ``last_day``.
    """
    end = F.coalesce("ended_at", F.lit(last_day).cast("timestamp"))
    rows = intervals.withColumn("day", _days(estimated_start(), end))
    return rows.withColumn("runs_on", F.col("ended_at").isNull() | (F.col("day") < F.to_date("ended_at")))


def in_days(by_day: DataFrame, last_day: dt.date, since: Column | None = None, until: Column | None = None) -> DataFrame:
    """Each interval that ended on the day of ``since`` or later and began on the day of ``until`` or earlier, once."""
    final = F.lit(last_day) if until is None else F.least(F.lit(last_day), F.to_date(until))
    rows = by_day.filter(F.col("day") <= final)
    if since is not None:
        rows = rows.filter(F.col("day") >= F.least(final, F.to_date(since)))
    return rows.filter(~F.col("runs_on") | (F.col("day") == final)).drop("day", "runs_on")


def days_touched(intervals: DataFrame, last_day: dt.date) -> DataFrame:
    """The ``day`` of every copy that ``intervals_by_day`` makes of the intervals."""
    return intervals_by_day(intervals, last_day).select("day")


def alive_on(by_day: DataFrame, chosen: Sequence[dt.date], keys: Sequence[str]) -> DataFrame:
    """Each interval that touches one of the chosen days, once."""
    return by_day.filter(F.col("day").isin(list(chosen))).drop("day", "runs_on").dropDuplicates([*keys, "started_at"])


def with_previous_confirmed(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``intervals`` with ``prev_confirmed_at`` as it is after a repair.

    Intervals whose predecessor is not among them keep what they had.
    """
    before = with_neighbour(intervals, keys, "started_at", ["last_confirmed_at", "ended_at"], "previous", "_before_")
    follows = F.col("_before_ended_at") == F.col("started_at")
    confirmed = F.when(follows, F.col("_before_last_confirmed_at")).otherwise(F.col("prev_confirmed_at"))
    return before.withColumn("prev_confirmed_at", confirmed).select(*intervals.columns)


def _pieces(midpoints: DataFrame) -> DataFrame:
    """Midpoint rows cut at midnight; ``first`` marks the piece that counts as the event."""
    start, end = F.col("estimated_started_at"), F.col("estimated_ended_at")
    cut = midpoints.withColumn("day", _days(start, end))
    begin, stop = F.greatest(start, F.col("day").cast("timestamp")), F.least(end, F.date_add("day", 1).cast("timestamp"))
    return cut.withColumns({"first": F.col("day") == F.to_date(start), "start": begin, "end": stop, "us": micros(stop) - micros(begin)})


def _sums(statuses: Sequence[str]) -> list[Column]:
    """Microseconds per status; others count as unknown. Whole numbers add up exactly, whatever the order."""
    status = F.col("status")
    named = [F.sum(F.when(status == s, F.col("us")).otherwise(0)).alias(f"{s}_us") for s in statuses]
    unknown = F.coalesce(~status.isin(*statuses), F.lit(True))
    return [*named, F.sum(F.when(unknown, F.col("us")).otherwise(0)).alias("unknown_us"), F.count_if(F.col("first") & (status == "busy")).alias("busy_events")]


def station_days(station_midpoints: DataFrame) -> DataFrame:
    """One row per station and day."""
    return _pieces(station_midpoints).groupBy("network", "station_id", "day").agg(
        *_sums(["available", "busy", "maintenance"]), F.min("start").alias("observation_start"), F.max("end").alias("observation_end")
    )


def connector_days(connector_midpoints: DataFrame) -> DataFrame:
    """One row per connector, the station it stood at, and day; batteries count on the day a charge began."""
    charging = F.col("status") == "charging"
    energy = F.when(charging, F.col("us") / float(MICROS_PER_HOUR) * zero_if_null(F.col("power_kw")))
    batteries = []
    for side, name in (("battery_at_start", "in"), ("battery_at_end", "out")):
        known = charging & F.col("first") & (F.col(side) > 0)
        batteries += [F.sum(F.when(known, F.col(side))).alias(f"battery_{name}"), F.count_if(known).alias(f"batteries_{name}")]
    return _pieces(connector_midpoints).groupBy("network", "connector_id", "station_id", "day").agg(
        *_sums(["available", "busy", "charging", "maintenance"]), F.count_if(F.col("first") & charging).alias("charging_events"),
        F.sum(energy).alias("energy"), F.sum(energy * zero_if_null(F.col("price"))).alias("revenue"), *batteries,
    )


def _hours(*statuses: str) -> list[Column]:
    return [(F.sum(f"{s}_us") / float(MICROS_PER_HOUR)).alias(f"{s}_hours") for s in statuses]


def station_totals(days: DataFrame) -> DataFrame:
    """All days of each station added up, as ``utilization.station_hours`` gives them."""
    return days.groupBy("network", "station_id").agg(
        *_hours("available", "busy", "maintenance", "unknown"), F.sum("busy_events").alias("busy_events"),
        F.min("observation_start").alias("observation_start"), F.max("observation_end").alias("observation_end"),
    )


def charging_totals(days: DataFrame) -> DataFrame:
    """Charging hours and ceilings per station, as ``utilization.charging_energy`` gives them."""
    return days.groupBy("network", "station_id").agg(
        *_hours("charging"), F.sum("energy").alias("rated_energy_ceiling_kwh"), F.sum("revenue").alias("rated_power_revenue_ceiling")
    )


def connector_totals(days: DataFrame) -> DataFrame:
    """All days of each connector added up, as ``utilization.connector_hours`` gives them."""
    def average(name: str) -> Column:
        return F.try_divide(F.sum(f"battery_{name}"), F.sum(f"batteries_{name}")).alias(f"avg_{name}")

    return days.groupBy("network", "connector_id").agg(
        *_hours("available", "busy", "charging", "maintenance", "unknown"),
        *[F.sum(c).alias(c) for c in ("busy_events", "charging_events", "energy", "revenue")], average("in"), average("out"),
    )
