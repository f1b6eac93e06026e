"""Hours per status, station and local clock hour, and a forecast of the next day's busy share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeline.functions.mathcols import ratio, round_to
from chargeline.functions.status import STATION_STATUSES
from chargeline.functions.timecols import MICROS_PER_HOUR, micros

# Hours of a station's all-day share that count as much as its own record at one local hour.
PRIOR_HOURS = 12.0
# Clock changes lie further apart than this.
MOST_HOURS_UNCHECKED = 24 * 60


def _local_micros(ts: Column, zone: Column) -> Column:
    return micros(F.from_utc_timestamp(ts, zone))


def _clock_hours(start: Column, end: Column, zone: Column) -> Column:
    """(from, to) in microseconds of the clock hours that hold ``start`` to ``end``.

    Full hours usually lie on one grid. Some zones move their clocks by half an
    hour, which shifts the grid: then an hour begins where the clock shows a full
    hour or another hour than just before, looked for every 15 minutes.
    """
    def into_hour(at: Column) -> Column:
        return F.pmod(_local_micros(F.timestamp_micros(at), zone), F.lit(MICROS_PER_HOUR))

    def begins_hour(at: Column) -> Column:
        before = F.hour(F.from_utc_timestamp(F.timestamp_micros(at - 1), zone))
        return (into_hour(at) == 0) | (F.hour(F.from_utc_timestamp(F.timestamp_micros(at), zone)) != before)

    hour, quarter = F.lit(MICROS_PER_HOUR), F.lit(MICROS_PER_HOUR // 4)
    even = F.transform(F.sequence(start - into_hour(start), end - 1, hour), lambda h: F.struct(h.alias("from"), (h + hour).alias("to")))
    begins = F.filter(F.sequence(start - F.pmod(start, quarter) - 2 * hour, end + 2 * hour, quarter), begins_hour)
    uneven = F.zip_with(begins, F.slice(begins, 2, F.greatest(F.size(begins) - 1, F.lit(0))), lambda a, b: F.struct(a.alias("from"), b.alias("to")))
    # A long interval may hold two shifts that cancel out.
    one_grid = F.pmod(into_hour(start) - into_hour(end) - start + end, hour) == 0
    return F.when(one_grid & (end - start < MOST_HOURS_UNCHECKED * MICROS_PER_HOUR), even).otherwise(F.filter(uneven, lambda h: (h["to"] > start) & (h["from"] < end)))


def hourly_utilization(station_midpoints: DataFrame, networks: DataFrame) -> DataFrame:
    """Estimated hours per status for every station and clock hour of its network's time zone.

    An hour that the clocks repeat gives two rows. Intervals without length give none.
    """
    zones = F.broadcast(networks.select("network", "time_zone"))
    begin, end = micros(F.col("estimated_started_at")), micros(F.col("estimated_ended_at"))
    pieces = (
        station_midpoints.join(zones, "network")
        .select("network", "time_zone", "station_id", "status", begin.alias("_s"), end.alias("_e"))
        .filter(F.col("_e") > F.col("_s"))
        .withColumn("_hour", F.explode(_clock_hours(F.col("_s"), F.col("_e"), F.col("time_zone"))))
    )
    length = F.least("_e", "_hour.to") - F.greatest("_s", "_hour.from")
    totals = pieces.groupBy("network", "time_zone", "station_id", F.timestamp_micros("_hour.from").alias("hour_start")).agg(
        *[F.sum(F.when(F.col("status") == s, length).otherwise(0)).alias(s) for s in STATION_STATUSES]
    )
    return totals.select(
        "network", "station_id", "hour_start",
        F.hour(F.from_utc_timestamp("hour_start", F.col("time_zone"))).alias("local_hour"),
        *[(F.col(s) / F.lit(float(MICROS_PER_HOUR))).alias(f"{s}_hours") for s in STATION_STATUSES],
        round_to(ratio(F.col("busy"), F.col("available") + F.col("busy") + F.col("maintenance")), 6).alias("busy_percent"),
    )


def forecast_busy_share(hourly: DataFrame, networks: DataFrame, first_hour) -> DataFrame:
    """Expected busy share of every station in the 24 hours from ``first_hour`` on.

    The forecast is the station's share at that local hour so far, drawn towards
    its share over all hours, which weighs as much as ``PRIOR_HOURS`` of record.
    Stations without known time are left out.
    """
    known = F.col("available_hours") + F.col("busy_hours") + F.col("maintenance_hours")
    station = ["network", "station_id"]
    by_hour = hourly.groupBy(*station, "local_hour").agg(F.sum("busy_hours").alias("_busy"), F.sum(known).alias("_known"))
    overall = by_hour.groupBy(*station).agg(F.sum("_busy").alias("_all_busy"), F.sum("_known").alias("_all_known"))
    start = micros(F.lit(first_hour).cast("timestamp"))
    hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda i: F.timestamp_micros(start + i * MICROS_PER_HOUR))
    ahead = (
        overall.filter("_all_known > 0").join(F.broadcast(networks.select("network", "time_zone")), "network")
        .withColumn("hour_start", F.explode(hours))
        .withColumn("local_hour", F.hour(F.from_utc_timestamp("hour_start", F.col("time_zone"))))
    )
    share = F.col("_all_busy") / F.col("_all_known")
    expected = (F.coalesce("_busy", F.lit(0.0)) + share * PRIOR_HOURS) / (F.coalesce("_known", F.lit(0.0)) + PRIOR_HOURS)
    return ahead.join(by_hour, [*station, "local_hour"], "left").select(
        *station, "hour_start", round_to(F.least(expected, F.lit(1.0)), 9).alias("predicted_busy_percent")
    )
