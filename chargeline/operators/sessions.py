"""Charging sessions and poll statistics from the feed-B and feed-C poll logs.

Rows are cut to the lookback [as_of - hours, as_of] before anything else looks
at neighbours, so a connector's window holds at most one lookback of polls. A
session is a maximal run of one connector's charging rows; absences never split
it. Its edges sit halfway to the neighbouring rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeline.functions.mathcols import round_to, zero_if_null
from chargeline.functions.status import is_charging_log_status
from chargeline.functions.timecols import MICROS_PER_HOUR, hours_between, micros, midpoint

DEFAULT_CADENCE_SECONDS = 30.0
DC_POWER_KW = 50.0
CALIBRATED_LOAD_FACTOR = 0.29
DEFAULT_LOAD_FACTOR = 0.5
TOP_STATIONS = {"B": 3, "C": 5}


def in_lookback(rows: DataFrame, as_of, hours) -> DataFrame:
    end = F.lit(as_of).cast("timestamp")
    start = F.timestamp_micros(micros(end) - F.lit(int(round(hours * MICROS_PER_HOUR))))
    return rows.filter((F.col("polled_at") >= start) & (F.col("polled_at") <= end))


def charging_flag(shape: Column, status: Column) -> Column:
    return is_charging_log_status(shape, status)


def one_row_per_poll(rows: DataFrame) -> DataFrame:
    """One row per (network, connector_id, polled_at): the last element in line order."""
    w = Window.partitionBy("network", "connector_id", "polled_at").orderBy(
        F.col("line_id").desc(), F.col("element_pos").desc()
    )
    return rows.withColumn("_dup", F.row_number().over(w)).filter(F.col("_dup") == 1).drop("_dup")


def log_rows(feed_b: DataFrame, feed_c: DataFrame, shapes: DataFrame) -> DataFrame:
    """Both feeds in one shape: network, payload shape, poll time, position, connector and station fields."""
    common = ["network", "polled_at", "line_id", "element_pos", "station_id", "station_name", "address",
              "connector_id", "connector_type", "status", "power_kw", "price", "active_charge_percent"]
    both = feed_b.select(*common).unionByName(feed_c.select(*common))
    return both.join(F.broadcast(shapes.select("network", "payload_shape")), "network")


def charging_sessions(rows: DataFrame) -> DataFrame:
    """Sessions per connector from lookback rows (one per poll) of both log feeds."""
    keys = ["network", "connector_id"]
    w = Window.partitionBy(*keys).orderBy("polled_at")
    r = rows.withColumn("_charging", charging_flag(F.col("payload_shape"), F.col("status")))
    r = r.withColumn("_prev_at", F.lag("polled_at").over(w)).withColumn("_next_at", F.lead("polled_at").over(w))
    r = r.withColumn("_prev_charging", F.lag("_charging").over(w))
    first_row = F.min_by(
        F.struct("station_id", "station_name", "address", "connector_type", "power_kw", "price"), F.col("polled_at")
    ).over(Window.partitionBy(*keys))
    r = r.withColumn("_first", first_row)
    r = r.withColumn(
        "_starts", F.col("_charging") & ~F.coalesce(F.col("_prev_charging"), F.lit(False))
    ).withColumn(
        "_run", F.sum(F.col("_starts").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    charging = r.filter("_charging")
    positive_at = F.when(F.col("active_charge_percent") > 0, F.col("polled_at"))
    s = charging.groupBy(*keys, "_run").agg(
        F.min_by(F.struct(F.col("polled_at").alias("t"), F.col("_prev_at").alias("p")), F.col("polled_at")).alias(
            "_head"
        ),
        F.max_by(F.struct(F.col("polled_at").alias("t"), F.col("_next_at").alias("n")), F.col("polled_at")).alias(
            "_tail"
        ),
        F.count("*").alias("charging_polls"),
        F.min_by(F.col("active_charge_percent"), positive_at).alias("battery_in"),
        F.max_by(F.col("active_charge_percent"), positive_at).alias("battery_out"),
        F.first("_first").alias("_first"),
    )
    start = F.when(F.col("_head.p").isNull(), F.col("_head.t")).otherwise(midpoint(F.col("_head.p"),
                                                                                  F.col("_head.t")))
    end = F.when(F.col("_tail.n").isNull(), F.col("_tail.t")).otherwise(midpoint(F.col("_tail.t"), F.col("_tail.n")))
    s = s.withColumn("session_start", start).withColumn("session_end", end)
    power = F.col("_first.power_kw")
    return s.select(
        *keys, "session_start", "session_end",
        round_to(hours_between(F.col("session_start"), F.col("session_end")), 3).alias("duration_hours"),
        F.col("charging_polls").cast("long").alias("charging_polls"),
        "battery_in", "battery_out",
        *[F.col("_first")[c].alias(c) for c in ("station_id", "station_name", "address", "connector_type",
                                                "power_kw", "price")],
        F.coalesce(power >= DC_POWER_KW, F.lit(False)).alias("is_dc"),
    )


def _network_rows(networks: DataFrame, shape: str) -> DataFrame:
    return networks.filter(F.col("payload_shape") == shape).select("network")


def _session_base(sessions: DataFrame):
    d, power, price = F.col("duration_hours"), zero_if_null(F.col("power_kw")), zero_if_null(F.col("price"))
    return d, power, price


def session_summary_b(sessions: DataFrame, networks: DataFrame) -> DataFrame:
    d, power, price = _session_base(sessions)
    dc = F.col("is_dc")
    agg = sessions.groupBy("network").agg(
        F.count("*").alias("sessions"), F.sum(d).alias("_hours"),
        F.sum(F.when(~dc, d).otherwise(0.0)).alias("_ac_hours"), F.sum(F.when(dc, d).otherwise(0.0)).alias("_dc_hours"),
        F.count_if(~dc).alias("ac_sessions"), F.count_if(dc).alias("dc_sessions"),
        F.sum(F.when(~dc, d * power).otherwise(0.0)).alias("_ac_kwh"),
        F.sum(F.when(dc, d * power).otherwise(0.0)).alias("_dc_kwh"),
        F.sum(d * power * price * DEFAULT_LOAD_FACTOR).alias("_revenue"),
    )
    j = _network_rows(networks, "B").join(agg, "network", "left")
    n = F.coalesce(F.col("sessions"), F.lit(0)).cast("long")
    hours = zero_if_null(F.col("_hours"))
    revenue = zero_if_null(F.col("_revenue"))
    return j.select(
        "network", n.alias("sessions"), round_to(hours, 2).alias("total_hours"),
        F.when(n > 0, round_to(hours * 60.0 / n, 1)).alias("avg_session_minutes"),
        round_to(zero_if_null(F.col("_ac_hours")), 2).alias("ac_hours"),
        round_to(zero_if_null(F.col("_dc_hours")), 2).alias("dc_hours"),
        F.coalesce(F.col("ac_sessions"), F.lit(0)).cast("long").alias("ac_sessions"),
        F.coalesce(F.col("dc_sessions"), F.lit(0)).cast("long").alias("dc_sessions"),
        round_to(zero_if_null(F.col("_ac_kwh")), 1).alias("ac_kwh"),
        round_to(zero_if_null(F.col("_dc_kwh")), 1).alias("dc_kwh"),
        F.round(revenue, 0).alias("revenue_default"),
        F.round(revenue * CALIBRATED_LOAD_FACTOR / DEFAULT_LOAD_FACTOR, 0).alias("revenue_calibrated"),
    )


def session_summary_c(sessions: DataFrame, networks: DataFrame) -> DataFrame:
    d, power, price = _session_base(sessions)
    dc = F.col("is_dc")
    both = F.col("battery_in").isNotNull() & F.col("battery_out").isNotNull()
    agg = sessions.groupBy("network").agg(
        F.count("*").alias("sessions"), F.sum(d).alias("_hours"),
        F.sum(F.when(~dc, d).otherwise(0.0)).alias("_ac_hours"), F.sum(F.when(dc, d).otherwise(0.0)).alias("_dc_hours"),
        F.sum(d * power * price * DEFAULT_LOAD_FACTOR).alias("_revenue"),
        F.avg("battery_in").alias("_in"), F.avg("battery_out").alias("_out"),
        F.avg(F.when(both, F.col("battery_out") - F.col("battery_in"))).alias("_gain"),
    )
    j = _network_rows(networks, "C").join(agg, "network", "left")
    n = F.coalesce(F.col("sessions"), F.lit(0)).cast("long")
    hours = zero_if_null(F.col("_hours"))
    revenue = zero_if_null(F.col("_revenue"))
    return j.select(
        "network", n.alias("sessions"), round_to(hours, 2).alias("total_hours"),
        F.when(n > 0, round_to(hours * 60.0 / n, 1)).alias("avg_session_minutes"),
        round_to(zero_if_null(F.col("_ac_hours")), 2).alias("ac_hours"),
        round_to(zero_if_null(F.col("_dc_hours")), 2).alias("dc_hours"),
        F.round(revenue, 0).alias("revenue_default"),
        F.round(revenue * CALIBRATED_LOAD_FACTOR / DEFAULT_LOAD_FACTOR, 0).alias("revenue_calibrated"),
        round_to(F.col("_in"), 1).alias("battery_in_avg"),
        round_to(F.col("_out"), 1).alias("battery_out_avg"),
        round_to(F.col("_gain"), 1).alias("battery_gain_avg"),
    )


def hours_by_power_tier(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(
        "network",
        F.when(F.col("is_dc"), "DC").otherwise("AC").alias("current_class"),
        F.coalesce(F.col("power_kw"), F.lit(0.0)).alias("power_kw"),
    ).agg(round_to(F.sum("duration_hours"), 2).alias("hours"), F.count("*").alias("sessions"))


def sessions_by_station(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("network", "station_name", "address").agg(
        F.count("*").alias("cars_served"), round_to(F.sum("duration_hours"), 2).alias("hours")
    )


def top_stations(by_station: DataFrame, networks: DataFrame) -> DataFrame:
    sized = by_station.join(F.broadcast(networks.select("network", "payload_shape")), "network")
    k = F.when(F.col("payload_shape") == "C", F.lit(TOP_STATIONS["C"])).otherwise(F.lit(TOP_STATIONS["B"]))
    out = None
    for measure, col in (("hours", "hours"), ("cars", "cars_served")):
        w = Window.partitionBy("network").orderBy(
            F.col(col).desc(), F.col("station_name").asc_nulls_last(), F.col("address").asc_nulls_last()
        )
        ranked = sized.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
            "network", F.lit(measure).alias("measure"), "rank", "station_name", "address", "cars_served", "hours"
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def poll_cadence(rows: DataFrame, networks: DataFrame) -> DataFrame:
    agg = rows.groupBy("network").agg(
        F.count_distinct("polled_at").alias("polls"), F.min("polled_at").alias("first_poll"),
        F.max("polled_at").alias("last_poll"),
    )
    log_networks = networks.filter(F.col("payload_shape").isin("B", "C")).select("network")
    j = log_networks.join(agg, "network", "left")
    polls = F.coalesce(F.col("polls"), F.lit(0)).cast("long")
    cadence = F.when(
        polls >= 2, (micros(F.col("last_poll")) - micros(F.col("first_poll"))) / F.lit(1e6) / (polls - 1)
    ).otherwise(F.lit(DEFAULT_CADENCE_SECONDS))
    return j.select("network", polls.alias("polls"), "first_poll", "last_poll", cadence.alias("cadence_seconds"))


def poll_hours_by_status(rows: DataFrame, cadence: DataFrame) -> DataFrame:
    key = F.lower(F.col("status"))
    key = F.when(key.isNull() | (key == ""), "unknown").otherwise(key)
    counts = rows.groupBy("network", key.alias("status")).agg(F.count("*").alias("rows"))
    j = counts.join(F.broadcast(cadence.select("network", "cadence_seconds")), "network", "left")
    return j.select("network", "status", "rows",
                    (F.col("rows") * F.col("cadence_seconds") / 3600.0).alias("hours"))


def poll_usage_by_connector(rows: DataFrame, cadence: DataFrame) -> DataFrame:
    charging = charging_flag(F.col("payload_shape"), F.col("status"))
    reading = charging & (F.col("active_charge_percent") > 0)
    reading_at = F.when(reading, F.col("polled_at"))
    agg = rows.groupBy("network", "connector_id").agg(
        F.min_by(F.struct("station_name", "address", "connector_type", "power_kw"), F.col("polled_at")).alias("_f"),
        F.count_if(charging).alias("charging_polls"),
        F.min_by(F.col("active_charge_percent"), reading_at).alias("first_battery"),
        F.max_by(F.col("active_charge_percent"), reading_at).alias("last_battery"),
        F.count_if(reading).alias("readings"),
    ).filter(F.col("charging_polls") > 0)
    j = agg.join(F.broadcast(cadence.select("network", "cadence_seconds")), "network", "left")
    return j.select(
        "network", "connector_id",
        *[F.col("_f")[c].alias(c) for c in ("station_name", "address", "connector_type", "power_kw")],
        "charging_polls",
        round_to(F.col("charging_polls") * F.col("cadence_seconds") / 3600.0, 2).alias("approx_hours"),
        "first_battery", "last_battery", "readings",
        F.when(F.col("readings") >= 2, F.col("last_battery") - F.col("first_battery")).alias("gain"),
    )


def poll_battery_summary(usage: DataFrame, networks: DataFrame) -> DataFrame:
    with_readings = F.col("readings") >= 1
    agg = usage.groupBy("network").agg(
        F.count_if(with_readings).alias("connectors_with_readings"),
        F.avg(F.when(with_readings, F.col("first_battery"))).alias("_first"),
        F.avg(F.when(with_readings, F.col("last_battery"))).alias("_last"),
        F.avg("gain").alias("_gain"),
        F.count("gain").alias("gain_n"),
    )
    log_networks = networks.filter(F.col("payload_shape").isin("B", "C")).select("network")
    j = log_networks.join(agg, "network", "left")
    return j.select(
        "network", F.coalesce(F.col("connectors_with_readings"), F.lit(0)).cast("long").alias(
            "connectors_with_readings"),
        round_to(F.col("_first"), 1).alias("avg_first"), round_to(F.col("_last"), 1).alias("avg_last"),
        round_to(F.col("_gain"), 1).alias("avg_gain"), F.coalesce(F.col("gain_n"), F.lit(0)).cast("long").alias("gain_n"),
    )
