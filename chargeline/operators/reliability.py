"""Faults of connectors, connectors that only seem to work, and the soundness of stored intervals.

Windows here run over the status changes of one connector, not over its observations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeline.functions.timecols import MICROS_PER_HOUR, hours_between, micros, midpoint
from chargeline.operators.lookups import data_health
from chargeline.operators.neighbours import with_neighbour

KEYS = ["network", "connector_id"]


def _with_last_success(intervals: DataFrame, state: DataFrame) -> DataFrame:
    last = F.broadcast(state.select("network", F.col("last_success_at").alias("_last_success")))
    return intervals.join(last, "network", "left")


def connector_faults(intervals: DataFrame, state: DataFrame) -> DataFrame:
    """One row per fault: maintenance intervals of a connector without a working one between them.

    Unknown time does not end a fault, so a collector gap never makes two of one.
    An open fault is confirmed until the network's last successful poll.
    """
    at, faulty = F.col("started_at"), F.col("status") == "maintenance"
    working = ~F.col("status").isin("maintenance", "unknown")
    in_order = Window.partitionBy(*KEYS).orderBy(at)
    # Each working interval opens a group, which holds at most one fault.
    grouped = _with_last_success(intervals, state).withColumn("_group", F.count_if(working).over(in_order))
    confirmed = F.when(F.col("ended_at").isNull(), F.coalesce("_last_success", "last_confirmed_at")).otherwise(F.col("last_confirmed_at"))
    groups = grouped.groupBy(*KEYS, "_group").agg(
        F.min(F.when(faulty, at)).alias("started_at"), F.min_by("station_id", F.when(faulty, at)).alias("station_id"),
        F.max(F.when(working, F.col("last_confirmed_at"))).alias("last_working_at"), F.max(F.when(working, at)).alias("_works_from"),
        F.max_by(confirmed, F.when(faulty, at)).alias("last_faulty_at"), F.count_if(faulty).alias("reports"),
    )
    followed = groups.withColumn("working_at", F.lead("_works_from").over(Window.partitionBy(*KEYS).orderBy("_group")))

    def between(a: str, b: str) -> Column:
        return F.coalesce(midpoint(F.col(a), F.col(b)), F.col(a), F.col(b))

    hours = hours_between(between("last_working_at", "started_at"), between("last_faulty_at", "working_at"))
    return followed.filter("reports > 0").select(
        *KEYS, "started_at", "station_id", "last_working_at", "last_faulty_at", "working_at", "reports", hours.alias("fault_hours")
    )


def suspect_connectors(intervals: DataFrame, state: DataFrame) -> DataFrame:
    """How likely each available connector would have rested this long, were it as much in demand as before.

    Charges are taken to begin independently, at the connector's own rate per
    available hour or, where it has none, at its network's. Only available time
    counts, so hours in maintenance or unknown make no connector more suspect.
    """
    at, charging, available = F.col("started_at"), F.col("status") == "charging", F.col("status") == "available"
    end = F.coalesce("ended_at", "_last_success", "last_confirmed_at")
    rows = _with_last_success(intervals, state).withColumns({"_end": end, "_us": micros(end) - micros(at)})
    whole = Window.partitionBy(*KEYS)
    idle_since = F.coalesce(F.max_by("_end", F.when(charging, at)).over(whole), F.min(at).over(whole))
    idle = available & (at >= F.col("idle_since"))
    used = rows.withColumn("idle_since", idle_since).groupBy(*KEYS).agg(
        F.max_by(F.struct("status", "station_id"), at).alias("_last"), F.first("idle_since").alias("idle_since"),
        F.count_if(charging).alias("_charges"), F.sum(F.when(idle, F.col("_us")).otherwise(0)).alias("_idle"),
        F.sum(F.when(available & ~idle, F.col("_us")).otherwise(0)).alias("_before"),
    )

    def per_hour(charges: Column, us: Column) -> Column:
        return F.when(us > 0, charges / (us / float(MICROS_PER_HOUR)))

    all_charges, all_available = F.sum("_charges"), F.sum(F.col("_idle") + F.col("_before"))
    networks = used.groupBy("network").agg(per_hour(all_charges, all_available).alias("_network_rate"))
    own = F.when(F.col("_charges") > 0, per_hour(F.col("_charges"), F.col("_before")))
    idle_hours = F.col("_idle") / float(MICROS_PER_HOUR)
    rated = used.filter("_last.status = 'available'").join(F.broadcast(networks), "network").withColumns(
        {"idle_hours": idle_hours, "usual_rate": F.coalesce(own, "_network_rate")})
    return rated.select(*KEYS, "_last.station_id", "idle_since", "idle_hours", "usual_rate",
                        F.exp(-F.col("usual_rate") * F.col("idle_hours")).alias("chance"))


def broken_intervals(intervals: DataFrame, entity: str) -> DataFrame:
    """Stored intervals of one kind of ``entity`` that break a rule, with every rule they break.

    ``superseded``: a newer row has the same start. ``runs_into_next``: a later one
    starts before this one ends. ``times_out_of_order``: it was not confirmed
    between its start and its end.
    """
    keys = ["network", entity]
    starts = intervals.groupBy(*keys, "started_at").agg(F.max("interval_id").alias("_newest"))
    starts = with_neighbour(starts, keys, "started_at", ["started_at"], "next", "_next_")
    following, confirmed, ended = F.col("_next_started_at"), F.col("last_confirmed_at"), F.col("ended_at")
    rules = {
        "superseded": F.col("interval_id") < F.col("_newest"),
        "runs_into_next": following.isNotNull() & (ended.isNull() | (following < ended)),
        "times_out_of_order": (confirmed < F.col("started_at")) | (ended.isNotNull() & (confirmed > ended)),
    }
    broken = F.array_compact(F.array(*[F.when(is_broken, rule) for rule, is_broken in rules.items()]))
    return intervals.join(starts, [*keys, "started_at"]).withColumn("rules", broken).filter(F.size("rules") > 0).select(
        "network", F.lit(entity).alias("entity"), F.col(entity).alias("entity_id"), "interval_id", "started_at",
        "last_confirmed_at", "ended_at", "rules",
    )


def stored_history_report(stations: DataFrame, connectors: DataFrame, state: DataFrame, outages: DataFrame,
                          broken: DataFrame, as_of) -> DataFrame:
    """Health, size and soundness of each network's stored history; ``broken`` as ``broken_intervals`` gives it."""
    def sizes(rows: DataFrame, entity: str, name: str) -> DataFrame:
        return rows.groupBy("network").agg(F.countDistinct(entity).alias(name), F.count("*").alias(f"{name[:-1]}_intervals"),
                                           F.count_if(F.col("ended_at").isNull()).alias(f"_open_{name}"))

    report = state.select("network", "last_success_at", "last_error")
    for counted in (
        sizes(stations, "station_id", "stations"), sizes(connectors, "connector_id", "connectors"),
        outages.groupBy("network").agg(F.countDistinct("gap_id").alias("outages")),
        broken.groupBy("network").agg(F.count("*").alias("broken_intervals")),
    ):
        report = report.join(counted, "network", "full")
    report = report.fillna(0, [c for c in report.columns if c not in ("network", "last_success_at", "last_error")])
    age, _, health = data_health(as_of)
    return report.select(
        "network", health.alias("health"), age.alias("data_age_seconds"), "stations", "connectors", "station_intervals",
        "connector_intervals", (F.col("_open_stations") + F.col("_open_connectors")).alias("open_intervals"), "outages",
        "broken_intervals", (F.col("broken_intervals") == 0).alias("sound"),
    )
