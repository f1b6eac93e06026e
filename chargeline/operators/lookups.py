"""Current-state lookups: status counts, health, the periodic report, station lists and histories."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeline.functions.status import CONNECTOR_STATUSES, STATION_STATUSES
from chargeline.functions.timecols import MICROS_PER_HOUR, MICROS_PER_SECOND, micros, seconds_between
from chargeline.operators.history import BASIS_BACKFILLED
from chargeline.operators.ranges import rows_between

STALE_AFTER_SECONDS = 120
MAX_PAGE_SIZE = 1_000


def as_of_literal(as_of) -> Column:
    return F.lit(as_of).cast("timestamp")


def lookback_start(as_of, hours) -> Column:
    return F.timestamp_micros(micros(as_of_literal(as_of)) - F.lit(int(round(hours * MICROS_PER_HOUR))))


def status_summary(current_stations: DataFrame, current_connectors: DataFrame, state: DataFrame) -> DataFrame:
    stations = current_stations.groupBy("network", F.col("current_status").alias("status")).agg(
        F.count("*").alias("count")
    ).withColumn("kind", F.lit("station"))
    connectors = current_connectors.groupBy("network", "status").agg(F.count("*").alias("count")).withColumn(
        "kind", F.lit("connector")
    )
    counts = stations.unionByName(connectors)
    return counts.join(F.broadcast(state.select("network", "last_success_at")), "network", "left").select(
        "network", "kind", "status", "count", "last_success_at"
    )


def latest_gap(gaps: DataFrame) -> DataFrame:
    cols = ["gap_id", "started_at", "ended_at", "duration_seconds", "reason"]
    picked = gaps.groupBy("network").agg(
        F.max_by(F.struct(*cols), F.struct("ended_at", "started_at")).alias("_g")
    )
    return picked.select("network", *[F.col("_g")[c].alias(c) for c in cols])


def _count_by_network(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("network").agg(F.count("*").alias(name))


def data_health(as_of) -> tuple[Column, Column, Column]:
    """(age in seconds, whether it is stale, health) of a network's data, from last_success_at and last_error."""
    age = seconds_between(F.col("last_success_at"), as_of_literal(as_of))
    stale = F.col("last_success_at").isNull() | (age > STALE_AFTER_SECONDS)
    health = (
        F.when(F.col("last_success_at").isNull(), "initializing")
        .when(stale | F.col("last_error").isNotNull(), "degraded")
        .otherwise("healthy")
    )
    return age, stale, health


def collector_health(
    state: DataFrame,
    current_stations: DataFrame,
    current_connectors: DataFrame,
    station_intervals: DataFrame,
    connector_intervals: DataFrame,
    gaps: DataFrame,
    as_of,
) -> DataFrame:
    h = state
    for df, name in (
        (current_stations, "stations"),
        (current_connectors, "connectors"),
        (station_intervals, "station_intervals"),
        (connector_intervals, "connector_intervals"),
        (gaps, "gaps"),
    ):
        h = h.join(_count_by_network(df, name), "network", "left")
    last = latest_gap(gaps).select(
        "network", F.col("gap_id").alias("latest_gap_id"), F.col("ended_at").alias("latest_gap_ended_at")
    )
    h = h.join(last, "network", "left")
    age, stale, health = data_health(as_of)
    return h.select(
        "network", "last_attempt_at", "last_success_at", "poll_count", "consecutive_failures", "last_error",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("stations", "connectors", "station_intervals", "connector_intervals", "gaps")],
        "latest_gap_id", "latest_gap_ended_at",
        age.alias("data_age_seconds"),
        stale.alias("stale"),
        health.alias("health"),
    )


def station_connector_counts(current_stations: DataFrame, current_connectors: DataFrame) -> DataFrame:
    plugs = current_connectors.groupBy("network", "station_id").agg(
        F.count("*").alias("total_connectors"),
        F.count_if(F.col("status") == "available").alias("available_connectors"),
    )
    j = current_stations.join(plugs, ["network", "station_id"], "left")
    return j.select(
        "network", "station_id", "name", "address", "current_status", "latitude", "longitude",
        F.coalesce(F.col("total_connectors"), F.lit(0)).cast("long").alias("total_connectors"),
        F.coalesce(F.col("available_connectors"), F.lit(0)).cast("long").alias("available_connectors"),
    )


def like_regex(query: str) -> str:
    """A regular expression equal to the pattern '%query%' where '%' and '_' are wildcards.

    Every other character, backslash included, is matched literally.
    """
    parts = []
    for ch in query:
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "(?s)^.*" + "".join(parts) + ".*$"


def search_stations(counts: DataFrame, status: str | None = None, query: str | None = None) -> DataFrame:
    out = counts
    if status is not None:
        out = out.filter(F.col("current_status") == status)
    if query is not None:
        pattern = like_regex(query.lower())
        name_hit = F.coalesce(F.lower(F.col("name")).rlike(pattern), F.lit(False))
        address_hit = F.coalesce(F.lower(F.col("address")).rlike(pattern), F.lit(False))
        out = out.filter(name_hit | address_hit)
    return out.select(
        "network", "station_id", "name", "address", "current_status", "total_connectors", "available_connectors"
    )


def page_stations(filtered: DataFrame, limit: int = 200, offset: int = 0) -> DataFrame:
    """Rows offset+1 .. offset+limit of the list ordered by name (nulls last), network and id.

    The list is stored by ranges of its order, and only the ranges of the page are read.
    """
    if not (1 <= limit <= MAX_PAGE_SIZE):
        raise ValueError(f"limit must be between 1 and {MAX_PAGE_SIZE}")
    if offset < 0:
        raise ValueError("offset must not be negative")
    order = [F.col("name").asc_nulls_last(), F.col("network").asc(), F.col("station_id").asc()]
    return rows_between(filtered, order, offset, offset + limit, "position").orderBy("position").select(
        "position", "network", "station_id", "name", "address", "current_status", "total_connectors",
        "available_connectors",
    )


def station_detail(current_stations: DataFrame, current_connectors: DataFrame) -> DataFrame:
    payload = F.struct(
        "connector_id", "evse_id", "connector_number", "connector_type", "power_kw", "price", "status",
        "state_of_battery", "updated_at",
    )
    order_key = F.struct(
        F.col("evse_id").isNull().alias("a0"), F.col("evse_id").alias("a1"),
        F.col("connector_number").isNull().alias("b0"), F.col("connector_number").alias("b1"),
        F.col("connector_id").isNull().alias("c0"), F.col("connector_id").alias("c1"),
    )
    nested = current_connectors.groupBy("network", "station_id").agg(
        F.array_sort(F.collect_list(F.struct(order_key.alias("k"), payload.alias("v")))).alias("_sorted")
    )
    j = current_stations.join(nested, ["network", "station_id"], "left")
    empty = F.array().cast(nested.schema["_sorted"].dataType)
    return j.select(
        "network", "station_id", "name", "address", "current_status", "updated_at",
        F.transform(F.coalesce(F.col("_sorted"), empty), lambda x: x["v"]).alias("connectors"),
    )


def recent_history(
    intervals: DataFrame, state: DataFrame, key: str, as_of, hours: float = 24, ids: Sequence[str] | None = None,
    before_status: Sequence[str] = (),
    after_status: Sequence[str] = (),
) -> DataFrame:
    """Intervals that ended within the lookback (or are open), unclipped, with the shown confirmation."""
    out = intervals
    if ids is not None:
        out = out.filter(F.col(key).isin(list(ids)))
    out = out.filter(F.coalesce(F.col("ended_at"), as_of_literal(as_of)) >= lookback_start(as_of, hours))
    out = out.join(F.broadcast(state.select("network", "last_success_at")), "network", "left")
    is_open = F.col("ended_at").isNull()
    shown = F.when(is_open, F.col("last_success_at")).otherwise(F.col("last_confirmed_at"))
    until = F.when(is_open, shown).otherwise(F.col("ended_at"))
    seconds = F.floor((micros(until) - micros(F.col("started_at"))) / F.lit(MICROS_PER_SECOND)).cast("long")
    return out.select(
        "network", key, "started_at", *before_status, "status", *after_status, shown.alias("last_confirmed_at"),
        "ended_at",
        seconds.alias("confirmed_duration_seconds"),
    )


def station_history(station_intervals, state, as_of, hours=24, ids=None) -> DataFrame:
    return recent_history(station_intervals, state, "station_id", as_of, hours, ids)


def connector_history(connector_intervals, state, as_of, hours=24, ids=None) -> DataFrame:
    return recent_history(connector_intervals, state, "connector_id", as_of, hours, ids,
                          before_status=("station_id", "status_code"), after_status=("status_description",))


def list_gaps(gaps: DataFrame, as_of, hours: float = 720) -> DataFrame:
    return gaps.filter(F.col("ended_at") >= lookback_start(as_of, hours)).select(
        "network", "gap_id", "started_at", "ended_at", "duration_seconds", "reason", "station_intervals_marked",
        "connector_intervals_marked",
    )


def status_report(
    state: DataFrame,
    current_stations: DataFrame,
    current_connectors: DataFrame,
    networks: DataFrame,
    as_of,
    time_zone: str | None = None,
    busy_limit: int = 15,
) -> DataFrame:
    """Zero-filled status counts, totals, local update time, data age and the first busy stations."""
    st = current_stations.groupBy("network").agg(
        *[F.count_if(F.col("current_status") == s).alias(f"stations_{s}") for s in STATION_STATUSES],
        F.count("*").alias("stations_total"),
    )
    co = current_connectors.groupBy("network").agg(
        *[F.count_if(F.col("status") == s).alias(f"connectors_{s}") for s in CONNECTOR_STATUSES],
        F.count("*").alias("connectors_total"),
    )
    busy = current_stations.filter(F.col("current_status") == "busy").select(
        "network", F.coalesce(F.col("name"), F.col("station_id")).alias("_label"), "name", "station_id"
    )
    w = Window.partitionBy("network").orderBy(F.col("name").asc_nulls_last(), F.col("station_id"))
    busy = busy.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= busy_limit)
    busy = busy.groupBy("network").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rank", "_label"))), lambda x: x["_label"]).alias(
            "busy_stations"
        )
    )
    zone = F.lit(time_zone) if time_zone else F.col("time_zone")
    tz = networks.select("network", "time_zone")
    r = (
        state.select("network", "last_success_at")
        .join(st, "network", "left")
        .join(co, "network", "left")
        .join(busy, "network", "left")
        .join(F.broadcast(tz), "network", "left")
    )
    count_cols = [f"stations_{s}" for s in STATION_STATUSES] + ["stations_total"] + [
        f"connectors_{s}" for s in CONNECTOR_STATUSES] + ["connectors_total"]
    age = F.floor((micros(as_of_literal(as_of)) - micros(F.col("last_success_at"))) / F.lit(60 * MICROS_PER_SECOND))
    return r.select(
        "network",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in count_cols],
        F.date_format(F.from_utc_timestamp(F.col("last_success_at"), zone), "yyyy-MM-dd HH:mm").alias(
            "updated_local"
        ),
        F.greatest(age, F.lit(0)).cast("long").alias("age_minutes"),
        F.coalesce(F.col("busy_stations"), F.array().cast("array<string>")).alias("busy_stations"),
    )


def backfill_interval_metadata(connector_intervals: DataFrame, current_connectors: DataFrame) -> DataFrame:
    """Fill null power and price from the current connector; tag rows whose basis was null and got a value."""
    cur = current_connectors.select(
        "network", "connector_id", F.col("power_kw").alias("_cur_power"), F.col("price").alias("_cur_price")
    )
    j = connector_intervals.join(cur, ["network", "connector_id"], "left")
    filled = (F.col("power_kw").isNull() & F.col("_cur_power").isNotNull()) | (
        F.col("price").isNull() & F.col("_cur_price").isNotNull()
    )
    cols = []
    for c in connector_intervals.columns:
        if c == "power_kw":
            cols.append(F.coalesce(F.col("power_kw"), F.col("_cur_power")).alias("power_kw"))
        elif c == "price":
            cols.append(F.coalesce(F.col("price"), F.col("_cur_price")).alias("price"))
        elif c == "metadata_basis":
            cols.append(
                F.when(F.col("metadata_basis").isNull() & filled, F.lit(BASIS_BACKFILLED))
                .otherwise(F.col("metadata_basis"))
                .alias("metadata_basis")
            )
        else:
            cols.append(F.col(c))
    return j.select(*cols)
