"""Windowed map metrics: observation window, clipping, station metrics, grid cells, portfolio.

Midpoint rows are computed over the whole history first and clipped to the
window afterwards. Station and cell aggregates are ratios of sums. Tables with
one row per network (windows, maxima) are broadcast: their size is bounded by
the number of networks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeline.functions.mathcols import grid_cell, ratio, round_to, zero_if_null
from chargeline.functions.timecols import MICROS_PER_HOUR, hours_between, micros
from chargeline.operators.utilization import SCENARIO_LOAD_FACTOR

MIN_GRID_DEGREES = 0.005
MAX_GRID_DEGREES = 1.0
STATION_HOUR_COLUMNS = ["observed_hours", "known_hours", "busy_hours", "available_hours", "maintenance_hours",
                        "unknown_hours"]


def all_history(hours) -> bool:
    return hours is None or hours < 1


def observation_window(state: DataFrame, station_midpoints: DataFrame, networks: DataFrame, hours=24) -> DataFrame:
    """Per network: window_end = last success, window_start reaching back ``hours`` (never before the first row)."""
    first = station_midpoints.groupBy("network").agg(F.min("estimated_started_at").alias("_first"))
    w = networks.select("network").distinct().join(state.select("network", "last_success_at"), "network", "left")
    w = w.join(first, "network", "left")
    end = F.col("last_success_at")
    if all_history(hours):
        start = F.col("_first")
    else:
        start = F.greatest(F.col("_first"), F.timestamp_micros(micros(end) - F.lit(int(hours * MICROS_PER_HOUR))))
    valid = end.isNotNull() & F.col("_first").isNotNull()
    w = w.select(
        "network",
        F.when(valid, start).alias("window_start"),
        F.when(valid, end).alias("window_end"),
    )
    return w.withColumn(
        "coverage_hours",
        F.coalesce(hours_between(F.col("window_start"), F.col("window_end")), F.lit(0.0)),
    )


def clip_to_window(rows: DataFrame, window: DataFrame, start_col: str = "estimated_started_at",
                   end_col: str = "estimated_ended_at") -> DataFrame:
    """Intersect rows with their network's window; keep pieces of positive length."""
    j = rows.join(F.broadcast(window.select("network", "window_start", "window_end")), "network")
    j = j.withColumn("clipped_start", F.greatest(F.col(start_col), F.col("window_start"))).withColumn(
        "clipped_end", F.least(F.col(end_col), F.col("window_end"))
    )
    bounds_known = (
        F.col(start_col).isNotNull() & F.col(end_col).isNotNull()
        & F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
    )
    j = j.filter(bounds_known & (F.col("clipped_end") > F.col("clipped_start")))
    return j.withColumn("clipped_hours", hours_between(F.col("clipped_start"), F.col("clipped_end"))).drop(
        "window_start", "window_end"
    )


def clipped_connector_rows(connector_midpoints: DataFrame, window: DataFrame) -> DataFrame:
    return clip_to_window(connector_midpoints, window).select(
        "network", "connector_id", "first_observed_at", "station_id", "status", "clipped_start", "clipped_end",
        "clipped_hours", "power_kw", "price",
    )


def _status_hours(status: str) -> Column:
    return F.sum(F.when(F.col("status") == status, F.col("clipped_hours")).otherwise(0.0))


def windowed_station_metrics_unrounded(
    current_stations: DataFrame,
    current_connectors: DataFrame,
    station_midpoints: DataFrame,
    connector_midpoints: DataFrame,
    window: DataFrame,
) -> DataFrame:
    st = clip_to_window(station_midpoints, window).withColumn(
        "status",
        F.when(F.col("status").isin("available", "busy", "maintenance"), F.col("status")).otherwise("unknown"),
    )
    per_station = st.groupBy("network", "station_id").agg(
        _status_hours("available").alias("available_hours"),
        _status_hours("busy").alias("busy_hours"),
        _status_hours("maintenance").alias("maintenance_hours"),
        _status_hours("unknown").alias("unknown_hours"),
        F.count_if(F.col("status") == "busy").alias("busy_intervals"),
    )
    ch = clip_to_window(connector_midpoints.filter(F.col("status") == "charging"), window)
    power, price = zero_if_null(F.col("power_kw")), zero_if_null(F.col("price"))
    charging = ch.groupBy("network", "station_id").agg(
        F.sum("clipped_hours").alias("charging_hours"),
        F.sum(F.col("clipped_hours") * power).alias("rated_energy_ceiling_kwh"),
        F.sum(F.col("clipped_hours") * power * price).alias("_revenue_ceiling"),
    )
    plugs = current_connectors.groupBy("network", "station_id").agg(
        F.count("*").alias("total_connectors"),
        F.count_if(F.col("status") == "available").alias("available_connectors"),
    )
    j = (
        current_stations.select("network", "station_id", "name", "address", "latitude", "longitude",
                                "current_status")
        .join(plugs, ["network", "station_id"], "left")
        .join(per_station, ["network", "station_id"], "left")
        .join(charging, ["network", "station_id"], "left")
    )

    def z(c: str) -> Column:
        return zero_if_null(F.col(c))

    observed = z("available_hours") + z("busy_hours") + z("maintenance_hours") + z("unknown_hours")
    known = observed - z("unknown_hours")
    return j.select(
        "network", "station_id", "name", "address", "latitude", "longitude", "current_status",
        F.coalesce(F.col("total_connectors"), F.lit(0)).cast("long").alias("total_connectors"),
        F.coalesce(F.col("available_connectors"), F.lit(0)).cast("long").alias("available_connectors"),
        observed.alias("observed_hours"),
        known.alias("known_hours"),
        z("busy_hours").alias("busy_hours"),
        z("available_hours").alias("available_hours"),
        z("maintenance_hours").alias("maintenance_hours"),
        z("unknown_hours").alias("unknown_hours"),
        ratio(known, observed).alias("coverage_percent"),
        ratio(z("busy_hours"), known).alias("busy_percent"),
        F.coalesce(F.col("busy_intervals"), F.lit(0)).cast("long").alias("busy_intervals"),
        z("charging_hours").alias("charging_hours"),
        z("rated_energy_ceiling_kwh").alias("rated_energy_ceiling_kwh"),
        F.when(z("rated_energy_ceiling_kwh") > 0, z("_revenue_ceiling") / z("rated_energy_ceiling_kwh")).alias(
            "weighted_price"
        ),
        (z("_revenue_ceiling") * SCENARIO_LOAD_FACTOR).alias("scenario_revenue"),
    )


WINDOWED_COLUMNS = [
    "network", "station_id", "name", "latitude", "longitude", "current_status", "total_connectors",
    "available_connectors", "observed_hours", "known_hours", "busy_hours", "available_hours",
    "maintenance_hours", "unknown_hours", "coverage_percent", "busy_percent", "busy_intervals", "charging_hours",
    "rated_energy_ceiling_kwh", "weighted_price", "scenario_revenue",
]
_ROUNDED = {"observed_hours", "known_hours", "busy_hours", "available_hours", "maintenance_hours", "unknown_hours",
            "coverage_percent", "busy_percent", "charging_hours", "rated_energy_ceiling_kwh", "weighted_price",
            "scenario_revenue"}


def rounded_station_metrics(unrounded: DataFrame, with_address: bool = False) -> DataFrame:
    cols = [round_to(F.col(c), 6).alias(c) if c in _ROUNDED else F.col(c) for c in WINDOWED_COLUMNS]
    if with_address:
        cols.insert(3, F.col("address"))
    return unrounded.select(*cols)


def check_grid_degrees(grid_degrees: float) -> float:
    if grid_degrees is None or not (MIN_GRID_DEGREES <= grid_degrees <= MAX_GRID_DEGREES):
        raise ValueError(f"grid_degrees must lie in [{MIN_GRID_DEGREES}, {MAX_GRID_DEGREES}], got {grid_degrees}")
    return float(grid_degrees)


def _cell_aggregate(metrics: DataFrame, g: float, sums: list[str], with_connectors: bool) -> DataFrame:
    located = metrics.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    located = located.withColumn("cell_lat", grid_cell(F.col("latitude"), g)).withColumn(
        "cell_lon", grid_cell(F.col("longitude"), g)
    )
    aggs = [F.count("*").alias("station_count")]
    if with_connectors:
        aggs += [F.sum("total_connectors").cast("long").alias("total_connectors"),
                 F.sum("available_connectors").cast("long").alias("available_connectors")]
    aggs += [F.sum(c).alias(c) for c in sums]
    # Busiest station: most busy hours, ties to the smallest name; one without a name comes last.
    place = F.struct((-F.round("busy_hours", 6)).alias("b"), F.col("name").isNull().alias("unnamed"), F.col("name").alias("n"))
    aggs.append(F.min_by(F.col("name"), place).alias("busiest_station"))
    return located.groupBy("network", "cell_lat", "cell_lon").agg(*aggs)


def grid_areas(unrounded_metrics: DataFrame, grid_degrees: float = 0.025) -> DataFrame:
    g = check_grid_degrees(grid_degrees)
    sums = ["busy_hours", "known_hours", "observed_hours", "charging_hours", "scenario_revenue"]
    cells = _cell_aggregate(unrounded_metrics, g, sums, with_connectors=True)
    south, west = F.col("cell_lat") * F.lit(g), F.col("cell_lon") * F.lit(g)
    return cells.select(
        "network", "cell_lat", "cell_lon",
        south.alias("south"), (south + F.lit(g)).alias("north"),
        west.alias("west"), (west + F.lit(g)).alias("east"),
        (south + F.lit(g / 2)).alias("center_lat"), (west + F.lit(g / 2)).alias("center_lon"),
        "station_count", "total_connectors", "available_connectors", *sums,
        ratio(F.col("busy_hours"), F.col("known_hours")).alias("busy_percent"),
        ratio(F.col("known_hours"), F.col("observed_hours")).alias("coverage_percent"),
        "busiest_station",
    )


def text_filter(metrics: DataFrame, status: str = "all", query: str = "") -> DataFrame:
    """Keep rows of a status (or all) whose name and address contain the query as literal text."""
    out = metrics
    if status and status != "all":
        out = out.filter(F.col("current_status") == status)
    q = (query or "").strip().lower()
    if q:
        haystack = F.lower(F.concat(F.coalesce(F.col("name"), F.lit("")), F.lit(" "),
                                    F.coalesce(F.col("address"), F.lit(""))))
        out = out.filter(F.instr(haystack, F.lit(q)) > 0)
    return out


FILTERED_COLUMNS = ["network", "station_id", "name", "address", "current_status", "latitude", "longitude",
                    "busy_hours", "known_hours", "observed_hours", "scenario_revenue"]


def filter_station_metrics(rounded_with_address: DataFrame, status: str = "all", query: str = "") -> DataFrame:
    return text_filter(rounded_with_address, status, query).select(*FILTERED_COLUMNS)


def filtered_grid_areas(filtered: DataFrame, grid_degrees: float = 0.025) -> DataFrame:
    g = check_grid_degrees(grid_degrees)
    sums = ["busy_hours", "known_hours", "observed_hours", "scenario_revenue"]
    rounded = filtered.select(
        *[round_to(F.col(c), 6).alias(c) if c in sums else F.col(c) for c in filtered.columns]
    )
    cells = _cell_aggregate(rounded, g, sums, with_connectors=False)
    return cells.select(
        "network", "cell_lat", "cell_lon", "station_count", *sums,
        ratio(F.col("busy_hours"), F.col("known_hours")).alias("busy_percent"),
        ratio(F.col("known_hours"), F.col("observed_hours")).alias("coverage_percent"),
        "busiest_station",
    )


def portfolio_metrics(unrounded_metrics: DataFrame, window: DataFrame) -> DataFrame:
    s = F.col("current_status")
    sums = ["busy_hours", "known_hours", "observed_hours", "charging_hours", "rated_energy_ceiling_kwh",
            "scenario_revenue"]
    agg = unrounded_metrics.groupBy("network").agg(
        F.count("*").alias("stations"),
        F.count_if(s == "available").alias("available_now"),
        F.count_if(s == "busy").alias("busy_now"),
        F.count_if(s == "maintenance").alias("maintenance_now"),
        F.count_if(s == "unknown").alias("unknown_now"),
        *[F.sum(c).alias(c) for c in sums],
    )
    out = agg.join(F.broadcast(window), "network", "left")
    return out.select(
        "network", "stations", "available_now", "busy_now", "maintenance_now", "unknown_now", *sums,
        ratio(F.col("busy_hours"), F.col("known_hours")).alias("busy_percent"),
        ratio(F.col("known_hours"), F.col("observed_hours")).alias("coverage_percent"),
        "window_start", "window_end", F.coalesce(F.col("coverage_hours"), F.lit(0.0)).alias("coverage_hours"),
    )


def metric_intensity(metrics: DataFrame, metric: str = "busy_hours") -> DataFrame:
    """Share of the network maximum and a colour band 0-4 (null when the value or maximum is not positive)."""
    value = F.coalesce(F.col(metric).cast("double"), F.lit(0.0))
    v = metrics.select("network", "station_id", value.alias("value"))
    maxima = v.groupBy("network").agg(F.max("value").alias("maximum"))
    j = v.join(F.broadcast(maxima), "network")
    positive = (F.col("value") > 0) & (F.col("maximum") > 0)
    share = F.when(positive, F.col("value") / F.col("maximum"))
    return j.select(
        "network", "station_id", "value", "maximum", share.alias("share"),
        F.when(positive, F.least(F.lit(4), F.floor(F.lit(5.0) * share).cast("int"))).alias("band"),
    )


RANKABLE_METRICS = ("busy_hours", "busy_percent", "charging_hours", "scenario_revenue")


def rank_by_metric(metrics: DataFrame, metric: str = "busy_hours", k: int = 10) -> DataFrame:
    if metric not in RANKABLE_METRICS:
        raise ValueError(f"metric must be one of {RANKABLE_METRICS}")
    value = F.coalesce(F.col(metric).cast("double"), F.lit(0.0))
    w = Window.partitionBy("network").orderBy(
        value.desc(), F.coalesce(F.col("busy_hours"), F.lit(0.0)).desc(), F.col("name").asc_nulls_last(),
        F.col("station_id").asc(),
    )
    ranked = metrics.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("network", "rank", "station_id", "name", value.alias("value"), "busy_hours")
