"""All-history utilization, coverage, energy and revenue ceilings.

Hours come from the midpoint histories. Each aggregate is computed per entity
before it is joined to the entity list, so a join never multiplies rows.
Ratios are ratios of sums with a zero denominator giving 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeline.functions.mathcols import ratio, round_to, zero_if_null

SCENARIO_LOAD_FACTOR = 0.5


def _z(name: str) -> Column:
    return zero_if_null(F.col(name))


def _hours_when(status_col: Column, status: str) -> Column:
    return F.sum(F.when(status_col == status, F.col("midpoint_estimated_hours")).otherwise(0.0))


def _known_status(status_col: Column, known: tuple[str, ...]) -> Column:
    return F.when(status_col.isin(*known), status_col).otherwise("unknown")


def charging_energy(connector_midpoints: DataFrame, keys: list[str], hours_col: str = "midpoint_estimated_hours"):
    """Charging hours and rated ceilings per key over charging rows; null power or price counts 0."""
    rows = connector_midpoints.filter(F.col("status") == "charging")
    hours = F.col(hours_col)
    return rows.groupBy(*keys).agg(
        F.sum(hours).alias("charging_hours"),
        F.sum(hours * zero_if_null(F.col("power_kw"))).alias("rated_energy_ceiling_kwh"),
        F.sum(hours * zero_if_null(F.col("power_kw")) * zero_if_null(F.col("price"))).alias(
            "rated_power_revenue_ceiling"
        ),
    )


def station_hours(station_midpoints: DataFrame) -> DataFrame:
    """Hours per status, busy events and observation bounds of each station."""
    status = _known_status(F.col("status"), ("available", "busy", "maintenance"))
    return (
        station_midpoints.withColumn("status", status)
        .groupBy("network", "station_id")
        .agg(
            _hours_when(F.col("status"), "available").alias("available_hours"),
            _hours_when(F.col("status"), "busy").alias("busy_hours"),
            _hours_when(F.col("status"), "maintenance").alias("maintenance_hours"),
            _hours_when(F.col("status"), "unknown").alias("unknown_hours"),
            F.count_if(F.col("status") == "busy").alias("busy_events"),
            F.min("estimated_started_at").alias("observation_start"),
            F.max("estimated_ended_at").alias("observation_end"),
        )
    )


def station_analytics(current_stations: DataFrame, per_station: DataFrame, energy: DataFrame) -> DataFrame:
    """The report per current station from its ``station_hours`` and ``charging_energy``."""
    j = (
        current_stations.select("network", "station_id", "name", "address", "current_status")
        .join(per_station, ["network", "station_id"], "left")
        .join(energy, ["network", "station_id"], "left")
    )
    z = _z
    observed = z("available_hours") + z("busy_hours") + z("maintenance_hours") + z("unknown_hours")
    known = observed - z("unknown_hours")
    energy_r = round_to(z("rated_energy_ceiling_kwh"), 6)
    revenue_r = round_to(z("rated_power_revenue_ceiling"), 6)
    return j.select(
        "network", "station_id", "name", "address", "current_status",
        round_to(z("available_hours"), 6).alias("available_hours"),
        round_to(z("busy_hours"), 6).alias("busy_hours"),
        round_to(z("maintenance_hours"), 6).alias("maintenance_hours"),
        round_to(z("unknown_hours"), 6).alias("unknown_hours"),
        round_to(observed, 6).alias("observed_hours"),
        round_to(known, 6).alias("known_hours"),
        round_to(ratio(known, observed), 6).alias("coverage_percent"),
        round_to(ratio(z("busy_hours"), known), 6).alias("busy_percent"),
        round_to(ratio(z("available_hours"), known), 6).alias("available_percent"),
        round_to(ratio(z("maintenance_hours"), known), 6).alias("maintenance_percent"),
        F.coalesce(F.col("busy_events"), F.lit(0)).cast("long").alias("busy_events"),
        round_to(z("charging_hours"), 6).alias("charging_hours"),
        energy_r.alias("rated_energy_ceiling_kwh"),
        revenue_r.alias("rated_power_revenue_ceiling"),
        round_to(energy_r * SCENARIO_LOAD_FACTOR, 6).alias("scenario_energy_kwh"),
        round_to(revenue_r * SCENARIO_LOAD_FACTOR, 6).alias("scenario_revenue"),
        "observation_start",
        "observation_end",
    )


def connector_hours(connector_midpoints: DataFrame) -> DataFrame:
    """Hours per status, events, energy, revenue and average batteries of each connector."""
    status = _known_status(F.col("status"), ("available", "busy", "charging", "maintenance"))
    charging = F.col("status") == "charging"
    b_in, b_out = F.col("battery_at_start"), F.col("battery_at_end")
    return (
        connector_midpoints.withColumn("status", status)
        .groupBy("network", "connector_id")
        .agg(
            _hours_when(F.col("status"), "available").alias("available_hours"),
            _hours_when(F.col("status"), "busy").alias("busy_hours"),
            _hours_when(F.col("status"), "charging").alias("charging_hours"),
            _hours_when(F.col("status"), "maintenance").alias("maintenance_hours"),
            _hours_when(F.col("status"), "unknown").alias("unknown_hours"),
            F.count_if(F.col("status") == "busy").alias("busy_events"),
            F.count_if(charging).alias("charging_events"),
            F.sum(F.when(charging, F.col("midpoint_estimated_hours") * zero_if_null(F.col("power_kw")))).alias(
                "energy"
            ),
            F.sum(
                F.when(
                    charging,
                    F.col("midpoint_estimated_hours") * zero_if_null(F.col("power_kw")) * zero_if_null(F.col("price")),
                )
            ).alias("revenue"),
            F.avg(F.when(charging & (b_in > 0), b_in)).alias("avg_in"),
            F.avg(F.when(charging & (b_out > 0), b_out)).alias("avg_out"),
        )
    )


def connector_analytics(current_connectors: DataFrame, current_stations: DataFrame, per_connector: DataFrame) -> DataFrame:
    """The report per current connector from its ``connector_hours``."""
    names = current_stations.select("network", "station_id", F.col("name").alias("station_name"))
    j = (
        current_connectors.select("network", "connector_id", "station_id")
        .join(per_connector, ["network", "connector_id"], "left")
        .join(names, ["network", "station_id"], "left")
    )
    z = _z
    observed = z("available_hours") + z("busy_hours") + z("charging_hours") + z("maintenance_hours") + z(
        "unknown_hours"
    )
    known = observed - z("unknown_hours")
    events = F.coalesce(F.col("charging_events"), F.lit(0)).cast("long")
    return j.select(
        "network", "connector_id", "station_id", "station_name",
        *[round_to(z(c), 6).alias(c) for c in
          ("available_hours", "busy_hours", "charging_hours", "maintenance_hours", "unknown_hours")],
        round_to(observed, 6).alias("observed_hours"),
        round_to(known, 6).alias("known_hours"),
        round_to(ratio(known, observed), 6).alias("coverage_percent"),
        round_to(ratio(z("busy_hours") + z("charging_hours"), known), 6).alias("busy_percent"),
        round_to(ratio(z("charging_hours"), known), 6).alias("charging_percent"),
        F.coalesce(F.col("busy_events"), F.lit(0)).cast("long").alias("busy_events"),
        events.alias("charging_events"),
        events.alias("cars_served"),
        round_to(z("energy"), 6).alias("rated_energy_ceiling_kwh"),
        round_to(z("revenue"), 6).alias("rated_power_revenue_ceiling"),
        F.when(z("energy") > 0, round_to(z("revenue") / z("energy"), 6)).alias("energy_weighted_price"),
        round_to(z("energy") * SCENARIO_LOAD_FACTOR, 6).alias("scenario_energy_kwh"),
        round_to(z("revenue") * SCENARIO_LOAD_FACTOR, 6).alias("scenario_revenue"),
        round_to(F.col("avg_in"), 6).alias("avg_battery_at_start"),
        round_to(F.col("avg_out"), 6).alias("avg_battery_at_end"),
        round_to(F.col("avg_out") - F.col("avg_in"), 6).alias("avg_battery_gain"),
    )
