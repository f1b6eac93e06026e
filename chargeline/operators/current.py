"""Current-state tables: the latest attributes of every entity ever seen.

``updated_at`` is the start of the final stretch of identical attribute values,
that is, the last observation whose attributes differ from the previous one's
(or the first sighting). It is found by comparing each observation with its
predecessor and taking the latest change. Callers bring the observations around
changes only, so an entity has few rows here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeline.functions.status import connector_status
from chargeline.operators.observations import STATION_ATTRIBUTE_COLUMNS

CONNECTOR_ATTRIBUTE_COLUMNS = [
    "station_id", "evse_id", "connector_number", "connector_type", "connector_type_group", "power_kw",
    "price", "status_code", "status_description", "state_of_battery", "is_preparing",
]


def latest_with_last_change(obs: DataFrame, keys: Sequence[str], attrs: Sequence[str],
                            with_last_seen: bool = False) -> DataFrame:
    """One row per key: the attributes of its latest observation and ``updated_at``.

    With ``with_last_seen`` the row also carries ``last_observed_at``.
    """
    keys, attrs = list(keys), list(attrs)
    before = Window.partitionBy(*keys).orderBy("observed_at")
    values = F.struct(*attrs)
    o = obs.withColumn("_changed", ~F.lag(values).over(before).eqNullSafe(values))
    latest = o.groupBy(*keys).agg(
        F.max_by(F.struct(*attrs), F.col("observed_at")).alias("_latest"),
        F.max(F.when(F.col("_changed"), F.col("observed_at"))).alias("updated_at"),
        F.max("observed_at").alias("last_observed_at"),
    )
    extra = ["last_observed_at"] if with_last_seen else []
    return latest.select(*keys, *[F.col("_latest")[c].alias(c) for c in attrs], "updated_at", *extra)


def current_connectors(connector_obs: DataFrame) -> DataFrame:
    cur = latest_with_last_change(connector_obs, ["network", "connector_id"], CONNECTOR_ATTRIBUTE_COLUMNS)
    return cur.select(
        "network", "connector_id", "station_id", "evse_id", "connector_number", "connector_type",
        "connector_type_group", "power_kw", "price", "status_code",
        connector_status(F.col("status_code")).alias("status"), "status_description", "state_of_battery",
        "is_preparing", "updated_at",
    )


def current_stations(station_obs: DataFrame) -> DataFrame:
    attrs = [*STATION_ATTRIBUTE_COLUMNS, "derived_status"]
    cur = latest_with_last_change(station_obs, ["network", "station_id"], attrs)
    return cur.select(
        "network", "station_id", *STATION_ATTRIBUTE_COLUMNS, F.col("derived_status").alias("current_status"),
        "updated_at",
    )
