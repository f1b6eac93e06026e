"""Stored input tables and their explicit schemas.

Schemas are declared, never inferred, so a scan reads exactly the typed columns
an operator asks for and Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_OUTAGES = _schema(
    ("gap_id", S), ("network", S), ("started_at", TS), ("ended_at", TS), ("reason", S), ("reported_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "networks": _schema(
        ("network", S), ("display_name", S), ("payload_shape", S), ("time_zone", S),
        ("poll_interval_seconds", I), ("currency", S), ("onboarded_at", TS),
    ),
    "collector_polls": _schema(
        ("attempt_id", L), ("network", S), ("attempted_at", TS), ("observed_at", TS), ("ok", B),
        ("http_status", I), ("error", S), ("response_hash", S), ("landed_at", TS),
    ),
    "station_snapshots": _schema(
        ("attempt_id", L), ("network", S), ("observed_at", TS), ("station_id", S), ("name", S),
        ("address", S), ("phone", S), ("latitude", D), ("longitude", D), ("is_public", B),
        ("source_status_code", S),
    ),
    "connector_snapshots": _schema(
        ("attempt_id", L), ("network", S), ("observed_at", TS), ("station_id", S), ("item_pos", I),
        ("connector_id", S), ("evse_id", S), ("connector_number", I), ("connector_type", S),
        ("connector_type_group", S), ("power_kw", D), ("price", D), ("status_code", S),
        ("status_description", S), ("state_of_battery", D), ("is_preparing", B),
    ),
    "landed_responses": _schema(
        ("response_id", L), ("network", S), ("attempted_at", TS), ("observed_at", TS), ("page", I),
        ("http_status", I), ("body", S),
    ),
    "poll_logs": _schema(("line_id", L), ("network", S), ("line", S)),
    "tile_responses": _schema(
        ("response_id", L), ("network", S), ("polled_at", TS), ("tile", I), ("http_status", I), ("body", S),
    ),
    "station_responses": _schema(
        ("response_id", L), ("network", S), ("polled_at", TS), ("kind", S), ("station_id", L), ("http_status", I),
        ("body", S),
    ),
    "outage_reports": _OUTAGES,
    "stored_station_intervals": _schema(
        ("interval_id", L), ("network", S), ("station_id", S), ("status", S), ("started_at", TS),
        ("last_confirmed_at", TS), ("ended_at", TS),
    ),
    "stored_connector_intervals": _schema(
        ("interval_id", L), ("network", S), ("connector_id", S), ("station_id", S), ("status_code", S), ("status", S),
        ("status_description", S), ("power_kw", D), ("price", D), ("battery_at_start", D), ("battery_at_end", D),
        ("metadata_basis", S), ("started_at", TS), ("last_confirmed_at", TS), ("ended_at", TS),
    ),
    "stored_collector_state": _schema(
        ("network", S), ("last_attempt_at", TS), ("last_success_at", TS), ("last_error", S),
        ("consecutive_failures", I), ("poll_count", L), ("last_response_hash", S),
    ),
    "stored_outages": _OUTAGES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table (``<data_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(data_dir, f"{name}.parquet"))


class Tables:
    """Lazy accessors for the stored tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
