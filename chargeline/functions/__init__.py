"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from chargeline.functions.status import (
    CONNECTOR_STATUS_BY_CODE,
    connector_status,
    derived_station_status,
    is_charging_log_status,
)
from chargeline.functions.timecols import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    add_micros,
    hours_between,
    midpoint,
    micros,
    seconds_between,
    utc_iso_text,
)
from chargeline.functions.mathcols import grid_cell, ratio, round_to, zero_if_null

__all__ = [
    "CONNECTOR_STATUS_BY_CODE",
    "MICROS_PER_HOUR",
    "MICROS_PER_SECOND",
    "add_micros",
    "connector_status",
    "derived_station_status",
    "grid_cell",
    "hours_between",
    "is_charging_log_status",
    "micros",
    "midpoint",
    "ratio",
    "round_to",
    "seconds_between",
    "utc_iso_text",
    "zero_if_null",
]
