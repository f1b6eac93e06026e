"""Status vocabularies and the rules that derive one status from another."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed-A connector status codes and their labels; any other code is "unknown".
CONNECTOR_STATUS_BY_CODE = {
    "1": "available",
    "2": "busy",
    "4": "maintenance",
    "6": "charging",
}

STATION_STATUSES = ("available", "busy", "maintenance", "unknown")
CONNECTOR_STATUSES = ("available", "busy", "charging", "maintenance", "unknown")


def connector_status(code: Column) -> Column:
    """Map a raw feed-A status code to its label, falling back to 'unknown'."""
    expr = None
    for raw, label in CONNECTOR_STATUS_BY_CODE.items():
        expr = F.when(code == raw, label) if expr is None else expr.when(code == raw, label)
    return expr.otherwise("unknown")


def derived_station_status(
    any_available: Column, any_busy: Column, connectors: Column, all_maintenance: Column
) -> Column:
    """Station status from flags over its connectors at one poll.

    Any available connector makes the station available; otherwise any busy or
    charging connector makes it busy; otherwise a non-empty set of connectors that
    are all in maintenance makes it maintenance; anything else is unknown.
    """
    return (
        F.when(F.coalesce(any_available, F.lit(False)), "available")
        .when(F.coalesce(any_busy, F.lit(False)), "busy")
        .when((F.coalesce(connectors, F.lit(0)) > 0) & F.coalesce(all_maintenance, F.lit(False)), "maintenance")
        .otherwise("unknown")
    )


def is_charging_log_status(network_shape: Column, status: Column) -> Column:
    """Charging predicate for poll-log rows.

    Feed B reports free text, so any status containing 'charg' counts; feed C
    reports decoded labels, so only the exact label 'charging' counts.
    """
    return F.coalesce(
        F.when(network_shape == "B", F.lower(status).contains("charg")).otherwise(status == "charging"),
        F.lit(False),
    )
