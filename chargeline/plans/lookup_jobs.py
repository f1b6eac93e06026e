"""Lookup and reporting jobs over the current feed-A tables and histories.

With the ``history_dir`` of an earlier ``store_history`` no snapshot is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chargeline.operators import lookups
from chargeline.plans.history_store import feed_a
from chargeline.plans.io import join_path, write_and_read
from chargeline.session import new_output_dir

# The reporting instant used when none is given: the end of the stored span.
DEFAULT_AS_OF = "2026-05-08 00:00:00"


def status_summary(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    a = feed_a(spark, data_dir, history_dir)
    return lookups.status_summary(a.current_stations, a.current_connectors, a.state)


def collector_health(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                     history_dir: str | None = None) -> DataFrame:
    a = feed_a(spark, data_dir, history_dir)
    return lookups.collector_health(
        a.state, a.current_stations, a.current_connectors, a.station_intervals, a.connector_intervals, a.gaps,
        as_of,
    )


def status_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, time_zone: str | None = None,
                  busy_limit: int = 15, history_dir: str | None = None) -> DataFrame:
    a = feed_a(spark, data_dir, history_dir)
    return lookups.status_report(
        a.state, a.current_stations, a.current_connectors, a.tables.networks, as_of, time_zone, busy_limit
    )


def station_connector_counts(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    a = feed_a(spark, data_dir, history_dir)
    return lookups.station_connector_counts(a.current_stations, a.current_connectors)


def search_stations(spark: SparkSession, data_dir: str, status: str | None = None,
                    query: str | None = None, history_dir: str | None = None) -> DataFrame:
    return lookups.search_stations(station_connector_counts(spark, data_dir, history_dir), status, query)


def page_stations(spark: SparkSession, data_dir: str, limit: int = 200, offset: int = 0,
                  status: str | None = None, query: str | None = None, history_dir: str | None = None) -> DataFrame:
    if not (1 <= limit <= lookups.MAX_PAGE_SIZE):
        raise ValueError(f"limit must be between 1 and {lookups.MAX_PAGE_SIZE}")
    return lookups.page_stations(search_stations(spark, data_dir, status, query, history_dir), limit, offset)


def station_detail(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    a = feed_a(spark, data_dir, history_dir)
    return lookups.station_detail(a.current_stations, a.current_connectors)


def station_history(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, hours: float = 24,
                    ids: Sequence[str] | None = None, history_dir: str | None = None) -> DataFrame:
    """Recent intervals of the chosen stations."""
    a = feed_a(spark, data_dir, history_dir, since=lookups.lookback_start(as_of, hours), station_ids=ids)
    return lookups.station_history(a.station_intervals, a.state, as_of, hours, ids)


def connector_history(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, hours: float = 24,
                      ids: Sequence[str] | None = None, history_dir: str | None = None) -> DataFrame:
    """Recent intervals of the chosen connectors."""
    a = feed_a(spark, data_dir, history_dir, since=lookups.lookback_start(as_of, hours), connector_ids=ids)
    return lookups.connector_history(a.connector_intervals, a.state, as_of, hours, ids)


def list_gaps(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, hours: float = 720,
              history_dir: str | None = None) -> DataFrame:
    return lookups.list_gaps(feed_a(spark, data_dir, history_dir).gaps, as_of, hours)


def latest_gap(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    return lookups.latest_gap(feed_a(spark, data_dir, history_dir).gaps)


def backfill_interval_metadata(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               history_dir: str | None = None) -> DataFrame:
    """Rewrite the connector interval table with power and price filled from the current connectors."""
    a = feed_a(spark, data_dir, history_dir)
    out_dir = out_dir or new_output_dir(spark, "connector_intervals_backfilled")
    filled = lookups.backfill_interval_metadata(a.connector_intervals, a.current_connectors)
    written = write_and_read(filled, join_path(out_dir, "connector_intervals"), ["network"])
    return written.select("network", "connector_id", "started_at", "power_kw", "price", "metadata_basis")
