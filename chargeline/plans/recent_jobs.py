"""Trailing-window charging report jobs over the feed-A connector history.

With the ``history_dir`` of an earlier ``store_history`` no snapshot is read, and only the days of the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chargeline.operators import lookups, recent
from chargeline.plans.feed_a import FeedA
from chargeline.plans.history_store import feed_a
from chargeline.plans.io import join_path, write_parquet
from chargeline.plans.lookup_jobs import DEFAULT_AS_OF
from chargeline.session import new_output_dir


def _feed(spark: SparkSession, data_dir: str, history_dir: str | None, as_of, hours) -> FeedA:
    return feed_a(spark, data_dir, history_dir, since=lookups.lookback_start(as_of, hours), until=lookups.as_of_literal(as_of))


def _recent(a: FeedA, as_of, hours) -> DataFrame:
    return recent.recent_charging_intervals(
        a.connector_intervals, a.current_connectors, a.station_details, as_of, hours
    )


def recent_charging_intervals(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                              hours: float = 24, history_dir: str | None = None) -> DataFrame:
    return _recent(_feed(spark, data_dir, history_dir, as_of, hours), as_of, hours).select(*recent.RECENT_INTERVAL_COLUMNS)


def recent_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, hours: float = 24,
                   history_dir: str | None = None) -> DataFrame:
    a = _feed(spark, data_dir, history_dir, as_of, hours)
    return recent.recent_summary(_recent(a, as_of, hours), a.state, as_of, hours)


def split_by_tariff(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, hours: float = 24,
                    time_zone: str = recent.DEFAULT_TARIFF_ZONE, night_start_hour: int = 1, night_end_hour: int = 8,
                    day_price: float = 120.0, night_price: float = 100.0, history_dir: str | None = None) -> DataFrame:
    return recent.split_by_tariff(_recent(_feed(spark, data_dir, history_dir, as_of, hours), as_of, hours), time_zone, night_start_hour,
                                  night_end_hour, day_price, night_price)


def time_of_use_revenue(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, hours: float = 24,
                        load_factors: Sequence[float] = recent.DEFAULT_LOAD_FACTORS,
                        price_open_intervals: bool = False, time_zone: str = recent.DEFAULT_TARIFF_ZONE,
                        night_start_hour: int = 1, night_end_hour: int = 8, day_price: float = 120.0,
                        night_price: float = 100.0, history_dir: str | None = None) -> DataFrame:
    a = _feed(spark, data_dir, history_dir, as_of, hours)
    pieces = recent.split_by_tariff(_recent(a, as_of, hours), time_zone, night_start_hour, night_end_hour,
                                    day_price, night_price, include_open=price_open_intervals)
    return recent.time_of_use_revenue(pieces, a.state, load_factors)


def recent_station_usage(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                         hours: float = 24, history_dir: str | None = None) -> DataFrame:
    return recent.recent_station_usage(_recent(_feed(spark, data_dir, history_dir, as_of, hours), as_of, hours))


def battery_stats(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, hours: float = 24,
                  history_dir: str | None = None) -> DataFrame:
    a = _feed(spark, data_dir, history_dir, as_of, hours)
    return recent.battery_stats(_recent(a, as_of, hours), a.state)


def recent_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, hours: float = 24,
                  load_factors: Sequence[float] = recent.DEFAULT_LOAD_FACTORS,
                  price_open_intervals: bool = False, time_zone: str = recent.DEFAULT_TARIFF_ZONE,
                  night_start_hour: int = 1, night_end_hour: int = 8, day_price: float = 120.0,
                  night_price: float = 100.0, out_dir: str | None = None, history_dir: str | None = None) -> DataFrame:
    """The recent-activity report in one job.

    The clipped charging intervals are checkpointed once; revenue per load
    factor, per-station usage, battery statistics and top stations are written,
    and the summary is returned.
    """
    out_dir = out_dir or new_output_dir(spark, "recent_report")
    a = _feed(spark, data_dir, history_dir, as_of, hours)
    if not history_dir:
        a.materialize("timeline", "state", "connector_runs")
    rows = _recent(a, as_of, hours).checkpoint(eager=True)
    pieces = recent.split_by_tariff(rows, time_zone, night_start_hour, night_end_hour, day_price, night_price,
                                    include_open=price_open_intervals)
    write_parquet(recent.time_of_use_revenue(pieces, a.state, load_factors), join_path(out_dir, "revenue"))
    usage = recent.recent_station_usage(rows)
    write_parquet(usage, join_path(out_dir, "station_usage"))
    write_parquet(recent.battery_stats(rows, a.state), join_path(out_dir, "battery_stats"))
    write_parquet(recent.top_recent_stations(usage), join_path(out_dir, "top_stations"))
    return recent.recent_summary(rows, a.state, as_of, hours)
