"""Map dashboard, leaderboard and management-summary jobs over the feed-A history.

With the ``history_dir`` of an earlier ``store_history`` no snapshot is read: windows
open their own days, and all-history figures add up daily sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.operators import map_view, rankings
from chargeline.plans.feed_a import FeedA
from chargeline.plans.history_store import feed_a
from chargeline.plans.io import join_path, write_parquet
from chargeline.session import new_output_dir


def observation_window(spark: SparkSession, data_dir: str, hours=24, history_dir: str | None = None) -> DataFrame:
    return feed_a(spark, data_dir, history_dir).window(hours)


def clip_intervals(spark: SparkSession, data_dir: str, window_start=None, window_end=None, hours=24, history_dir: str | None = None) -> DataFrame:
    """Connector midpoint rows cut to a window: the given bounds, else each network's observation window."""
    given = [None if t is None else F.lit(t).cast("timestamp") for t in (window_start, window_end)]
    a = feed_a(spark, data_dir, history_dir, *given)
    if window_start is None and window_end is None:
        _, rows, window = a.midpoints_in_window(hours)
    else:
        rows, window = a.connector_midpoints, a.window(hours)
        for name, bound in zip(("window_start", "window_end"), given):
            window = window if bound is None else window.withColumn(name, bound)
    return map_view.clipped_connector_rows(rows, window)


def windowed_station_metrics(spark: SparkSession, data_dir: str, hours=24, history_dir: str | None = None) -> DataFrame:
    return map_view.rounded_station_metrics(feed_a(spark, data_dir, history_dir).windowed_metrics(hours))


def grid_areas(spark: SparkSession, data_dir: str, hours=24, grid_degrees: float = 0.025, history_dir: str | None = None) -> DataFrame:
    map_view.check_grid_degrees(grid_degrees)
    return map_view.grid_areas(feed_a(spark, data_dir, history_dir).windowed_metrics(hours), grid_degrees)


def filter_station_metrics(spark: SparkSession, data_dir: str, status: str = "all", query: str = "",
                           hours=24, history_dir: str | None = None) -> DataFrame:
    metrics = map_view.rounded_station_metrics(feed_a(spark, data_dir, history_dir).windowed_metrics(hours), with_address=True)
    return map_view.filter_station_metrics(metrics, status, query)


def filtered_grid_areas(spark: SparkSession, data_dir: str, status: str = "all", query: str = "", hours=24,
                        grid_degrees: float = 0.025, history_dir: str | None = None) -> DataFrame:
    map_view.check_grid_degrees(grid_degrees)
    return map_view.filtered_grid_areas(filter_station_metrics(spark, data_dir, status, query, hours, history_dir), grid_degrees)


def portfolio_metrics(spark: SparkSession, data_dir: str, hours=24, history_dir: str | None = None) -> DataFrame:
    a = feed_a(spark, data_dir, history_dir)
    return map_view.portfolio_metrics(a.windowed_metrics(hours), a.window(hours))


def map_analytics(spark: SparkSession, data_dir: str, hours=24, grid_degrees: float = 0.025,
                  out_dir: str | None = None, history_dir: str | None = None) -> DataFrame:
    """The whole map dashboard from one midpoint-history snapshot.

    The midpoint histories and current tables are checkpointed once; station
    metrics and grid areas are written, and the portfolio totals are returned.
    """
    map_view.check_grid_degrees(grid_degrees)
    out_dir = out_dir or new_output_dir(spark, "map_analytics")
    a = feed_a(spark, data_dir, history_dir)
    if not history_dir:
        a.materialize(*FeedA.SHARED_STAGES, "current_stations", "current_connectors", "station_midpoints", "connector_midpoints")
    window = a.window(hours).checkpoint(eager=True)
    metrics = a.windowed_metrics(hours).checkpoint(eager=True)
    write_parquet(map_view.rounded_station_metrics(metrics), join_path(out_dir, "station_metrics"))
    write_parquet(map_view.grid_areas(metrics, grid_degrees), join_path(out_dir, "grid_areas"))
    portfolio = map_view.portfolio_metrics(metrics, window)
    return portfolio.select(
        "network", "stations", "busy_hours", "known_hours", "observed_hours", "scenario_revenue", "busy_percent",
        "coverage_percent", "window_start", "window_end",
    )


def metric_intensity(spark: SparkSession, data_dir: str, metric: str = "busy_hours", hours=24, history_dir: str | None = None) -> DataFrame:
    metrics = map_view.rounded_station_metrics(feed_a(spark, data_dir, history_dir).windowed_metrics(hours))
    if metric not in metrics.columns:
        raise ValueError(f"unknown metric {metric}")
    return map_view.metric_intensity(metrics, metric)


def rank_by_metric(spark: SparkSession, data_dir: str, metric: str = "busy_hours", k: int = 10,
                   hours=24, history_dir: str | None = None) -> DataFrame:
    metrics = map_view.rounded_station_metrics(feed_a(spark, data_dir, history_dir).windowed_metrics(hours))
    return map_view.rank_by_metric(metrics, metric, k)


def station_leaderboard(spark: SparkSession, data_dir: str, k: int = 10, history_dir: str | None = None) -> DataFrame:
    return rankings.station_leaderboard(feed_a(spark, data_dir, history_dir).station_analytics, k)


def connector_leaderboard(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    return rankings.connector_leaderboard(feed_a(spark, data_dir, history_dir).connector_analytics)


def portfolio_kpis(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    a = feed_a(spark, data_dir, history_dir)
    return rankings.portfolio_kpis(a.station_analytics, a.state)


def revenue_scenarios(spark: SparkSession, data_dir: str,
                      load_factors: Sequence[float] = rankings.DEFAULT_SCENARIO_FACTORS, history_dir: str | None = None) -> DataFrame:
    return rankings.revenue_scenarios(feed_a(spark, data_dir, history_dir).station_analytics, load_factors)
