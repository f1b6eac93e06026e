"""The feed-A pipeline as one bundle of lazy DataFrames.

``FeedA`` wires the operators together: polls → timeline → turning points
→ runs → intervals → current state → midpoint histories. Each stage is built
once per bundle, so a job that needs several outputs shares one plan; jobs that
write several datasets materialize the shared stage first (``materialize``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.operators import current, gaps, history, map_view, midpoint, observations, packed, polls, utilization
from chargeline.plans.io import join_path, write_and_read
from chargeline.session import new_output_dir, use_utc
from chargeline.sources.tables import Tables


class FeedA:
    # Upstream stages shared by most outputs, in dependency order.
    SHARED_STAGES = ("timeline", "state", "connector_runs", "station_runs")

    def __init__(self, spark: SparkSession, data_dir: str, gap_seconds: int = polls.GAP_THRESHOLD_SECONDS,
                 station_ids=None, connector_ids=None, until=None, since=None):
        """``since`` leaves out most connector intervals that ended before that instant, for jobs that only look at later ones.

        ``until`` leaves out every poll observed (failed ones: attempted) at or after that instant.

        ``station_ids`` / ``connector_ids`` restrict the snapshots to those entities.

        The poll timeline always covers every poll, so the histories of the chosen
        entities are exactly their rows of the full history, while later steps hold
        only their rows.
        """
        self.spark = use_utc(spark)
        self.tables = Tables(spark, data_dir)
        self.gap_seconds = gap_seconds
        self.until, self.since = until, since
        self.station_ids = list(station_ids) if station_ids is not None else None
        self.connector_ids = list(connector_ids) if connector_ids is not None else None
        # Other tables whose texts get numbers too.
        self.also_numbered: list[DataFrame] = []
        self._materialized: dict[str, DataFrame] = {}

    def materialize(self, *names: str) -> None:
        """Store the named stages as Parquet in the shared folder, so that each reader takes only its columns.

        Name stages upstream first: a stage built after its inputs were stored
        reads them instead of recomputing them.
        """
        folder = new_output_dir(self.spark, "stages")
        for name in names:
            if name not in self._materialized:
                self._materialized[name] = write_and_read(getattr(self, name), join_path(folder, name))
                self.__dict__[name] = self._materialized[name]

    @cached_property
    def polls(self) -> DataFrame:
        rows = self.tables.collector_polls
        if self.until is None:
            return rows
        return rows.filter(F.coalesce("observed_at", "attempted_at") < F.lit(self.until).cast("timestamp"))

    @cached_property
    def station_snapshots(self) -> DataFrame:
        rows = self.tables.station_snapshots
        return rows if self.station_ids is None else rows.filter(F.col("station_id").isin(self.station_ids))

    @cached_property
    def connector_snapshots(self) -> DataFrame:
        rows = self.tables.connector_snapshots
        if self.station_ids is not None:
            # A poll may repeat a connector under another station, so all rows of the connectors count.
            theirs = rows.filter(F.col("station_id").isin(self.station_ids)).select("network", "connector_id").distinct()
            rows = rows.join(theirs, ["network", "connector_id"], "left_semi")
        if self.connector_ids is not None:
            rows = rows.filter(F.col("connector_id").isin(self.connector_ids))
        return rows

    @cached_property
    def timeline(self) -> DataFrame:
        return polls.poll_timeline(self.polls, self.gap_seconds)

    @cached_property
    def state(self) -> DataFrame:
        return polls.collector_state(self.polls)

    @cached_property
    def connector_obs(self) -> DataFrame:
        """Clean connector observations carrying their poll's segment and previous poll."""
        return observations.timeline_connector_observations(self.connector_snapshots, self.timeline)

    @cached_property
    def numbers(self) -> DataFrame:
        """Numbers that stand for the long texts of the snapshots while these are shuffled."""
        return self._stored("numbers", packed.numbered_texts(self.station_snapshots, self.connector_snapshots, *self.also_numbered))

    @cached_property
    def numbered_stations(self) -> DataFrame:
        return packed.with_numbers(self.station_snapshots, self.numbers)

    @cached_property
    def numbered_connectors(self) -> DataFrame:
        return packed.with_numbers(self.connector_snapshots, self.numbers)

    def _stored(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` stored: those that are read several times would scan the snapshots again each time."""
        return write_and_read(rows, join_path(new_output_dir(self.spark, "stages"), name))

    @cached_property
    def repeated(self) -> DataFrame:
        """Hashes of the attempts that show a connector more than once."""
        places = self._stored("places", packed.connector_places(self.numbers))
        return observations.few_hashes(self._stored("repeated", observations.repeated_in_places(self.numbered_connectors, places)))

    @cached_property
    def station_codes(self) -> DataFrame:
        return self._stored("station_codes", packed.station_codes(self.numbered_connectors, self.repeated))

    @cached_property
    def connector_runs(self) -> DataFrame:
        rows = self.numbered_connectors
        if self.since is not None:
            rows = packed.since_last_change(rows, self.timeline, ["network", "connector_id"], ["status_code"], self.since)
        turns = packed.connector_turns(rows, self.timeline, self.repeated)
        return packed.with_texts(history.connector_runs(self._stored("connector_turns", turns), self.timeline), self.numbers)

    @cached_property
    def station_runs(self) -> DataFrame:
        seen = packed.packed_stations(self.numbered_stations, self.numbered_connectors, codes=self.station_codes)
        turns = packed.turning_points(seen, self.timeline, ["network", "station_id"], "derived_status")
        return packed.with_texts(history.station_runs(self._stored("station_turns", turns), self.timeline), self.numbers)

    @cached_property
    def connector_history(self) -> DataFrame:
        """Connector intervals with the confirmation time of the one before."""
        return history.connector_intervals_from_runs(self.connector_runs, with_previous=True)

    @cached_property
    def station_history(self) -> DataFrame:
        """Station intervals with the confirmation time of the one before."""
        return history.station_intervals_from_runs(self.station_runs, with_previous=True)

    @cached_property
    def connector_intervals(self) -> DataFrame:
        return self.connector_history.select(*history.CONNECTOR_INTERVAL_COLUMNS)

    @cached_property
    def station_intervals(self) -> DataFrame:
        return self.station_history.select(*history.STATION_INTERVAL_COLUMNS)

    @cached_property
    def current_connectors(self) -> DataFrame:
        keys, attrs = ["network", "connector_id"], current.CONNECTOR_ATTRIBUTE_COLUMNS
        newest = packed.since_last_change(self.numbered_connectors, self.timeline, keys, attrs)
        last = packed.last_changes(packed.packed_connectors(newest, attrs, repeated=self.repeated), self.timeline, keys, attrs)
        return packed.with_texts(current.current_connectors(last), self.numbers)

    @cached_property
    def current_stations(self) -> DataFrame:
        attrs = observations.STATION_ATTRIBUTE_COLUMNS
        seen = packed.packed_stations(self.numbered_stations, self.numbered_connectors, attrs, self.station_codes)
        last = packed.last_changes(seen, self.timeline, ["network", "station_id"], [*attrs, "derived_status"])
        return packed.with_texts(current.current_stations(last), self.numbers)

    @cached_property
    def station_details(self) -> DataFrame:
        """The latest attributes of every station, without the status that follows from its connectors."""
        keys, attrs = ["network", "station_id"], observations.STATION_ATTRIBUTE_COLUMNS
        newest = packed.since_last_change(self.numbered_stations, self.timeline, keys, [])
        seen = packed.winners(packed.pack(newest, [*keys, *attrs]), keys, F.struct(*attrs).desc())
        latest = current.latest_with_last_change(packed.last_changes(seen, self.timeline, keys, attrs), keys, attrs)
        return packed.with_texts(latest.drop("updated_at"), self.numbers)

    @cached_property
    def gaps(self) -> DataFrame:
        return gaps.collector_gaps(self.timeline, self.polls, self.connector_runs, self.station_runs)

    @cached_property
    def connector_midpoints(self) -> DataFrame:
        return midpoint.connector_midpoint_history(self.connector_history, self.state)

    @cached_property
    def station_midpoints(self) -> DataFrame:
        return midpoint.station_midpoint_history(self.station_history, self.state)

    @cached_property
    def station_analytics(self) -> DataFrame:
        return utilization.station_analytics(
            self.current_stations, utilization.station_hours(self.station_midpoints),
            utilization.charging_energy(self.connector_midpoints, ["network", "station_id"]),
        )

    @cached_property
    def connector_analytics(self) -> DataFrame:
        return utilization.connector_analytics(
            self.current_connectors, self.current_stations, utilization.connector_hours(self.connector_midpoints)
        )

    def window(self, hours=24) -> DataFrame:
        return map_view.observation_window(self.state, self.station_midpoints, self.polls, hours)

    def midpoints_in_window(self, hours=24) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Station and connector midpoint rows that cover each network's observation window, and the windows."""
        return self.station_midpoints, self.connector_midpoints, self.window(hours)

    def windowed_metrics(self, hours=24) -> DataFrame:
        """Unrounded per-station metrics over the network's observation window."""
        return map_view.windowed_station_metrics_unrounded(self.current_stations, self.current_connectors, *self.midpoints_in_window(hours))
