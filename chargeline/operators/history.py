"""Change-only status history: run-length encoding over successful polls.

An interval holds three timestamps: ``started_at`` (first poll showing the
status), ``last_confirmed_at`` (the network's last successful poll before the
change) and ``ended_at`` (first poll showing the next status). Collector gaps
split the poll timeline into segments; a run never crosses a segment boundary,
and each run closed by a gap gets an unknown interval across the gap.

The encoding is set-based rather than a replay of polls:

1. mark the rows where a run starts (first sighting, new segment or new key);
2. give every row the start of its run and aggregate each run;
3. close each run at the start of the next run in its segment, at the gap that
   ends its segment, or leave it open.

Windows are partitioned by entity and day (see ``neighbours``), so an entity
with a very long history is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeline.functions.status import connector_status
from chargeline.functions.timecols import add_micros
from chargeline.operators.neighbours import DAY_MICROS
from chargeline.operators.observations import (
    clean_connector_observations,
    station_observations,
)
from chargeline.operators.polls import poll_timeline, segment_gaps

GAP_STATUS_CODE = "collector_offline"
GAP_DESCRIPTION = "Collector unavailable between successful polls"
BASIS_OBSERVED = "observed_at_interval_start"
BASIS_AUTOMATIC_GAP = "automatic_collector_gap"
BASIS_BACKFILLED = "backfilled_from_current_connector"
BASIS_MANUAL_GAP = "manual_collector_gap"

CONNECTOR_INTERVAL_COLUMNS = [
    "network", "connector_id", "started_at", "station_id", "status_code", "status", "status_description",
    "power_kw", "price", "battery_at_start", "battery_at_end", "metadata_basis", "last_confirmed_at", "ended_at",
]
CONNECTOR_RUN_COLUMNS = ["station_id", "status_code", "status_description", "power_kw", "price", "state_of_battery"]
STATION_INTERVAL_COLUMNS = ["network", "station_id", "started_at", "status", "last_confirmed_at", "ended_at"]


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def mark_runs(obs: DataFrame, keys: Sequence[str], change: str, bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Mark run starts on observations joined to the poll timeline.

    A run starts at an entity's first row, at the first row of a new segment, and
    where ``change`` differs from the entity's previous row (absences do not break
    a run). ``obs`` needs ``keys``, ``observed_at``, ``segment`` and ``change``.
    Adds ``is_run_start``, ``run_started_at``, ``prev_exists``, ``prev_segment``
    and ``prev_run_started_at`` (the run of the entity's previous row).
    """
    keys = list(keys)
    o = obs.withColumn("_b", F.floor(F.unix_micros("observed_at") / F.lit(bucket_micros)).cast("long"))
    w = Window.partitionBy(*keys, "_b").orderBy("observed_at")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    o = o.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_prev", F.lag(F.struct(F.col(change).alias("c"), F.col("segment").alias("s"))).over(w)
    )
    local_start = ~_same(F.col("_prev.c"), F.col(change)) | (F.col("_prev.s") != F.col("segment"))
    o = o.withColumn("_local_start", (F.col("_rn") > 1) & local_start)
    inner_start_at = F.when(F.col("_local_start"), F.col("observed_at"))
    o = o.withColumn("_inner_upto", F.max(inner_start_at).over(upto)).withColumn(
        "_inner_before", F.max(inner_start_at).over(before)
    )

    # One row per (entity, day): first and last row, latest inner run start, and
    # what the previous days leave behind (last row, latest run start).
    row = F.struct(F.col(change).alias("c"), F.col("segment").alias("s"), F.col("observed_at").alias("t"))
    days = o.groupBy(*keys, "_b").agg(
        F.min_by(row, F.col("observed_at")).alias("_first"),
        F.max_by(row, F.col("observed_at")).alias("_last"),
        F.max(inner_start_at).alias("_inner_max"),
    )
    across = Window.partitionBy(*keys).orderBy("_b")
    days = days.withColumn("_before", F.lag("_last").over(across))
    days = days.withColumn(
        "_edge_start",
        F.col("_before").isNull()
        | ~_same(F.col("_before.c"), F.col("_first.c"))
        | (F.col("_before.s") != F.col("_first.s")),
    )
    days = days.withColumn(
        "_day_max_start", F.greatest(F.col("_inner_max"), F.when(F.col("_edge_start"), F.col("_first.t")))
    )
    days = days.withColumn(
        "_carry_start", F.max("_day_max_start").over(across.rowsBetween(Window.unboundedPreceding, -1))
    ).select(
        *keys, "_b", "_edge_start", F.col("_first.t").alias("_first_t"), "_carry_start",
        F.col("_before.s").alias("_before_s"),
    )

    o = o.join(days, [*keys, "_b"], "left")
    edge = F.col("_rn") == 1
    edge_start_at = F.when(F.col("_edge_start"), F.col("_first_t"))
    return o.select(
        *obs.columns,
        F.when(edge, F.col("_edge_start")).otherwise(F.col("_local_start")).alias("is_run_start"),
        F.coalesce(F.col("_inner_upto"), edge_start_at, F.col("_carry_start")).alias("run_started_at"),
        (~edge | F.col("_before_s").isNotNull()).alias("prev_exists"),
        F.when(edge, F.col("_before_s")).otherwise(F.col("_prev.s")).alias("prev_segment"),
        F.when(edge, F.col("_carry_start"))
        .otherwise(F.coalesce(F.col("_inner_before"), edge_start_at, F.col("_carry_start")))
        .alias("prev_run_started_at"),
    )


def _with_timeline(obs: DataFrame, timeline: DataFrame) -> DataFrame:
    if "segment" in obs.columns and "start_prev_poll_at" in obs.columns:
        return obs
    t = timeline.select("network", "attempt_id", "segment", F.col("prev_poll_at").alias("start_prev_poll_at"))
    return obs.join(t, ["network", "attempt_id"])


def aggregate_runs(marked: DataFrame, keys: Sequence[str], first_cols: Sequence[str], battery: str | None,
                   timeline: DataFrame) -> DataFrame:
    """One row per run, closed where the next run of its segment starts or where a gap ends its segment.

    Each row of a run starting in the same segment as the entity's previous row
    also closes the previous run: it is emitted a second time for that run, so
    opening and closing are resolved in a single aggregate without a lookup of
    the next run. Adds ``last_confirmed_at``, ``ended_at``, ``closed_by_gap``, the
    gap bounds and ``prev_confirmed_at`` (the previous interval's confirmation,
    used by the midpoint history).
    """
    keys = list(keys)
    closes_previous = F.col("is_run_start") & F.col("prev_exists") & (F.col("prev_segment") == F.col("segment"))
    roles = F.array(
        F.struct(F.col("run_started_at").alias("run"), F.lit(True).alias("own")),
        F.when(closes_previous, F.struct(F.col("prev_run_started_at").alias("run"), F.lit(False).alias("own"))),
    )
    exploded = marked.withColumn("_role", F.explode(roles)).filter(F.col("_role").isNotNull())
    own = F.col("_role.own")
    own_at = F.when(own, F.col("observed_at"))
    first = F.struct(
        *first_cols, "segment", "start_prev_poll_at", "prev_exists", "prev_segment",
        *([F.col(battery).alias("first_battery")] if battery else []),
    )
    aggs = [
        F.min_by(first, own_at).alias("_first"),
        F.max(F.when(~own, F.col("observed_at"))).alias("_close_at"),
        F.max(F.when(~own, F.col("start_prev_poll_at"))).alias("_close_confirmed"),
    ]
    if battery:
        positive_at = F.when(own & (F.col(battery) > 0), F.col("observed_at"))
        aggs += [F.min_by(F.col(battery), positive_at).alias("_first_positive"),
                 F.max_by(F.col(battery), positive_at).alias("_last_positive")]
    runs = exploded.groupBy(*keys, F.col("_role.run").alias("started_at")).agg(*aggs)

    gaps = segment_gaps(timeline)
    after_prev = gaps.select("network", F.col("segment").alias("_prev_seg"),
                             F.col("gap_next_poll_at").alias("_prev_gap_next"))
    runs = (
        runs.withColumn("segment", F.col("_first.segment"))
        .withColumn("_prev_seg", F.col("_first.prev_segment"))
        # At most one row per poll, next to one per entity and run.
        .join(F.broadcast(gaps), ["network", "segment"], "left")
        .join(F.broadcast(after_prev), ["network", "_prev_seg"], "left")
    )
    closed_by_gap = F.col("_close_at").isNull() & F.col("gap_last_poll_at").isNotNull()
    prev_confirmed = (
        F.when(~F.col("_first.prev_exists"), F.lit(None).cast("timestamp"))
        .when(F.col("_first.prev_segment") == F.col("segment"), F.col("_first.start_prev_poll_at"))
        .otherwise(F.col("_prev_gap_next"))
    )
    cols = [
        *keys,
        "started_at",
        *[F.col("_first")[c].alias(c) for c in first_cols],
    ]
    if battery:
        fb = F.col("_first.first_battery")
        cols += [
            F.when(fb.isNull() | (fb == 0), F.coalesce(F.col("_first_positive"), fb)).otherwise(fb).alias(
                "battery_at_start"
            ),
            F.coalesce(F.col("_last_positive"), fb).alias("battery_at_end"),
        ]
    cols += [
        F.when(F.col("_close_at").isNotNull(), F.col("_close_confirmed"))
        .when(closed_by_gap, F.col("gap_last_poll_at"))
        .otherwise(F.col("started_at"))
        .alias("last_confirmed_at"),
        F.when(F.col("_close_at").isNotNull(), F.col("_close_at"))
        .when(closed_by_gap, add_micros(F.col("gap_last_poll_at"), 1))
        .alias("ended_at"),
        closed_by_gap.alias("closed_by_gap"),
        "gap_last_poll_at",
        "gap_next_poll_at",
        prev_confirmed.alias("prev_confirmed_at"),
    ]
    return runs.select(*cols)


def connector_runs(connector_obs: DataFrame, timeline: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Closed or open runs of each connector's raw status code (gap rows not included).

    ``carried`` names extra observation columns whose value on a run's first row
    is kept on the run.
    """
    keys = ["network", "connector_id"]
    marked = mark_runs(_with_timeline(connector_obs, timeline), keys, "status_code")
    first_cols = ["station_id", "status_code", "status_description", "power_kw", "price", *carried]
    return aggregate_runs(marked, keys, first_cols, "state_of_battery", timeline)


def _observed_and_gaps(closed: DataFrame, observed: Column, gap: Column) -> DataFrame:
    """The ``observed`` interval of every run and the ``gap`` after it; a union would build the runs twice."""
    return closed.select(F.explode(F.array(observed, F.when(F.col("closed_by_gap"), gap))).alias("_row")).filter("_row IS NOT NULL").select("_row.*")


def connector_intervals_from_runs(closed: DataFrame, with_previous: bool = False) -> DataFrame:
    """Observed intervals plus one unknown interval for every run closed by a gap.

    With ``with_previous`` the rows keep ``prev_confirmed_at``, the confirmation
    time of the entity's previous interval. Runs may bring their own ``metadata_basis``.
    """
    extra = ["prev_confirmed_at"] if with_previous else []
    basis = F.col("metadata_basis") if "metadata_basis" in closed.columns else F.lit(BASIS_OBSERVED).alias("metadata_basis")
    observed = F.struct(
        "network", "connector_id", "started_at", "station_id", "status_code",
        connector_status(F.col("status_code")).alias("status"), "status_description", "power_kw", "price",
        "battery_at_start", "battery_at_end", basis,
        "last_confirmed_at", "ended_at", *extra,
    )
    gap = F.struct(
        "network",
        "connector_id",
        add_micros(F.col("gap_last_poll_at"), 1).alias("started_at"),
        "station_id",
        F.lit(GAP_STATUS_CODE).alias("status_code"),
        F.lit("unknown").alias("status"),
        F.lit(GAP_DESCRIPTION).alias("status_description"),
        F.lit(None).cast("double").alias("power_kw"),
        F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("double").alias("battery_at_start"),
        F.lit(None).cast("double").alias("battery_at_end"),
        F.lit(BASIS_AUTOMATIC_GAP).alias("metadata_basis"),
        F.col("gap_next_poll_at").alias("last_confirmed_at"),
        F.col("gap_next_poll_at").alias("ended_at"),
        *([F.col("last_confirmed_at").alias("prev_confirmed_at")] if with_previous else []),
    )
    return _observed_and_gaps(closed, observed, gap)


def station_runs(station_obs: DataFrame, timeline: DataFrame) -> DataFrame:
    keys = ["network", "station_id"]
    obs = station_obs.withColumnRenamed("derived_status", "status")
    marked = mark_runs(_with_timeline(obs, timeline), keys, "status")
    return aggregate_runs(marked, keys, ["status"], None, timeline)


def station_intervals_from_runs(closed: DataFrame, with_previous: bool = False) -> DataFrame:
    extra = ["prev_confirmed_at"] if with_previous else []
    observed = F.struct(*STATION_INTERVAL_COLUMNS, *extra)
    gap = F.struct(
        "network",
        "station_id",
        add_micros(F.col("gap_last_poll_at"), 1).alias("started_at"),
        F.lit("unknown").alias("status"),
        F.col("gap_next_poll_at").alias("last_confirmed_at"),
        F.col("gap_next_poll_at").alias("ended_at"),
        *([F.col("last_confirmed_at").alias("prev_confirmed_at")] if with_previous else []),
    )
    return _observed_and_gaps(closed, observed, gap)


def build_connector_history(connector_snapshots: DataFrame, polls: DataFrame) -> DataFrame:
    """Connector status intervals from raw snapshots and the poll log."""
    timeline = poll_timeline(polls)
    obs = clean_connector_observations(connector_snapshots, polls)
    return connector_intervals_from_runs(connector_runs(obs, timeline))


def build_station_history(
    station_snapshots: DataFrame, connector_snapshots: DataFrame, polls: DataFrame
) -> DataFrame:
    """Station status intervals from raw snapshots and the poll log."""
    timeline = poll_timeline(polls)
    obs = clean_connector_observations(connector_snapshots, polls)
    stations = station_observations(station_snapshots, obs, polls)
    return station_intervals_from_runs(station_runs(stations, timeline))
