"""Midpoint histories: interval bounds estimated halfway between polls.

The true change of status lies between an interval's last confirmation and the
first poll showing the next status, so each interval is credited with half of
that stretch on either side. Open intervals run to the network's last success.
The previous interval is looked up over the whole history before any window is
applied, which is why reports clip these rows afterwards rather than before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeline.functions.mathcols import round_to
from chargeline.functions.timecols import hours_between, micros, midpoint
from chargeline.operators.neighbours import with_neighbour


def estimated_start() -> Column:
    """Halfway between the previous interval's confirmation, if there is one, and the first poll showing the status."""
    previous, started = F.col("prev_confirmed_at"), F.col("started_at")
    return F.when(previous.isNotNull(), midpoint(previous, started)).otherwise(started)


def midpoint_history(
    intervals: DataFrame, keys: Sequence[str], state: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Estimated bounds and duration measures for every interval of one history.

    The previous interval's confirmation comes from ``prev_confirmed_at`` when the
    history carries it (as built here), else from a lookup per entity.

    ``state`` is the collector state (one row per network), joined by broadcast:
    its size is bounded by the number of networks.
    """
    keys = list(keys)
    if "prev_confirmed_at" in intervals.columns:
        prev = intervals
    else:
        prev = with_neighbour(intervals, keys, "started_at", ["last_confirmed_at"], "previous", "_prev_")
        prev = prev.withColumn("prev_confirmed_at", F.when(F.col("_prev_exists"), F.col("_prev_last_confirmed_at")))
    last_success = F.broadcast(state.select("network", F.col("last_success_at").alias("_L")))
    h = prev.join(last_success, "network", "left")
    S, C, E = F.col("started_at"), F.col("last_confirmed_at"), F.col("ended_at")
    L = F.coalesce(F.col("_L"), C)
    is_open = E.isNull()
    shown_confirmed = F.when(is_open, L).otherwise(C)
    est_end = F.when(is_open, L).otherwise(midpoint(C, E))
    h = h.withColumn("estimated_started_at", estimated_start()).withColumn("estimated_ended_at", est_end)
    return h.select(
        "network",
        S.alias("first_observed_at"),
        "status",
        shown_confirmed.alias("last_confirmed_at"),
        E.alias("next_status_observed_at"),
        "estimated_started_at",
        "estimated_ended_at",
        hours_between(F.col("estimated_started_at"), F.col("estimated_ended_at")).alias("midpoint_estimated_hours"),
        round_to(hours_between(S, shown_confirmed), 6).alias("confirmed_hours_after_first_seen"),
        round_to(hours_between(S, F.when(is_open, L).otherwise(E)), 6).alias(
            "possible_hours_until_next_observation"
        ),
        F.when(is_open, F.lit(0.0))
        .otherwise(round_to((micros(E) - micros(C)) / F.lit(60_000_000.0), 3))
        .alias("transition_uncertainty_minutes"),
        is_open.alias("is_ongoing"),
        *keys[1:],
        *carried,
    )


def connector_midpoint_history(connector_intervals: DataFrame, state: DataFrame) -> DataFrame:
    return midpoint_history(
        connector_intervals,
        ["network", "connector_id"],
        state,
        ["station_id", "power_kw", "price", "battery_at_start", "battery_at_end"],
    )


def station_midpoint_history(station_intervals: DataFrame, state: DataFrame) -> DataFrame:
    return midpoint_history(station_intervals, ["network", "station_id"], state)

