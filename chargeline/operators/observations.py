"""Validated feed-A observations: one row per entity per successful poll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeline.functions.status import derived_station_status
from chargeline.operators.polls import distinct_attempts

CONNECTOR_OBSERVATION_COLUMNS = [
    "attempt_id", "network", "observed_at", "station_id", "item_pos", "connector_id", "evse_id",
    "connector_number", "connector_type", "connector_type_group", "power_kw", "price", "status_code",
    "status_description", "state_of_battery", "is_preparing",
]

STATION_ATTRIBUTE_COLUMNS = [
    "name", "address", "phone", "latitude", "longitude", "is_public", "source_status_code",
]


# So many hashes of eight bytes go to every executor; more are joined by a shuffle.
BROADCAST_HASHES = 10_000_000


def few_hashes(stored: DataFrame) -> DataFrame:
    """``stored`` hashes, to be broadcast unless there are too many."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_HASHES else stored


def _shown(attempt: Column | str) -> Column:
    return F.xxhash64(attempt, "_connector")


def repeated_connectors(snapshots: DataFrame) -> DataFrame:
    """``shown``: a hash of attempt and connector for every connector that an attempt shows more than once.

    A few others may be among them. Only one row per connector and 64 attempt ids is shuffled.
    """
    several = _several(snapshots, F.shiftright("attempt_id", 6).alias("_word"), F.xxhash64("connector_id").alias("_connector"), bit="attempt_id")
    return several.select(_shown(F.shiftleft("_word", 6) + F.col("_bit")).alias("shown")).distinct()


def repeated_in_places(snapshots: DataFrame, places: DataFrame) -> DataFrame:
    """The same from one row per attempt and 64 connectors, whose ``place`` numbers them in a row.

    A poll shows most connectors of its network and its rows are stored together, so
    these are fewer where a network has many connectors.
    """
    places = F.broadcast(places)
    placed = snapshots.select("attempt_id", "connector_id").join(places, "connector_id")
    several = _several(placed, "attempt_id", F.shiftright("place", 6).alias("_places"), bit="place")
    found = several.withColumn("place", F.shiftleft("_places", 6) + F.col("_bit")).join(places, "place")
    return found.withColumn("_connector", F.xxhash64("connector_id")).select(_shown("attempt_id").alias("shown")).distinct()


def _several(snapshots: DataFrame, *keys: Column | str, bit: str) -> DataFrame:
    """Every ``_bit`` of the last six of ``bit`` that more than one row of the same ``keys`` may have."""
    one = F.expr(f"shiftleft(1L, CAST({bit} & 63 AS INT))")
    counted = snapshots.groupBy(*keys).agg(F.count("*").alias("_n"), F.bit_or(one).alias("_seen"), F.bit_xor(one).alias("_odd"))
    twice = F.col("_seen").bitwiseAND(F.bitwise_not("_odd"))
    # Rows left over belong to a bit with three or more, which could be any of them.
    several = F.when(F.col("_n") == F.bit_count("_seen") + F.bit_count(twice), twice).otherwise(F.col("_seen"))
    found = counted.withColumn("_several", several).filter("_several != 0").withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
    return found.filter(F.getbit("_several", "_bit") == 1)


def shown_again(snapshots: DataFrame, repeated: DataFrame) -> DataFrame:
    """``snapshots`` with ``shown`` set on the rows of ``repeated`` connectors, else null."""
    hashed = snapshots.withColumn("_connector", F.xxhash64("connector_id")).withColumn("_shown", _shown("attempt_id")).drop("_connector")
    return hashed.join(repeated, F.col("_shown") == F.col("shown"), "left").drop("_shown")


def _tag_connector_snapshots(snapshots: DataFrame, polls: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Snapshot rows with their poll's outcome and a rejection reason (null when kept).

    Within one (attempt_id, connector_id) the row with the largest item_pos wins;
    rows with a smaller item_pos are superseded. Copies of the winner (equal
    attempt_id and item_pos) are dropped without a trace. With the ``repeated_connectors``
    only their rows are gathered to be compared.
    """
    attempts = distinct_attempts(polls).select(
        "attempt_id", F.col("ok").alias("_poll_ok"), F.col("observed_at").alias("_poll_observed_at")
    )
    w = Window.partitionBy("attempt_id", "connector_id").orderBy(F.col("item_pos").desc())
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_rank", F.row_number().over(w)).withColumn("_top_pos", F.max("item_pos").over(whole))

    if repeated is None:
        tagged = ranked(snapshots.join(attempts, "attempt_id", "left"))
    else:
        # One row per poll, next to one per connector and poll.
        placed = snapshots.join(F.broadcast(attempts), "attempt_id", "left").withColumn("_connector", F.xxhash64("connector_id"))
        placed = placed.withColumn("shown", _shown("attempt_id")).drop("_connector")
        once = placed.join(repeated, "shown", "left_anti").withColumn("_rank", F.lit(1)).withColumn("_top_pos", F.col("item_pos"))
        tagged = once.unionByName(ranked(placed.join(repeated, "shown", "left_semi")))
    reason = (
        F.when(F.col("_poll_ok").isNull(), "unknown_poll")
        .when(~F.col("_poll_ok"), "poll_not_successful")
        .when(F.col("item_pos") < F.col("_top_pos"), "superseded_in_poll")
        .when(F.col("_rank") > 1, "repeated_row")
    )
    return tagged.withColumn("reason", reason)


def clean_connector_observations(snapshots: DataFrame, polls: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per (attempt_id, connector_id) of a successful poll; text kept byte for byte."""
    tagged = _tag_connector_snapshots(snapshots, polls, repeated)
    return tagged.filter(F.col("reason").isNull()).select(
        *[
            F.col("_poll_observed_at").alias("observed_at") if c == "observed_at" else F.col(c)
            for c in CONNECTOR_OBSERVATION_COLUMNS
        ]
    )


def timeline_connector_observations(snapshots: DataFrame, timeline: DataFrame) -> DataFrame:
    """Clean connector observations joined to their poll on the timeline in one pass.

    The timeline holds only successful polls, so the join both validates and
    attaches ``segment`` and ``start_prev_poll_at``. The join leaves rows
    partitioned by attempt, which already satisfies the per-(attempt,
    connector) de-duplication window, so it adds no shuffle of its own.
    """
    t = timeline.select(
        "attempt_id", F.col("observed_at").alias("_poll_observed_at"), "segment",
        F.col("prev_poll_at").alias("start_prev_poll_at"),
    )
    # Attempt ids are unique across networks, so joining on the id alone leaves the
    # rows hash-partitioned by attempt_id, as the window below requires.
    joined = snapshots.drop("observed_at").join(t, "attempt_id")
    w = Window.partitionBy("attempt_id", "connector_id").orderBy(F.col("item_pos").desc())
    first = joined.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    return first.select(
        *[
            F.col("_poll_observed_at").alias("observed_at") if c == "observed_at" else F.col(c)
            for c in CONNECTOR_OBSERVATION_COLUMNS
        ],
        "segment",
        "start_prev_poll_at",
    )


def quarantined_connector_snapshots(snapshots: DataFrame, polls: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Rejected snapshot rows with their reason; silent exact repeats are not listed."""
    tagged = _tag_connector_snapshots(snapshots, polls, repeated)
    return tagged.filter(F.col("reason").isNotNull() & (F.col("reason") != "repeated_row")).select(
        *CONNECTOR_OBSERVATION_COLUMNS, "reason"
    )


def station_connector_flags(connector_obs: DataFrame) -> DataFrame:
    """Per (network, attempt_id, station_id): the status flags of its connectors at that poll."""
    code = F.col("status_code")
    return connector_obs.groupBy("network", "attempt_id", "station_id").agg(
        F.bool_or(code == "1").alias("any_available"),
        F.bool_or(code.isin("2", "6")).alias("any_busy"),
        F.bool_and(code == "4").alias("all_maintenance"),
        F.count("*").alias("connector_count"),
    )


def station_observations(station_snapshots: DataFrame, connector_obs: DataFrame, polls: DataFrame,
                         timeline: DataFrame | None = None) -> DataFrame:
    """One row per station seen at a successful poll, with the status derived from its connectors.

    Columns: network, attempt_id, observed_at, station_id, the station attributes,
    derived_status and connector_count; with a ``timeline`` also ``segment`` and
    ``start_prev_poll_at`` of the poll.
    """
    if timeline is not None:
        ok = timeline.select("attempt_id", F.col("observed_at").alias("_poll_observed_at"), "segment",
                             F.col("prev_poll_at").alias("start_prev_poll_at"))
    else:
        ok = distinct_attempts(polls).filter(F.col("ok") & F.col("observed_at").isNotNull()).select(
            "attempt_id", F.col("observed_at").alias("_poll_observed_at")
        )
    carried = ["segment", "start_prev_poll_at"] if timeline is not None else []
    # Repeats of a station within one poll count once; keep a deterministic representative.
    stations = (
        station_snapshots.join(ok, "attempt_id")
        .groupBy("network", "attempt_id", "station_id")
        .agg(
            F.first("_poll_observed_at").alias("observed_at"),
            F.max(F.struct(*STATION_ATTRIBUTE_COLUMNS)).alias("_attrs"),
            *[F.first(c).alias(c) for c in carried],
        )
    )
    flags = station_connector_flags(connector_obs)
    joined = stations.join(flags, ["network", "attempt_id", "station_id"], "left")
    return joined.select(
        "network",
        "attempt_id",
        "observed_at",
        "station_id",
        *[F.col("_attrs")[c].alias(c) for c in STATION_ATTRIBUTE_COLUMNS],
        derived_station_status(
            F.col("any_available"), F.col("any_busy"), F.col("connector_count"), F.col("all_maintenance")
        ).alias("derived_status"),
        F.coalesce(F.col("connector_count"), F.lit(0)).alias("connector_count"),
        *carried,
    )
