"""Snapshots packed over polls, for entities that look the same from one poll to the next.

Rows that differ only in their attempt are kept once for every 64 attempt ids, with
one bit of ``seen`` for each attempt that showed them. A snapshot table holds every
entity at every poll; its packed rows follow the changes instead, and only they are
shuffled. Any attempt ids give right results, ids given in sequence short tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chargeline.operators.history import CONNECTOR_RUN_COLUMNS
from chargeline.operators.observations import repeated_connectors, shown_again

ON_TIMELINE = ("attempt_id", "observed_at", "segment", "start_prev_poll_at")
# Long texts that every poll repeats.
TEXT_COLUMNS = ("connector_id", "station_id", "evse_id", "name", "address", "phone")
STATION_WORD = ("word", "network", "station_id")


def _word(attempt_id: str) -> Column:
    return F.shiftright(attempt_id, 6)


def _bit(attempt_id: str) -> Column:
    return F.col(attempt_id).bitwiseAND(F.lit(63)).cast("int")


def _has(seen: str, bit: str) -> Column:
    return F.coalesce(F.getbit(seen, bit) == 1, F.lit(False))


def _seen() -> Column:
    return F.expr("shiftleft(1L, CAST(attempt_id & 63 AS INT))")


def numbered_texts(*tables: DataFrame) -> DataFrame:
    """A ``number`` for every ``text`` in the long columns of ``tables``, in the order of the texts.

    The ids of connectors also get a ``network`` that has them. A second run may give
    other numbers, so callers store them.
    """
    found = []
    for rows in tables:
        columns = [c for c in TEXT_COLUMNS if c in rows.columns]
        network = F.col("network") if "network" in rows.columns else F.lit(None).cast("string")
        texts = [F.struct(F.col(c).alias("text"), F.when(F.lit(c == "connector_id"), F.coalesce("_network", F.lit(""))).alias("network")) for c in columns]
        found.append(rows.select(network.alias("_network"), *columns).distinct().select(F.inline(F.array(*texts))))
    texts = reduce(DataFrame.union, found).filter("text IS NOT NULL").groupBy("text").agg(F.min("network").alias("network"))
    return texts.orderBy("text").withColumn("number", F.monotonically_increasing_id())


def connector_places(numbers: DataFrame) -> DataFrame:
    """A ``place`` for every numbered ``connector_id``, in a row for those of one network. Callers store them as well."""
    return numbers.filter("network IS NOT NULL").orderBy("network", "number").select(
        F.col("number").alias("connector_id"), F.monotonically_increasing_id().alias("place"))


def _replaced(rows: DataFrame, columns: Sequence[str], old: DataFrame) -> DataFrame:
    # A few texts per connector or station, next to one row for each and every poll.
    order = rows.columns
    for c in columns:
        rows = rows.join(F.broadcast(old.select(F.col("old").alias(c), F.col("new").alias(f"_new_{c}"))), c, "left")
    return rows.select(*[F.col(f"_new_{c}").alias(c) if c in columns else F.col(c) for c in order])


def with_numbers(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """``rows`` with numbers in place of their long texts; equality and order stay."""
    return _replaced(rows, [c for c in TEXT_COLUMNS if c in rows.columns], numbers.selectExpr("text old", "number new"))


def with_texts(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """``rows`` with their long texts again."""
    return _replaced(rows, [c for c in TEXT_COLUMNS if c in rows.columns], numbers.selectExpr("number old", "text new"))


def pack(snapshots: DataFrame, columns: Sequence[str], reading: str | None = None) -> DataFrame:
    """The distinct ``columns`` of every ``word`` of 64 attempt ids, with the attempts that showed them in ``seen``.

    ``reading`` names a number that changes from poll to poll: it is kept as an array
    with a place for each attempt of the word.
    """
    extra = [] if reading is None else [reading]
    rows = snapshots.select(_word("attempt_id").alias("word"), *columns, *extra, _bit("attempt_id").alias("_bit"), _seen().alias("_seen"))
    places = [F.max(F.when(F.col("_bit") == n, F.col(reading))).alias(f"_{n}") for n in range(64)] if reading else []
    packed = rows.groupBy("word", *columns).agg(F.bit_or("_seen").alias("seen"), *places)
    return packed.select("word", *columns, "seen", F.array(*[f"_{n}" for n in range(64)]).alias(reading)) if reading else packed


def winners(packed: DataFrame, keys: Sequence[str], *order: Column, gathered: Sequence[str] = ("word",)) -> DataFrame:
    """Of several rows of one entity in the same attempt, the first in ``order``."""
    # Gathered by word alone, rows also meet their polls without moving again.
    ahead = Window.partitionBy("word", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.bit_or("seen").over(ahead), F.lit(0).cast("long"))
    # Sorted first, neighbouring rows repeat most of their text and shuffle in a compressed form.
    left = packed.sortWithinPartitions(*keys, "word").repartition(*gathered).withColumn("seen", F.col("seen").bitwiseAND(F.bitwise_not(taken)))
    return left.filter("seen != 0")


def _with_polls(packed: DataFrame, timeline: DataFrame) -> DataFrame:
    """Every packed row with each poll of its word.

    ``_bit_before`` and ``_bit_after`` are those of the network's neighbouring polls,
    null beyond a gap or in another word. Polls in a row without such a break share a ``_part``.
    """
    order = Window.partitionBy("network").orderBy("observed_at", "attempt_id")
    word = _word("attempt_id")
    polls = timeline.withColumns({"_b": F.lag("attempt_id").over(order), "_a": F.lead("attempt_id").over(order)})
    polls = polls.withColumns({
        "_bit_before": F.when(~F.col("gap_before") & (_word("_b") == word), _bit("_b")),
        "_bit_after": F.when(~F.col("gap_after") & (_word("_a") == word), _bit("_a")),
    })
    polls = polls.withColumn("_part", F.sum(F.col("_bit_before").isNull().cast("int")).over(order))
    return packed.join(polls.select(
        word.alias("word"), "attempt_id", _bit("attempt_id").alias("_bit"), "_bit_before", "_bit_after", "_part",
        "observed_at", "segment", F.col("prev_poll_at").alias("start_prev_poll_at"),
    ), "word")


def _positive_places(readings: str) -> Column:
    """One bit for each attempt of the word whose reading is positive."""
    places = F.transform(readings, lambda x, n: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), n)).otherwise(0))
    return F.aggregate(places, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def turning_points(packed: DataFrame, timeline: DataFrame, keys: Sequence[str], status: str, reading: str | None = None) -> DataFrame:
    """The observations from which the same status runs follow as from all of them.

    One is left out if the poll before it showed the same status, unless positive
    readings begin or end with it.
    """
    same = Window.partitionBy("word", *keys, status)
    rows = packed.withColumn("_same", F.bit_or("seen").over(same))
    keep = ~_has("_same", "_bit_before")
    columns = {c: F.col(c) for c in packed.columns if c not in ("word", "seen")}
    if reading:
        by_attempt = isinstance(packed.schema[reading].dataType, ArrayType)
        columns[reading] = F.get(reading, "_bit") if by_attempt else F.col(reading)
        bits = _positive_places(reading).bitwiseAND(F.col("seen")) if by_attempt else F.when(F.col(reading) > 0, F.col("seen"))
        rows = rows.withColumn("_read", F.bit_or(bits).over(same))
        positive = F.coalesce(columns[reading] > 0, F.lit(False))
        keep = keep | (positive & ~(_has("_read", "_bit_before") & _has("_read", "_bit_after")))
    found = _with_polls(rows, timeline).filter(_has("seen", "_bit") & keep)
    return found.select(*[value.alias(name) for name, value in columns.items()], *ON_TIMELINE)


def since_last_change(snapshots: DataFrame, timeline: DataFrame, keys: Sequence[str], attrs: Sequence[str], before: Column | None = None) -> DataFrame:
    """The snapshots without most of those that came before an entity's ``attrs`` last changed.

    With ``before`` that is the last change before this instant; without any ``attrs`` only
    the newest snapshots of each entity are kept.

    A word shows a change for sure if it holds different values, or others than the word
    before it, and no attempt that failed or repeats the entity. Rows are kept from the last
    such word on; an entity without one keeps them all.
    """
    keys = list(keys)
    polls = F.broadcast(timeline.groupBy(_word("attempt_id").alias("word")).agg(
        F.bit_or(_seen()).alias("_ok"), F.min("observed_at").alias("_start"), F.max("observed_at").alias("_end")))
    # Different values that share a hash only hide a change, so that more rows are kept.
    rows = snapshots.select(_word("attempt_id").alias("word"), *keys, _seen().alias("_seen"), (F.xxhash64(*attrs) if attrs else F.lit(0)).alias("_values"))
    words = rows.groupBy("word", *keys).agg(
        F.bit_or("_seen").alias("_seen"), F.count("*").alias("_n"), F.min("_values").alias("_low"), F.max("_values").alias("_high"))
    sure = words.join(polls, "word").filter((F.bit_count("_seen") == F.col("_n")) & (F.col("_seen").bitwiseAND(F.bitwise_not("_ok")) == 0))
    if before is not None:
        sure = sure.filter(F.col("_end") < before)
    order = Window.partitionBy(*keys).orderBy("_start", "word")
    changed = F.col("_start") if not attrs else F.when(F.col("_low") != F.col("_high"), F.col("_start")).when(F.lag("_low").over(order) != F.col("_low"), F.lag("_start").over(order))
    since = sure.withColumn("_changed", changed).groupBy(*keys).agg(F.max("_changed").alias("_since"))
    # One row per entity, next to one per entity and poll.
    placed = snapshots.withColumn("word", _word("attempt_id")).join(polls.select("word", "_end"), "word").join(F.broadcast(since), keys, "left")
    return placed.filter(F.col("_since").isNull() | (F.col("_end") >= F.col("_since"))).select(*snapshots.columns)


def last_changes(packed: DataFrame, timeline: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """The observations from which each entity's latest ``attrs`` and their last change follow as from all of them.

    These begin the last two stretches of equal values among neighbouring polls of a word.
    """
    merged = packed.groupBy("word", *keys, *attrs).agg(F.bit_or("seen").alias("seen"))
    begun = _with_polls(merged, timeline).filter(_has("seen", "_bit") & ~_has("seen", "_bit_before"))
    polls = Window.partitionBy("word", "_part", *keys)
    values = F.struct(*attrs)
    # A stretch also seems to begin where the entity was missing from a poll.
    begun = begun.withColumn("_new", ~F.lag(values).over(polls.orderBy("observed_at")).eqNullSafe(values)).filter("_new")
    newest = begun.withColumn("_n", F.row_number().over(polls.orderBy(F.desc("observed_at"))))
    return newest.filter("_n <= 2").select(*keys, *attrs, *ON_TIMELINE)


def packed_connectors(snapshots: DataFrame, columns: Sequence[str], reading: str | None = None, repeated: DataFrame | None = None) -> DataFrame:
    """Packed ``columns`` of connectors; where an attempt repeats a connector, the row with the largest item_pos counts.

    ``repeated`` holds the ``repeated_connectors``, for callers that have stored them.
    """
    # Every station that joins or leaves a poll moves the connectors after it, so only repeats are told apart by position,
    # and rows without an id, which have no hash of their own.
    found = shown_again(snapshots, repeated_connectors(snapshots) if repeated is None else repeated)
    placed = found.withColumn("_place", F.when(F.col("shown").isNotNull() | F.col("connector_id").isNull(), F.col("item_pos"))).drop("shown")
    packed = pack(placed, ["network", "connector_id", "_place", *columns], reading)
    return winners(packed, ["connector_id"], F.col("_place").desc()).drop("_place")


def connector_turns(snapshots: DataFrame, timeline: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The turning points of every connector's status code and battery readings."""
    # Batteries change at every poll while they charge, so they get places instead of rows.
    columns = [c for c in CONNECTOR_RUN_COLUMNS if c != "state_of_battery"]
    rows = packed_connectors(snapshots, columns, "state_of_battery", repeated)
    return turning_points(rows, timeline, ["network", "connector_id"], "status_code", "state_of_battery")


def station_codes(connector_snapshots: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """For every word of a station, the attempts that showed a connector of each kind of status code."""
    code = F.col("status_code")
    flags = {"_available": code == "1", "_busy": code.isin("2", "6"), "_maintenance": code == "4", "_other": code != "4"}
    rows = packed_connectors(connector_snapshots, ["station_id", "status_code"], repeated=repeated)
    return rows.groupBy(*STATION_WORD).agg(*[F.bit_or(F.when(flag, F.col("seen"))).alias(name) for name, flag in flags.items()])


def packed_stations(station_snapshots: DataFrame, connector_snapshots: DataFrame, attrs: Sequence[str] = (), codes: DataFrame | None = None) -> DataFrame:
    """Packed ``attrs`` of stations, with the ``derived_status`` that follows from their connectors.

    ``codes`` holds the ``station_codes`` of these connectors, for callers that have stored them.
    """
    codes = station_codes(connector_snapshots) if codes is None else codes
    stations = pack(station_snapshots, [*STATION_WORD[1:], *attrs])
    if attrs:
        # Repeats of a station within one poll count once.
        stations = winners(stations, STATION_WORD[1:], F.struct(*attrs).desc(), gathered=STATION_WORD)
    flags = [c for c in codes.columns if c not in STATION_WORD]
    rows = stations.join(codes, list(STATION_WORD), "left").withColumns({name: F.coalesce(name, F.lit(0).cast("long")) for name in flags})
    # Each attempt falls to the first status whose rule it meets.
    rules = {"available": F.col("_available"), "busy": F.col("_busy"),
             "maintenance": F.col("_maintenance").bitwiseAND(F.bitwise_not("_other")), "unknown": F.lit(-1).cast("long")}
    rest, parts = F.col("seen"), []
    for status, met in rules.items():
        parts.append(F.struct(F.lit(status).alias("derived_status"), rest.bitwiseAND(met).alias("seen")))
        rest = rest.bitwiseAND(F.bitwise_not(met))
    return rows.select(*STATION_WORD, *attrs, F.inline(F.array(*parts))).filter("seen != 0")
