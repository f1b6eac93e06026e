"""Operator-filed outages: validation, repair of the interval history and verification.

An outage [G0, G1] says the collector saw nothing trustworthy in between. A
history row spans it when it starts before G0 and has not ended before G1.
Repair splits each spanning row into the part before G0, an unknown row over
the outage and the resumed part after G1. Intervals and outages meet on the days
that they share, so an interval is never paired with the outages of other days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeline.operators.history import BASIS_MANUAL_GAP, GAP_STATUS_CODE
from chargeline.operators.neighbours import with_neighbour

REPAIRED_COLUMNS = [
    "network", "connector_id", "started_at", "status", "status_description", "metadata_basis", "power_kw",
    "price", "battery_at_start", "battery_at_end", "last_confirmed_at", "ended_at",
]


def distinct_outages(outage_reports: DataFrame) -> DataFrame:
    return outage_reports.select(
        "network", "gap_id", F.col("started_at").alias("g0"), F.col("ended_at").alias("g1"), "reason"
    ).distinct()


def with_near_outages(rows: DataFrame, outages: DataFrame) -> DataFrame:
    """Each interval with every outage of its network that it overlaps or touches.

    Intervals are repeated only for days with an outage, and a pair is kept on
    the first day that both cover.
    """
    low, high = F.least("g0", "g1"), F.greatest("g0", "g1")
    daily = outages.withColumn("_day", F.explode(F.sequence(F.to_date(low), F.to_date(high))))
    days = daily.groupBy("network").agg(F.collect_set("_day").alias("_days"))
    begin, end = F.to_date("started_at"), F.to_date("ended_at")
    shared = F.filter("_days", lambda d: (d >= begin) & (end.isNull() | (d <= end)))
    met = rows.join(days, "network").withColumn("_day", F.explode(shared)).drop("_days").join(daily, ["network", "_day"])
    return met.filter(F.col("_day") == F.greatest(begin, F.to_date(low))).drop("_day")


def history_rows(station_intervals: DataFrame, connector_intervals: DataFrame) -> DataFrame:
    """Station and connector intervals in one shape: network, kind, entity_id and the three timestamps."""
    cols = ["started_at", "last_confirmed_at", "ended_at"]
    s = station_intervals.select("network", F.lit("station").alias("kind"), F.col("station_id").alias("entity_id"),
                                 *cols)
    c = connector_intervals.select("network", F.lit("connector").alias("kind"),
                                   F.col("connector_id").alias("entity_id"), *cols)
    return s.unionByName(c)


def spans(g0: Column, g1: Column) -> Column:
    return (F.col("started_at") < g0) & (F.col("ended_at").isNull() | (F.col("ended_at") >= g1))


def intervals_spanning(rows: DataFrame, outages: DataFrame) -> DataFrame:
    j = with_near_outages(rows, outages).filter(spans(F.col("g0"), F.col("g1")))
    return j.select("gap_id", "network", "kind", "entity_id", "started_at", "last_confirmed_at", "ended_at")


def validate_outages(rows: DataFrame, outages: DataFrame) -> DataFrame:
    """One row per outage and violated rule with the number of offending rows; none for a valid outage."""
    g0, g1 = F.col("g0"), F.col("g1")
    j = with_near_outages(rows, outages)

    def inside(t: Column) -> Column:
        return (t > g0) & (t < g1)

    per_row = j.select(
        "network", "gap_id", "kind", "entity_id", "ended_at",
        spans(g0, g1).alias("_spans"),
        (inside(F.col("started_at")) | F.coalesce(inside(F.col("ended_at")), F.lit(False))).alias("_inside"),
        (F.col("started_at") == g0).alias("_starts_at_g0"),
        (spans(g0, g1) & (F.col("ended_at") == g1)).alias("_ends_at_g1"),
        (F.col("started_at") == g1).alias("_starts_at_g1"),
    )
    counts = per_row.groupBy("network", "gap_id").agg(
        F.count_if("_spans").alias("_spanning"),
        F.count_if("_inside").alias("boundary_inside"),
        F.count_if("_starts_at_g0").alias("starts_at_outage_start"),
    )
    successors = per_row.filter("_starts_at_g1").groupBy("network", "gap_id", "kind", "entity_id").agg(
        F.count("*").alias("_successors")
    )
    missing = (
        per_row.filter("_ends_at_g1")
        .join(successors, ["network", "gap_id", "kind", "entity_id"], "left")
        .filter(F.coalesce(F.col("_successors"), F.lit(0)) != 1)
        .groupBy("network", "gap_id")
        .agg(F.count("*").alias("missing_successor"))
    )
    a = outages.alias("a")
    b = outages.select(F.col("network").alias("_bn"), F.col("gap_id").alias("_bid"), F.col("g0").alias("_b0"),
                       F.col("g1").alias("_b1"))
    overlapping = (
        a.join(b, (F.col("network") == F.col("_bn")) & (F.col("gap_id") != F.col("_bid"))
               & (F.col("g0") < F.col("_b1")) & (F.col("_b0") < F.col("g1")))
        .select("network", "gap_id").distinct().withColumn("overlaps_other_outage", F.lit(1))
    )
    full = (
        outages.select("network", "gap_id", "g0", "g1").distinct()
        .join(counts, ["network", "gap_id"], "left")
        .join(missing, ["network", "gap_id"], "left")
        .join(overlapping, ["network", "gap_id"], "left")
    )
    rules = F.array(
        F.struct(F.lit("empty_or_reversed").alias("rule"), F.when(g0 >= g1, F.lit(1)).otherwise(0).alias("n")),
        F.struct(F.lit("no_spanning_interval").alias("rule"),
                 F.when(F.coalesce(F.col("_spanning"), F.lit(0)) == 0, F.lit(1)).otherwise(0).alias("n")),
        F.struct(F.lit("boundary_inside").alias("rule"), F.coalesce(F.col("boundary_inside"), F.lit(0)).alias("n")),
        F.struct(F.lit("starts_at_outage_start").alias("rule"),
                 F.coalesce(F.col("starts_at_outage_start"), F.lit(0)).alias("n")),
        F.struct(F.lit("missing_successor").alias("rule"), F.coalesce(F.col("missing_successor"), F.lit(0)).alias("n")),
        F.struct(F.lit("overlaps_other_outage").alias("rule"),
                 F.coalesce(F.col("overlaps_other_outage"), F.lit(0)).alias("n")),
    )
    out = full.select("network", "gap_id", F.explode(rules).alias("_r")).filter(F.col("_r.n") > 0)
    return out.select("network", "gap_id", F.col("_r.rule").alias("rule"), F.col("_r.n").cast("long").alias("count"))


def valid_outages(outages: DataFrame, violations: DataFrame, audit: DataFrame | None = None) -> DataFrame:
    """Outages without violations and not already recorded in the audit."""
    ok = outages.join(violations.select("network", "gap_id").distinct(), ["network", "gap_id"], "left_anti")
    if audit is not None:
        ok = ok.join(audit.select("gap_id").distinct(), "gap_id", "left_anti")
    return ok


def split_spanning(history: DataFrame, keys: list[str], outages: DataFrame, unknown_row, resumed_row) -> DataFrame:
    """Split every row spanning one or more valid outages; rows spanning none are copied.

    The outages spanned by one row are ordered; the piece resumed after one
    outage ends where the next one starts.
    """
    tagged = history.withColumn("_row", F.struct(*history.columns))
    hits = with_near_outages(tagged, outages).filter(spans(F.col("g0"), F.col("g1")))
    per_row = hits.groupBy(*keys, "started_at").agg(
        F.first("_row").alias("_row"),
        F.array_sort(F.collect_list(F.struct("g0", "g1", "gap_id", "reason"))).alias("_outs"),
    )
    untouched = history.join(per_row.select(*keys, "started_at"), [*keys, "started_at"], "left_anti")
    n = F.size("_outs")
    first = F.col("_outs")[0]
    before = F.array(F.struct(F.col("_row.started_at").alias("s"), first["g0"].alias("c"), first["g0"].alias("e"),
                              F.lit("before").alias("piece"), F.lit(None).cast("string").alias("reason")))
    unknowns = F.transform(F.col("_outs"), lambda x: F.struct(
        x["g0"].alias("s"), x["g1"].alias("c"), x["g1"].alias("e"), F.lit("unknown").alias("piece"),
        x["reason"].alias("reason")))
    resumed = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        F.col("_outs")[i]["g1"].alias("s"),
        F.when(i == n - 1, F.greatest(F.col("_row.last_confirmed_at"), F.col("_outs")[i]["g1"]))
        .otherwise(F.col("_outs")[i + 1]["g0"]).alias("c"),
        F.when(i == n - 1, F.col("_row.ended_at")).otherwise(F.col("_outs")[i + 1]["g0"]).alias("e"),
        F.lit("resumed").alias("piece"), F.lit(None).cast("string").alias("reason")))
    resumed = F.filter(resumed, lambda p: p["e"].isNull() | (p["e"] != p["s"]))
    pieces = per_row.select("_row", F.explode(F.concat(before, unknowns, resumed)).alias("_p"))
    rebuilt = []
    for c in history.columns:
        if c == "started_at":
            rebuilt.append(F.col("_p.s").alias(c))
        elif c == "last_confirmed_at":
            rebuilt.append(F.col("_p.c").alias(c))
        elif c == "ended_at":
            rebuilt.append(F.col("_p.e").alias(c))
        elif c in unknown_row:
            rebuilt.append(
                F.when(F.col("_p.piece") == "unknown", unknown_row[c])
                .when(F.col("_p.piece") == "resumed", resumed_row.get(c, F.col("_row")[c]))
                .otherwise(F.col("_row")[c]).alias(c)
            )
        else:
            rebuilt.append(F.col("_row")[c].alias(c))
    return untouched.unionByName(pieces.select(*rebuilt))


def repair_connector_history(connector_intervals: DataFrame, outages: DataFrame) -> DataFrame:
    null_double = F.lit(None).cast("double")
    unknown_row = {
        "status_code": F.lit(GAP_STATUS_CODE),
        "status": F.lit("unknown"),
        "status_description": F.col("_p.reason"),
        "metadata_basis": F.lit(BASIS_MANUAL_GAP),
        "power_kw": null_double,
        "price": null_double,
        "battery_at_start": null_double,
        "battery_at_end": null_double,
    }
    resumed_row = {"battery_at_start": null_double, "battery_at_end": null_double}
    return split_spanning(connector_intervals, ["network", "connector_id"], outages, unknown_row, resumed_row)


def repair_station_history(station_intervals: DataFrame, outages: DataFrame) -> DataFrame:
    return split_spanning(station_intervals, ["network", "station_id"], outages, {"status": F.lit("unknown")}, {})


def overlapping_intervals(history: DataFrame, entity: str = "connector_id") -> DataFrame:
    """Rows whose predecessor (per entity by started_at) ends after they start or is still open."""
    keys = ["network", entity]
    base = history.select(*keys, "started_at", "ended_at")
    p = with_neighbour(base, keys, "started_at", ["started_at", "ended_at"], "previous", "previous_")
    bad = F.col("previous_exists") & (
        F.col("previous_ended_at").isNull() | (F.col("previous_ended_at") > F.col("started_at"))
    )
    return p.filter(bad).select(*keys, "started_at", "previous_started_at", "previous_ended_at")


def audit_rows(before_rows: DataFrame, outages: DataFrame, repaired_at) -> DataFrame:
    """One audit row per applied outage with the station and connector rows it marked."""
    hits = intervals_spanning(before_rows, outages)
    counts = hits.groupBy("network", "gap_id").agg(
        F.count_if(F.col("kind") == "station").alias("station_intervals_marked"),
        F.count_if(F.col("kind") == "connector").alias("connector_intervals_marked"),
    )
    return outages.join(counts, ["network", "gap_id"], "left").select(
        "gap_id", "network", F.col("g0").alias("started_at"), F.col("g1").alias("ended_at"), "reason",
        F.lit(repaired_at).cast("timestamp").alias("repaired_at"),
        F.coalesce(F.col("station_intervals_marked"), F.lit(0)).cast("long").alias("station_intervals_marked"),
        F.coalesce(F.col("connector_intervals_marked"), F.lit(0)).cast("long").alias("connector_intervals_marked"),
    )


def verify_repair(before: DataFrame, repaired: DataFrame, outages: DataFrame, entity: str = "connector_id") -> DataFrame:
    """Per applied outage: expected and found unknown rows, known rows still crossing it, and overlaps.

    No row starts at the start of a valid outage before the repair, so an unknown
    row that covers exactly the outage comes from the repair.
    """
    expected = with_near_outages(before, outages).filter(spans(F.col("g0"), F.col("g1"))).groupBy(
        "network", "gap_id").agg(F.count("*").alias("expected_unknown"))
    r = with_near_outages(repaired, outages)
    found = r.groupBy("network", "gap_id").agg(
        F.count_if((F.col("status") == "unknown") & (F.col("started_at") == F.col("g0"))
                   & (F.col("ended_at") == F.col("g1"))).alias("unknown_rows"),
        F.count_if((F.col("status") != "unknown") & (F.col("started_at") < F.col("g1"))
                   & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("g0")))).alias("crossing_known"),
    )
    overlaps = overlapping_intervals(repaired, entity).groupBy("network").agg(F.count("*").alias("overlaps"))
    v = (
        outages.select("network", "gap_id")
        .join(expected, ["network", "gap_id"], "left")
        .join(found, ["network", "gap_id"], "left")
        .join(overlaps, "network", "left")
    )
    cols = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in
            ("expected_unknown", "unknown_rows", "crossing_known", "overlaps")}
    return v.select(
        "network", "gap_id", *[cols[c].alias(c) for c in cols],
        ((cols["unknown_rows"] == cols["expected_unknown"]) & (cols["crossing_known"] == 0)
         & (cols["overlaps"] == 0)).alias("passed"),
    )
