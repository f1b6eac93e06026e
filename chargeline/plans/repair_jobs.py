"""Outage repair jobs: find spanning rows, validate, repair, verify and audit."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.operators import days, midpoint, repair, stored_history
from chargeline.operators.history import STATION_INTERVAL_COLUMNS
from chargeline.plans.feed_a import FeedA
from chargeline.plans.history_store import StoredFeedA
from chargeline.plans.io import join_path, read_if_written, write_and_read, write_parquet
from chargeline.plans.lookup_jobs import DEFAULT_AS_OF
from chargeline.session import new_output_dir, shared_dir, use_utc
from chargeline.sources.tables import Tables

# The stored interval tables, each with the column that names its entity.
STORED_ENTITIES = {"station_intervals": "station_id", "connector_intervals": "connector_id"}


def _outages(a: FeedA) -> DataFrame:
    return repair.distinct_outages(a.tables.outage_reports)


def intervals_spanning_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    a = FeedA(spark, data_dir)
    return repair.intervals_spanning(repair.history_rows(a.station_intervals, a.connector_intervals), _outages(a))


def validate_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reason an outage must be rejected; doubles as the dry run of the repair."""
    a = FeedA(spark, data_dir)
    return repair.validate_outages(repair.history_rows(a.station_intervals, a.connector_intervals), _outages(a))


def overlapping_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.overlapping_intervals(FeedA(spark, data_dir).connector_intervals)


def _audit_of(spark: SparkSession, data_dir: str) -> str:
    """Where the repairs of one data folder are recorded, the same for every run."""
    return join_path(shared_dir(spark), "outage_audits", uuid.uuid5(uuid.NAMESPACE_URL, data_dir).hex)


class Repair:
    """One application of the filed outages to freshly built histories.

    Histories are rebuilt from the snapshots, so every valid outage is applied
    again on each run and the result is the same; only outages whose gap_id is
    not yet in the audit get an audit row.
    """

    def __init__(self, spark: SparkSession, data_dir: str, audit_path: str | None = None):
        self.spark = spark
        self.a = FeedA(spark, data_dir)
        self.a.materialize(*FeedA.SHARED_STAGES, "station_intervals", "connector_intervals")
        self.outages = _outages(self.a).checkpoint(eager=True)
        rows = repair.history_rows(self.a.station_intervals, self.a.connector_intervals)
        self.violations = repair.validate_outages(rows, self.outages).checkpoint(eager=True)
        self.valid = repair.valid_outages(self.outages, self.violations).checkpoint(eager=True)
        audit = read_if_written(spark, audit_path)
        self.unrecorded = repair.valid_outages(self.outages, self.violations, audit) if audit is not None else self.valid
        self.rows = rows

    def connectors(self) -> DataFrame:
        return repair.repair_connector_history(self.a.connector_intervals, self.valid)

    def stations(self) -> DataFrame:
        return repair.repair_station_history(self.a.station_intervals, self.valid)


def repair_outages(spark: SparkSession, data_dir: str, out_dir: str | None = None, audit_path: str | None = None,
                   repaired_at: str = DEFAULT_AS_OF) -> DataFrame:
    """Apply valid outages to both histories; write them, their verification and the audit of those not yet recorded.

    The audit is kept for the data folder, unless ``audit_path`` names another place.
    """
    audit_path = audit_path or _audit_of(spark, data_dir)
    out_dir = out_dir or new_output_dir(spark, "outage_repair")
    r = Repair(spark, data_dir, audit_path)
    write_parquet(r.violations, join_path(out_dir, "rejections"))
    connectors = write_and_read(r.connectors(), join_path(out_dir, "connector_intervals"), ["network"])
    write_parquet(r.stations(), join_path(out_dir, "station_intervals"), ["network"])
    write_parquet(repair.verify_repair(r.a.connector_intervals, connectors, r.valid),
                  join_path(out_dir, "verification"))
    audit = repair.audit_rows(r.rows, r.unrecorded, repaired_at)
    audit.write.mode("append").parquet(audit_path)
    return connectors.select(*repair.REPAIRED_COLUMNS)


def verify_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Repair(spark, data_dir)
    return repair.verify_repair(r.a.connector_intervals, r.connectors(), r.valid)


def station_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None, audit_path: str | None = None,
                   repaired_at: str = DEFAULT_AS_OF) -> DataFrame:
    """Mark operator-filed outages as unknown in the stored histories and return the repaired station intervals.

    Nothing changes before every outage is checked against both interval tables.
    Invalid outages change nothing, nor do those that the audit at ``audit_path``
    already holds, since the stored tables then contain them. Rejections, both
    repaired tables, their verification and the audit are written to ``out_dir``.
    """
    tables = Tables(use_utc(spark), data_dir)
    out_dir = out_dir or new_output_dir(spark, "station_repair")
    before = {}
    for entity, stored in (("station_id", tables.stored_station_intervals), ("connector_id", tables.stored_connector_intervals)):
        keys = ["network", entity]
        clean = stored_history.close_superseded(stored_history.newest_versions(stored, keys), keys)
        before[entity] = write_and_read(clean, join_path(out_dir, "before", entity))
    rows = repair.history_rows(before["station_id"], before["connector_id"])
    outages = repair.distinct_outages(tables.stored_outages)
    rejected = write_and_read(repair.validate_outages(rows, outages), join_path(out_dir, "rejections"))
    valid = repair.valid_outages(outages, rejected, read_if_written(spark, audit_path))
    valid = write_and_read(valid, join_path(out_dir, "applied"))
    repaired = {}
    for entity, split in (("station_id", repair.repair_station_history), ("connector_id", repair.repair_connector_history)):
        repaired[entity] = write_and_read(split(before[entity], valid), join_path(out_dir, "repaired", entity))
        check = repair.verify_repair(before[entity], repaired[entity], valid, entity)
        write_parquet(check, join_path(out_dir, "verification", entity))
    repair.audit_rows(rows, valid, repaired_at).write.mode("append").parquet(audit_path or join_path(out_dir, "audit"))
    return repaired["station_id"].select(*STATION_INTERVAL_COLUMNS)


def repair_stored_days(spark: SparkSession, data_dir: str, history_dir: str, repaired_at: str = DEFAULT_AS_OF) -> DataFrame:
    """Apply valid outages to a history that ``store_history`` keeps by day; returns their audit rows.

    Only days that hold a split interval are written anew, as a revision beside the
    others. Outages are checked against the intervals of their own days, and those
    of earlier revisions are left out. One repair may run at a time.
    """
    a = StoredFeedA(use_utc(spark), data_dir, history_dir)
    audits = a.revision_tables("audit")
    new = repair.distinct_outages(a.tables.outage_reports)
    if audits is not None:
        new = new.join(audits.select("gap_id").distinct(), "gap_id", "left_anti")
    revision = a.new_revision()
    outages = write_and_read(new, revision.path("outages"))
    covered = outages.select(F.explode(F.sequence(F.to_date(F.least("g0", "g1")), F.to_date(F.greatest("g0", "g1")))).alias("day"))
    outage_days = [r["day"] for r in covered.distinct().collect()]

    def alive(table: str, entity: str, on: list) -> DataFrame:
        return days.alive_on(a.stored(table), on, ["network", entity])

    stations, connectors = (alive(table, entity, outage_days) for table, entity in STORED_ENTITIES.items())
    rows = repair.history_rows(stations, connectors)
    rejected = write_and_read(repair.validate_outages(rows, outages), revision.path("rejections"))
    valid = write_and_read(repair.valid_outages(outages, rejected), revision.path("applied"))
    audit = write_and_read(repair.audit_rows(rows, valid, repaired_at), revision.path("audit"))

    touched = set()
    for split in (stations, connectors):
        hit = repair.with_near_outages(split, valid).filter(repair.spans(F.col("g0"), F.col("g1")))
        touched |= {r["day"] for r in days.days_touched(hit, a.last_day).distinct().collect()} if a.last_day else set()
    if touched:
        changed = F.col("day").isin(list(touched))
        for (table, entity), split, sums, history, by_day in zip(
            STORED_ENTITIES.items(), (repair.repair_station_history, repair.repair_connector_history), ("station_days", "connector_days"),
            (midpoint.station_midpoint_history, midpoint.connector_midpoint_history), (days.station_days, days.connector_days),
        ):
            repaired = days.with_previous_confirmed(split(alive(table, entity, list(touched)), valid), ["network", entity])
            repaired = write_and_read(repaired, revision.path("repaired", table))
            write_parquet(days.intervals_by_day(repaired, a.last_day).filter(changed), revision.path(table), ["day", "runs_on"])
            write_parquet(by_day(history(repaired, a.state)).filter(changed), revision.path(sums), ["day"])
        revision.publish(touched)
    return audit
