"""Repairing a history stored by day rewrites the days of the outage and no others."""

import os

from chargeline.plans import history_jobs, repair_jobs
from chargeline.plans.history_store import StoredFeedA, store_history
from frames import assert_same_rows
from scenarios import write_script

DAY = 86_400
INTERVAL = ["network", "connector_id", "started_at", "status", "last_confirmed_at", "ended_at"]


def files(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(folder) for f in names}


def test_only_days_of_the_outage_are_written_anew(spark, tmp_path):
    # Made-up polls every 100 seconds over four days, with a change at 6 and at 18 o'clock, and made-up operator outages:
    # one at noon of the second day, one in the night after, and one that covers a change and is rejected.
    script = [(t, "16"[(t + DAY // 4) // (DAY // 2) % 2]) for t in range(0, 4 * DAY, 100)]
    noon, night, change = DAY + DAY // 2, 2 * DAY - 3_000, 3 * DAY + DAY // 4
    outages = [("noon", noon - 50, noon + 950, "works"), ("night", night - 50, night + 1_000, "works"), ("bad", change - 50, change + 950, "works")]
    data, history = write_script(script, outages=outages), str(tmp_path / "history")
    store_history(spark, data, history).collect()
    before = files(history)

    audit = repair_jobs.repair_stored_days(spark, data, history).collect()
    assert {r["gap_id"] for r in audit} == {"noon", "night"}
    after = files(history)
    assert before.items() <= after.items()
    stored = StoredFeedA(spark, data, history)
    assert {r["day"].day for r in stored.revised_days} == {5, 6}

    want = repair_jobs.repair_outages(spark, data, out_dir=str(tmp_path / "whole"))
    assert_same_rows(stored.connector_intervals.select(INTERVAL).toPandas(), want.select(INTERVAL).toPandas(), ["started_at"])

    # Analytics add up the days, and agree with the repaired intervals taken as a whole.
    busy = history_jobs.connector_analytics(spark, data, history_dir=history).first()
    hours = {r["status"]: r["h"] for r in history_jobs.connector_midpoint_history(spark, data, history_dir=history).groupBy("status").agg(
        {"midpoint_estimated_hours": "sum"}).toDF("status", "h").collect()}
    assert abs(hours["unknown"] - (1_000 + 1_050) / 3_600) < 1e-6
    assert abs(busy["charging_hours"] - hours["charging"]) < 1e-5

    # A second repair finds both outages applied.
    assert repair_jobs.repair_stored_days(spark, data, history).count() == 0
    assert len(StoredFeedA(spark, data, history).revised_days) == len(stored.revised_days)
