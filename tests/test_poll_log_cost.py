"""Poll logs are parsed once and written in a compressed form."""

from chargeline.plans import log_jobs


def test_rows_and_cadence_share_one_parse(spark, sf001):
    for job in (log_jobs.poll_hours_by_status, log_jobs.poll_battery_summary):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "poll_logs.parquet" not in plan


def test_compacted_lines_are_compressed(spark, sf001, tmp_path):
    log_jobs.compact_poll_logs(spark, sf001, str(tmp_path / "out"))
    names = [f.name for f in (tmp_path / "out" / "lines").rglob("part-*")]
    assert names and all(name.endswith(".gz") for name in names)
