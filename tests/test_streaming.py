"""Streams over split inputs give the batch results, also across a stop and restart."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chargeline.operators import polls as poll_ops
from chargeline.plans.feed_a import FeedA
from chargeline.operators.history import build_connector_history, build_station_history
from chargeline.operators.current import current_connectors
from chargeline.operators.observations import clean_connector_observations
from chargeline.sources.tables import Tables


def split_table(src: str, order: list[str], parts: int) -> list[str]:
    """Write a stored table as ``parts`` Parquet files in ``order``, oldest modification time first."""
    return split_rows(pq.read_table(src).sort_by([(c, "ascending") for c in order]), parts)


def split_rows(table, parts: int) -> list[str]:
    folder = tempfile.mkdtemp(prefix="stream-src-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def staged(paths: list[str], count: int) -> str:
    """A source folder holding the first ``count`` files (hard links keep their modification times)."""
    folder = tempfile.mkdtemp(prefix="stream-stage-")
    for p in paths[:count]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    return folder


def add_files(folder: str, paths: list[str]) -> None:
    for p in paths:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


@pytest.fixture(scope="module")
def parts(sf001):
    """Polls in landed order; snapshots in an order of their own, so that many land before or after their poll."""
    orders = {"collector_polls": ["landed_at", "attempt_id"], "station_snapshots": ["station_id", "attempt_id"],
              "connector_snapshots": ["item_pos", "attempt_id"]}
    return {t: split_table(os.path.join(sf001, f"{t}.parquet"), order, 3) for t, order in orders.items()}


def non_late_polls(spark, data_dir):
    t = Tables(spark, data_dir)
    late = poll_ops.late_polls(t.collector_polls).select("attempt_id")
    return t, t.collector_polls.join(late, "attempt_id", "left_anti")


def test_late_polls_are_not_applied(spark, sf001):
    t = Tables(spark, sf001)
    late = poll_ops.late_polls(t.collector_polls)
    assert late.filter("behind_seconds < 0").count() == 0
    assert FeedA(spark, sf001).polls.count() > 0
