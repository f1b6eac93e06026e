"""Session settings and the shared working folder.

Jobs work in UTC: every timestamp is an instant and every local-time rule names
its zone explicitly. Intermediate tables and outputs go under the folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def local_session(
    app: str = "chargeline", cores: int = 4, shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A local session for running jobs on one machine, with the web UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.openCostInBytes", str(256 * 1024))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder: the session's checkpoint folder.

    When none is configured and Spark runs in local mode, a fresh folder is
    created and registered; a cluster must name a shared folder itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="chargeline-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run's outputs under the shared folder."""
    base = shared_dir(spark)
    return os.path.join(base, "outputs", f"{job}-{uuid.uuid4().hex[:12]}")
