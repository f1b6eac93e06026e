"""What every connector of any network is doing now, and since when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeline.functions.status import connector_status
from chargeline.operators.neighbours import with_neighbour

KEYS = ["network", "connector_id"]
SEEN = ["station_id", "status", "raw_status", "power_kw", "price"]


def common_status(raw: Column) -> Column:
    """The status behind the free text and the labels of the feeds that send no codes."""
    text = F.lower(F.trim(raw))
    return (
        F.when(text.contains("charg"), "charging").when(text == "available", "available")
        .when(text.isin("occupied", "reserved", "preparing"), "busy")
        .when(text.isin("faulted", "unavailable", "offline"), "maintenance").otherwise("unknown")
    )


def coded_rows(observations: DataFrame) -> DataFrame:
    """Connector observations with status codes, in the shape that all feeds share."""
    code = F.col("status_code")
    return observations.select(*KEYS, F.col("observed_at").alias("seen_at"), "station_id", connector_status(code).alias("status"),
                               code.alias("raw_status"), "power_kw", "price")


def labelled_rows(connectors: DataFrame) -> DataFrame:
    """Connector rows with status texts, in the shape that all feeds share."""
    raw = F.col("status")
    return connectors.select(*KEYS, F.col("polled_at").alias("seen_at"), "station_id", common_status(raw).alias("status"),
                             raw.alias("raw_status"), "power_kw", "price")


def live_status(rows: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """One row per connector: its newest row, and since when all its rows have that row's status.

    ``earlier`` is the result over older rows. It tells as much as they did, since
    a connector's status then held from ``since`` to ``seen_at``.
    """
    seen = rows.filter("seen_at IS NOT NULL").withColumn("_new", F.lit(1))
    if earlier is not None:
        ends = earlier.withColumn("seen_at", F.explode(F.array("since", "seen_at")))
        seen = seen.unionByName(ends.select(*rows.columns, F.lit(0).alias("_new")))
    at_once = seen.groupBy(*KEYS, "seen_at").agg(F.max(F.struct("_new", *SEEN)).alias("_row")).select(*KEYS, "seen_at", "_row.*").drop("_new")
    after = with_neighbour(at_once, KEYS, "seen_at", ["status"], "previous", "_before_")
    turned = ~F.col("_before_exists") | (F.col("status") != F.col("_before_status"))
    latest = after.groupBy(*KEYS).agg(
        F.max_by(F.struct(*SEEN), "seen_at").alias("_now"), F.max(F.when(turned, F.col("seen_at"))).alias("since"), F.max("seen_at").alias("seen_at"))
    return latest.select(*KEYS, "_now.station_id", "_now.status", "_now.raw_status", "since", "seen_at", "_now.power_kw", "_now.price")
