"""Jobs over the raw feed-B tile responses and feed-C listing and detail responses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.operators import feeds
from chargeline.plans.io import join_path, write_and_read
from chargeline.session import new_output_dir, use_utc
from chargeline.sources import responses
from chargeline.sources.strict_json import is_object, with_parsed
from chargeline.sources.tables import Tables


def dedupe_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per station and feed-B poll from its overlapping map tiles, the last tile winning."""
    get = F.try_variant_get
    good = with_parsed(Tables(use_utc(spark), data_dir).tile_responses.where("http_status = 200"), F.col("body"), "_v")
    stations = good.select(
        "network", "polled_at", "tile", F.posexplode(get("_v", "$.data.stations", "array<variant>")).alias("pos", "_s")
    ).where(is_object(F.col("_s")))
    records = stations.select(
        "network", "polled_at", "tile", "pos", get("_s", "$.id", "string").alias("id"), get("_s", "$._id", "string").alias("alt_id"),
        get("_s", "$.name", "string").alias("name"), get("_s", "$.latitude", "double").alias("latitude"),
        get("_s", "$.longitude", "double").alias("longitude"), get("_s", "$.status", "string").alias("status"),
        F.to_json(get("_s", "$.plugs", "variant")).alias("plugs"),
    )
    return feeds.dedupe_tiles(records)


def resolve_station_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good feed-C station details of the stations that the same poll's listing names."""
    get = F.try_variant_get
    rows = with_parsed(Tables(use_utc(spark), data_dir).station_responses, F.when(F.col("http_status") == 200, F.col("body")), "_v")
    listed = rows.where("kind = 'listing'").select("network", "polled_at", F.explode(get("_v", "$", "array<variant>")).alias("_s"))
    listing = listed.select("network", "polled_at", get("_s", "$.id", "long").alias("station_id"))
    details = rows.where("kind = 'detail'").select(
        "network", "polled_at", "station_id", is_object(F.col("_v")).alias("ok"), get("_v", "$.name", "string").alias("name"),
        get("_v", "$.address", "string").alias("address"), get("_v", "$.online", "boolean").alias("online"),
        F.to_json(get("_v", "$.connectors", "variant")).alias("connectors"),
    )
    return feeds.resolve_station_details(listing, details).distinct()


def _ingest(classified: DataFrame, flatten: Callable[[DataFrame, DataFrame], DataFrame], out_dir: str) -> DataFrame:
    """Write failed responses to the quarantine, then the connector rows, and append their polls to the poll log."""
    failed = write_and_read(responses.failed_responses(classified), join_path(out_dir, "quarantine"))
    connectors = write_and_read(flatten(classified, failed), join_path(out_dir, "connectors"))
    lines = responses.poll_log_lines(connectors)
    lines.write.mode("append").parquet(join_path(out_dir, "poll_log"))
    return connectors


def ingest_tile_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Connector rows of every complete feed-B poll, merged from its overlapping map tiles."""
    out_dir = out_dir or new_output_dir(use_utc(spark), "tile_ingest")
    tiles = responses.classify_tiles(Tables(spark, data_dir).tile_responses)
    return _ingest(tiles, responses.tile_connectors, out_dir)


def ingest_station_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Connector rows of every feed-C poll, from the details of the stations that it lists."""
    out_dir = out_dir or new_output_dir(use_utc(spark), "station_ingest")
    answers = responses.classify_station_responses(Tables(spark, data_dir).station_responses)
    return _ingest(answers, responses.station_connectors, out_dir)
