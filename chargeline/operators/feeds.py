"""Feed-B tile merging and feed-C detail matching.

Feed B answers map-tile requests; neighbouring tiles overlap, so one station can
come back several times in one poll. Feed C lists station ids and then answers
one detail request per station, some of which fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_tiles(tile_stations: DataFrame) -> DataFrame:
    """One record per (network, polled_at, station key) across the tiles of a poll; the last tile wins.

    Input columns: network, polled_at, tile (order of the tile response), pos
    (position in the tile), id, alt_id and any record columns. The station key
    is ``id``, else ``alt_id``; records with neither are dropped. Within the
    winning tile the later position wins.
    """
    key = F.coalesce(F.nullif(F.col("id"), F.lit("")), F.nullif(F.col("alt_id"), F.lit("")))
    record_cols = [c for c in tile_stations.columns if c not in ("network", "polled_at")]
    keyed = tile_stations.withColumn("station_key", key).filter(F.col("station_key").isNotNull())
    merged = keyed.groupBy("network", "polled_at", "station_key").agg(
        F.max_by(F.struct(*record_cols), F.struct("tile", "pos")).alias("_r"),
        F.count("*").alias("copies"),
    )
    return merged.select("network", "polled_at", "station_key", "copies",
                         *[F.col("_r")[c].alias(c) for c in record_cols])


def resolve_station_details(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Successful detail responses of stations listed in the same poll.

    ``listing``: network, polled_at, station_id. ``details``: network, polled_at,
    station_id, ok and the detail columns. Failed details drop out of their poll.
    """
    keys = ["network", "polled_at", "station_id"]
    return details.filter(F.col("ok")).join(listing.select(*keys).distinct(), keys, "left_semi").drop("ok")
