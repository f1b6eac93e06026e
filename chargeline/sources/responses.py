"""Raw feed-B map tiles and feed-C station responses as connector rows.

Feed B answers one request per map tile; neighbouring tiles overlap, so a station
can come back several times in one poll. Feed C lists its stations and then answers
one detail request per station, some of which fail. Bodies are parsed once, as
VARIANT, and must be one whole JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeline.functions.timecols import utc_iso_text
from chargeline.sources.strict_json import is_object, with_parsed

POLL = ["network", "polled_at"]

TILE_COLUMNS = [
    *POLL, "station_id", "station_name", "address", "city", "station_type", "connector_id", "connector_type",
    "connector_type_group", "power_kw", "voltage", "amperage", "status", "active_charge_percent", "price",
    "free_parking_minutes", "parking_price", "reservation_price",
]
STATION_COLUMNS = [
    *POLL, "station_id", "station_name", "address", "latitude", "longitude", "connector_id", "connector_type",
    "power_kw", "status", "active_charge_percent", "price", "parking_price_per_min",
]

# Feed-C connector status codes.
STATUS_NAMES = {
    1: "available", 2: "occupied", 3: "charging", 4: "reserved", 7: "unavailable", 11: "faulted", 12: "offline",
}
# Feed-C plug type codes.
PLUG_NAMES = {
    1: "Type 1 (J1772)", 2: "Type 2 (Mennekes)", 3: "Type 3A", 4: "CCS Combo 2", 8: "Tesla / Proprietary",
    25: "CHAdeMO", 26: "Type 2 (High Power)", 27: "Type 2 (Socket)", 30: "GB/T",
}


def _text(v: Column, path: str = "$") -> Column:
    return F.try_variant_get(v, path, "string")


def _number(v: Column, path: str = "$") -> Column:
    return F.try_variant_get(v, path, "double")


def _list(v: Column, path: str = "$") -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def _filled(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def _last(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Of rows equal in ``keys``, the last one by ``order``."""
    newest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return rows.withColumn("_n", F.row_number().over(newest)).filter("_n = 1").drop("_n")


def _parsed(responses: DataFrame) -> DataFrame:
    return with_parsed(responses, F.col("body"), "_v").drop("body")


def _failure(wrong_shape: Column, shape_reason: str) -> Column:
    """Why a response is unusable, null for a good one."""
    return (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), "http_status")
        .when(F.col("_v").isNull(), "invalid_json")
        .when(wrong_shape, shape_reason)
    )


def classify_tiles(responses: DataFrame) -> DataFrame:
    """Every tile response with its parsed body and the reason why it failed, null when good."""
    parsed = _parsed(responses)
    return parsed.withColumn("reason", _failure(_list(F.col("_v"), "$.data.stations").isNull(), "no_station_list"))


def classify_station_responses(responses: DataFrame) -> DataFrame:
    """Every listing and detail response with its parsed body and the reason why it failed, null when good."""
    listing = F.col("kind") == "listing"
    wrong = F.when(listing, _list(F.col("_v")).isNull()).otherwise(~is_object(F.col("_v")))
    return _parsed(responses).withColumn("reason", _failure(wrong, "unexpected_response"))


def failed_responses(classified: DataFrame) -> DataFrame:
    """The quarantine: every failed response with its reason."""
    return classified.filter(F.col("reason").isNotNull()).drop("_v")


def _last_price(components: Column, kind: str) -> Column:
    """The price of the last tariff component of one type, even if that price is null."""
    matching = F.filter(components, lambda c: F.coalesce(_text(c, "$.type") == kind, F.lit(False)))
    return _number(F.try_element_at(matching, F.lit(-1)), "$.price")


def tile_connectors(classified: DataFrame, failed: DataFrame) -> DataFrame:
    """One row per plug of every feed-B poll without ``failed`` tiles.

    The last copy of a station, by tile, response and place in the list, replaces
    the earlier ones whole; so does the last copy of a plug.
    """
    s = F.col("_s")
    stations = (
        classified.join(failed, POLL, "left_anti")
        .select(*POLL, "tile", "response_id", F.posexplode(_list(F.col("_v"), "$.data.stations")).alias("pos", "_s"))
        .withColumn("station_id", _filled(_text(s, "$.id")))
        .withColumn("_key", F.coalesce("station_id", _filled(_text(s, "$._id"))))
        .filter(F.col("_key").isNotNull())
    )
    stations = _last(stations, [*POLL, "_key"], ["tile", "response_id", "pos"]).filter(F.col("station_id").isNotNull())
    plugs = stations.select(
        *POLL, "tile", "response_id", "pos", "station_id", _text(s, "$.name").alias("station_name"),
        _text(s, "$.stationAddress.address").alias("address"), _text(s, "$.stationAddress.city").alias("city"),
        _text(s, "$.stationModel.type").alias("station_type"),
        F.posexplode(_list(s, "$.plugs")).alias("plug_pos", "_p"),
    )
    p = F.col("_p")
    components = _list(p, "$.tariff.components")
    rows = plugs.select(
        "*",
        _text(p, "$.id").alias("connector_id"),
        _text(p, "$.plugType.type").alias("connector_type"),
        F.upper(_filled(_text(p, "$.plugType.powerType"))).alias("connector_type_group"),
        _number(p, "$.plugTypeVariant.power").alias("power_kw"),
        _number(p, "$.plugTypeVariant.voltage").alias("voltage"),
        _number(p, "$.plugTypeVariant.amperage").alias("amperage"),
        _text(p, "$.status").alias("status"),
        _number(p, "$.activeChargePercent").alias("active_charge_percent"),
        _last_price(components, "Charge").alias("price"),
        _number(p, "$.tariff.freeParkingMinutes").alias("free_parking_minutes"),
        _last_price(components, "Parking").alias("parking_price"),
        _last_price(components, "Reservation").alias("reservation_price"),
    ).filter(F.col("connector_id") != "")
    return _last(rows, [*POLL, "connector_id"], ["tile", "response_id", "pos", "plug_pos"]).select(*TILE_COLUMNS)


def _decoded(code: Column, names: dict[int, str], prefix: str) -> Column:
    """The name of an integer code, else the prefix with the code, or with 'None' where there is no code."""
    table = F.create_map(*[F.lit(x) for code_and_name in names.items() for x in code_and_name])
    return F.coalesce(F.try_element_at(table, code.try_cast("int")),
                      F.concat(F.lit(prefix), F.coalesce(code, F.lit("None"))))


def station_connectors(classified: DataFrame, failed: DataFrame) -> DataFrame:
    """One row per connector of every good feed-C detail whose station the same poll lists.

    A poll counts when it has listings and none of them ``failed``. Of several
    details of one station the newest response counts.
    """
    listed = (
        classified.filter("kind = 'listing'").join(failed.filter("kind = 'listing'"), POLL, "left_anti")
        .select(*POLL, F.explode(_list(F.col("_v"))).alias("_s"))
        .select(*POLL, F.try_variant_get("_s", "$.id", "long").alias("asked_id"))
        .distinct()
    )
    details = (
        classified.filter((F.col("kind") == "detail") & F.col("reason").isNull())
        .withColumnRenamed("station_id", "asked_id")
        .join(listed, [*POLL, "asked_id"], "left_semi")
    )
    v = F.col("_v")
    connectors = _last(details, [*POLL, "asked_id"], ["response_id"]).select(
        *POLL, "response_id", F.coalesce(_text(v, "$.id"), F.col("asked_id").cast("string")).alias("station_id"),
        _text(v, "$.name").alias("station_name"), _text(v, "$.address").alias("address"),
        _number(v, "$.geo.lat").alias("latitude"), _number(v, "$.geo.lon").alias("longitude"),
        F.posexplode(_list(v, "$.connectors")).alias("pos", "_c"),
    )
    c = F.col("_c")
    rows = connectors.select(
        "*",
        F.concat("station_id", F.lit(":"), _text(c, "$.id")).alias("connector_id"),
        _decoded(_text(c, "$.type"), PLUG_NAMES, "type_").alias("connector_type"),
        _number(c, "$.maxOutputKw").alias("power_kw"),
        _decoded(_text(c, "$.status"), STATUS_NAMES, "status_").alias("status"),
        _text(c, "$.chargePercentage").try_cast("double").alias("active_charge_percent"),
        _number(c, "$.rates.energy.price").alias("price"),
        _number(c, "$.rates.parking.price").alias("parking_price_per_min"),
    ).filter(F.col("connector_id").isNotNull())
    return _last(rows, [*POLL, "connector_id"], ["response_id", "pos"]).select(*STATION_COLUMNS)


def poll_log_lines(connectors: DataFrame) -> DataFrame:
    """One poll-log line per poll, as the poll-log readers expect it, with the poll's connectors in id order.

    A line holds the connectors of one network at one instant, so its length
    follows the size of the network, not that of the table.
    """
    fields = [c for c in connectors.columns if c not in POLL]
    element = F.struct("connector_id", F.to_json(F.struct(*fields)).alias("json"))
    polls = connectors.groupBy(*POLL).agg(F.array_sort(F.collect_list(element)).alias("_elements"))
    return polls.select("network", F.concat(
        F.lit('{"polled_at":"'), utc_iso_text(F.col("polled_at")), F.lit('","connectors":['),
        F.array_join(F.col("_elements.json"), ","), F.lit("]}"),
    ).alias("line"))
