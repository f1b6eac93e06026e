"""Feed-B and feed-C poll logs: JSON lines of ``{"polled_at": ..., "connectors": [...]}``.

Lines are parsed as VARIANT, so loosely typed values (numbers sent as text,
absent fields, non-object entries) are read without a fixed schema and without
failing the job. Bad lines go to a quarantine with a reason instead of
aborting the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeline.sources.strict_json import is_object, with_parsed

# Poll time: ISO-8601 text with a date, a time of day and a UTC offset or 'Z'.
POLL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)$"

FEED_B_TEXT = ["station_id", "station_name", "address", "city", "station_type", "connector_id", "connector_type",
               "connector_type_group", "status"]
FEED_B_NUMBERS = ["power_kw", "voltage", "amperage", "active_charge_percent", "price", "free_parking_minutes",
                  "parking_price", "reservation_price"]
FEED_B_COLUMNS = ["station_id", "station_name", "address", "city", "station_type", "connector_id", "connector_type",
                  "connector_type_group", "status", "power_kw", "voltage", "amperage", "active_charge_percent",
                  "price", "free_parking_minutes", "parking_price", "reservation_price"]
FEED_C_TEXT = ["station_id", "station_name", "address", "connector_id", "connector_type", "status"]
FEED_C_NUMBERS = ["latitude", "longitude", "power_kw", "price", "parking_price_per_min", "active_charge_percent"]
FEED_C_COLUMNS = ["station_id", "station_name", "address", "connector_id", "connector_type", "status", "latitude",
                  "longitude", "power_kw", "price", "parking_price_per_min", "active_charge_percent"]


def _line_parts(value: Column) -> Column:
    polled = F.try_variant_get(value, "$.polled_at", "variant")
    text = F.when(F.schema_of_variant(polled) == "STRING", F.try_variant_get(polled, "$", "string"))
    return F.struct(
        value.isNotNull().alias("json"), is_object(value).alias("object"), text.alias("polled_text"),
        F.try_variant_get(value, "$.connectors", "array<variant>").alias("connectors"),
    )


def _classified(poll_logs: DataFrame) -> DataFrame:
    parsed = with_parsed(poll_logs, F.col("line"), "_line", _line_parts)
    text = F.col("_line.polled_text")
    parsed = parsed.withColumn("polled_at", F.when(text.rlike(POLL_TIME_PATTERN), text.try_cast("timestamp")))
    reason = (
        F.when(F.coalesce(F.col("line"), F.lit("")).rlike(r"^\s*$"), "blank")
        .when(~F.col("_line.json"), "invalid_json")
        .when(~F.col("_line.object"), "not_object")
        .when(F.col("polled_at").isNull(), "bad_time")
        .when(F.col("_line.connectors").isNull(), "no_connectors")
    )
    return parsed.withColumn("reason", reason)


def _first_copies(lines: DataFrame) -> DataFrame:
    """Lines with identical network and text count once: keep the smallest line_id."""
    # The long lines stay where they are read: only digests and ids are grouped, and those of repeated texts are sent to them.
    digest = F.unhex(F.sha2("line", 256))
    counted = lines.groupBy(F.col("network").alias("_network"), digest.alias("_text")).agg(F.min("line_id").alias("_first"), F.count("*").alias("_n"))
    repeated = F.broadcast(counted.filter("_n > 1").drop("_n"))
    found = lines.withColumn("_digest", digest).join(repeated, F.col("network").eqNullSafe(F.col("_network")) & F.col("_digest").eqNullSafe(F.col("_text")), "left")
    return found.filter("_first IS NULL OR line_id = _first").select("line_id", "network", "line")


def read_poll_logs(poll_logs: DataFrame, cutoff=None) -> DataFrame:
    """Good poll lines at or after ``cutoff``, with the poll time and the parsed connector list.

    Columns: line_id, network, polled_at, connector_count, connectors (array of VARIANT).
    """
    c = _classified(_first_copies(poll_logs)).filter(F.col("reason").isNull())
    if cutoff is not None:
        c = c.filter(F.col("polled_at") >= F.lit(cutoff).cast("timestamp"))
    return c.select(
        "line_id", "network", "polled_at", F.size("_line.connectors").cast("int").alias("connector_count"),
        F.col("_line.connectors").alias("connectors"),
    )


def quarantined_poll_lines(poll_logs: DataFrame) -> DataFrame:
    """Every malformed line with the first reason that applies; repeated lines are listed each time."""
    c = _classified(poll_logs).filter(F.col("reason").isNotNull())
    return c.select("line_id", "network", "reason", "line")


def _text(element: Column, field: str) -> Column:
    return F.try_variant_get(element, f"$.{field}", "string")


def _number(element: Column, field: str) -> Column:
    return F.try_variant_get(element, f"$.{field}", "double")


def _elements(good_lines: DataFrame) -> DataFrame:
    # Whole lines are gathered by poll: they are smaller than their elements, which then stay where they are.
    return good_lines.repartition("network", "polled_at").select(
        "network", "polled_at", "line_id", F.posexplode("connectors").alias("element_pos", "_e")
    ).withColumn("element_pos", F.col("element_pos").cast("int"))


def _distinct_elements(rows: DataFrame) -> DataFrame:
    """An element repeated with identical content at the same poll counts once (its first copy)."""
    w = Window.partitionBy("network", "polled_at", "_content").orderBy("line_id", "element_pos")
    keyed = rows.withColumn("_content", F.sha2(F.to_json("_e"), 256)).drop("_e")
    return keyed.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1)


def normalize_feed_b(good_lines: DataFrame) -> DataFrame:
    """One typed row per object element with a non-empty connector_id; status lower-cased."""
    rows = _elements(good_lines)
    fields = {f: _text(F.col("_e"), f) for f in FEED_B_TEXT}
    fields["status"] = F.lower(fields["status"])
    fields.update({f: _number(F.col("_e"), f) for f in FEED_B_NUMBERS})
    rows = rows.select("network", "polled_at", "line_id", "element_pos", "_e",
                       *[fields[c].alias(c) for c in FEED_B_COLUMNS])
    rows = rows.filter(F.col("connector_id").isNotNull() & (F.col("connector_id") != ""))
    return _distinct_elements(rows).select("network", "polled_at", "line_id", "element_pos", *FEED_B_COLUMNS)


def normalize_feed_c(good_lines: DataFrame) -> DataFrame:
    """One typed row per object element with a non-empty 'station:connector' id; text unchanged."""
    rows = _elements(good_lines)
    fields = {f: _text(F.col("_e"), f) for f in FEED_C_TEXT}
    fields.update({f: _number(F.col("_e"), f) for f in FEED_C_NUMBERS})
    rows = rows.select("network", "polled_at", "line_id", "element_pos", "_e",
                       *[fields[c].alias(c) for c in FEED_C_COLUMNS])
    rows = rows.filter(F.col("connector_id").isNotNull() & (F.col("connector_id") != ""))
    return _distinct_elements(rows).select("network", "polled_at", "line_id", "element_pos", *FEED_C_COLUMNS)
