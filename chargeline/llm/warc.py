"""Web archive that stores each payload once.

An archive is two tables: ``payloads`` holds the bytes of every distinct payload
under its SHA-256, ``records`` holds the exact header block of every WARC record
and the digest of its payload. Joining them gives the original records back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeline.llm.tables import stored

#: Shorter payloads are never written as revisits.
LEAST_REVISIT_BYTES = 1000


@dataclass
class Archive:
    payloads: DataFrame
    records: DataFrame


def _id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def _header(captured_at: str) -> Column:
    revisit = F.col("refers_to").isNotNull()
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(_id(F.col("page_id")), F.lit("<urn:page:>"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "%0A")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.concat(F.lit("WARC-Refers-To: "), _id(F.col("refers_to"))),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z") -> Archive:
    """Write one record per page (page_id, url, html).

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, the one
    with the largest page_id is a response and the others revisit it; all
    shorter ones are responses. Null html is an empty payload; a null url leaves
    its header line out. ``captured_at`` is the date that the headers give.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    full = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    payloads = stored(
        full.groupBy("digest").agg(F.any_value("payload").alias("payload"), F.max("page_id").alias("newest")), "warc-payloads"
    )
    narrow = full.select("page_id", "url", "digest", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("bytes"))
    refers = F.when((F.col("bytes") >= LEAST_REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest"))
    records = (
        narrow.join(payloads.select("digest", "newest"), "digest")
        .withColumn("refers_to", refers)
        .select("digest", _header(captured_at).alias("header"))
    )
    return Archive(payloads.select("digest", "payload"), stored(records, "warc-records"))


def _field(name: str, value: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1), F.lit(""))


def read_records(archive: Archive) -> DataFrame:
    """What the archive says of every record, with size and SHA-1 taken from the stored payload.

    A payload that no longer has the digest it is stored under raises an error.
    """
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.sha1("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    )
    payloads = archive.payloads.select("digest", F.octet_length("payload").cast("long").alias("payload_bytes"), intact.alias("payload_digest"))
    return archive.records.join(payloads, "digest").select(
        _field("WARC-Record-ID", "<urn:page:(\\d+|-\\d+)>").cast("long").alias("page_id"),
        "payload_bytes", "payload_digest",
        _field("WARC-Type", "(\\w+)").alias("record_type"),
        _field("WARC-Refers-To", "<urn:page:(\\d+|-\\d+)>").cast("long").alias("refers_to"),
    )


def original_records(archive: Archive) -> DataFrame:
    """Every record as the bytes of a WARC file: header block, payload (none for revisits) and the closing blank lines."""
    body = F.when(_field("WARC-Type", "(\\w+)") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return archive.records.join(archive.payloads, "digest").select(
        F.concat(F.encode("header", "utf-8"), body, F.lit(b"\r\n\r\n")).alias("record")
    )


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write the pages as an archive and report every record read back from it."""
    return read_records(write_archive(pages))
