"""Continuous ingestion of landed feed-A response pages.

The pages of one poll (network, attempted_at) may arrive in different
micro-batches, and nothing tells how many there are. So each micro-batch stores its
pages, builds every poll that it touches again from all pages of that poll so far,
and writes the rows as a new version. Readers take the newest version of each poll,
which is the whole poll once all its pages have arrived. Outputs are written per
batch id (see ``store``), so a restart resumes without loss or duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.plans.io import join_path
from chargeline.sources import landed
from chargeline.sources.tables import SCHEMAS
from chargeline.streaming.store import BatchStore

PAGE_SCHEMA = SCHEMAS["landed_responses"]
POLL = ["network", "attempted_at"]


def process_batch(batch: DataFrame, batch_id: int, store: BatchStore) -> None:
    """Store this batch's pages and write a new version of every poll they belong to."""
    store.write(batch.select(*PAGE_SCHEMA.fieldNames()), "pages", batch_id)
    touched = store.read_batch("pages", batch_id, PAGE_SCHEMA).select(*POLL).distinct()
    # The time range lets the scan skip the stored pages of other polls.
    first, last = touched.agg(F.min("attempted_at"), F.max("attempted_at")).first()
    if first is None:
        return
    pages = store.read_up_to("pages", batch_id, PAGE_SCHEMA).filter(F.col("attempted_at").between(first, last))
    pages = pages.join(touched, POLL, "left_semi").dropDuplicates(["response_id"])
    store.write(landed.classify_pages(pages), "classified", batch_id)
    classified = store.read_batch("classified", batch_id)
    store.write(landed.landed_poll_outcomes(classified), "polls", batch_id)
    store.write(landed.quarantined_pages(classified), "quarantine", batch_id)
    entries = landed.station_entries(classified, store.read_batch("polls", batch_id))
    connectors = landed.connector_rows(entries)
    store.write(connectors.select("attempted_at", *landed.CONNECTOR_COLUMNS), "connector_observations", batch_id)
    store.write(landed.station_rows(entries, connectors), "station_observations", batch_id)


def newest_versions(store: BatchStore, table: str) -> DataFrame | None:
    """The rows of an output table that belong to the newest version of their poll; None before the first batch."""
    polls, rows = store.read_versions("polls"), store.read_versions(table)
    if polls is None or rows is None:
        return None
    newest = polls.groupBy(*POLL).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, [*POLL, "batch_id"], "left_semi").drop("batch_id")


def stream_observations(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int = 1):
    """Run the ingestion stream until every file now in ``source_dir`` is applied; return the connector table.

    ``out_dir`` holds the checkpoint, the stored pages and the versions of each output.
    """
    store = BatchStore(spark, join_path(out_dir, "tables"))
    stream = (
        spark.readStream.schema(PAGE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, store))
        .option("checkpointLocation", join_path(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = newest_versions(store, "connector_observations")
    if rows is None:
        return spark.createDataFrame([], connector_schema(spark))
    return rows.select(*landed.CONNECTOR_COLUMNS)


def connector_schema(spark: SparkSession):
    empty = spark.createDataFrame([], PAGE_SCHEMA)
    pages = landed.classify_pages(empty)
    rows = landed.connector_rows(landed.station_entries(pages, landed.landed_poll_outcomes(pages)))
    return rows.select(*landed.CONNECTOR_COLUMNS).schema
