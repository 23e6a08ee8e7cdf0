"""Continuous feed ingestion: landed documents are flattened and appended once.

``ingested_at`` is the time in a document's file name.  Documents pass the same
guard as batches, so of several for one chart and local day the earliest is
appended, whichever arrives first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.plans.loading import feed_entries
from chartwise.sources.feeds import flatten_feeds, stamp_ingested_at
from chartwise.sources.landing import FILE, landed_stream
from chartwise.sources.tables import RawTable
from chartwise.streaming.common import load_arrived, run_available, write_batch


def stream_feed_ingest(raw: RawTable, landing: str, state: str, files_per_trigger: int = 1000) -> DataFrame:
    """Ingest every document that has landed and not been seen; returns all rows appended so far.

    Rejected documents are skipped.  ``state`` keeps the stream's progress,
    the flattened entries and the reports.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        landed = batch.select(F.col(FILE).alias("landed_path"), F.col("value").alias("payload"))
        entries = feed_entries(flatten_feeds(landed, ingested_at=stamp_ingested_at()))
        write_batch(entries, f"{state}/arrived", batch_id)

    files = landed_stream(raw.spark, landing, files_per_trigger)
    run_available(files.writeStream.foreachBatch(process), f"{state}/checkpoint")
    load_arrived(raw, f"{state}/arrived", f"{state}/reports")
    return raw.appended()
