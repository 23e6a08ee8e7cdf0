"""Continuous loading of JSON-lines batches under the once-per-day guard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.plans.loading import REPORT_COLUMNS, REPORT_SCHEMA, parsed_lines
from chartwise.sources.landing import FILE, landed_stream
from chartwise.sources.tables import RawTable
from chartwise.streaming.common import load_arrived, run_available, write_batch


def file_lines(files: DataFrame) -> DataFrame:
    """(source_file, line_number, line) of whole files."""
    lines = files.select(F.col(FILE).alias("source_file"), F.posexplode(F.split("value", "\n")).alias("at", "line"))
    return lines.select("source_file", (F.col("at") + 1).cast("long").alias("line_number"), "line")


def stream_batch_load(raw: RawTable, landing: str, state: str, files_per_trigger: int = 1000) -> DataFrame:
    """Load every file that has landed and not been seen; returns the reports of all files so far.

    ``state`` keeps the stream's progress, the parsed entries and the reports.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(parsed_lines(file_lines(batch)), f"{state}/arrived", batch_id)

    files = landed_stream(raw.spark, landing, files_per_trigger)
    run_available(files.writeStream.foreachBatch(process), f"{state}/checkpoint")
    reports = load_arrived(raw, f"{state}/arrived", f"{state}/reports")
    return raw.spark.createDataFrame([], REPORT_SCHEMA) if reports is None else reports.select(*REPORT_COLUMNS)
