"""Feed documents in a folder: a batch job that handles every file once and remembers what became of it.

The ledger has one row per handled file.  A run writes the entries of its new
files first and their ledger rows last, both under the run's number, so a run
that stopped is simply done again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.operators import materialize
from chartwise.schemas import RAW_SCHEMA
from chartwise.sources.feeds import flatten_feeds, matching_feeds, write_jsonl
from chartwise.sources.landing import FILE
from chartwise.sources.tables import read_if_written

RUN = "run"


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` as ``landed_path``, ``landed_at`` and ``payload``; a missing folder fails.

    A folder written by ``sources.landing`` names its files by partition; any
    other is searched at every depth, and paths are given in full.
    """
    reader = spark.read.format("text").option("wholetext", True)
    changed = F.col("_metadata.file_modification_time").alias("landed_at")
    named = reader.load(folder)
    if FILE in named.columns:
        # Landing gives an empty document one line break, because empty files are never read.
        text = F.when(F.col("value") != "\n", F.col("value")).otherwise("")
        return named.select(F.col(FILE).alias("landed_path"), changed, text.alias("payload"))
    files = reader.option("recursiveFileLookup", True).load(folder)
    read = files.select(_plain_path(F.col("_metadata.file_path")), changed, F.col("value").alias("payload"))
    # Spark lists empty files and then skips them.
    listed = spark.createDataFrame([(uri,) for uri in files.inputFiles()], "uri string").select(_plain_path(F.col("uri")))
    empty = listed.join(read.select("landed_path"), "landed_path", "left_anti")
    return read.unionByName(empty.withColumn("payload", F.lit("")), allowMissingColumns=True)


def _plain_path(uri: Column) -> Column:
    """The path of a file without scheme and URL escapes."""
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, "^[a-z0-9]+:/+", "/").alias("landed_path")


def sync_feed_folder(spark: SparkSession, folder: str, target: str, pattern: str = "chart_*.json") -> DataFrame:
    """Flatten the files of ``folder`` that no earlier run has handled; returns the ledger.

    Files whose base name does not match ``pattern`` are left alone.  Accepted
    documents' entries are written below ``<target>/entries`` as JSON lines
    that keep null fields.  The ledger in ``<target>/ledger`` says per file
    what it was, how many rows it gave, and which handled file with the same
    text has the least path.
    """
    ledger = read_if_written(spark, f"{target}/ledger")
    found = matching_feeds(read_feed_folder(spark, folder), pattern)
    run = 0
    if ledger is not None:
        found = found.join(ledger.select("landed_path"), "landed_path", "left_anti")
        run = (ledger.agg(F.max(RUN)).first()[0] or 0) + 1
    new = materialize(found, "new-feeds")
    if not new.isEmpty():
        write_jsonl(flatten_feeds(new.drop("verdict", "result_count")), f"{target}/entries/{RUN}={run}")
        rows = F.when(F.col("verdict") == "accepted", F.col("result_count")).otherwise(F.lit(0)).alias("rows_written")
        text = F.sha2("payload", 256).alias("text_sha256")
        handled = new.select("landed_path", "verdict", "result_count", rows, text)
        handled.write.mode("overwrite").parquet(f"{target}/ledger/{RUN}={run}")
        ledger = spark.read.parquet(f"{target}/ledger")
    if ledger is None:
        return spark.createDataFrame(
            [], "landed_path string, verdict string, result_count long, rows_written long, same_as string"
        )
    first = ledger.groupBy("text_sha256").agg(F.min("landed_path").alias("same_as"))
    return ledger.join(first, "text_sha256").select(
        "landed_path", "verdict", "result_count", "rows_written", "same_as"
    )


def written_entries(spark: SparkSession, target: str) -> DataFrame:
    """The raw entries of all runs."""
    return spark.read.schema(RAW_SCHEMA).option("recursiveFileLookup", True).json(f"{target}/entries")
