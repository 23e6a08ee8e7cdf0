"""Texts kept in a table, written back as one file each, for jobs that watch a folder.

Executors write the files: every file has a partition folder that carries its
name, which a stream over the folder gives back as the column ``file``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.sources.tables import read_if_written

FILE = "file"
# The file source skips files that are much older than the newest one; landed files never are.
MAX_FILE_AGE = "36500d"


def _not_landed(files: DataFrame, folder: str) -> DataFrame:
    """The files whose names the folder does not hold yet."""
    landed = read_if_written(files.sparkSession, folder, format="text")
    return files if landed is None else files.join(landed.select(FILE).distinct(), FILE, "left_anti")


def land_texts(rows: DataFrame, name: str, text: str | Column, folder: str) -> None:
    """Write each row's text to a file of its own, unless a file of that name has landed before.

    An empty text gives a file with one line break.
    """
    content = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    files = rows.select(F.col(name).alias(FILE), content.alias("value"))
    _not_landed(files, folder).repartition(FILE).write.mode("append").partitionBy(FILE).text(folder)


def land_lines(lines: DataFrame, folder: str) -> None:
    """Write each ``source_file`` of numbered lines, in order, to a file of its own, unless it has landed before."""
    files = lines.select(F.col("source_file").alias(FILE), "line_number", F.col("line").alias("value"))
    ordered = _not_landed(files, folder).repartition(FILE).sortWithinPartitions(FILE, "line_number").drop("line_number")
    ordered.write.mode("append").partitionBy(FILE).text(folder)


def landed_stream(spark: SparkSession, folder: str, files_per_trigger: int) -> DataFrame:
    """A stream of whole files: ``file`` and ``value``."""
    return (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(folder)
    )
