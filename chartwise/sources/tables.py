"""Parquet tables: reading inputs, the append-only raw table, published models.

The raw table is a base folder plus an append folder.  Each load has a folder
of its own, partitioned by local ingestion date, so the load guard, which only
needs the days of the incoming batches, prunes to those partitions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from chartwise.config import REPORTING_TZ
from chartwise.functions import ingestion_date

from chartwise.schemas import RAW_COLUMNS, RAW_SCHEMA

LOAD = "load"
INGEST_DATE = "ingest_date"
APPEND_SCHEMA = StructType(
    [*RAW_SCHEMA.fields, StructField(LOAD, StringType()), StructField(INGEST_DATE, DateType())]
)


def read_if_written(
    spark: SparkSession, path: str, schema: StructType | None = None, format: str = "parquet"
) -> DataFrame | None:
    """A table of files, or None when nothing has been written there yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.format(format).load(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named Parquet table of a folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


class RawTable:
    """The append-only raw chart table: an optional base plus appended batches."""

    def __init__(self, spark: SparkSession, base: str | None, appends: str, tz: str = REPORTING_TZ):
        self.spark = spark
        self.base = base
        self.appends = appends
        self.tz = tz

    def _appended(self) -> DataFrame | None:
        return read_if_written(self.spark, self.appends, APPEND_SCHEMA)

    def ingested_between(self, first: dt.date, last: dt.date) -> DataFrame:
        """The rows of some ingestion days, and maybe of their neighbours.

        Appended batches are pruned by partition; in the base table, Parquet
        row groups are skipped by the ISO 8601 text of the ingestion time.
        """
        day = dt.timedelta(days=1)
        parts = []
        if self.base:
            text = F.col("ingested_at").between((first - day).isoformat(), (last + 2 * day).isoformat())
            parts.append(self.spark.read.parquet(self.base).where(text).select(*RAW_COLUMNS))
        appended = self._appended()
        if appended is not None:
            parts.append(appended.where(F.col(INGEST_DATE).between(first, last)).select(*RAW_COLUMNS))
        return reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], RAW_SCHEMA))

    def read(self) -> DataFrame:
        """The whole raw table, 18 columns."""
        parts = []
        if self.base:
            parts.append(self.spark.read.parquet(self.base).select(*RAW_COLUMNS))
        appended = self._appended()
        if appended is not None:
            parts.append(appended.select(*RAW_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], RAW_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def appended(self) -> DataFrame:
        """The appended rows alone, 18 columns."""
        rows = self._appended()
        return self.spark.createDataFrame([], RAW_SCHEMA) if rows is None else rows.select(*RAW_COLUMNS)

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Append raw rows, partitioned by their local ingestion date.

        ``load`` names the load; repeating a load replaces its rows, so a job
        that stopped half-way can simply run it again.
        """
        (
            rows.select(*RAW_COLUMNS)
            .withColumn(INGEST_DATE, ingestion_date("ingested_at", self.tz))
            .repartition(INGEST_DATE, "source_file")
            .write.mode("overwrite")
            .partitionBy(INGEST_DATE)
            .parquet(f"{self.appends}/{LOAD}={load or uuid.uuid4().hex}")
        )

    def count(self) -> int:
        return self.read().count()


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write a model as a table, replacing it in full, and return the table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
