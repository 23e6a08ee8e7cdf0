"""Globally shuffled shards by a two-pass external shuffle.

Pass one scatters the records into buckets by a seeded hash.  The number of
buckets follows from the size of the input, so that each bucket fits in a
task's memory.  Pass two gathers one bucket at a time, permutes it with a
Fisher-Yates shuffle and writes it.  Dealing the records of the buckets out in
turn gives shards whose record counts differ by at most one.

The hash covers the key and the text, so records that share a key, or have
none, still spread over all buckets.  Every step is deterministic for a given
seed and bucket size: a task that runs again after the loss of an executor
writes the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET, ORDER, RECORD, START = "_bucket", "_order", "_record", "_start"


def write_shuffled_shards(
    records: DataFrame,
    path: str,
    key: str = "doc_id",
    text: str = "text",
    shards: int = 8,
    seed: int = 20240501,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write ``records`` to ``path/shard=K`` in random order and return the written rows.

    The result has the columns of ``records`` plus ``shard`` and ``slot``, the
    record's place within its shard, counted from 0 without gaps.  Columns of
    the input that bear these names are replaced.  Null keys and texts are
    ordinary values; an empty input gives an empty table.
    """
    spark = records.sparkSession
    rows = records.drop("shard", "slot")
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 64
    total = rows.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    place = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    rows = rows.select(
        F.pmod(place, F.lit(buckets)).cast("int").alias(BUCKET),
        F.xxhash64(place, F.lit(seed)).alias(ORDER),
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias(RECORD),
    )

    # One row per bucket, so the running total over all of them is small.
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(BUCKET).count().select(
        BUCKET, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(START)
    )

    # Sorting first fixes the order in which records are gathered, whatever the
    # order in which shuffle blocks arrive.
    gathered = (
        rows.repartition(buckets, BUCKET)
        .sortWithinPartitions(BUCKET, ORDER, f"{RECORD}.{key}")
        .groupBy(BUCKET)
        .agg(F.collect_list(RECORD).alias(RECORD))
    )
    place_in_all = F.col(START) + F.col("_place")
    (
        gathered.join(F.broadcast(starts) if buckets <= 10_000 else starts, BUCKET)
        .select(START, F.posexplode(F.shuffle(RECORD, seed)).alias("_place", RECORD))
        .select(
            f"{RECORD}.*",
            F.pmod(place_in_all, F.lit(shards)).cast("int").alias("shard"),
            F.floor(place_in_all / shards).cast("long").alias("slot"),
        )
        .write.partitionBy("shard")
        .parquet(path)
    )
    schema = records.drop("shard", "slot").schema.add("slot", "long").add("shard", "integer")
    return spark.read.schema(schema).parquet(path)
