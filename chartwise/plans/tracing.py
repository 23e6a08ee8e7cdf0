"""Traces feeds through the layers they pass: landed documents, batches, raw table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.functions import clean_country, clean_text, parse_feed_time

LAYERS = ("landed", "batched", "raw")
FEED = ["country", "chart_type", "feed_updated_at"]


def trace_feeds(landed: DataFrame, batched: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per feed: its ranks in each layer, how far it came and what was lost before that.

    Each input has the raw columns ``country``, ``chart_type``,
    ``feed_updated`` and ``rank``.  A feed time that cannot be read is null,
    and nulls match each other, so broken feeds are traced too.  Repeated rows,
    files and loads count once.
    """
    layers = zip(LAYERS, (landed, batched, raw))
    rows = reduce(DataFrame.unionByName, [_layer_rows(df, name) for name, df in layers])
    # First one row per feed and rank, summed up before the shuffle: no feed has more rows than ranks after it.
    ranks = rows.groupBy(*FEED, "rank").agg(*[F.max(name).alias(name) for name in LAYERS])
    reached = [F.max(name).alias(f"in_{name}") for name in LAYERS]
    known = F.col("rank").isNotNull()
    before_batch = known & F.col("landed") & ~F.col("batched")
    before_raw = known & (F.col("landed") | F.col("batched")) & ~F.col("raw")
    feeds = ranks.groupBy(*FEED).agg(
        *reached,
        *[F.count_if(known & F.col(name)).alias(f"{name}_ranks") for name in LAYERS],
        F.count_if(before_batch).alias("not_batched"),
        F.count_if(before_raw).alias("not_raw"),
    )
    return feeds.select(
        *FEED,
        *[f"{name}_ranks" for name in LAYERS],
        F.when(F.col("in_raw"), "raw").when(F.col("in_batched"), "batched").otherwise("landed").alias("reached"),
        F.when(F.col("in_raw"), F.col("not_raw"))
        .when(F.col("in_batched"), F.col("not_batched"))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("lost_ranks"),
    )


def _layer_rows(df: DataFrame, layer: str) -> DataFrame:
    return df.select(
        clean_country("country").alias("country"),
        clean_text("chart_type").alias("chart_type"),
        parse_feed_time("feed_updated", strict=False).alias("feed_updated_at"),
        F.col("rank").cast("long").alias("rank"),
        *[F.lit(name == layer).alias(name) for name in LAYERS],
    )
