"""Approximate chart measures backed by mergeable sketches.

Each sketch is built per task and merged, so the shuffle carries one small
sketch per group and task instead of the rows; the error bounds are fixed by
the sketch parameters, not by the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.schemas import CHART_KEY, TRACK_KEY

# Relative standard deviation of the HyperLogLog++ distinct counts (1%: the
# 5% tolerance of the distinct-count reports is five standard deviations).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: the rank error is at most 1/accuracy of the events.
QUANTILE_ACCURACY = 10_000


def _charting(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_charting_in_snapshot"))


def rank_change_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of rank change per chart, with the exact event count."""
    rows = fact.where(F.col("rank_change").isNotNull())
    agg = rows.groupBy(*CHART_KEY).agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("rank_change", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return agg.select(
        *CHART_KEY,
        "events",
        F.col("q")[0].cast("long").alias("p25"),
        F.col("q")[1].cast("long").alias("p50"),
        F.col("q")[2].cast("long").alias("p75"),
    )


def approx_distinct_artists(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct artists and tracks that ever charted in each chart."""
    return _charting(fact).groupBy(*CHART_KEY).agg(
        F.approx_count_distinct("artist_id", rsd).alias("artists"),
        F.approx_count_distinct("track_id", rsd).alias("tracks"),
    )


def approx_chart_reach(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct tracks per storefront, with its exact number of chart types."""
    return _charting(fact).groupBy("country").agg(
        F.count_distinct("chart_type").alias("charts"),
        F.approx_count_distinct("track_id", rsd).alias("tracks"),
    )


def top_tracks(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k tracks charting in the most (chart, snapshot) pairs, ties by track id.

    Snapshots are counted per chart and track on the fact's own partitioning, so
    only one small row per chart and track is shuffled.  Counts are exact.
    """
    appearances = (
        _charting(fact)
        .where(F.col("track_id").isNotNull())
        .groupBy(*TRACK_KEY)
        .agg(F.count_distinct("snapshot_number").alias("n"))
        .groupBy("track_id")
        .agg(F.sum("n").alias("appearances"))
    )
    order = (F.desc("appearances"), F.asc("track_id"))
    top = appearances.orderBy(*order).limit(k)
    position = F.row_number().over(Window.orderBy(*order)).cast("long")
    return top.select(position.alias("position"), "track_id", "appearances")
