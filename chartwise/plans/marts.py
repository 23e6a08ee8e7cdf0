"""Marts over the track history fact: current momentum and snapshot summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwise.config import CATALOG_DAYS, MOVEMENT_STATES, NEW_RELEASE_DAYS, TOP_TIERS
from chartwise.functions import movement_label, snapshot_key
from chartwise.schemas import CHART_KEY, CURRENT_COLUMNS, SUMMARY_COLUMNS


def current_momentum(fact: DataFrame, tiers: tuple[int, int] = TOP_TIERS) -> DataFrame:
    """Each chart's currently charting tracks with rank tiers; repeated rows stay."""
    top_a, top_b = tiers
    cur = fact.where(F.col("is_currently_charting"))
    derived = {
        "current_rank": F.col("chart_rank"),
        "rank_change_magnitude": F.abs(F.col("rank_change")),
        "is_top_10": F.col("chart_rank") <= top_a,
        "is_top_25": F.col("chart_rank") <= top_b,
        "movement_label": movement_label("movement_status", include_dropped=False),
    }
    return cur.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in CURRENT_COLUMNS])


def rounded_mean(total: Column, count: Column, digits: int = 2) -> Column:
    """Mean of non-negative whole numbers, rounded half up; null when empty.

    Computed with integer arithmetic from the sum and count, so the rounding
    of exact ties does not depend on binary floating point.
    """
    scale = 10**digits
    twice = F.lit(2) * count
    return F.when(
        count > 0,
        ((F.lit(2 * scale) * total + count).cast("long") / twice).cast("long") / F.lit(float(scale)),
    )


def _mean_of(value: Column) -> Column:
    return rounded_mean(F.sum(value), F.count(value))


def snapshot_summary(
    fact: DataFrame,
    new_days: int = NEW_RELEASE_DAYS,
    catalog_days: int = CATALOG_DAYS,
) -> DataFrame:
    """Nineteen measures per snapshot; repeated rows count each time.

    A chart's rows are brought together before they are summed up, which costs
    no shuffle where the fact is dealt by chart already: half-summed snapshots
    could be as many as the rows, and far wider.
    """
    charting = F.col("is_charting_in_snapshot")
    status = F.col("movement_status")
    days = F.col("days_since_release")
    state_counts = [
        F.count(F.when(status == F.lit(s), F.lit(1))).alias(f"{s}_count") for s in MOVEMENT_STATES
    ]
    together = fact.repartition(*CHART_KEY)
    agg = together.groupBy(
        "country", "chart_type", "snapshot_number", "snapshot_date", "feed_updated_at"
    ).agg(
        F.max(F.col("is_latest_snapshot")).alias("is_latest_snapshot"),
        F.count(F.lit(1)).alias("total_event_count"),
        F.count(F.when(charting, F.lit(1))).alias("charting_track_count"),
        *state_counts,
        _mean_of(F.abs(F.col("rank_change"))).alias("average_absolute_rank_change"),
        F.max("rank_change").alias("largest_upward_rank_change"),
        F.min("rank_change").alias("largest_downward_rank_change"),
        _mean_of(F.when(charting, F.col("chart_rank"))).alias("average_chart_rank"),
        F.size(F.collect_set(F.when(charting, F.col("artist_name")))).alias("charting_artist_count"),
        F.size(F.collect_set(F.when(charting, F.col("primary_genre")))).alias("represented_genre_count"),
        _mean_of(F.when(charting, days)).alias("average_days_since_release"),
        F.count(F.when(charting & (days <= new_days), F.lit(1))).alias("tracks_released_last_30_days"),
        F.count(F.when(charting & (days >= catalog_days), F.lit(1))).alias("catalog_track_count"),
    )
    return agg.withColumn("snapshot_key", snapshot_key()).select(
        *[F.col(c).cast("long") if c.endswith("_count") else F.col(c) for c in SUMMARY_COLUMNS]
    )
