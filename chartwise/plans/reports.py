"""Dashboard pages and previews: filters, projections and orderings over the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _py_text(c: str) -> Column:
    """A value as text, with null written as None."""
    return F.coalesce(F.col(c).cast("string"), F.lit("None"))


def top_k_preview(raw: DataFrame, k: int = 5) -> DataFrame:
    """The first k entries of every loaded batch as 'rank. artist - track (genre)'.

    A filter on the raw rank, pushed to the Parquet scan.
    """
    preview = F.concat(
        _py_text("rank"),
        F.lit(". "),
        _py_text("artist_name"),
        F.lit(" - "),
        _py_text("track_name"),
        F.lit(" ("),
        _py_text("primary_genre"),
        F.lit(")"),
    )
    return raw.where(F.col("rank") <= k).select(
        "source_file", "ingested_at", "rank", preview.alias("preview")
    )


def current_top_n(current: DataFrame, n: int = 50) -> DataFrame:
    """Each chart's latest snapshot in rank order, down to rank n."""
    return (
        current.where(F.col("current_rank") <= n)
        .select(
            "country",
            "chart_type",
            "snapshot_date",
            "current_rank",
            "track_id",
            "track_name",
            "artist_name",
            "movement_label",
            "rank_change",
            "previous_chart_rank",
            "best_rank_to_date",
            "chart_appearances_to_date",
            "is_top_10",
        )
        .orderBy("country", "chart_type", "current_rank")
    )


def snapshot_explorer(
    fact: DataFrame,
    country: str = "us",
    chart_type: str = "most-played-songs",
    selector: str = "Latest",
) -> DataFrame:
    """All events of one chosen snapshot of one chart, drops included, in rank order.

    The chart filter is on partition keys of the history windows and reaches
    the entry scan; the selector is applied after the latest flags are known.
    """
    rows = fact.where(
        (F.col("country") == F.lit(country))
        & (F.col("chart_type") == F.lit(chart_type))
        & (F.col("snapshot_selector") == F.lit(selector))
    )
    return rows.select(
        "snapshot_number",
        "feed_updated_at",
        "chart_rank",
        "previous_chart_rank",
        "rank_change",
        "movement_status",
        "movement_label",
        "track_id",
        "track_name",
        "artist_name",
        "primary_genre",
        "days_since_release",
    ).orderBy(
        F.col("snapshot_number").asc(),
        F.col("chart_rank").asc_nulls_last(),
        F.col("previous_chart_rank").asc(),
    )


def movement_trends(summary: DataFrame) -> DataFrame:
    """Per-snapshot movement, volatility and release-age measures as a time series."""
    return summary.select(
        "country",
        "chart_type",
        "snapshot_number",
        "snapshot_date",
        "feed_updated_at",
        "charting_track_count",
        "first_observed_count",
        "re_entry_count",
        "dropped_count",
        "moved_up_count",
        "moved_down_count",
        "unchanged_count",
        "average_absolute_rank_change",
        "average_chart_rank",
        "average_days_since_release",
        "tracks_released_last_30_days",
        "catalog_track_count",
    ).orderBy("country", "chart_type", "snapshot_number")
