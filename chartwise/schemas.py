"""Explicit schemas of the feed document, the raw table and the model outputs.

Feeds and JSON lines are always read with these schemas, never inferred, so a
missing key becomes null and an unknown key is ignored.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# One ranked result of a feed document; only these keys are read.
FEED_ITEM = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("artistName", StringType()),
        StructField("artistId", StringType()),
        StructField("releaseDate", StringType()),
        StructField("kind", StringType()),
        StructField("artistUrl", StringType()),
        StructField("url", StringType()),
        StructField("artworkUrl100", StringType()),
        StructField("contentAdvisoryRating", StringType()),
        StructField("genres", ArrayType(StructType([StructField("name", StringType())]))),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField(
            "feed",
            StructType(
                [
                    StructField("title", StringType()),
                    StructField("country", StringType()),
                    StructField("updated", StringType()),
                    StructField("results", ArrayType(FEED_ITEM)),
                ]
            ),
        )
    ]
)

# The 18 raw columns, in their stored order.  rank is a whole number, the rest
# are text exactly as the feed sent them.
RAW_COLUMNS = (
    "ingested_at",
    "feed_updated",
    "country",
    "chart_title",
    "chart_type",
    "rank",
    "track_id",
    "track_name",
    "artist_name",
    "artist_id",
    "release_date",
    "kind",
    "primary_genre",
    "artist_url",
    "track_url",
    "artwork_url",
    "content_advisory_rating",
    "source_file",
)

RAW_SCHEMA = StructType(
    [StructField(c, LongType() if c == "rank" else StringType()) for c in RAW_COLUMNS]
)

ENTRY_COLUMNS = (
    "chart_rank",
    "artist_name",
    "track_name",
    "track_id",
    "artist_id",
    "release_date",
    "primary_genre",
    "country",
    "chart_title",
    "chart_type",
    "media_kind",
    "artist_url",
    "track_url",
    "artwork_url",
    "content_advisory_rating",
    "ingested_at",
    "feed_updated_at",
    "source_file",
    "loaded_at",
)

SNAPSHOT_COLUMNS = (
    "country",
    "chart_type",
    "feed_updated_at",
    "ingested_at",
    "chart_size",
    "snapshot_number",
    "previous_feed_updated_at",
)

HISTORY_COLUMNS = (
    "chart_history_key",
    "track_id",
    "artist_id",
    "track_name",
    "artist_name",
    "country",
    "chart_type",
    "primary_genre",
    "release_date",
    "snapshot_number",
    "feed_updated_at",
    "ingested_at",
    "first_observed_at",
    "chart_rank",
    "previous_feed_updated_at",
    "previous_chart_rank",
    "rank_change",
    "movement_status",
    "is_charting_in_snapshot",
)

FACT_COLUMNS = (
    "chart_history_key",
    "track_id",
    "artist_id",
    "track_name",
    "artist_name",
    "primary_genre",
    "country",
    "chart_type",
    "snapshot_number",
    "snapshot_date",
    "snapshot_selector",
    "feed_updated_at",
    "previous_feed_updated_at",
    "ingested_at",
    "release_date",
    "days_since_release",
    "first_observed_at",
    "first_observed_date",
    "chart_rank",
    "previous_chart_rank",
    "rank_change",
    "movement_status",
    "movement_label",
    "is_charting_in_snapshot",
    "best_rank_to_date",
    "chart_appearances_to_date",
    "is_latest_snapshot",
    "is_currently_charting",
)

CURRENT_COLUMNS = (
    "chart_history_key",
    "track_id",
    "artist_id",
    "track_name",
    "artist_name",
    "primary_genre",
    "country",
    "chart_type",
    "snapshot_number",
    "snapshot_date",
    "feed_updated_at",
    "release_date",
    "days_since_release",
    "first_observed_at",
    "first_observed_date",
    "current_rank",
    "previous_chart_rank",
    "rank_change",
    "rank_change_magnitude",
    "movement_status",
    "best_rank_to_date",
    "chart_appearances_to_date",
    "is_top_10",
    "is_top_25",
    "movement_label",
)

SUMMARY_COLUMNS = (
    "snapshot_key",
    "country",
    "chart_type",
    "snapshot_number",
    "snapshot_date",
    "feed_updated_at",
    "is_latest_snapshot",
    "total_event_count",
    "charting_track_count",
    "baseline_count",
    "first_observed_count",
    "re_entry_count",
    "moved_up_count",
    "moved_down_count",
    "unchanged_count",
    "dropped_count",
    "average_absolute_rank_change",
    "largest_upward_rank_change",
    "largest_downward_rank_change",
    "average_chart_rank",
    "charting_artist_count",
    "represented_genre_count",
    "average_days_since_release",
    "tracks_released_last_30_days",
    "catalog_track_count",
)

CHART_KEY = ("country", "chart_type")
TRACK_KEY = ("country", "chart_type", "track_id")
