"""Rank history and the track history fact, computed in one shuffle of the entries.

A textbook formulation joins every entry to the same track's entries in the
previous snapshot, and every previous entry to the current snapshot to find
departures.  Here the entries and the snapshot dimension are shuffled once, by
chart.  There each entry takes its snapshot number from the dimension (see
``placed_entries``) and is compared with its track's neighbours through range
frames over the snapshot number:

* ``collect_list`` of ranks over the frame ``[-1, -1]`` gives every rank of the
  track in the previous snapshot, so an entry pairs with each of them exactly
  as an equi-join would (repeated rows included);
* ``count`` over ``[1, 1]`` says whether the track is still there next time;
  if not, and a next snapshot exists, the entry also yields a drop event there.

The one or two events of an entry are produced with ``explode``, keeping the
chart columns outside the generator so that the running measures of the fact
and all measures per track, snapshot or chart reuse the same partitioning (a
sort, no further shuffle).  A task reads whole charts but holds only one
window partition at a time: a snapshot, or one track's history in one chart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.config import REPORTING_TZ
from chartwise.functions import (
    days_since_release,
    history_key,
    local_date,
    movement_label,
    snapshot_selector,
)
from chartwise.schemas import CHART_KEY, FACT_COLUMNS, HISTORY_COLUMNS, TRACK_KEY

HISTORY_VIEW = "rank_history"

_ENTRY_ATTRIBUTES = (
    "artist_id",
    "track_name",
    "artist_name",
    "primary_genre",
    "release_date",
)


# What the history and the snapshots read of the staged entries.
ENTRY_COLUMNS = (*TRACK_KEY, *_ENTRY_ATTRIBUTES, "chart_rank", "feed_updated_at", "ingested_at")

# What an entry takes over from its snapshot.
_PLACE = (
    "snapshot_number",
    "previous_feed_updated_at",
    "next_feed_updated_at",
    "next_ingested_at",
    "latest_history_number",
)


def _track_window() -> Window:
    return Window.partitionBy(*TRACK_KEY).orderBy("snapshot_number")


def placed_entries(entries: DataFrame, dimension: DataFrame) -> DataFrame:
    """Entries with the number and the neighbours of their snapshot, each chart's in one part.

    A join would deal the entries by snapshot, and their tracks' histories
    would need a second shuffle.  So the snapshots travel along with the
    entries of their chart, and a window over each snapshot hands them on.
    """
    snapshot = [*CHART_KEY, "feed_updated_at"]
    marks = dimension.dropna(subset=snapshot).select(*snapshot, *_PLACE)
    together = (
        entries.withColumn("is_entry", F.lit(True))
        .unionByName(marks, allowMissingColumns=True)
        .repartition(*CHART_KEY)
    )
    handed_on = [F.max(c).over(Window.partitionBy(*snapshot)).alias(c) for c in _PLACE]
    return together.select(*entries.columns, "is_entry", *handed_on).where("is_entry and snapshot_number is not null")


def usable_entries(entries: DataFrame) -> DataFrame:
    """Entries whose chart, time and track are known; each of them charts in its snapshot."""
    return entries.dropna(subset=[*TRACK_KEY, "feed_updated_at"])


def history_events(entries: DataFrame, dimension: DataFrame) -> DataFrame:
    """All history events with the rank-history columns plus the chart's latest number.

    ``dimension`` is the snapshot dimension (see ``plans.snapshots``); entries
    with a null chart, time or track take no part.
    """
    placed = placed_entries(usable_entries(entries).select(*ENTRY_COLUMNS), dimension)

    w = _track_window()
    # Events are built without lambda functions, which Spark can't compile.
    appearance = F.struct(F.lit(False).alias("is_drop"), F.col("chart_rank").alias("previous_chart_rank"))
    paired = F.collect_list(F.when(F.col("chart_rank").isNotNull(), appearance))
    compared = (
        placed.withColumn("paired", paired.over(w.rangeBetween(-1, -1)))
        .withColumn("present_next", F.count(F.lit(1)).over(w.rangeBetween(1, 1)))
        .withColumn(
            "first_observed_at",
            F.min("feed_updated_at").over(
                w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        )
    )

    unpaired = F.array(F.struct(F.lit(False).alias("is_drop"), F.lit(None).cast("long").alias("previous_chart_rank")))
    appearances = F.when(F.size("paired") > 0, F.col("paired")).otherwise(unpaired)
    departs = (F.col("present_next") == 0) & F.col("next_feed_updated_at").isNotNull()
    drop = F.when(
        departs,
        F.array(F.struct(F.lit(True).alias("is_drop"), F.col("chart_rank").alias("previous_chart_rank"))),
    ).otherwise(F.array().cast("array<struct<is_drop:boolean,previous_chart_rank:bigint>>"))

    exploded = compared.select(
        *TRACK_KEY,
        *_ENTRY_ATTRIBUTES,
        "chart_rank",
        "feed_updated_at",
        "ingested_at",
        "snapshot_number",
        "previous_feed_updated_at",
        "next_feed_updated_at",
        "next_ingested_at",
        "first_observed_at",
        "latest_history_number",
        F.explode(F.concat(appearances, drop)).alias("event"),
    )

    is_drop = F.col("event.is_drop")
    prev_rank = F.col("event.previous_chart_rank")
    rank = F.col("chart_rank")
    ts = F.when(is_drop, F.col("next_feed_updated_at")).otherwise(F.col("feed_updated_at"))
    status = (
        F.when(is_drop, F.lit("dropped"))
        .when(F.col("snapshot_number") == 1, F.lit("baseline"))
        .when(prev_rank.isNull() & (F.col("feed_updated_at") > F.col("first_observed_at")), F.lit("re_entry"))
        .when(prev_rank.isNull(), F.lit("first_observed"))
        .when(rank < prev_rank, F.lit("moved_up"))
        .when(rank > prev_rank, F.lit("moved_down"))
        .otherwise(F.lit("unchanged"))
    )
    current_rank = F.when(~is_drop, rank)
    return exploded.select(
        history_key("country", "chart_type", ts, "track_id").alias("chart_history_key"),
        "track_id",
        "artist_id",
        "track_name",
        "artist_name",
        "country",
        "chart_type",
        "primary_genre",
        "release_date",
        (F.col("snapshot_number") + F.when(is_drop, 1).otherwise(0)).alias("snapshot_number"),
        ts.alias("feed_updated_at"),
        F.when(is_drop, F.col("next_ingested_at")).otherwise(F.col("ingested_at")).alias("ingested_at"),
        "first_observed_at",
        current_rank.alias("chart_rank"),
        F.when(is_drop, F.col("feed_updated_at"))
        .otherwise(F.col("previous_feed_updated_at"))
        .alias("previous_feed_updated_at"),
        prev_rank.alias("previous_chart_rank"),
        (prev_rank - current_rank).alias("rank_change"),
        status.alias("movement_status"),
        (~is_drop).alias("is_charting_in_snapshot"),
        "latest_history_number",
    )


def rank_history(events: DataFrame) -> DataFrame:
    """The public rank history (19 columns) from ``history_events``."""
    return events.select(*HISTORY_COLUMNS)


def track_chart_history(events: DataFrame, tz: str = REPORTING_TZ) -> DataFrame:
    """The track history fact: dates, selector, label, running measures, latest flags.

    The running best rank and appearance count use a range frame over the
    snapshot number, so rows sharing a snapshot (a drop and a repeated entry)
    see each other, and drop rows carry the best rank forward without adding an
    appearance.  The window is partitioned like ``events`` already is, so it
    costs a sort and no shuffle.
    """
    running = _track_window().rangeBetween(Window.unboundedPreceding, Window.currentRow)
    is_latest = F.col("snapshot_number") == F.col("latest_history_number")
    snapshot_date = local_date("feed_updated_at", tz)
    enriched = (
        events.withColumn("best_rank_to_date", F.min("chart_rank").over(running))
        .withColumn(
            "chart_appearances_to_date",
            F.count(F.when(F.col("is_charting_in_snapshot"), F.lit(1))).over(running),
        )
        .withColumn("snapshot_date", snapshot_date)
        .withColumn("is_latest_snapshot", is_latest)
    )
    return enriched.select(
        *[_fact_column(c, tz) for c in FACT_COLUMNS],
    )


def _fact_column(name: str, tz: str) -> Column:
    if name == "snapshot_selector":
        return snapshot_selector("snapshot_date", "is_latest_snapshot").alias(name)
    if name == "days_since_release":
        return days_since_release("release_date", "snapshot_date").alias(name)
    if name == "first_observed_date":
        return local_date("first_observed_at", tz).alias(name)
    if name == "movement_label":
        return movement_label("movement_status").alias(name)
    if name == "is_currently_charting":
        return (F.col("is_latest_snapshot") & F.col("is_charting_in_snapshot")).alias(name)
    return F.col(name)
