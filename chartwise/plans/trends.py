"""Chart trends over longer spans: weekly charts, artist lines, survival, lead and forecasts.

All start from the track history fact.  A chart's
whole history is never held at once: windows run per chart week, per track or per artist and
chart, and per-chart steps work on counts, of which a chart has a few per snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.config import REPORTING_TZ
from chartwise.functions import local_date
from chartwise.operators import materialize
from chartwise.schemas import CHART_KEY, TRACK_KEY

WEEK_KEY = (*CHART_KEY, "week_start")


def weekly_charts(fact: DataFrame) -> DataFrame:
    """Weekly positions by points: a track earns more the higher it stands in each snapshot.

    A snapshot of n ranks gives n points to its first track and one to its
    last.  Weeks run from Monday to Sunday.  Repeated rows count once.
    """
    rows = fact.where("is_charting_in_snapshot").select(
        *TRACK_KEY,
        "track_name",
        "artist_name",
        "snapshot_number",
        "chart_rank",
        F.trunc("snapshot_date", "week").alias("week_start"),
    )
    placed = (
        rows.repartition(*CHART_KEY)
        .groupBy(*WEEK_KEY, "snapshot_number", "track_id")
        .agg(F.min("chart_rank").alias("rank"), F.max(F.struct("track_name", "artist_name")).alias("names"))
    )
    lowest = F.max("rank").over(Window.partitionBy(*WEEK_KEY, "snapshot_number"))
    weeks = (
        placed.withColumn("points", lowest + 1 - F.col("rank"))
        .groupBy(*WEEK_KEY, "track_id")
        .agg(
            F.max("names").alias("names"),
            F.count(F.lit(1)).alias("snapshots"),
            F.sum("points").alias("points"),
            F.min("rank").alias("best_rank"),
        )
    )
    order = Window.partitionBy(*WEEK_KEY).orderBy(F.col("points").desc(), "best_rank", "track_id")
    ranked = materialize(weeks.withColumn("weekly_rank", F.row_number().over(order).cast("long")), "weekly-ranks")

    by_week = Window.partitionBy(*CHART_KEY).orderBy("week_start")
    calendar = ranked.select(*WEEK_KEY).distinct().withColumn("week_before", F.lag("week_start").over(by_week))
    track = Window.partitionBy(*TRACK_KEY).orderBy("week_start")
    was_there = F.lag("week_start").over(track) == F.col("week_before")
    return ranked.join(calendar, list(WEEK_KEY)).select(
        *WEEK_KEY,
        "track_id",
        "names.track_name",
        "names.artist_name",
        "snapshots",
        "points",
        "best_rank",
        "weekly_rank",
        F.when(was_there, F.lag("weekly_rank").over(track)).alias("previous_weekly_rank"),
        F.min("weekly_rank").over(track).alias("peak_weekly_rank"),
        F.row_number().over(track).cast("long").alias("weeks_on_chart"),
    )


def artist_rank_trajectory(fact: DataFrame, snapshots: DataFrame, tz: str = REPORTING_TZ) -> DataFrame:
    """Each artist's best rank in every snapshot from the first to the last it charts in.

    Snapshots without the artist have a null rank, so a line drawn over the rows shows the gap.
    """
    key = (*CHART_KEY, "artist_id")
    best = (
        fact.where(F.col("is_charting_in_snapshot") & F.col("artist_id").isNotNull())
        .groupBy(*key, "snapshot_number")
        .agg(F.min("chart_rank").alias("rank"), F.min("artist_name").alias("name"))
    )
    line = Window.partitionBy(*key)
    following = F.lead("snapshot_number").over(line.orderBy("snapshot_number"))
    spans = best.withColumn("artist_name", F.min("name").over(line)).withColumn(
        "until", F.coalesce(following - 1, "snapshot_number")
    )
    points = spans.select(
        *key,
        "artist_name",
        "rank",
        F.posexplode(F.sequence("snapshot_number", "until")).alias("absent_for", "snapshot_number"),
    )
    times = snapshots.select(*CHART_KEY, "snapshot_number", "feed_updated_at")
    return points.join(times, [*CHART_KEY, "snapshot_number"]).select(
        *key,
        "snapshot_number",
        "feed_updated_at",
        local_date("feed_updated_at", tz).alias("snapshot_date"),
        "artist_name",
        F.when(F.col("absent_for") == 0, F.col("rank")).alias("best_rank"),
    )


def chart_survival_curve(fact: DataFrame) -> DataFrame:
    """Share of each chart's debuts that chart again k snapshots later, for every k.

    A debut of snapshot d is at risk at age k while the chart has a snapshot
    d + k.  Tracks of a chart's first snapshot have no known debut.
    """
    number = F.col("snapshot_number")
    tracks = fact.groupBy(*TRACK_KEY).agg(
        F.min(F.when(F.col("movement_status") == "first_observed", number)).alias("debut"),
        F.collect_set(F.when(F.col("is_charting_in_snapshot"), number)).alias("present"),
        F.max(number).alias("last"),
    )
    ages = F.when(F.col("debut").isNotNull(), F.transform("present", lambda n: n - F.col("debut")))
    facts = F.array(
        F.struct(F.lit("debut").alias("kind"), F.array("debut").alias("numbers")),
        F.struct(F.lit("age").alias("kind"), ages.alias("numbers")),
        F.struct(F.lit("last").alias("kind"), F.array("last").alias("numbers")),
    )
    counts = (
        tracks.select(*CHART_KEY, F.inline(facts))
        .select(*CHART_KEY, "kind", F.explode("numbers").alias("number"))
        .where(F.col("number").isNotNull())
        .groupBy(*CHART_KEY, "kind", "number")
        .agg(F.count(F.lit(1)).alias("tracks"))
    )
    counts = materialize(counts, "survival-counts")

    spans = counts.groupBy(*CHART_KEY).agg(
        F.min(F.when(F.col("kind") == "debut", F.col("number"))).alias("first"),
        F.max(F.when(F.col("kind") == "last", F.col("number"))).alias("last"),
    )
    steps = spans.where(F.col("first").isNotNull()).select(
        *CHART_KEY, "last", F.explode(F.sequence("first", "last")).alias("debut")
    )
    debuts = counts.where("kind = 'debut'").select(*CHART_KEY, F.col("number").alias("debut"), "tracks")
    up_to = Window.partitionBy(*CHART_KEY).orderBy("debut")
    at_risk = steps.join(debuts, [*CHART_KEY, "debut"], "left").select(
        *CHART_KEY, (F.col("last") - F.col("debut")).alias("age"), F.sum("tracks").over(up_to).alias("at_risk")
    )
    charting = counts.where("kind = 'age'").select(*CHART_KEY, F.col("number").alias("age"), "tracks")
    return at_risk.join(charting, [*CHART_KEY, "age"], "left").select(
        *CHART_KEY,
        "age",
        "at_risk",
        F.coalesce("tracks", F.lit(0)).alias("charting"),
        (F.coalesce("tracks", F.lit(0)) / F.col("at_risk")).alias("share"),
    )


def storefront_lead_lag(fact: DataFrame) -> DataFrame:
    """Which of two storefronts charts shared tracks first, and by how many days.

    A track meets at most one entry per country, so the pairs of a track are
    bounded by the number of storefronts.
    """
    entries = (
        fact.where(F.col("movement_status") == "first_observed")
        .groupBy("chart_type", "track_id", "country")
        .agg(F.min("snapshot_date").alias("day"))
        .groupBy("chart_type", "track_id")
        .agg(F.array_sort(F.collect_list(F.struct("country", "day"))).alias("entries"))
    )
    pairs = (
        entries.where(F.size("entries") > 1)
        .select("chart_type", "entries", F.posexplode("entries").alias("at", "a"))
        .select("chart_type", "a", F.explode(F.expr("slice(entries, at + 2, size(entries))")).alias("b"))
    )
    lead = F.datediff("b.day", "a.day")
    return (
        pairs.select(
            "chart_type", F.col("a.country").alias("country_a"), F.col("b.country").alias("country_b"), lead.alias("lead")
        )
        .groupBy("chart_type", "country_a", "country_b")
        .agg(
            F.count(F.lit(1)).alias("shared_tracks"),
            F.count_if(F.col("lead") > 0).alias("a_first"),
            F.count_if(F.col("lead") < 0).alias("b_first"),
            F.count_if(F.col("lead") == 0).alias("same_day"),
            F.percentile("lead", F.lit(0.5)).alias("median_lead_days"),
        )
    )
