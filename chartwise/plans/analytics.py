"""Chart analytics over the track history fact and the current-momentum mart.

Partitioning notes, which hold for every function here:

* per-track and per-snapshot measures group by the chart and more.  The fact is
  dealt by chart ``(country, chart_type)`` when it is computed in the same plan,
  which satisfies every such key, so they add no shuffle; a track's rows are
  bounded by the number of snapshots, and a snapshot holds a few hundred rows;
* measures keyed by artist (one artist may hold a large share of all rows) are
  plain aggregations: partial aggregation before the shuffle and Spark's
  distinct-aggregate rewrite, which shuffles on the artist *and* the distinct
  value, spread a hot artist over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.config import REPORTING_TZ
from chartwise.functions import local_date
from chartwise.operators import top_k_per_group
from chartwise.schemas import CHART_KEY, TRACK_KEY

SNAPSHOT_KEY = ("country", "chart_type", "snapshot_number")


def _charting(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_charting_in_snapshot"))


def _distinct_count(c: Column | str) -> Column:
    """Distinct non-null values of a bounded group (one track, one snapshot).

    Collecting a set is cheaper than the distinct-aggregate rewrite here and the
    set is bounded by the group, which is at most a track's history or a chart's size.
    """
    return F.size(F.collect_set(c)).cast("long")


def _by_chart(rows: DataFrame) -> DataFrame:
    """Charting rows dealt by chart, for a chain of per-snapshot steps; no shuffle where they are already."""
    return rows.repartition(*CHART_KEY)


# --- per track ---------------------------------------------------------------


def track_lifetime_stats(fact: DataFrame) -> DataFrame:
    """One line per track per chart summing up its whole chart life."""
    charting = F.col("is_charting_in_snapshot")
    status = F.col("movement_status")
    n = F.col("snapshot_number")
    return fact.groupBy(*TRACK_KEY).agg(
        F.min("first_observed_at").alias("first_observed_at"),
        F.max(F.when(charting, F.col("feed_updated_at"))).alias("last_charting_at"),
        _distinct_count(F.when(charting, n)).alias("appearances"),
        F.min("chart_rank").alias("best_rank"),
        _distinct_count(F.when(status == "dropped", n)).alias("drops"),
        _distinct_count(F.when(status == "re_entry", n)).alias("re_entries"),
        F.max(F.col("is_currently_charting")).alias("currently_charting"),
    )


def debut_and_peak(fact: DataFrame) -> DataFrame:
    """Debut rank, peak rank and the snapshots and days it took to reach the peak."""
    rows = _charting(fact)
    debut = F.min(F.struct("snapshot_number", "chart_rank", "snapshot_date"))
    peak = F.min(F.struct("chart_rank", "snapshot_number", "snapshot_date"))
    agg = rows.groupBy(*TRACK_KEY).agg(debut.alias("d"), peak.alias("p"))
    return agg.select(
        *TRACK_KEY,
        F.col("d.snapshot_number").alias("debut_snapshot"),
        F.col("d.chart_rank").alias("debut_rank"),
        F.col("p.chart_rank").alias("peak_rank"),
        F.col("p.snapshot_number").alias("peak_snapshot"),
        (F.col("p.snapshot_number") - F.col("d.snapshot_number")).alias("snapshots_to_peak"),
        F.datediff("p.snapshot_date", "d.snapshot_date").cast("long").alias("days_to_peak"),
        (F.col("d.snapshot_number") == 1).alias("debut_in_baseline"),
    )


def _charting_snapshots_per_track(fact: DataFrame) -> DataFrame:
    """One row per track and snapshot it charts in: least rank, date, flags."""
    return _charting(fact).groupBy(*TRACK_KEY, "snapshot_number").agg(
        F.min("chart_rank").alias("rank"),
        F.min("snapshot_date").alias("snapshot_date"),
        F.max(F.col("is_latest_snapshot")).alias("is_latest"),
        F.max(F.col("movement_status") == "re_entry").alias("has_re_entry"),
    )


def chart_runs(fact: DataFrame) -> DataFrame:
    """Unbroken runs of consecutive snapshots of each track (gaps and islands)."""
    per = _charting_snapshots_per_track(fact)
    w = Window.partitionBy(*TRACK_KEY).orderBy("snapshot_number")
    islands = per.withColumn("island", F.col("snapshot_number") - F.row_number().over(w))
    runs = islands.groupBy(*TRACK_KEY, "island").agg(
        F.min(F.struct("snapshot_number", "snapshot_date")).alias("s"),
        F.max(F.struct("snapshot_number", "snapshot_date")).alias("e"),
        F.min("rank").alias("best_rank_in_run"),
        F.max("is_latest").alias("is_open"),
    )
    return runs.select(
        *TRACK_KEY,
        F.col("s.snapshot_number").alias("run_start"),
        F.col("e.snapshot_number").alias("run_end"),
        (F.col("e.snapshot_number") - F.col("s.snapshot_number") + 1).alias("run_length"),
        F.col("s.snapshot_date").alias("start_date"),
        F.col("e.snapshot_date").alias("end_date"),
        "best_rank_in_run",
        "is_open",
    )


def re_entry_gaps(fact: DataFrame) -> DataFrame:
    """For every re-entry, how long the track was away and where it came back."""
    per = _charting_snapshots_per_track(fact)
    w = Window.partitionBy(*TRACK_KEY).orderBy("snapshot_number")
    with_prev = (
        per.withColumn("previous_charting_snapshot", F.lag("snapshot_number").over(w))
        .withColumn("previous_date", F.lag("snapshot_date").over(w))
        .withColumn("previous_rank", F.lag("rank").over(w))
    )
    return with_prev.where(F.col("has_re_entry")).select(
        *TRACK_KEY,
        "snapshot_number",
        "previous_charting_snapshot",
        (F.col("snapshot_number") - F.col("previous_charting_snapshot") - 1).alias("gap_snapshots"),
        F.datediff("snapshot_date", "previous_date").cast("long").alias("gap_days"),
        F.col("rank").alias("re_entry_rank"),
        "previous_rank",
    )


def longest_charting_tracks(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k tracks with the most charting snapshots in each chart."""
    per_track = fact.groupBy(*TRACK_KEY).agg(
        _distinct_count(F.when(F.col("is_charting_in_snapshot"), F.col("snapshot_number"))).alias(
            "appearances"
        ),
        F.min("chart_rank").alias("best_rank"),
        F.min("first_observed_at").alias("first_observed_at"),
    )
    ranked = top_k_per_group(
        per_track,
        CHART_KEY,
        [F.col("appearances").desc(), F.col("best_rank").asc(), F.col("track_id").asc()],
        k,
    )
    return ranked.select(
        *CHART_KEY, "position", "track_id", "appearances", "best_rank", "first_observed_at"
    )


def track_timeline(fact: DataFrame, track_id: str) -> DataFrame:
    """Full history of one track in every chart, drops included."""
    return (
        fact.where(F.col("track_id") == F.lit(track_id))
        .select(
            "country",
            "chart_type",
            "snapshot_number",
            "snapshot_date",
            "feed_updated_at",
            "chart_rank",
            "previous_chart_rank",
            "movement_status",
            "best_rank_to_date",
            "chart_appearances_to_date",
        )
        .orderBy("feed_updated_at", "country", "chart_type")
    )


# --- per snapshot ------------------------------------------------------------


def _tracks_per_group(fact: DataFrame, group: str) -> DataFrame:
    """Tracks and best rank per snapshot and ``group`` value, and the snapshot's tracks in all.

    A track listed under several values counts for each, but once in the total.
    The partitioning by chart serves every step.
    """
    rows = _by_chart(_charting(fact).select(*SNAPSHOT_KEY, "snapshot_date", group, "track_id", "chart_rank"))
    listed = rows.groupBy(*SNAPSHOT_KEY, "track_id", group).agg(
        F.min("snapshot_date").alias("snapshot_date"), F.min("chart_rank").alias("rank")
    )
    first = F.row_number().over(Window.partitionBy(*SNAPSHOT_KEY, "track_id").orderBy(group)) == 1
    groups = (
        listed.withColumn("first", first)
        .groupBy(*SNAPSHOT_KEY, group)
        .agg(
            F.min("snapshot_date").alias("snapshot_date"),
            F.count(F.lit(1)).alias("tracks"),
            F.min("rank").alias("best_rank"),
            F.count_if("first").alias("new_tracks"),
        )
    )
    return groups.withColumn("snapshot_tracks", F.sum("new_tracks").over(Window.partitionBy(*SNAPSHOT_KEY)))


def artist_snapshot_presence(fact: DataFrame) -> DataFrame:
    """Tracks, best rank and chart share of each artist in every snapshot."""
    return (
        _tracks_per_group(fact, "artist_id")
        .where(F.col("artist_id").isNotNull())
        .select(
            *SNAPSHOT_KEY,
            "snapshot_date",
            "artist_id",
            "tracks",
            "best_rank",
            (F.col("tracks") / F.col("snapshot_tracks")).alias("share"),
        )
    )


def genre_share_by_snapshot(fact: DataFrame) -> DataFrame:
    """Tracks per primary genre (null genre its own group) and their share, per snapshot."""
    return _tracks_per_group(fact, "primary_genre").select(
        *SNAPSHOT_KEY,
        "snapshot_date",
        "primary_genre",
        "tracks",
        (F.col("tracks") / F.col("snapshot_tracks")).alias("share"),
    )


def artist_concentration(fact: DataFrame) -> DataFrame:
    """How dominated each snapshot is by its single biggest artist."""
    # Most tracks first, then the smallest id: the least (-tracks, id) among known artists.
    lead = F.when(F.col("artist_id").isNotNull(), F.struct((-F.col("tracks")).alias("neg"), "artist_id"))
    snapshots = (
        _tracks_per_group(fact, "artist_id")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.min("snapshot_date").alias("snapshot_date"),
            F.max("snapshot_tracks").alias("charting_tracks"),
            F.count("artist_id").alias("distinct_artists"),
            F.min(lead).alias("top"),
        )
    )
    top_tracks = -F.col("top.neg")
    return snapshots.select(
        *SNAPSHOT_KEY,
        "snapshot_date",
        "charting_tracks",
        "distinct_artists",
        F.col("top.artist_id").alias("top_artist_id"),
        top_tracks.alias("top_artist_tracks"),
        (top_tracks / F.col("charting_tracks")).alias("top_artist_share"),
    )


def biggest_movers(fact: DataFrame, k: int = 5) -> DataFrame:
    """Top k climbers and top k fallers of every snapshot."""
    moves = (
        fact.where(F.col("rank_change") != 0)
        .select(
            *SNAPSHOT_KEY,
            "snapshot_date",
            "track_id",
            "chart_rank",
            "previous_chart_rank",
            "rank_change",
        )
        .dropDuplicates([*SNAPSHOT_KEY, "track_id", "chart_rank", "rank_change"])
        .withColumn("direction", F.when(F.col("rank_change") > 0, "up").otherwise("down"))
    )
    ranked = top_k_per_group(
        moves,
        [*SNAPSHOT_KEY, "direction"],
        [F.abs("rank_change").desc(), F.col("chart_rank").asc(), F.col("track_id").asc_nulls_last()],
        k,
    )
    return ranked.select(
        *SNAPSHOT_KEY,
        "snapshot_date",
        "direction",
        "position",
        "track_id",
        "chart_rank",
        "previous_chart_rank",
        "rank_change",
    )


def rank_change_distribution(fact: DataFrame) -> DataFrame:
    """Histogram of rank changes per chart, with each bucket's share."""
    counts = (
        fact.where(F.col("rank_change").isNotNull())
        .groupBy(*CHART_KEY, "rank_change")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    total = F.sum("events").over(Window.partitionBy(*CHART_KEY))
    return counts.select(*CHART_KEY, "rank_change", "events", (F.col("events") / total).alias("share"))


# --- per chart ---------------------------------------------------------------


def chart_turnover(summary: DataFrame, fact: DataFrame) -> DataFrame:
    """Snapshots, distinct tracks, entries, exits and average churn per chart."""
    entered = F.col("first_observed_count") + F.col("re_entry_count")
    churn = F.when(
        (F.col("snapshot_number") > 1) & (F.col("charting_track_count") > 0),
        entered / F.col("charting_track_count"),
    )
    per_chart = summary.groupBy(*CHART_KEY).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum(entered).cast("long").alias("total_new"),
        F.sum("dropped_count").cast("long").alias("total_dropped"),
        F.avg(churn).alias("avg_churn"),
        F.max(F.when(F.col("is_latest_snapshot"), F.col("snapshot_date"))).alias("latest_snapshot_date"),
    )
    tracks = _charting(fact).groupBy(*CHART_KEY).agg(
        F.count_distinct("track_id").alias("distinct_tracks")
    )
    return per_chart.join(tracks, list(CHART_KEY), "left").select(
        *CHART_KEY,
        "snapshots",
        F.coalesce("distinct_tracks", F.lit(0)).cast("long").alias("distinct_tracks"),
        "total_new",
        "total_dropped",
        "avg_churn",
        "latest_snapshot_date",
    )


def chart_lifecycle_summary(snapshots: DataFrame, tz: str = REPORTING_TZ) -> DataFrame:
    """Collection health of every chart: its span of days, snapshots per week and missed days."""
    days = snapshots.dropna(subset=[*CHART_KEY, "feed_updated_at"]).withColumn(
        "day", local_date("feed_updated_at", tz)
    )
    span = (F.datediff("last_day", "first_day") + 1).cast("long")
    return (
        days.groupBy(*CHART_KEY)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("snapshots"),
            _distinct_count("day").alias("collected_days"),
        )
        .withColumn("span_days", span)
        .withColumn("missed_days", F.col("span_days") - F.col("collected_days"))
        .select(
            *CHART_KEY,
            "first_day",
            "last_day",
            "span_days",
            "snapshots",
            "missed_days",
            (F.col("snapshots") * 7 / F.col("span_days")).alias("snapshots_per_week"),
            (F.col("missed_days") / F.col("span_days")).alias("missed_share"),
        )
    )


# --- per artist --------------------------------------------------------------


def artist_career_stats(fact: DataFrame) -> DataFrame:
    """Whole-history record of every artist across all charts and storefronts.

    Each track's rows are reduced to one first, on the partitioning of the
    fact, so the distinct counts copy tracks and not their daily rows.
    """
    number = F.col("snapshot_number")
    tracks = (
        _charting(fact)
        .where(F.col("artist_id").isNotNull())
        .groupBy(*TRACK_KEY, "artist_id")
        .agg(
            F.min("artist_name").alias("artist_name"),
            _distinct_count(number).alias("appearances"),
            F.min("chart_rank").alias("best_rank"),
            F.collect_set(F.when(F.col("chart_rank") == 1, number)).alias("on_top"),
            F.min("feed_updated_at").alias("first_at"),
            F.max("feed_updated_at").alias("last_at"),
        )
        .select("*", F.posexplode_outer("on_top").alias("nth", "top_snapshot"))
    )
    once = F.coalesce("nth", F.lit(0)) == 0
    top = F.when(F.col("top_snapshot").isNotNull(), F.struct("country", "chart_type", "top_snapshot"))
    return tracks.groupBy("artist_id").agg(
        F.min("artist_name").alias("artist_name"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        F.count_distinct("country", "chart_type").alias("charts_reached"),
        F.count_distinct("country").alias("countries_reached"),
        F.sum(F.when(once, F.col("appearances"))).alias("appearances"),
        F.min("best_rank").alias("best_rank"),
        F.count_distinct(top).alias("number_one_snapshots"),
        F.min("first_at").alias("first_charting_at"),
        F.max("last_at").alias("last_charting_at"),
    )


# --- over the current mart ---------------------------------------------------


def cross_chart_reach(current: DataFrame) -> DataFrame:
    """Charts, storefronts and best current rank of every currently charting track."""
    rows = current.where(F.col("track_id").isNotNull())
    number_one = F.when(F.col("current_rank") == 1, F.struct("country", "chart_type"))
    return rows.groupBy("track_id").agg(
        F.count_distinct("country", "chart_type").alias("charts"),
        F.count_distinct("country").alias("countries"),
        F.min("current_rank").alias("best_current_rank"),
        F.count_distinct(number_one).alias("number_ones"),
    )


def chart_overlap(current: DataFrame) -> DataFrame:
    """Shared and combined current tracks for every pair of storefronts of a chart type.

    Chart pairs come from a self-join of the (small) list of current charts on
    the chart type; shared tracks from an equi-join of memberships on
    (chart type, track), which emits one row per pair of storefronts that
    both list the track, bounded by the number of storefronts.
    """
    members = current.where(F.col("track_id").isNotNull()).select(*CHART_KEY, "track_id").distinct()
    charts = current.select(*CHART_KEY).distinct()
    sizes = members.groupBy(*CHART_KEY).agg(F.count(F.lit(1)).alias("size"))
    a, b = charts.alias("a"), charts.alias("b")
    pairs = a.join(
        b, (F.col("a.chart_type") == F.col("b.chart_type")) & (F.col("a.country") < F.col("b.country"))
    ).select(
        F.col("a.chart_type").alias("chart_type"),
        F.col("a.country").alias("country_a"),
        F.col("b.country").alias("country_b"),
    )
    ma, mb = members.alias("ma"), members.alias("mb")
    shared = (
        ma.join(
            mb,
            (F.col("ma.chart_type") == F.col("mb.chart_type"))
            & (F.col("ma.track_id") == F.col("mb.track_id"))
            & (F.col("ma.country") < F.col("mb.country")),
        )
        .groupBy(
            F.col("ma.chart_type").alias("chart_type"),
            F.col("ma.country").alias("country_a"),
            F.col("mb.country").alias("country_b"),
        )
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    sa = sizes.select(
        F.col("chart_type"), F.col("country").alias("country_a"), F.col("size").alias("size_a")
    )
    sb = sizes.select(
        F.col("chart_type"), F.col("country").alias("country_b"), F.col("size").alias("size_b")
    )
    out = (
        pairs.join(shared, ["chart_type", "country_a", "country_b"], "left")
        .join(sa, ["chart_type", "country_a"], "left")
        .join(sb, ["chart_type", "country_b"], "left")
    )
    shared_n = F.coalesce("shared", F.lit(0)).cast("long")
    combined = (F.coalesce("size_a", F.lit(0)) + F.coalesce("size_b", F.lit(0)) - shared_n).cast("long")
    return out.select(
        "chart_type",
        "country_a",
        "country_b",
        shared_n.alias("shared"),
        combined.alias("combined"),
        F.when(combined > 0, shared_n / combined).otherwise(F.lit(0.0)).alias("jaccard"),
    )


def artist_momentum(current: DataFrame) -> DataFrame:
    """Per chart and artist: current tracks, rising, falling and new counts, best rank."""
    status = F.col("movement_status")
    rows = current.where(F.col("artist_id").isNotNull())
    agg = rows.groupBy(*CHART_KEY, "artist_id").agg(
        _distinct_count("track_id").alias("current_tracks"),
        _distinct_count(F.when(status == "moved_up", F.col("track_id"))).alias("rising"),
        _distinct_count(F.when(status == "moved_down", F.col("track_id"))).alias("falling"),
        _distinct_count(
            F.when(status.isin("first_observed", "re_entry"), F.col("track_id"))
        ).alias("new_entries"),
        # Best rank first; at that rank the smallest known name (nulls sort last).
        F.min(F.struct("current_rank", F.col("artist_name").isNull(), "artist_name")).alias("best"),
    )
    return agg.select(
        *CHART_KEY,
        "artist_id",
        F.col("best.artist_name").alias("artist_name"),
        "current_tracks",
        "rising",
        "falling",
        "new_entries",
        F.col("best.current_rank").alias("best_current_rank"),
    )


def new_release_watch(current: DataFrame, days: int = 30) -> DataFrame:
    """Currently charting tracks released within ``days`` of their chart's latest snapshot."""
    d = F.col("days_since_release")
    return current.where(d.isNotNull() & (d <= days)).select(
        "country",
        "chart_type",
        "snapshot_date",
        "track_id",
        "track_name",
        "artist_name",
        "release_date",
        "days_since_release",
        "current_rank",
        "movement_status",
    )


def at_peak_now(fact: DataFrame) -> DataFrame:
    """Currently charting tracks at their best rank so far, flagging brand-new peaks.

    Rows before a chart's latest snapshot are exactly the rows not flagged
    latest, so the best earlier rank is a per-track window over the fact,
    partitioned as the fact already is.
    """
    earlier_best = F.min(F.when(~F.col("is_latest_snapshot"), F.col("chart_rank"))).over(
        Window.partitionBy(*TRACK_KEY)
    )
    rows = fact.withColumn("earlier_best", earlier_best).where(
        F.col("is_currently_charting") & (F.col("chart_rank") == F.col("best_rank_to_date"))
    )
    return rows.select(
        "country",
        "chart_type",
        "snapshot_date",
        "track_id",
        "track_name",
        F.col("chart_rank").alias("current_rank"),
        "chart_appearances_to_date",
        (F.col("earlier_best").isNull() | (F.col("earlier_best") > F.col("chart_rank"))).alias(
            "is_new_peak"
        ),
    )


# --- over staged entries -----------------------------------------------------


def compare_two_snapshots(
    entries: DataFrame,
    country: str,
    chart_type: str,
    date_a: dt.date | str,
    date_b: dt.date | str,
    tz: str | None = None,
) -> DataFrame:
    """One chart on two reporting days: tracks on both or one, and their rank change.

    Only the chosen chart's entries are compared; each day picks the chart's
    latest snapshot of that local date.
    """
    zone = tz or REPORTING_TZ
    chart = entries.where(
        (F.col("country") == F.lit(country)) & (F.col("chart_type") == F.lit(chart_type))
    ).withColumn("local_day", local_date("feed_updated_at", zone))

    def side(day, label):
        day_rows = chart.where(F.col("local_day") == F.lit(day).cast("date"))
        chosen = day_rows.agg(F.max("feed_updated_at").alias("chosen_ts"))
        picked = day_rows.join(chosen, F.col("feed_updated_at") == F.col("chosen_ts"))
        return (
            picked.where(F.col("track_id").isNotNull())
            .groupBy("track_id")
            .agg(F.min("chart_rank").alias(f"rank_{label}"))
        )

    a, b = side(date_a, "a"), side(date_b, "b")
    both = a.join(b, "track_id", "full_outer")
    ra, rb = F.col("rank_a"), F.col("rank_b")
    return both.select(
        "track_id",
        "rank_a",
        "rank_b",
        (ra - rb).alias("change"),
        F.when(ra.isNotNull() & rb.isNotNull(), "both")
        .when(ra.isNotNull(), "only_a")
        .otherwise("only_b")
        .alias("presence"),
    )
