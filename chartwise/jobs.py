"""Runnable jobs: each takes a Spark session and the folder holding the tables.

A job reads ``raw_chart_entries`` (and, for ingestion jobs, ``entry_batches``
or ``landed_feeds``) from the folder, builds what it needs and returns the
result as a DataFrame.  Jobs whose output is a published table write it below
a fresh folder in the session's shared checkpoint location and return the
table as written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise import session as _session
from chartwise.config import REPORTING_TZ
from chartwise.functions import local_date
from chartwise.plans import analytics, audits, forecasts, quality, reports, restatements, sketches, trends, worldwide
from chartwise.plans import track_versions as track_dimension
from chartwise.plans.history import usable_entries
from chartwise.plans.models import ChartModels
from chartwise.sources.tables import publish_table, read_if_written, read_table

RAW = "raw_chart_entries"


def _models(spark: SparkSession, sf_dir: str) -> ChartModels:
    _session.prepare(spark)
    return ChartModels(read_table(spark, sf_dir, RAW))


def _raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    _session.prepare(spark)
    return read_table(spark, sf_dir, RAW)


def _workspace(spark: SparkSession, name: str) -> str:
    return _session.new_workspace(spark, name)


# --- the six models ----------------------------------------------------------


def stage_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged entries, published as the view ``stage_entries``."""
    m = _models(spark, sf_dir)
    m.entries.createOrReplaceTempView("stage_entries")
    return spark.table("stage_entries")


def chart_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _models(spark, sf_dir).snapshots


def rank_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank history, published as the view ``rank_history``."""
    m = _models(spark, sf_dir)
    m.history.createOrReplaceTempView("rank_history")
    return spark.table("rank_history")


def track_chart_history(spark: SparkSession, sf_dir: str, marts: str | None = None) -> DataFrame:
    """The fact, written as a table replaced in full, in the folder ``marts`` if given."""
    m = _models(spark, sf_dir)
    return publish_table(m.fact, f"{marts or _workspace(spark, 'marts')}/track_chart_history")


def current_momentum(spark: SparkSession, sf_dir: str, marts: str | None = None) -> DataFrame:
    """The current-momentum mart, written as a table replaced in full, in the folder ``marts`` if given."""
    m = _models(spark, sf_dir)
    return publish_table(m.current, f"{marts or _workspace(spark, 'marts')}/current_momentum")


def snapshot_summary(spark: SparkSession, sf_dir: str, marts: str | None = None) -> DataFrame:
    """The snapshot summary mart, written as a table replaced in full, in the folder ``marts`` if given."""
    m = _models(spark, sf_dir)
    return publish_table(m.summary, f"{marts or _workspace(spark, 'marts')}/snapshot_summary")


# --- quality -----------------------------------------------------------------


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = _models(spark, sf_dir)
    m.materialize_fact()
    return quality.quality_report(m)


def quality_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    m = _models(spark, sf_dir)
    m.materialize_fact()
    return quality.quality_failures(m)


# --- analytics over the fact -------------------------------------------------


def track_lifetime_stats(spark, sf_dir):
    return analytics.track_lifetime_stats(_models(spark, sf_dir).fact)


def debut_and_peak(spark, sf_dir):
    return analytics.debut_and_peak(_models(spark, sf_dir).fact)


def chart_runs(spark, sf_dir):
    return analytics.chart_runs(_models(spark, sf_dir).fact)


def re_entry_gaps(spark, sf_dir):
    return analytics.re_entry_gaps(_models(spark, sf_dir).fact)


def artist_snapshot_presence(spark, sf_dir):
    return analytics.artist_snapshot_presence(_models(spark, sf_dir).fact)


def artist_career_stats(spark, sf_dir):
    return analytics.artist_career_stats(_models(spark, sf_dir).fact)


def genre_share_by_snapshot(spark, sf_dir):
    return analytics.genre_share_by_snapshot(_models(spark, sf_dir).fact)


def cross_chart_reach(spark, sf_dir):
    return analytics.cross_chart_reach(_models(spark, sf_dir).current)


def chart_overlap(spark, sf_dir):
    return analytics.chart_overlap(_models(spark, sf_dir).current)


def chart_turnover(spark, sf_dir):
    m = _models(spark, sf_dir)
    # The tracks are the same in the entries, so the history is built only once, for the summary.
    charting = usable_entries(m.history_entries).withColumn("is_charting_in_snapshot", F.lit(True))
    return analytics.chart_turnover(m.summary, charting)


def chart_lifecycle_summary(spark, sf_dir):
    return analytics.chart_lifecycle_summary(_models(spark, sf_dir).snapshots)


def artist_concentration(spark, sf_dir):
    return analytics.artist_concentration(_models(spark, sf_dir).fact)


def rank_change_distribution(spark, sf_dir):
    return analytics.rank_change_distribution(_models(spark, sf_dir).fact)


def biggest_movers(spark, sf_dir, k: int = 5):
    return analytics.biggest_movers(_models(spark, sf_dir).fact, k)


def longest_charting_tracks(spark, sf_dir, k: int = 10):
    return analytics.longest_charting_tracks(_models(spark, sf_dir).fact, k)


def new_release_watch(spark, sf_dir, days: int = 30):
    return analytics.new_release_watch(_models(spark, sf_dir).current, days)


def at_peak_now(spark, sf_dir):
    return analytics.at_peak_now(_models(spark, sf_dir).fact)


def artist_momentum(spark, sf_dir):
    return analytics.artist_momentum(_models(spark, sf_dir).current)


def most_charted_track(fact: DataFrame) -> str | None:
    """The track with the most charting rows across all charts (ties: smallest id)."""
    row = (
        fact.where(F.col("is_charting_in_snapshot") & F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("track_id").asc())
        .select("track_id")
        .first()
    )
    return row["track_id"] if row else None


def track_timeline(spark, sf_dir, track_id: str | None = None):
    """One track's full history; by default the most-charted track of the tables."""
    m = _models(spark, sf_dir)
    chosen = track_id if track_id is not None else most_charted_track(m.fact)
    chosen = chosen if chosen is not None else ""
    return analytics.track_timeline(m.fact_of(chosen), chosen)


def compare_two_snapshots(
    spark,
    sf_dir,
    country: str = "us",
    chart_type: str = "most-played-songs",
    date_a: dt.date | str | None = None,
    date_b: dt.date | str | None = None,
):
    """Compare one chart on two days; by default its latest day and a week before."""
    m = _models(spark, sf_dir)
    if date_b is None:
        latest = (
            m.snapshots.where((F.col("country") == country) & (F.col("chart_type") == chart_type))
            .agg(F.max(local_date("feed_updated_at", REPORTING_TZ)).alias("d"))
            .first()["d"]
        )
        date_b = latest or dt.date(1970, 1, 1)
    if date_a is None:
        date_a = (dt.date.fromisoformat(str(date_b)) - dt.timedelta(days=7)).isoformat()
    return analytics.compare_two_snapshots(m.entries, country, chart_type, str(date_a), str(date_b))


# --- trends over longer spans ------------------------------------------------


def worldwide_charts(spark, sf_dir):
    return worldwide.worldwide_charts(_models(spark, sf_dir).fact)


def track_versions(spark, sf_dir, marts: str | None = None):
    """The track dimension, written as a table replaced in full, in the folder ``marts`` if given."""
    versions = track_dimension.track_versions(_models(spark, sf_dir).entries)
    return publish_table(versions, f"{marts or _workspace(spark, 'marts')}/track_versions")


def weekly_charts(spark, sf_dir):
    return trends.weekly_charts(_models(spark, sf_dir).fact)


def artist_rank_trajectory(spark, sf_dir):
    m = _models(spark, sf_dir)
    return trends.artist_rank_trajectory(m.fact, m.snapshots)


def chart_survival_curve(spark, sf_dir):
    return trends.chart_survival_curve(_models(spark, sf_dir).fact)


def storefront_lead_lag(spark, sf_dir):
    return trends.storefront_lead_lag(_models(spark, sf_dir).fact)


# --- sketches ----------------------------------------------------------------


def rank_change_quantiles(spark, sf_dir):
    return sketches.rank_change_quantiles(_models(spark, sf_dir).fact)


def approx_distinct_artists(spark, sf_dir):
    return sketches.approx_distinct_artists(_models(spark, sf_dir).fact)


def approx_chart_reach(spark, sf_dir):
    return sketches.approx_chart_reach(_models(spark, sf_dir).fact)


def approx_top_tracks(spark, sf_dir, k: int = 20):
    return sketches.top_tracks(_models(spark, sf_dir).fact, k)


# --- audits ------------------------------------------------------------------


def country_variants(spark, sf_dir):
    return audits.country_variants(_raw(spark, sf_dir))


def raw_duplicate_rows(spark, sf_dir):
    return audits.raw_duplicate_rows(_raw(spark, sf_dir))


def load_audit(spark, sf_dir):
    return audits.load_audit(_raw(spark, sf_dir))


def release_date_audit(spark, sf_dir):
    return audits.release_date_audit(_raw(spark, sf_dir))


def quarantine_bad_entries(spark, sf_dir):
    """Quarantined rows, written to their own table."""
    m = _models(spark, sf_dir)
    return publish_table(
        audits.quarantine_bad_entries(m.entries), f"{_workspace(spark, 'quarantine')}/bad_entries"
    )


def duplicate_feed_loads(spark, sf_dir):
    return audits.duplicate_feed_loads(_models(spark, sf_dir).entries)


def ingestion_latency(spark, sf_dir):
    return audits.ingestion_latency(_models(spark, sf_dir).entries)


def late_snapshots(spark, sf_dir):
    return audits.late_snapshots(_models(spark, sf_dir).snapshots)


def restated_events(spark, sf_dir):
    """Movements that read differently now than when their snapshot was first loaded."""
    return restatements.restated_events(_models(spark, sf_dir).entries)


def snapshot_gaps(spark, sf_dir):
    return audits.snapshot_gaps(_models(spark, sf_dir).snapshots)


def same_day_snapshots(spark, sf_dir):
    return audits.same_day_snapshots(_models(spark, sf_dir).snapshots)


def snapshot_balance_check(spark, sf_dir):
    m = _models(spark, sf_dir)
    return audits.snapshot_balance_check(m.summary, m.snapshots)


def drop_forecast(spark, sf_dir):
    """Chance of leaving the chart at the next snapshot, with a backtest."""
    return forecasts.drop_forecast(_models(spark, sf_dir).fact)


def rolling_chart_reach(spark, sf_dir, days: int = 30, summaries: str | None = None):
    """Tracks and artists that charted in the last days, from daily summaries kept in ``summaries``."""
    from chartwise.plans import reach

    table = reach.summarise_new_entries(_raw(spark, sf_dir), summaries or f"{_workspace(spark, 'reach')}/chart_days")
    return reach.rolling_chart_reach(table, days)


# --- reports -----------------------------------------------------------------


def top_k_preview(spark, sf_dir, k: int = 5):
    return reports.top_k_preview(_raw(spark, sf_dir), k)


def current_top_n(spark, sf_dir, n: int = 50):
    from chartwise.operators import materialize

    # A global order reads its input twice, first to find the ranges; the mart is built once.
    return reports.current_top_n(materialize(_models(spark, sf_dir).current, "current-momentum"), n)


def snapshot_explorer(
    spark, sf_dir, country: str = "us", chart_type: str = "most-played-songs", selector: str = "Latest"
):
    return reports.snapshot_explorer(_models(spark, sf_dir).fact, country, chart_type, selector)


def movement_trends(spark, sf_dir):
    return reports.movement_trends(_models(spark, sf_dir).summary)


# --- ingestion ---------------------------------------------------------------

LANDED = "landed_feeds"
BATCHES = "entry_batches"


def validate_landed_feeds(spark, sf_dir, strict: bool = False):
    """A verdict per landed document; ``strict`` fails when any is not accepted."""
    from chartwise.sources import feeds

    report = feeds.validate_landed_feeds(read_table(spark, sf_dir, LANDED))
    return feeds.assert_all_accepted(report) if strict else report


def normalize_feed_files(spark, sf_dir):
    """Flatten every accepted document and write one JSON-lines file per document."""
    from chartwise.sources import feeds
    from chartwise.schemas import RAW_SCHEMA

    _session.prepare(spark)
    rows = feeds.flatten_feeds(read_table(spark, sf_dir, LANDED))
    out = f"{_workspace(spark, 'normalized')}/entries"
    feeds.write_jsonl(rows, out)
    return spark.read.schema(RAW_SCHEMA).json(out).drop("document")


def normalize_latest_feed(spark, sf_dir, pattern: str = "chart_*.json"):
    """Flatten only the newest accepted file matching ``pattern``; fails if there is none.

    Newer matching files that were passed over as rejected are listed in the
    ``passed_over`` table beside the rows.
    """
    from chartwise.operators import materialize
    from chartwise.sources import feeds
    from chartwise.schemas import RAW_SCHEMA

    _session.prepare(spark)
    ws = _workspace(spark, "normalized-latest")
    judged = feeds.matching_feeds(read_table(spark, sf_dir, LANDED), pattern)
    newest = materialize(feeds.latest_accepted(judged), "latest-feed")
    chosen = newest.select("landed_at", "landed_path").first()
    if chosen is None:
        raise ValueError(f"no accepted feed matches {pattern!r}")
    newer = F.struct("landed_at", "landed_path") > F.struct(F.lit(chosen["landed_at"]), F.lit(chosen["landed_path"]))
    publish_table(judged.where(newer).select("landed_path", "landed_at", "verdict"), f"{ws}/passed_over")
    feeds.write_jsonl(feeds.flatten_feeds(newest.drop("verdict", "result_count")), f"{ws}/entries", per_document=False)
    return spark.read.schema(RAW_SCHEMA).json(f"{ws}/entries")


def sync_feed_folder(spark, sf_dir, pattern: str = "chart_*.json", warehouse: str | None = None):
    """Lay the landed documents out as files and flatten those that no earlier run on ``warehouse`` has handled."""
    from chartwise.sources import feed_folder
    from chartwise.sources.landing import land_texts

    _session.prepare(spark)
    ws = warehouse or _workspace(spark, "sync-feeds")
    land_texts(read_table(spark, sf_dir, LANDED), "landed_path", "payload", f"{ws}/landing")
    return feed_folder.sync_feed_folder(spark, f"{ws}/landing", f"{ws}/synced", pattern)


def archive_feeds(spark, sf_dir, archive: str | None = None):
    """Append accepted payloads to an archive table keyed by source_file."""
    from chartwise.sources import feeds

    _session.prepare(spark)
    target = archive or f"{_workspace(spark, 'archive')}/feed_archive"
    rows = feeds.archive_rows(read_table(spark, sf_dir, LANDED))
    existing = read_if_written(spark, target)
    if existing is not None:
        rows = rows.join(existing.select("source_file"), "source_file", "left_anti")
    rows.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def feed_schema_drift(spark, sf_dir):
    from chartwise.sources import feeds

    return feeds.feed_schema_drift(read_table(spark, sf_dir, LANDED))


def parse_entry_lines(spark, sf_dir):
    from chartwise.sources import jsonl

    return jsonl.parse_entry_lines(read_table(spark, sf_dir, BATCHES))


def _raw_table(spark, sf_dir, warehouse: str) -> "RawTable":
    from chartwise.sources.tables import RawTable, table_path

    return RawTable(spark, table_path(sf_dir, RAW), f"{warehouse}/raw_appended")


# Loading jobs keep what they appended, and streams and replays their progress,
# in ``warehouse``.  Given the same folder again they go on from there; without
# one, every run starts from the tables alone.


def load_entry_batches(spark, sf_dir, warehouse: str | None = None):
    """Guarded append of every landed batch; returns one report row per file."""
    from chartwise.plans import loading

    _session.prepare(spark)
    raw = _raw_table(spark, sf_dir, warehouse or _workspace(spark, "load"))
    return loading.load_entry_batches(read_table(spark, sf_dir, BATCHES), raw)


def load_latest_batch(spark, sf_dir, warehouse: str | None = None):
    """Guarded append of the newest landed batch alone."""
    from chartwise.plans import loading

    _session.prepare(spark)
    raw = _raw_table(spark, sf_dir, warehouse or _workspace(spark, "load-latest"))
    return loading.load_latest_batch(read_table(spark, sf_dir, BATCHES), raw)


def backfill_replay(spark, sf_dir, warehouse: str | None = None):
    """Replay the landed batches one file at a time; a stopped replay goes on where it stopped."""
    from chartwise.plans import loading

    _session.prepare(spark)
    ws = warehouse or _workspace(spark, "replay")
    lines = read_table(spark, sf_dir, BATCHES)
    return loading.backfill_replay(lines, _raw_table(spark, sf_dir, ws), f"{ws}/replay_progress")


def trace_feeds(spark, sf_dir):
    """Every feed's way through landed documents, batches and raw table."""
    from chartwise.plans import tracing
    from chartwise.sources import feeds, jsonl

    _session.prepare(spark)
    landed = feeds.flatten_feeds(read_table(spark, sf_dir, LANDED))
    batched = jsonl.parse_entry_lines(read_table(spark, sf_dir, BATCHES)).where("valid")
    columns = ["country", "chart_type", "feed_updated", "rank"]
    return tracing.trace_feeds(*(df.select(*columns) for df in (landed, batched, read_table(spark, sf_dir, RAW))))


# --- streams -----------------------------------------------------------------


def stream_feed_ingest(spark, sf_dir, files_per_trigger: int = 1000, warehouse: str | None = None):
    """Land the feed documents as files and ingest them as a stream; returns the appended rows."""
    from chartwise.sources.landing import land_texts
    from chartwise.streaming import feed_ingest

    _session.prepare(spark)
    ws = warehouse or _workspace(spark, "stream-feeds")
    land_texts(read_table(spark, sf_dir, LANDED), "landed_path", "payload", f"{ws}/feeds/landing")
    raw = _raw_table(spark, sf_dir, ws)
    return feed_ingest.stream_feed_ingest(raw, f"{ws}/feeds/landing", f"{ws}/feeds", files_per_trigger)


def stream_batch_load(spark, sf_dir, files_per_trigger: int = 1000, warehouse: str | None = None):
    """Land the JSON-lines batches as files and load them as a stream; returns one report row per file."""
    from chartwise.sources.landing import land_lines
    from chartwise.streaming import batch_load

    _session.prepare(spark)
    ws = warehouse or _workspace(spark, "stream-batches")
    land_lines(read_table(spark, sf_dir, BATCHES), f"{ws}/batches/landing")
    raw = _raw_table(spark, sf_dir, ws)
    return batch_load.stream_batch_load(raw, f"{ws}/batches/landing", f"{ws}/batches", files_per_trigger)


def incremental_history_refresh(spark, sf_dir, arrivals: int = 4, warehouse: str | None = None):
    """Let the raw rows arrive in ``arrivals`` parts by ingestion time and keep the fact current."""
    from chartwise.streaming import history_refresh

    _session.prepare(spark)
    ws = warehouse or _workspace(spark, "stream-history")
    if read_if_written(spark, f"{ws}/history/arriving") is None:
        raw = read_table(spark, sf_dir, RAW)
        raw.repartitionByRange(arrivals, "ingested_at").write.parquet(f"{ws}/history/arriving")
    return history_refresh.incremental_history_refresh(spark, f"{ws}/history/arriving", f"{ws}/history/state")


def movement_alerts(spark, sf_dir, warehouse: str | None = None):
    """Read the raw table as a stream and raise alerts for what is new since the last run on ``warehouse``."""
    from chartwise.sources.tables import table_path
    from chartwise.streaming import alerts

    _session.prepare(spark)
    ws = warehouse or _workspace(spark, "alerts")
    # As a pattern, the path may be one file as well as a folder; a plain path must be a folder for a stream.
    arriving = table_path(sf_dir, f"{{{RAW}}}")
    return alerts.movement_alerts(spark, arriving, f"{ws}/movement_alerts")


# --- end-to-end --------------------------------------------------------------


def build_chart_models(spark, sf_dir, strict: bool = False, warehouse: str | None = None):
    """Rebuild, publish and check all models; ``strict`` fails when a check fails (report written first)."""
    from chartwise.plans import pipeline

    _session.prepare(spark)
    target = warehouse or _workspace(spark, "build")
    return pipeline.build_chart_models(read_table(spark, sf_dir, RAW), target, strict=strict)


def publish_clean_charts(spark, sf_dir, marts: str | None = None):
    """Repair, check and publish every chart to the folder ``marts``; one row per chart says what became of it."""
    from chartwise.plans import publishing
    from chartwise.sources.published import PublishedMarts

    target = PublishedMarts(spark, marts or _workspace(spark, "published"))
    return publishing.publish_clean_charts(_models(spark, sf_dir).entries, target)


def refresh_chart_marts(spark, sf_dir, strict: bool = False, warehouse: str | None = None):
    """Landed feeds to checked marts in ``warehouse``; ``strict`` fails unless new marts are published.

    Loaded rows are kept in ``warehouse`` too, so a later run adds none of them again.
    """
    from chartwise.plans import pipeline
    from chartwise.sources.tables import RawTable, table_path

    _session.prepare(spark)
    target = warehouse or _workspace(spark, "refresh")
    raw = RawTable(spark, table_path(sf_dir, RAW), f"{target}/raw_appended")
    return pipeline.refresh_chart_marts(read_table(spark, sf_dir, LANDED), raw, target, strict=strict)
