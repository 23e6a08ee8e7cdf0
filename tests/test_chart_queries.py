"""Analytics, trends and reports over the hand-worked chart, with rows worked out by hand."""

import datetime as dt

import pytest

from chartwise.plans import analytics, reports, trends
from chartwise.plans.models import ChartModels
from tests.test_golden import golden_raw

MAR_1, MAR_2, MAR_4, MAR_6 = (dt.date(2024, 3, d) for d in (1, 2, 4, 6))


@pytest.fixture(scope="module")
def models(spark):
    m = ChartModels(golden_raw(spark))
    m.materialize_fact()
    return m


def rows(df, *columns):
    def key(row):
        return [(v is None, v) for v in row]

    return sorted((tuple(r) for r in df.select(*columns).collect()), key=key)


def test_weekly_charts(models):
    got = rows(
        trends.weekly_charts(models.fact),
        "week_start", "weekly_rank", "track_id", "snapshots", "points", "best_rank",
        "previous_weekly_rank", "peak_weekly_rank", "weeks_on_chart",
    )
    first, second = dt.date(2024, 2, 26), MAR_4
    assert got == [
        (first, 1, "A", 2, 5, 1, None, 1, 1),
        (first, 2, "B", 2, 5, 1, None, 2, 1),
        (first, 3, "C", 1, 1, 3, None, 3, 1),
        (first, 4, "D", 1, 1, 3, None, 4, 1),
        (second, 1, "B", 2, 5, 1, 2, 1, 2),
        (second, 2, "D", 2, 4, 1, 4, 2, 2),
        (second, 3, "C", 2, 3, 2, 3, 3, 2),
    ]


def test_artist_rank_trajectory_shows_absences(models):
    line = trends.artist_rank_trajectory(models.fact, models.snapshots)
    assert rows(line, "artist_id", "snapshot_number", "best_rank", "artist_name") == [
        ("id-X", 1, 1, "X"), ("id-X", 2, 1, "X"), ("id-X", 3, 1, "X"), ("id-X", 4, 2, "X"),
        ("id-Y", 1, 3, "Y"), ("id-Y", 2, None, "Y"), ("id-Y", 3, 2, "Y"), ("id-Y", 4, 3, "Y"),
        ("id-Z", 2, 3, "Z"), ("id-Z", 3, 3, "Z"), ("id-Z", 4, 1, "Z"),
    ]
    assert {r.snapshot_date for r in line.collect()} == {MAR_1, MAR_2, MAR_4, MAR_6}


def test_chart_survival_curve(spark):
    # P debuts in 2 and returns in 4, Q debuts in 3, R starts the chart and drops out in 5.
    events = [
        ("P", 2, "first_observed", True), ("P", 3, "dropped", False), ("P", 4, "re_entry", True),
        ("Q", 3, "first_observed", True), ("Q", 3, "first_observed", True), ("R", 1, "baseline", True),
        ("R", 5, "dropped", False),
    ]
    fact = spark.createDataFrame(
        [("us", "songs", *e) for e in events],
        "country string, chart_type string, track_id string, snapshot_number long, movement_status string,"
        " is_charting_in_snapshot boolean",
    )
    assert rows(trends.chart_survival_curve(fact), "age", "at_risk", "charting", "share") == [
        (0, 2, 2, 1.0), (1, 2, 0, 0.0), (2, 2, 1, 0.5), (3, 1, 0, 0.0),
    ]


def test_storefront_lead_lag(spark):
    entries = [("us", "P", MAR_1), ("gb", "P", MAR_4), ("us", "Q", MAR_4), ("gb", "Q", MAR_2), ("us", "R", MAR_1)]
    fact = spark.createDataFrame(
        [("songs", "first_observed", *e) for e in [*entries, entries[0]]],
        "chart_type string, movement_status string, country string, track_id string, snapshot_date date",
    )
    assert [tuple(r) for r in trends.storefront_lead_lag(fact).collect()] == [("songs", "gb", "us", 2, 1, 1, 0, -0.5)]


def test_track_measures(models):
    fact = models.fact
    stats = rows(
        analytics.track_lifetime_stats(fact),
        "track_id", "appearances", "best_rank", "drops", "re_entries", "currently_charting",
    )
    assert stats == [("A", 2, 1, 1, 0, False), ("B", 4, 1, 0, 0, True), ("C", 3, 2, 1, 1, True), ("D", 3, 1, 0, 0, True)]
    assert rows(analytics.debut_and_peak(fact), "track_id", "debut_rank", "peak_rank", "snapshots_to_peak", "days_to_peak") == [
        ("A", 1, 1, 0, 0), ("B", 2, 1, 1, 1), ("C", 3, 2, 2, 3), ("D", 3, 1, 2, 4),
    ]
    assert rows(analytics.chart_runs(fact), "track_id", "run_start", "run_end", "is_open") == [
        ("A", 1, 2, False), ("B", 1, 4, True), ("C", 1, 1, False), ("C", 3, 4, True), ("D", 2, 4, True),
    ]
    gaps = rows(analytics.re_entry_gaps(fact), "track_id", "snapshot_number", "gap_snapshots", "gap_days", "previous_rank")
    assert gaps == [("C", 3, 1, 3, 3)]
    assert rows(analytics.longest_charting_tracks(fact, 2), "position", "track_id", "appearances") == [(1, "B", 4), (2, "D", 3)]


def test_artist_and_genre_measures(models):
    fact = models.fact
    presence = analytics.artist_snapshot_presence(fact).where("snapshot_number = 1")
    assert rows(presence, "artist_id", "tracks", "best_rank", "share") == [("id-X", 2, 1, 2 / 3), ("id-Y", 1, 3, 1 / 3)]
    genres = analytics.genre_share_by_snapshot(fact).where("snapshot_number = 4")
    assert rows(genres, "primary_genre", "tracks") == [("Country", 1), ("Pop", 1), ("Rock", 1)]
    lead = rows(analytics.artist_concentration(fact), "snapshot_number", "distinct_artists", "top_artist_id", "top_artist_tracks")
    assert lead == [(1, 2, "id-X", 2), (2, 2, "id-X", 2), (3, 3, "id-X", 1), (4, 3, "id-X", 1)]
    career = rows(
        analytics.artist_career_stats(fact), "artist_id", "distinct_tracks", "appearances", "best_rank", "number_one_snapshots"
    )
    assert career == [("id-X", 2, 6, 1, 3), ("id-Y", 1, 3, 2, 0), ("id-Z", 1, 3, 1, 1)]


def test_biggest_movers(models):
    movers = rows(analytics.biggest_movers(models.fact, 1), "snapshot_number", "direction", "track_id", "rank_change")
    assert movers == [(2, "down", "A", -1), (2, "up", "B", 1), (4, "down", "B", -1), (4, "up", "D", 2)]


def test_reports(spark, models):
    preview = reports.top_k_preview(golden_raw(spark), 1)
    assert [r[0] for r in rows(preview, "preview")] == [
        "1. X - Track A (Pop)", "1. X - Track B (Country)", "1. X - Track B (Country)", "1. Z - Track D (Rock)",
    ]
    assert [r.track_id for r in reports.current_top_n(models.current, 2).collect()] == ["D", "B"]
    page = reports.snapshot_explorer(models.fact, selector="Mar 4, 2024").collect()
    assert [(r.track_id, r.movement_label) for r in page] == [
        ("B", "Unchanged"), ("C", "Re-entry"), ("D", "Unchanged"), ("A", "Dropped"),
    ]
    series = reports.movement_trends(models.summary).collect()
    assert [(r.snapshot_number, r.first_observed_count, r.dropped_count) for r in series] == [
        (1, 0, 0), (2, 1, 1), (3, 0, 1), (4, 0, 0),
    ]
