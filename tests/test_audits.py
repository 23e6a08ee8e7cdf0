"""Audits and reports, each on rows made up for the test and worked out by hand."""

import datetime as dt
import json

import pytest

from chartwise.plans import analytics, pipeline, sketches
from chartwise.plans.models import ChartModels
from chartwise.sources.tables import RawTable
from tests.helpers import chart, raw_rows
from tests.test_golden import golden_raw

MAR = [dt.date(2024, 3, d) for d in range(1, 32)]


@pytest.fixture(scope="module")
def raw(spark):
    """A repeated row, a second spelling on one day, a batch loaded three days late and a missed day."""
    first = chart(1, "AB")
    return raw_rows(
        spark, first + first[:1] + chart(1, "AB", " US ", hour=10) + chart(2, "AB", loaded=5) + chart(4, "A")
    )


@pytest.fixture(scope="module")
def golden(spark):
    models = ChartModels(golden_raw(spark))
    models.materialize_fact()
    return models


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_current_chart_reports(golden):
    current, fact = golden.current, golden.fact
    reach = analytics.cross_chart_reach(current)
    assert rows(reach, "track_id", "charts", "countries", "best_current_rank", "number_ones") == [
        ("B", 1, 1, 2, 0), ("C", 1, 1, 3, 0), ("D", 1, 1, 1, 1),
    ]
    assert rows(analytics.new_release_watch(current), "track_id", "days_since_release") == [("D", 2)]
    assert rows(analytics.at_peak_now(fact), "track_id", "is_new_peak") == [("D", True)]
    momentum = analytics.artist_momentum(current)
    assert rows(momentum, "artist_id", "current_tracks", "rising", "falling", "new_entries", "best_current_rank") == [
        ("id-X", 1, 0, 1, 0, 2), ("id-Y", 1, 0, 1, 0, 3), ("id-Z", 1, 1, 0, 0, 1),
    ]


def test_whole_history_reports(golden):
    fact = golden.fact
    turnover = analytics.chart_turnover(golden.summary, fact).first()
    assert (turnover.snapshots, turnover.distinct_tracks, turnover.total_new, turnover.total_dropped) == (4, 4, 2, 2)
    assert turnover.avg_churn == pytest.approx(2 / 9) and turnover.latest_snapshot_date == MAR[5]
    changes = rows(analytics.rank_change_distribution(fact), "rank_change", "events")
    assert changes == [(-1, 3), (0, 2), (1, 1), (2, 1)]
    line = analytics.track_timeline(fact, "C").collect()
    assert [(r.snapshot_number, r.chart_rank, r.movement_status) for r in line] == [
        (1, 3, "baseline"), (2, None, "dropped"), (3, 2, "re_entry"), (4, 3, "moved_down"),
    ]


def test_approximate_reports_are_exact_on_few_values(golden):
    fact = golden.fact
    assert rows(sketches.rank_change_quantiles(fact), "events", "p25", "p50", "p75") == [(7, -1, 0, 1)]
    assert rows(sketches.approx_distinct_artists(fact), "artists", "tracks") == [(3, 4)]
    assert rows(sketches.approx_chart_reach(fact), "country", "charts", "tracks") == [("us", 1, 4)]


def test_compare_two_snapshots(spark):
    entries = ChartModels(raw_rows(spark, chart(1, "XY") + chart(1, "ABC", hour=12) + chart(6, "DBC"))).entries
    got = analytics.compare_two_snapshots(entries, "us", "songs", MAR[0], MAR[5])
    assert rows(got, "track_id", "rank_a", "rank_b", "change", "presence") == [
        ("A", 1, None, None, "only_a"), ("B", 2, 2, 0, "both"), ("C", 3, 3, 0, "both"), ("D", None, 1, None, "only_b"),
    ]


def test_chart_overlap(spark):
    current = ChartModels(raw_rows(spark, chart(1, "ABC") + chart(1, "BCDE", "gb") + chart(1, "Z", "fr"))).current
    got = {(r.country_a, r.country_b): (r.shared, r.combined) for r in analytics.chart_overlap(current).collect()}
    assert got == {("gb", "us"): (2, 5), ("fr", "gb"): (0, 5), ("fr", "us"): (0, 4)}


# A made-up feed document with one field on each level that no job reads.
FEED = {
    "title": "Top", "country": "us", "updated": "Fri, 1 Mar 2024 08:00:00 +0000", "icon": "i",
    "results": [{"id": "1", "name": "n", "badge": 1, "genres": [{"name": "Pop", "genreId": "2"}]}],
}


def landed(spark, paths):
    documents = [(path, dt.datetime(2024, 3, 1), json.dumps({"feed": FEED})) for path in paths]
    return spark.createDataFrame(documents, "landed_path string, landed_at timestamp, payload string")


def test_refresh_tells_files_of_one_name_apart(spark, tmp_path):
    name = "chart_songs_us_20240301T083000Z.json"
    documents = landed(spark, [f"landing/a/songs/{name}", f"landing/b/songs/{name}"])
    raw = RawTable(spark, None, str(tmp_path / "raw"))
    report = pipeline.refresh_chart_marts(documents, raw, str(tmp_path / "warehouse"))
    # The second holds the same chart and day, so it is not loaded.
    assert rows(report, "landed_path", "loaded", "rows_added") == [
        (f"landing/a/songs/{name}", True, 1), (f"landing/b/songs/{name}", False, 0),
    ]
    assert raw.count() == 1
