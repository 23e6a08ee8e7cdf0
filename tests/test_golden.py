"""A hand-worked four-snapshot chart that covers all seven movement states.

The chart, tracks and times are made up for the test.  Snapshot 3 follows a
missed day and its local (America/Chicago) date differs from its UTC date.
"""

import datetime as dt

import pytest

from chartwise.plans import analytics
from chartwise.plans.models import ChartModels
from chartwise.schemas import RAW_SCHEMA

TRACKS = {
    "A": ("X", "Pop", "2024-02-01"),
    "B": ("X", "Country", "2023-03-03"),
    "C": ("Y", "Pop", None),
    "D": ("Z", "Rock", "2024-03-04"),
}
SNAPSHOTS = [
    ("Fri, 1 Mar 2024 08:00:00 +0000", "2024-03-01T08:30:00+00:00", "ABC"),
    ("Sat, 02 Mar 2024 08:00:00 +0000", "2024-03-02T08:30:00+00:00", "BAD"),
    ("Tue, 5 Mar 2024 05:30:00 +0000", "2024-03-05T06:00:00Z", "BCD"),
    ("Wed, 6 Mar 2024 08:00:00 +0000", "2024-03-06T08:30:00.5+00:00", "DBC"),
]

# (n, track, rank, previous, change, status, best, appearances, days since release)
EXPECTED_FACT = [
    (1, "A", 1, None, None, "baseline", 1, 1, 29),
    (1, "B", 2, None, None, "baseline", 2, 1, 364),
    (1, "C", 3, None, None, "baseline", 3, 1, None),
    (2, "B", 1, 2, 1, "moved_up", 1, 2, 365),
    (2, "A", 2, 1, -1, "moved_down", 1, 2, 30),
    (2, "D", 3, None, None, "first_observed", 3, 1, None),
    (2, "C", None, 3, None, "dropped", 3, 1, None),
    (3, "B", 1, 1, 0, "unchanged", 1, 3, 367),
    (3, "C", 2, None, None, "re_entry", 2, 2, None),
    (3, "D", 3, 3, 0, "unchanged", 3, 2, 0),
    (3, "A", None, 2, None, "dropped", 1, 2, 32),
    (4, "D", 1, 3, 2, "moved_up", 1, 3, 2),
    (4, "B", 2, 1, -1, "moved_down", 1, 4, 369),
    (4, "C", 3, 2, -1, "moved_down", 2, 3, None),
]

# (n, events, charting, baseline, first, re-entry, up, down, unchanged, dropped,
#  avg abs change, largest up, largest down, avg rank, artists, genres, avg age, <=30, >=365)
EXPECTED_SUMMARY = [
    (1, 3, 3, 3, 0, 0, 0, 0, 0, 0, None, None, None, 2.0, 2, 2, 196.5, 1, 0),
    (2, 4, 3, 0, 1, 0, 1, 1, 0, 1, 1.0, 1, -1, 2.0, 2, 3, 197.5, 1, 1),
    (3, 4, 3, 0, 0, 1, 0, 0, 2, 1, 0.0, 0, 0, 2.0, 3, 3, 183.5, 1, 1),
    (4, 3, 3, 0, 0, 0, 1, 2, 0, 0, 1.33, 2, -1, 2.0, 3, 3, 185.5, 1, 1),
]


def golden_raw(spark):
    rows = []
    for feed, ingested, order in SNAPSHOTS:
        for rank, t in enumerate(order, start=1):
            artist, genre, release = TRACKS[t]
            rows.append(
                (ingested, feed, " us ", "Top Songs", "most-played-songs", rank, t, f"Track {t}",
                 artist, f"id-{artist}", release, "songs", genre, None, None, None, "Explict",
                 f"chart_us_{ingested[:10]}.json")
            )
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture(scope="module")
def models(spark):
    return ChartModels(golden_raw(spark))


def test_golden_fact(models):
    got = sorted(
        (r.snapshot_number, r.track_id, r.chart_rank, r.previous_chart_rank, r.rank_change,
         r.movement_status, r.best_rank_to_date, r.chart_appearances_to_date, r.days_since_release)
        for r in models.fact.collect()
    )
    assert got == sorted(EXPECTED_FACT)


def test_golden_dates_and_selectors(models):
    rows = {(r.snapshot_number, r.track_id): r for r in models.fact.collect()}
    assert rows[(3, "B")].snapshot_date == dt.date(2024, 3, 4)
    assert rows[(3, "B")].snapshot_selector == "Mar 4, 2024"
    assert rows[(4, "D")].snapshot_selector == "Latest"
    assert rows[(1, "A")].chart_history_key == "us|most-played-songs|2024-03-01 08:00:00+00|A"
    assert rows[(2, "C")].movement_label == "Dropped"
    assert rows[(3, "C")].movement_label == "Re-entry"


def test_golden_current(models):
    cur = sorted((r.track_id, r.current_rank, r.is_top_10) for r in models.current.collect())
    assert cur == [("B", 2, True), ("C", 3, True), ("D", 1, True)]


def test_golden_summary(models):
    cols = [
        "snapshot_number", "total_event_count", "charting_track_count", "baseline_count",
        "first_observed_count", "re_entry_count", "moved_up_count", "moved_down_count",
        "unchanged_count", "dropped_count", "average_absolute_rank_change",
        "largest_upward_rank_change", "largest_downward_rank_change", "average_chart_rank",
        "charting_artist_count", "represented_genre_count", "average_days_since_release",
        "tracks_released_last_30_days", "catalog_track_count",
    ]
    got = sorted(tuple(r[c] for c in cols) for r in models.summary.collect())
    assert got == sorted(EXPECTED_SUMMARY)


def test_golden_lifecycle(models):
    row = analytics.chart_lifecycle_summary(models.snapshots).collect()
    assert [tuple(r) for r in row] == [
        ("us", "most-played-songs", dt.date(2024, 3, 1), dt.date(2024, 3, 6), 6, 4, 2, 28 / 6, 2 / 6)
    ]


def test_late_snapshot_renumbers(spark):
    """An older snapshot arriving later is slotted in and later ones renumbered."""
    raw = golden_raw(spark)
    early = raw.where("feed_updated like 'Sat%'").withColumn(
        "feed_updated", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("Thu, 29 Feb 2024 08:00:00 +0000")
    )
    snaps = ChartModels(raw.unionByName(early)).snapshots
    numbers = sorted((r.feed_updated_at.isoformat(), r.snapshot_number) for r in snaps.collect())
    assert [n for _, n in numbers] == [1, 2, 3, 4, 5]
    assert numbers[0][0].startswith("2024-02-29")
