"""Restated movements and overtaken snapshots, on charts made up by the tests and on generated ones."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from chartwise import jobs
from chartwise.plans import restatements
from chartwise.operators import over_earlier_and_smaller
from pyspark.sql import functions as F

ENTRY = "country string, chart_type string, track_id string, feed_updated_at timestamp, chart_rank long, ingested_at timestamp"


def day(number, hour=0):
    return dt.datetime(2024, 5, number, hour)


def entries(spark, loads):
    """``loads``: (feed day, load day, tracks in rank order)."""
    rows = [
        ("us", "songs", track, feed and day(feed), rank, day(loaded, 12))
        for feed, loaded, tracks in loads
        for rank, track in enumerate(tracks, 1)
    ]
    return spark.createDataFrame(rows, ENTRY)


def restated(spark, loads):
    columns = ("track_id", "status_then", "status_now", "previous_rank_then", "previous_rank_now")
    found = restatements.restated_events(entries(spark, loads)).collect()
    return sorted((r.feed_updated_at.day, *(r[c] for c in columns)) for r in found)


def test_snapshots_in_order_restate_nothing(spark):
    loads = [(1, 1, "ab"), (2, 2, "ba"), (3, 3, "c")]
    assert restated(spark, loads) == []
    assert restated(spark, loads + loads) == []


def test_two_late_snapshots(spark):
    # Day 2 arrives after day 3, and day 1 after both.
    loads = [(3, 3, "ab"), (2, 4, "bc"), (4, 5, "ab"), (1, 6, "a")]
    assert restated(spark, loads) == [
        (2, "a", None, "dropped", None, 1),
        (2, "b", "baseline", "first_observed", None, None),
        (2, "c", "baseline", "first_observed", None, None),
        (3, "a", "baseline", "re_entry", None, None),
        (3, "b", "baseline", "moved_down", None, 1),
        (3, "c", None, "dropped", None, 2),
    ]


def events_at(rows, feed):
    """Least-rank event per track of one snapshot of a chart, from the chart's (track, feed, rank) rows."""
    times = sorted({f for _, f, _ in rows}, key=lambda f: (f is not None, f or day(1)))
    before = times[times.index(feed) - 1] if times.index(feed) else None
    here, there, seen = defaultdict(list), defaultdict(list), set()
    for track, at, rank in rows:
        if track is None or at is None:
            continue
        if at == feed:
            here[track].append(rank)
        if at == before:
            there[track].append(rank)
        if at < feed:
            seen.add(track)
    events = {t: ("dropped", min(r)) for t, r in there.items() if t not in here}
    for track, ranks in here.items():
        rank, previous = min(ranks), min(there[track]) if track in there else None
        if times[0] == feed:
            status = "baseline"
        elif previous is None:
            status = "re_entry" if track in seen else "first_observed"
        else:
            status = "moved_up" if rank < previous else "moved_down" if rank > previous else "unchanged"
        events[track] = (status, previous)
    return events


def test_equals_the_history_of_each_load_time(spark, odd_dir):
    charts = defaultdict(list)
    for r in jobs.stage_entries(spark, odd_dir).where("ingested_at is not null").collect():
        if r.country is not None and r.chart_type is not None:
            charts[r.country, r.chart_type].append((r.track_id, r.feed_updated_at, r.chart_rank, r.ingested_at))
    expected = set()
    for chart, rows in charts.items():
        for feed in {r[1] for r in rows} - {None}:
            loaded = min(r[3] for r in rows if r[1] == feed)
            then = events_at([r[:3] for r in rows if r[3] <= loaded], feed)
            now = events_at([r[:3] for r in rows], feed)
            for track in then.keys() | now.keys():
                a, b = then.get(track, (None, None)), now.get(track, (None, None))
                if a != b:
                    expected.add((*chart, feed, track, loaded, a[0], b[0], a[1], b[1]))
    assert expected
    got = [tuple(r) for r in jobs.restated_events(spark, odd_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


@pytest.mark.parametrize("or_equal", [True, False])
def test_earlier_and_smaller_rows(spark, or_equal):
    rng = random.Random(8)
    rows = [("a", n, rng.randrange(20)) for n in range(90)] + [("b", 0, 1), ("c", 5, 1), ("c", 2, 1)]
    table = spark.createDataFrame(rows, "g string, n long, v long")
    got = over_earlier_and_smaller(table, ["g"], "n", "v", F.max, F.col("n"), F.max, or_equal).collect()
    expected = {}
    for g, n, v in rows:
        below = [m for h, m, w in rows if h == g and m < n and (w < v or or_equal and w == v)]
        if below:
            expected[g, n] = max(below)
    assert {(r.g, r.n): r.found for r in got} == expected
