"""Streams, replays and publishing: order of arrival, stops and reruns change no result."""

import json
import shutil

import pytest
from pyspark.sql import functions as F

from chartwise import jobs
from chartwise.plans.models import ChartModels
from chartwise.sources.landing import land_texts
from chartwise.sources.tables import RawTable
from chartwise.streaming.batch_load import stream_batch_load
from chartwise.streaming.feed_ingest import stream_feed_ingest
from tests.test_golden import golden_raw


def feed(spark, stamp, artist="X", country="us"):
    """A made-up feed document with one result, named for the time it was fetched."""
    item = {"id": "1", "name": "Song", "artistName": artist, "artistId": "9", "releaseDate": "2024-01-01"}
    document = {"feed": {"updated": "Fri, 1 Mar 2024 08:00:00 +0000", "country": country, "results": [item]}}
    row = (f"landing/us/songs/chart_songs_us_{stamp}.json", json.dumps(document))
    return spark.createDataFrame([row], "landed_path string, payload string").withColumn("landed_at", F.current_timestamp())


@pytest.mark.parametrize("files_per_trigger", [1, 100])
def test_feed_stream_keeps_the_earliest_file(spark, tmp_path, files_per_trigger):
    feeds = feed(spark, "20240301T120000Z").union(feed(spark, "20240301T100000Z")).union(feed(spark, "20240301T110000Z"))
    # A damaged document, made up for the test.
    feeds = feeds.union(feed(spark, "20240301T090000Z").withColumn("payload", F.lit("<html>")))
    raw = RawTable(spark, None, str(tmp_path / "raw"))
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    land_texts(feeds, "landed_path", "payload", landing)
    for _ in range(2):
        appended = stream_feed_ingest(raw, landing, state, files_per_trigger)
        assert [r.source_file for r in appended.collect()] == ["chart_songs_us_20240301T100000Z.json"]


def batches(spark):
    """Made-up batch files: two of one day, one of the next, one without a country, one blank, one cut off."""
    def line(time, country="us"):
        return json.dumps({"ingested_at": time, "country": country, "chart_type": "songs", "rank": 1, "source_file": time})

    files = {
        "late.jsonl": [line("2024-03-01T12:00:00Z")],
        "early.jsonl": ["", line("2024-03-01T10:00:00Z"), line("2024-03-01T10:00:00Z")],
        "next.jsonl": [line("2024-03-02T12:00:00Z")],
        "nowhere.jsonl": [line("2024-03-02T13:00:00Z", None)],
        "same.jsonl": [line("2024-03-02T13:00:00Z", "gb")],
        "blank.jsonl": [" "],
        "cut.jsonl": [line("2024-03-03T10:00:00Z"), '{"rank'],
    }
    rows = [(name, n, text) for name, lines in files.items() for n, text in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "source_file string, line_number long, line string")


VERDICTS = {
    "late.jsonl": "already_loaded", "early.jsonl": "loaded", "next.jsonl": "loaded", "nowhere.jsonl": "loaded",
    "same.jsonl": "already_loaded", "blank.jsonl": "empty", "cut.jsonl": "malformed",
}


def test_incremental_history_equals_full_build(spark, tmp_path):
    golden_raw(spark).write.parquet(str(tmp_path / "raw_chart_entries.parquet"))
    kept = jobs.incremental_history_refresh(spark, str(tmp_path), arrivals=3)
    full = ChartModels(golden_raw(spark)).fact
    assert sorted(map(str, kept.collect())) == sorted(map(str, full.collect()))


def test_latest_feed_passes_over_rejected_files(spark, tmp_path):
    good = feed(spark, "20240301T100000Z").withColumn("landed_at", F.lit("2024-03-01").cast("timestamp"))
    # A damaged document that lands later, made up for the test.
    bad = feed(spark, "20240302T100000Z").withColumn("payload", F.lit("<html>"))
    good.union(bad).write.parquet(str(tmp_path / "landed_feeds.parquet"))
    rows = jobs.normalize_latest_feed(spark, str(tmp_path)).collect()
    assert [(r["rank"], r.source_file) for r in rows] == [(1, "chart_songs_us_20240301T100000Z.json")]
    with pytest.raises(ValueError, match="no accepted feed"):
        jobs.normalize_latest_feed(spark, str(tmp_path), "other_*.json")
