"""Syncing a folder of feed files, and reach from stored summaries; the small files are made up by the tests."""

import json
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chartwise import jobs
from chartwise.plans import reach
from chartwise.sources import feed_folder


def test_real_files_at_any_depth(spark, tmp_path):
    inbox, target = tmp_path / "in box" / "us" / "songs", str(tmp_path / "out")
    with pytest.raises(AnalysisException):
        feed_folder.sync_feed_folder(spark, str(tmp_path / "in box"), target)
    inbox.mkdir(parents=True)
    assert feed_folder.sync_feed_folder(spark, str(tmp_path / "in box"), target).count() == 0
    feed = {"feed": {"updated": "x", "results": [{"id": "1"}, {"id": "2"}]}}
    (inbox / "chart_a+b.json").write_text(json.dumps(feed, indent=1))
    (inbox / "chart_empty.json").write_text("")
    (inbox / "notes.txt").write_text("not a feed")

    def synced():
        rows = feed_folder.sync_feed_folder(spark, str(tmp_path / "in box"), target).collect()
        return {r.landed_path.rsplit("/", 1)[1]: (r.verdict, r.rows_written) for r in rows}

    first = {"chart_a+b.json": ("accepted", 2), "chart_empty.json": ("not_json", 0)}
    assert synced() == first
    (inbox / "chart_c.json").write_text(json.dumps(feed))
    assert synced() == first | {"chart_c.json": ("accepted", 2)}
    rows = feed_folder.written_entries(spark, target).collect()
    assert sorted((r.track_id, r.chart_type) for r in rows) == [("1", "songs"), ("1", "songs"), ("2", "songs"), ("2", "songs")]


def test_reach_is_close_and_grows_by_new_entries(spark, sf_small, tmp_path):
    raw = spark.read.parquet(f"{sf_small}/raw_chart_entries.parquet")
    reach.summarise_new_entries(raw.where("ingested_at < '2025-11-01'"), str(tmp_path))
    table = reach.summarise_new_entries(raw, str(tmp_path))
    assert table.where("run = 1").agg(F.min("ingested_until")).first()[0].isoformat() >= "2025-10-30"
    got = {(r.chart_type, r.snapshot_date): r for r in reach.rolling_chart_reach(table).collect()}
    days = defaultdict(lambda: (set(), set(), set()))
    for r in jobs.track_chart_history(spark, sf_small).where("is_charting_in_snapshot").collect():
        for found, value in zip(days[r.chart_type, r.snapshot_date], (r.country, r.track_id, r.artist_id)):
            found.add(value)
    assert set(got) == set(days)
    for (chart, day), row in got.items():
        window = [days[chart, d] for d in (day - timedelta(days=n) for n in range(30)) if (chart, d) in days]
        countries, tracks, artists = (len(set().union(*found) - {None}) for found in zip(*window))
        assert row.countries == countries
        assert row.tracks == pytest.approx(tracks, rel=0.05, abs=1)
        assert row.artists == pytest.approx(artists, rel=0.05, abs=1)
