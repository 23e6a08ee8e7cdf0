"""Rules of reading and loading landed files, each on lines made up by the tests."""

import json

import pytest

from chartwise import jobs
from chartwise.functions import parse_feed_time, parse_ingested_at, parse_release_date
from chartwise.sources.tables import RawTable

LINES = "source_file string, line_number long, line string"


def test_times_end_at_the_end(spark):
    texts = spark.createDataFrame(
        [("2024-03-01T08:00:00Z\n", "2024-03-01\n", "Fri, 1 Mar 2024 08:00:00 +0000\n")], "i string, r string, f string"
    )
    row = texts.select(parse_ingested_at("i"), parse_release_date("r"), parse_feed_time("f", strict=False)).first()
    assert tuple(row) == (None, None, None)


def entry(country, day, source="s.jsonl", hour=8):
    stamp = f"2024-03-{day:02d}T{hour:02d}:00:00Z"
    return json.dumps({"country": country, "chart_type": "songs", "rank": 1, "ingested_at": stamp, "source_file": source})


def test_a_second_run_loads_nothing(spark, odd_dir, tmp_path):
    """Each loading job, run twice on one folder, adds its rows once."""

    def rows(job):
        return len(list((tmp_path / job).glob("raw_appended/load=*/**/*.parquet"))), RawTable(
            spark, None, str(tmp_path / job / "raw_appended")
        ).count()

    for job in ("load_entry_batches", "load_latest_batch", "backfill_replay", "stream_batch_load", "stream_feed_ingest"):
        run = getattr(jobs, job)
        first = run(spark, odd_dir, warehouse=str(tmp_path / job)).collect()
        added = rows(job)[1]
        again = run(spark, odd_dir, warehouse=str(tmp_path / job)).collect()
        assert added > 0 and rows(job)[1] == added, job
        if job.startswith("load"):
            assert any(r.loaded for r in first) and not any(r.loaded for r in again)
        else:
            assert sorted(map(str, again)) == sorted(map(str, first)), job
