"""Feed validation, the load guard and its rerun law, on the given tables."""

import pytest
from pyspark.sql import functions as F

from chartwise import jobs
from chartwise.plans import sketches


def test_top_tracks_counts_all(spark):
    """Many tracks that are equally frequent still give k rows."""
    tracks = spark.range(30_000).select(
        F.lit("us").alias("country"), F.lit("songs").alias("chart_type"), F.lit(True).alias("is_charting_in_snapshot"),
        F.format_string("t%05d", "id").alias("track_id"), F.explode(F.array(*map(F.lit, (1, 2, 2)))).alias("snapshot_number"),
    )
    more = tracks.where("track_id = 't00042'").withColumn("chart_type", F.lit("albums"))
    top = [tuple(r) for r in sketches.top_tracks(tracks.union(more), 3).collect()]
    assert top == [(1, "t00042", 4), (2, "t00000", 2), (3, "t00001", 2)]


def test_archive_rerun_adds_nothing(spark, odd_dir, tmp_path):
    first = jobs.archive_feeds(spark, odd_dir, str(tmp_path / "archive")).count()
    assert first > 0
    assert jobs.archive_feeds(spark, odd_dir, str(tmp_path / "archive")).count() == first
