"""Column functions on small made-up rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from chartwise.functions import (
    clean_country,
    clean_text,
    fix_advisory,
    local_date,
    parse_feed_time,
    parse_ingested_at,
    parse_release_date,
    primary_genre,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


def test_clean_text_unicode(spark):
    assert _one(spark, clean_text, "\t  Song　 ") == "Song"
    assert _one(spark, clean_text, "  ") == ""
    assert _one(spark, clean_text, None) is None
    assert _one(spark, clean_text, "a  b") == "a  b"
    assert _one(spark, clean_country, " US ") == "us"


def test_fix_advisory(spark):
    assert _one(spark, fix_advisory, "Explict") == "Explicit"
    assert _one(spark, fix_advisory, "explict") == "explict"
    assert _one(spark, fix_advisory, None) is None


def test_release_dates(spark):
    assert _one(spark, parse_release_date, "2024-02-29") == dt.date(2024, 2, 29)
    for bad in ("2024-02-30", "2024", "2024-3-5", "2024-03-05T07:00:00Z", None):
        assert _one(spark, parse_release_date, bad) is None


def test_ingested_at(spark):
    assert _one(spark, parse_ingested_at, "2024-03-01T08:30:00.123456+00:00") == dt.datetime(
        2024, 3, 1, 8, 30, 0, 123456
    )
    assert _one(spark, parse_ingested_at, "2024-03-01T08:30:00Z") == dt.datetime(2024, 3, 1, 8, 30)
    assert _one(spark, parse_ingested_at, "2024-03-01T08:30:00") is None
    assert _one(spark, parse_ingested_at, "garbage") is None


def test_feed_time(spark):
    assert _one(spark, parse_feed_time, "Fri, 1 Mar 2024 08:00:00 +0000") == dt.datetime(2024, 3, 1, 8)
    assert _one(spark, parse_feed_time, "Sat, 02 Mar 2024 08:00:00 -0300") == dt.datetime(2024, 3, 2, 11)
    assert _one(spark, parse_feed_time, None) is None


def test_feed_time_malformed_fails(spark):
    import pytest

    with pytest.raises(Exception, match="malformed feed_updated"):
        _one(spark, parse_feed_time, "2024-03-01 08:00")


def test_local_dates_across_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for ts, day in [
        ("2024-03-10T05:59:59Z", dt.date(2024, 3, 9)),
        ("2024-03-11T04:59:59Z", dt.date(2024, 3, 10)),
        ("2024-03-11T05:00:00Z", dt.date(2024, 3, 11)),
    ]:
        assert _one(spark, lambda c: local_date(parse_ingested_at(c)), ts) == day


def test_primary_genre(spark):
    schema = "g array<struct<name:string>>"
    cases = [
        ([("Music",), ("Pop",)], "Pop"),
        ([("Music",)], "Music"),
        ([], None),
        (None, None),
        ([(None,), ("Pop",)], None),
    ]
    for genres, expected in cases:
        df = spark.createDataFrame([(genres,)], schema)
        assert df.select(primary_genre("g").alias("o")).first()["o"] == expected
