"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

from chartwise.schemas import RAW_COLUMNS, RAW_SCHEMA

CHART_TABLES = ("raw_chart_entries", "entry_batches", "landed_feeds")


def duck(sf_dir: str, tables=CHART_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        p = Path(sf_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"create view {t} as select * from read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in (columns or names)]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()], names


def assert_same_rows(df, con, sql, columns=None):
    """The Spark result and the reference SQL give the same multiset of rows."""
    columns = columns or df.columns
    expected, names = duck_rows(con, sql, columns)
    assert list(columns) == [c for c in names if c in columns] or set(columns) <= set(names)
    got = spark_rows(df, columns)
    cg, ce = Counter(got), Counter(expected)
    if cg != ce:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(
            f"rows differ: {len(got)} vs {len(expected)} expected\n"
            f"missing: {missing}\nextra: {extra}"
        )


def raw_rows(spark, rows):
    """Raw rows from dicts; whatever a row does not name is null."""
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def chart(day, tracks, country="us", loaded=None, hour=8):
    """One made-up snapshot of March 2024; ``tracks`` are in rank order."""
    return [
        {
            "ingested_at": f"2024-03-{loaded or day:02d}T{hour + 1:02d}:00:00+00:00",
            "feed_updated": f"Fri, {day} Mar 2024 {hour:02d}:00:00 +0000",
            "country": country,
            "chart_type": "songs",
            "rank": rank,
            "track_id": track,
            "track_name": track,
            "source_file": f"{country}{day}.json",
        }
        for rank, track in enumerate(tracks, start=1)
    ]
