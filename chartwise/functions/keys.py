"""Surrogate keys: pipe-joined chart, snapshot time and track.

A key is null when any part is null (``concat``, not ``concat_ws``), so rows
with missing parts surface in the not-null checks instead of colliding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_key_time(ts: str | Column) -> Column:
    """An instant written in UTC as 'yyyy-MM-dd HH:mm:ss+00'."""
    return F.concat(F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss"), F.lit("+00"))


def snapshot_key(country="country", chart_type="chart_type", ts="feed_updated_at") -> Column:
    """country|chart_type|time."""
    return F.concat(_col(country), F.lit("|"), _col(chart_type), F.lit("|"), utc_key_time(ts))


def history_key(
    country="country", chart_type="chart_type", ts="feed_updated_at", track_id="track_id"
) -> Column:
    """country|chart_type|time|track_id."""
    return F.concat(snapshot_key(country, chart_type, ts), F.lit("|"), _col(track_id))
