"""Parsing of the three time formats and local reporting dates.

* release dates are lenient: anything but an exact, real ``YYYY-MM-DD`` day is null;
* ingestion times are ISO 8601 instants with an offset or ``Z``, else null;
* feed times (``Fri, 1 Mar 2024 08:00:00 +0000``) are strict: a value of any
  other form fails the job.

Local dates assume the session time zone is UTC (see ``chartwise.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartwise.config import REPORTING_TZ

# \z and not $, which also matches before a line break at the end.
RELEASE_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"
ISO_INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)\z"
FEED_TIME_SHAPE = r"^[A-Za-z]{3}, \d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} [+-]\d{4}\z"
FEED_TIME_PATTERN = "d MMM yyyy HH:mm:ss Z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_release_date(c: str | Column) -> Column:
    """A real calendar day written exactly as YYYY-MM-DD, else null."""
    s = _col(c)
    return F.when(s.rlike(RELEASE_DATE_SHAPE), s.try_cast("date"))


def parse_ingested_at(c: str | Column) -> Column:
    """The instant of an ISO 8601 date-time with offset or Z, else null."""
    s = _col(c)
    return F.when(s.rlike(ISO_INSTANT_SHAPE), s.try_cast("timestamp"))


def parse_feed_time(c: str | Column, strict: bool = True) -> Column:
    """Instant of a feed header time; malformed non-null values fail the job.

    The weekday is dropped before parsing (it carries no information and the
    parser rejects it); the day has one or two digits and the offset is numeric.
    With ``strict=False`` a malformed value becomes null instead.
    """
    s = _col(c)
    parsed = F.when(
        s.rlike(FEED_TIME_SHAPE),
        F.try_to_timestamp(F.substring(s, 6, 64), F.lit(FEED_TIME_PATTERN)),
    )
    if not strict:
        return parsed
    # The value is parsed once per row; only what gives null is looked at again.
    failed = F.raise_error(F.concat(F.lit("malformed feed_updated value: "), s)).cast("timestamp")
    return F.coalesce(parsed, F.when(s.isNotNull(), failed))


def local_date(ts: str | Column, tz: str = REPORTING_TZ) -> Column:
    """Calendar date of an instant in the reporting zone (daylight saving aware)."""
    return F.to_date(F.from_utc_timestamp(_col(ts), tz))


def ingestion_date(c: str | Column, tz: str = REPORTING_TZ) -> Column:
    """Local date of a raw ISO ingestion time; null when it cannot be parsed."""
    return local_date(parse_ingested_at(c), tz)


def snapshot_selector(snapshot_date: str | Column, is_latest: str | Column) -> Column:
    """'Latest' for a chart's newest snapshot, else a date like 'Mar 4, 2024'."""
    return F.when(_col(is_latest), F.lit("Latest")).otherwise(
        F.date_format(_col(snapshot_date), "MMM d, yyyy")
    )


def days_since_release(release_date: str | Column, snapshot_date: str | Column) -> Column:
    """Whole days from release to snapshot; null if unknown or in the future."""
    rel, day = _col(release_date), _col(snapshot_date)
    return F.when(rel <= day, F.datediff(day, rel)).cast("long")
