"""Column expressions used by the chart models.

Every function here returns a built-in Spark ``Column`` expression, so the work
stays inside the JVM and whole-stage code generation; none is a Python UDF.
"""

from chartwise.functions.genres import primary_genre
from chartwise.functions.keys import history_key, snapshot_key, utc_key_time
from chartwise.functions.labels import movement_label
from chartwise.functions.text import clean_country, clean_text, fix_advisory
from chartwise.functions.times import (
    days_since_release,
    ingestion_date,
    local_date,
    parse_feed_time,
    parse_ingested_at,
    parse_release_date,
    snapshot_selector,
)

__all__ = [
    "clean_country",
    "clean_text",
    "days_since_release",
    "fix_advisory",
    "history_key",
    "ingestion_date",
    "local_date",
    "movement_label",
    "parse_feed_time",
    "parse_ingested_at",
    "parse_release_date",
    "primary_genre",
    "snapshot_key",
    "snapshot_selector",
    "utc_key_time",
]
