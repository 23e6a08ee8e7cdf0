"""Staged entries: raw chart rows cleaned and typed, one row per raw row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.functions import (
    clean_country,
    clean_text,
    fix_advisory,
    parse_feed_time,
    parse_ingested_at,
    parse_release_date,
)

STAGED_VIEW = "stage_entries"


def stage_entries(
    raw: DataFrame,
    loaded_at: dt.datetime | None = None,
    strict_feed_time: bool = True,
) -> DataFrame:
    """Clean and type raw rows; repeated rows stay.

    Names, genre, title, chart type and kind are trimmed of Unicode white
    space; the country is trimmed and lower-cased; ids, URLs and the source
    file pass unchanged.  The rank is taken as is, release dates and ingestion
    times become null when malformed, and a malformed feed time fails the job
    (unless ``strict_feed_time`` is false).  ``loaded_at`` is the run time, one
    value for all rows; by default the query's current timestamp.
    """
    return clean_descriptions(stage_places(raw, loaded_at, strict_feed_time))


def stage_places(
    raw: DataFrame,
    loaded_at: dt.datetime | None = None,
    strict_feed_time: bool = True,
) -> DataFrame:
    """Staged entries whose track descriptions are still as loaded, for ``clean_descriptions`` to finish."""
    load_time = F.lit(loaded_at).cast("timestamp") if loaded_at else F.current_timestamp()
    return raw.select(
        F.col("rank").cast("long").alias("chart_rank"),
        "artist_name",
        "track_name",
        F.col("track_id").cast("string").alias("track_id"),
        F.col("artist_id").cast("string").alias("artist_id"),
        "release_date",
        "primary_genre",
        clean_country("country").alias("country"),
        clean_text("chart_title").alias("chart_title"),
        clean_text("chart_type").alias("chart_type"),
        clean_text("kind").alias("media_kind"),
        F.col("artist_url"),
        F.col("track_url"),
        F.col("artwork_url"),
        fix_advisory("content_advisory_rating").alias("content_advisory_rating"),
        parse_ingested_at("ingested_at").alias("ingested_at"),
        parse_feed_time("feed_updated", strict=strict_feed_time).alias("feed_updated_at"),
        F.col("source_file"),
        load_time.alias("loaded_at"),
    )


def clean_descriptions(entries: DataFrame) -> DataFrame:
    """Clean what only describes a track; a reader that doesn't use a description doesn't pay for it."""
    return entries.withColumns(
        {
            "artist_name": clean_text("artist_name"),
            "track_name": clean_text("track_name"),
            "primary_genre": clean_text("primary_genre"),
            "release_date": parse_release_date("release_date"),
        }
    )


def publish_staged(entries: DataFrame, name: str = STAGED_VIEW) -> DataFrame:
    """Publish the staged entries as a temporary view (a lazy relation)."""
    entries.createOrReplaceTempView(name)
    return entries


# Reference SQL (DuckDB) for the staged entries over a view named
# raw_chart_entries, without the run-time loaded_at column.  Other reference
# queries start from this CTE.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _trim_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{_WS}+|{_WS}+$', '', 'g')"



STAGED_ENTRIES_CTE = f"""
stg as (
    select
        rank::BIGINT as chart_rank,
        {_trim_sql("artist_name")} as artist_name,
        {_trim_sql("track_name")} as track_name,
        track_id,
        artist_id,
        case when regexp_full_match(release_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
             then try_strptime(release_date, '%Y-%m-%d')::DATE end as release_date,
        {_trim_sql("primary_genre")} as primary_genre,
        lower({_trim_sql("country")}) as country,
        {_trim_sql("chart_title")} as chart_title,
        {_trim_sql("chart_type")} as chart_type,
        {_trim_sql("kind")} as media_kind,
        artist_url,
        track_url,
        artwork_url,
        case when content_advisory_rating = 'Explict' then 'Explicit'
             else content_advisory_rating end as content_advisory_rating,
        case when regexp_full_match(ingested_at,
                 '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)')
             then timezone('UTC', try_cast(ingested_at as TIMESTAMPTZ)) end as ingested_at,
        case when feed_updated is null then null
             when regexp_full_match(feed_updated,
                 '[A-Za-z]{{3}}, \\d{{1,2}} [A-Za-z]{{3}} \\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} [+-]\\d{{4}}')
             then timezone('UTC', strptime(substr(feed_updated, 6), '%d %b %Y %H:%M:%S %z'))
             else error('malformed feed_updated value: ' || feed_updated) end as feed_updated_at,
        source_file
    from raw_chart_entries
)"""

STAGED_ENTRIES_SQL = f"with {STAGED_ENTRIES_CTE}\nselect * from stg"
