"""Track dimension with history: what was said about a track in each storefront, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.plans.staging import STAGED_ENTRIES_CTE

TRACK = ["country", "track_id"]
DESCRIBED_BY = ["track_name", "artist_id", "artist_name", "primary_genre", "release_date"]


def track_versions(entries: DataFrame) -> DataFrame:
    """One row per track, storefront and unbroken run of times with the same description.

    ``entries`` are staged entries; those without country, track or feed time
    say nothing.  Where charts of one time disagree, the least value counts.
    A value missing at a time is taken from the time before.
    """
    # A storefront's entries of one track are few, so one shuffle by track serves all steps.
    known = entries.dropna(subset=[*TRACK, "feed_updated_at"]).select(*TRACK, "feed_updated_at", *DESCRIBED_BY)
    times = known.repartition(*TRACK).groupBy(*TRACK, "feed_updated_at").agg(*[F.min(c).alias(c) for c in DESCRIBED_BY])

    in_order = Window.partitionBy(*TRACK).orderBy("feed_updated_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = times.select(
        *TRACK, "feed_updated_at", F.struct(*[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in DESCRIBED_BY]).alias("said")
    )
    # The struct itself is never null, so the first time always starts a version.
    starts = filled.withColumn("before", F.lag("said").over(in_order)).where(~F.col("said").eqNullSafe(F.col("before")))
    until = F.lead("feed_updated_at").over(in_order)
    return starts.select(
        *TRACK,
        F.col("feed_updated_at").alias("valid_from"),
        until.alias("valid_to"),
        until.isNull().alias("is_current"),
        "said.*",
    )


# Reference SQL (DuckDB): the last value known is looked up for every time by itself.
_LATEST_KNOWN = ",\n           ".join(
    f"(select arg_max({c}, seen) from times p where p.country = t.country and p.track_id = t.track_id"
    f" and p.seen <= t.seen and p.{c} is not null) as {c}"
    for c in DESCRIBED_BY
)
TRACK_VERSIONS_SQL = f"""
with {STAGED_ENTRIES_CTE},
times as (
    select country, track_id, feed_updated_at as seen, {", ".join(f"min({c}) as {c}" for c in DESCRIBED_BY)}
    from stg where country is not null and track_id is not null and feed_updated_at is not null
    group by all
),
filled as (
    select country, track_id, seen,
           {_LATEST_KNOWN}
    from times t
),
numbered as (
    select *, row_number() over (partition by country, track_id order by seen) as n from filled
),
starts as (
    select a.* from numbered a
    left join numbered b on b.country = a.country and b.track_id = a.track_id and b.n = a.n - 1
    where b.n is null or {" or ".join(f"a.{c} is distinct from b.{c}" for c in DESCRIBED_BY)}
)
select country, track_id, seen as valid_from,
       lead(seen) over (partition by country, track_id order by seen) as valid_to,
       valid_to is null as is_current, {", ".join(DESCRIBED_BY)}
from starts
"""
