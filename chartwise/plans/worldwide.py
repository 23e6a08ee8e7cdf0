"""Worldwide charts: the storefront charts of one type merged into one chart a day.

A storefront that was not collected on a day is represented by its last
snapshot for up to a week, so that one missed fetch does not move the world's
positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.config import REPORTING_TZ
from chartwise.operators import materialize
from chartwise.plans.staging import STAGED_ENTRIES_CTE
from chartwise.schemas import CHART_KEY, TRACK_KEY

DAYS_KEPT = 7
_SNAPSHOT = [*CHART_KEY, "snapshot_number"]
_DAY = ["chart_type", "chart_date"]


def snapshots_by_day(snapshots: DataFrame, days_kept: int = DAYS_KEPT) -> DataFrame:
    """Which snapshot stands for each chart on each day that its chart type has.

    ``snapshots`` has one row per snapshot with its ``snapshot_date`` and
    ``lowest`` rank.  A snapshot stands from its own day to the day before the
    chart's next one, ``days_kept`` days at most; of several on a day the last
    one counts.  ``points_from`` is what a first place earns that day.
    """
    dates = snapshots.select("chart_type", F.col("snapshot_date").alias("chart_date")).distinct()
    by_date = Window.partitionBy("chart_type").orderBy("chart_date")
    dates = dates.withColumn("date_before", F.lag("chart_date").over(by_date))

    chart = Window.partitionBy(*CHART_KEY).orderBy("snapshot_number")
    until = F.least(F.date_add("snapshot_date", days_kept - 1), F.date_sub(F.lead("snapshot_date").over(chart), 1))
    standing = (
        snapshots.withColumn("until", until)
        .where(F.col("until") >= F.col("snapshot_date"))
        .select(*_SNAPSHOT, "lowest", F.explode(F.sequence("snapshot_date", "until")).alias("chart_date"))
    )
    first_place = F.max("lowest").over(Window.partitionBy(*_DAY))
    return standing.join(dates, _DAY).select(*_SNAPSHOT, "chart_date", "date_before", first_place.alias("points_from"))


def worldwide_charts(fact: DataFrame) -> DataFrame:
    """Daily positions over all storefronts, with the position on the chart type's day before.

    In every storefront a track earns as many points as there are ranks from
    its own to the lowest one of any storefront that day, so all first places
    are worth the same.  Ties go to the better best rank, then to the track id.
    Repeated rows count once.
    """
    ranks = (
        fact.where("is_charting_in_snapshot")
        .groupBy(*TRACK_KEY, "snapshot_number")
        .agg(
            F.min("chart_rank").alias("rank"),
            F.max("chart_rank").alias("lowest"),
            F.min("snapshot_date").alias("snapshot_date"),
            F.max(F.struct("track_name", "artist_name")).alias("names"),
        )
    )
    ranks = materialize(ranks, "storefront-ranks")
    snapshots = ranks.groupBy(*_SNAPSHOT).agg(F.max("lowest").alias("lowest"), F.min("snapshot_date").alias("snapshot_date"))
    days = materialize(snapshots_by_day(snapshots), "snapshots-by-day")

    # One shuffle by day serves the sums and the positions; a day holds the ranks of all storefronts.
    earned = ranks.drop("lowest", "snapshot_date").join(days, _SNAPSHOT).repartition(*_DAY)
    tracks = earned.groupBy(*_DAY, "track_id").agg(
        F.max("names").alias("names"),
        F.count("*").alias("countries"),
        F.sum(F.col("points_from") + 1 - F.col("rank")).alias("points"),
        F.min("rank").alias("best_rank"),
        F.min("date_before").alias("date_before"),
    )
    order = Window.partitionBy(*_DAY).orderBy(F.col("points").desc(), "best_rank", "track_id")
    placed = tracks.withColumn("world_rank", F.row_number().over(order).cast("long"))

    track = Window.partitionBy("chart_type", "track_id").orderBy("chart_date")
    was_there = F.lag("chart_date").over(track) == F.col("date_before")
    return placed.select(
        *_DAY,
        "track_id",
        "names.track_name",
        "names.artist_name",
        "countries",
        "points",
        "best_rank",
        "world_rank",
        F.when(was_there, F.lag("world_rank").over(track)).alias("previous_world_rank"),
    )


# Reference SQL (DuckDB) without the names, which may come from any storefront.
WORLDWIDE_CHARTS_SQL = f"""
with {STAGED_ENTRIES_CTE},
entries as (
    select country, chart_type, track_id, chart_rank, feed_updated_at as seen,
           timezone('{REPORTING_TZ}', timezone('UTC', feed_updated_at))::DATE as day
    from stg
    where country is not null and chart_type is not null and track_id is not null and feed_updated_at is not null
),
dates as (select distinct chart_type, day as chart_date from entries),
taken as (
    select d.chart_type, d.chart_date, e.country, max(e.seen) as seen
    from dates d join entries e on e.chart_type = d.chart_type and e.day between d.chart_date - 6 and d.chart_date
    group by all
),
shown as (select * from taken join entries using (chart_type, country, seen)),
lowest as (select chart_type, chart_date, max(chart_rank) as lowest from shown group by all),
best as (select chart_type, chart_date, country, track_id, min(chart_rank) as rank from shown group by all),
summed as (
    select chart_type, chart_date, track_id, count(*) as countries,
           sum(lowest + 1 - rank)::BIGINT as points, min(rank) as best_rank
    from best join lowest using (chart_type, chart_date)
    group by all
),
placed as (
    select *, row_number() over (
        partition by chart_type, chart_date order by points desc, best_rank, track_id) as world_rank
    from summed
),
calendar as (
    select *, lag(chart_date) over (partition by chart_type order by chart_date) as date_before from dates
)
select p.chart_type, p.chart_date, p.track_id, p.countries, p.points, p.best_rank, p.world_rank,
       b.world_rank as previous_world_rank
from placed p
join calendar c on c.chart_type = p.chart_type and c.chart_date = p.chart_date
left join placed b on b.chart_type = p.chart_type and b.chart_date = c.date_before and b.track_id = p.track_id
"""
