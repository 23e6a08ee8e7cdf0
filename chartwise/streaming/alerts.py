"""Movement alerts while charts arrive: new number ones and moves across the top 10.

A chart's newly loaded snapshot is compared with the newest one loaded before.
Late snapshots and later loads of a known feed raise nothing, so an alert that
was raised stays true.  Only each chart's last compared snapshot is kept as
state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.operators import materialize
from chartwise.plans.staging import STAGED_ENTRIES_CTE, stage_entries
from chartwise.schemas import CHART_KEY, RAW_SCHEMA, TRACK_KEY
from chartwise.sources.tables import read_if_written
from chartwise.streaming.common import BATCH_ID, run_available, write_batch

TOP = 10
ALERTS_SCHEMA = (
    "country string, chart_type string, feed_updated_at timestamp, track_id string, alert string,"
    " chart_rank bigint, previous_chart_rank bigint"
)
_SNAPSHOT = [*CHART_KEY, "feed_updated_at"]
_STATE = [*TRACK_KEY, "feed_updated_at", "ingested_at", "chart_rank"]


def compared_ranks(entries: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """The ranks of every snapshot that counts, with the feed times of the ones before and after it.

    ``last`` holds the ranks of each chart's last compared snapshot, which goes
    before all of ``entries``.  A snapshot has the entries of its first load.
    """
    usable = entries.dropna(subset=[*TRACK_KEY, "feed_updated_at", "ingested_at"])
    ranks = (
        usable.groupBy(*TRACK_KEY, "feed_updated_at")
        .agg(F.min(F.struct("ingested_at", "chart_rank")).alias("first"))
        .select(*TRACK_KEY, "feed_updated_at", "first.*", F.lit(False).alias("known"))
    )
    if last is not None:
        ranks = ranks.unionByName(last.select(*_STATE, F.lit(True).alias("known")))
    ranks = materialize(ranks, "arrived-ranks")

    arrival = Window.partitionBy(*CHART_KEY).orderBy(F.col("known").desc(), "ingested_at", "feed_updated_at")
    newest_before = F.max("feed_updated_at").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    newer = F.col("before").isNull() | (F.col("feed_updated_at") > F.col("before"))
    snapshots = (
        ranks.groupBy(*_SNAPSHOT, "known")
        .agg(F.min("ingested_at").alias("ingested_at"))
        .withColumn("before", newest_before)
        .where(newer)
        .withColumn("after", F.lead("feed_updated_at").over(Window.partitionBy(*CHART_KEY).orderBy("feed_updated_at")))
    )
    return ranks.join(snapshots, [*_SNAPSHOT, "known", "ingested_at"])


def alerts_of(ranks: DataFrame, top: int = TOP) -> DataFrame:
    """The alerts that ``compared_ranks`` give; a chart's first snapshot raises none."""
    track = Window.partitionBy(*TRACK_KEY).orderBy("feed_updated_at")
    rank, was = F.col("chart_rank"), F.col("was")
    moves = ranks.withColumn(
        "was", F.when(F.lag("feed_updated_at").over(track) == F.col("before"), F.lag("chart_rank").over(track))
    ).withColumn("stays", F.coalesce(F.lead("feed_updated_at").over(track) == F.col("after"), F.lit(False)))

    def alert(when, name, seen=F.col("feed_updated_at"), now=rank, previous=was):
        return F.when(
            when,
            F.struct(
                seen.alias("seen"), F.lit(name).alias("alert"), now.alias("now"), previous.alias("previous")
            ),
        )

    has_before = F.col("before").isNotNull()
    left = F.col("after").isNotNull() & ~F.col("stays") & (rank <= top)
    raised = F.array(
        alert(has_before & (rank == 1) & F.coalesce(was > 1, F.lit(True)), "number_one"),
        alert(has_before & (rank <= top) & F.coalesce(was > top, F.lit(True)), f"top_{top}_in"),
        alert(has_before & (rank > top) & (was <= top), f"top_{top}_out"),
        alert(left, f"top_{top}_out", F.col("after"), F.lit(None).cast("long"), rank),
    )
    return moves.select(*TRACK_KEY, F.explode(F.array_compact(raised)).alias("a")).select(
        *CHART_KEY,
        F.col("a.seen").alias("feed_updated_at"),
        "track_id",
        "a.alert",
        F.col("a.now").alias("chart_rank"),
        F.col("a.previous").alias("previous_chart_rank"),
    )


def movement_alerts(spark: SparkSession, arriving: str, folder: str) -> DataFrame:
    """Raise the alerts of all raw rows that are new in ``arriving``; returns every alert so far.

    What waits is taken as one micro-batch and judged in the order of
    ingestion, whatever the order of its files.  Each micro-batch writes its
    own part of ``<folder>/alerts`` and of the state, and reads only the state
    of earlier ones: one that is repeated after a stop replaces its alerts.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        last = read_if_written(spark, f"{folder}/last_snapshots")
        if last is not None:
            last = last.where(F.col(BATCH_ID) < batch_id)
            newest = last.agg(F.max(BATCH_ID)).first()[0]
            last = last.where(F.col(BATCH_ID) == newest) if newest is not None else None
        ranks = materialize(compared_ranks(stage_entries(batch), last), "compared-ranks")
        write_batch(alerts_of(ranks), f"{folder}/alerts", batch_id)
        write_batch(ranks.where("after is null").select(*_STATE), f"{folder}/last_snapshots", batch_id)

    stream = spark.readStream.schema(RAW_SCHEMA).parquet(arriving)
    run_available(stream.writeStream.foreachBatch(process), f"{folder}/checkpoint")
    alerts = read_if_written(spark, f"{folder}/alerts")
    return spark.createDataFrame([], ALERTS_SCHEMA) if alerts is None else alerts.drop(BATCH_ID)


# Reference SQL (DuckDB) for the alerts of a whole raw table: both snapshots of a comparison joined track by track.
MOVEMENT_ALERTS_SQL = f"""
with {STAGED_ENTRIES_CTE},
entries as (
    select country, chart_type, track_id, chart_rank, feed_updated_at as seen, ingested_at,
           min(ingested_at) over (partition by country, chart_type, feed_updated_at) as loaded
    from stg
    where country is not null and chart_type is not null and track_id is not null
      and feed_updated_at is not null and ingested_at is not null
),
ranks as (
    select country, chart_type, seen, track_id, min(chart_rank) as rank
    from entries where ingested_at = loaded group by all
),
snapshots as (
    select *, max(seen) over (partition by country, chart_type order by loaded, seen
                              rows between unbounded preceding and 1 preceding) as before
    from (select distinct country, chart_type, seen, loaded from entries)
),
tracks as (
    select s.country, s.chart_type, s.seen, s.before, r.track_id
    from snapshots s join ranks r
      on r.country = s.country and r.chart_type = s.chart_type and r.seen in (s.seen, s.before)
    where s.seen > s.before
    group by all
),
moves as (
    select t.*, n.rank as now, b.rank as was
    from tracks t
    left join ranks n on n.country = t.country and n.chart_type = t.chart_type and n.track_id = t.track_id and n.seen = t.seen
    left join ranks b on b.country = t.country and b.chart_type = t.chart_type and b.track_id = t.track_id and b.seen = t.before
)
select country, chart_type, seen as feed_updated_at, track_id, alert, now as chart_rank, was as previous_chart_rank
from (
    select *, 'number_one' as alert from moves where now = 1 and was is distinct from 1
    union all select *, 'top_10_in' from moves where now <= 10 and coalesce(was, 11) > 10
    union all select *, 'top_10_out' from moves where was <= 10 and coalesce(now, 11) > 10
)
"""
