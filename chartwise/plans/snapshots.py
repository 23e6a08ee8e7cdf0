"""Chart snapshots: one row per chart and feed time, numbered in time order.

The snapshot table is small next to the entries (one row per chart per
collected feed), so it is aggregated with map-side partial aggregation and
numbered with a window per chart.  The *dimension* variant carries what the
rank history needs from the neighbouring snapshots; it is written to the shared
checkpoint folder and then joined to the entry scan.  Spark knows the written
table's size and broadcasts it only below its own threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.operators import materialize
from chartwise.plans.staging import STAGED_ENTRIES_CTE
from chartwise.schemas import CHART_KEY, SNAPSHOT_COLUMNS

SNAPSHOT_VIEW = "chart_snapshots"

# Columns of the snapshot dimension beyond the public snapshot columns.
DIMENSION_EXTRAS = (
    "next_feed_updated_at",
    "next_ingested_at",
    "latest_history_number",
)


def _valid_entry() -> F.Column:
    """An entry the rank history keeps: its chart, time and track are known."""
    return (
        F.col("country").isNotNull()
        & F.col("chart_type").isNotNull()
        & F.col("feed_updated_at").isNotNull()
        & F.col("track_id").isNotNull()
    )


def snapshot_dimension(entries: DataFrame) -> DataFrame:
    """Snapshots plus neighbour times and the chart's last history number.

    ``latest_history_number`` is the highest snapshot number at which the
    chart has rank-history events: the last snapshot with a usable entry, or
    the one after it (where all its tracks drop out), whichever exists.
    """
    per_snapshot = entries.groupBy(*CHART_KEY, "feed_updated_at").agg(
        F.max("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("chart_size"),
        F.count(F.when(_valid_entry(), F.lit(1))).alias("usable_entries"),
    )
    ordered = Window.partitionBy(*CHART_KEY).orderBy(F.col("feed_updated_at").asc_nulls_first())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = (
        per_snapshot.withColumn("snapshot_number", F.row_number().over(ordered).cast("long"))
        .withColumn("previous_feed_updated_at", F.lag("feed_updated_at").over(ordered))
        .withColumn("next_feed_updated_at", F.lead("feed_updated_at").over(ordered))
        .withColumn("next_ingested_at", F.lead("ingested_at").over(ordered))
        .withColumn(
            "last_usable_number",
            F.max(F.when(F.col("usable_entries") > 0, F.col("snapshot_number"))).over(whole),
        )
        .withColumn("chart_snapshot_count", F.count(F.lit(1)).over(whole).cast("long"))
    )
    return numbered.select(
        *SNAPSHOT_COLUMNS,
        "next_feed_updated_at",
        "next_ingested_at",
        F.least(F.col("last_usable_number") + 1, F.col("chart_snapshot_count")).alias(
            "latest_history_number"
        ),
    )


def materialized_dimension(entries: DataFrame) -> DataFrame:
    """The snapshot dimension written to the checkpoint folder, so its size is known to the planner."""
    return materialize(snapshot_dimension(entries), "snapshot-dimension")


def chart_snapshots(entries_or_dimension: DataFrame) -> DataFrame:
    """Each chart's snapshots in feed-time order (the public 7 columns).

    Accepts staged entries, or an already built snapshot dimension.
    """
    df = entries_or_dimension
    if "latest_history_number" not in df.columns:
        df = snapshot_dimension(df)
    return df.select(*SNAPSHOT_COLUMNS)


# Reference SQL (DuckDB): snapshots grouped and numbered per chart.
CHART_SNAPSHOTS_CTE = """
snaps as (
    select
        country,
        chart_type,
        feed_updated_at,
        max(ingested_at) as ingested_at,
        count(*)::BIGINT as chart_size,
        row_number() over (partition by country, chart_type
                           order by feed_updated_at asc nulls first)::BIGINT as snapshot_number,
        lag(feed_updated_at) over (partition by country, chart_type
                                   order by feed_updated_at asc nulls first) as previous_feed_updated_at
    from stg
    group by country, chart_type, feed_updated_at
)"""

CHART_SNAPSHOTS_SQL = f"with {STAGED_ENTRIES_CTE},\n{CHART_SNAPSHOTS_CTE}\nselect * from snaps"
