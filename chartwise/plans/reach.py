"""How many tracks and artists charted worldwide in the last days, from stored daily summaries.

A summary holds, for one chart and day, mergeable sketches of its tracks and
artists.  Sketches of the same rows merge to the same sketch, so a run may
summarise rows again without harm: it reads the entries from the last ingestion
time on and adds their summaries to the table.  Windows are answered from the
summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.config import REPORTING_TZ
from chartwise.functions import local_date
from chartwise.plans.staging import stage_entries
from chartwise.schemas import CHART_KEY
from chartwise.sources.tables import read_if_written

#: Sketch size: 2 ** 14 cells estimate a count within 0.8 % (one standard error).
CELLS = 14
RUN = "run"


def chart_day_summaries(entries: DataFrame, tz: str = REPORTING_TZ) -> DataFrame:
    """One row per chart and reporting day of staged entries, with sketches of its tracks and artists."""
    usable = entries.dropna(subset=[*CHART_KEY, "feed_updated_at", "track_id"])
    return usable.groupBy(*CHART_KEY, local_date("feed_updated_at", tz).alias("snapshot_date")).agg(
        F.hll_sketch_agg("track_id", CELLS).alias("tracks"),
        F.hll_sketch_agg("artist_id", CELLS).alias("artists"),
        F.max("ingested_at").alias("ingested_until"),
    )


def summarise_new_entries(raw: DataFrame, summaries: str, tz: str = REPORTING_TZ) -> DataFrame:
    """Add summaries of the raw rows ingested since the last run to the table ``summaries``, and return it."""
    spark: SparkSession = raw.sparkSession
    written, run = read_if_written(spark, summaries), 0
    if written is not None:
        last = written.agg(F.max("ingested_until").alias("until"), F.max(RUN).alias("run")).first()
        run = (last["run"] if last["run"] is not None else -1) + 1
        if last["until"] is not None:
            # The text of the day is compared, which lets the Parquet reader skip what is older.
            since = F.date_format(F.lit(last["until"]) - F.expr("interval 1 day"), "yyyy-MM-dd")
            raw = raw.where(F.col("ingested_at") >= since)
    chart_day_summaries(stage_entries(raw), tz).write.mode("overwrite").parquet(f"{summaries}/{RUN}={run}")
    return spark.read.parquet(summaries)


def rolling_chart_reach(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Per chart type and day: countries, and about how many tracks and artists, of the last ``days`` dates."""
    daily = summaries.groupBy("chart_type", "snapshot_date").agg(
        F.hll_union_agg("tracks").alias("tracks"),
        F.hll_union_agg("artists").alias("artists"),
        F.collect_set("country").alias("countries"),
    )
    # Every day counts in the windows of the dates after it that the chart type has.
    reached = daily.withColumn(
        "snapshot_date", F.explode(F.sequence("snapshot_date", F.date_add("snapshot_date", days - 1)))
    ).join(daily.select("chart_type", "snapshot_date"), ["chart_type", "snapshot_date"], "left_semi")
    return reached.groupBy("chart_type", "snapshot_date").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("countries")))).cast("long").alias("countries"),
        F.hll_sketch_estimate(F.hll_union_agg("tracks")).alias("tracks"),
        F.hll_sketch_estimate(F.hll_union_agg("artists")).alias("artists"),
    )
