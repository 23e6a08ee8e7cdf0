"""Chart movements that late snapshots have rewritten.

A report made when a snapshot was first loaded compared it with the newest
earlier snapshot loaded by then.  Once an older snapshot arrives late, or a
snapshot is loaded again, the same comparison reads differently.  This module
sets both readings side by side.

Feed time orders the snapshots, load time says which of them existed: the
predecessor at loading is the nearest earlier snapshot loaded no later.  It is
found for all snapshots together, on the small snapshot table.  Only snapshots
that something older or equal was loaded after can have changed.  The entries
are shuffled once, by track, and each one counts at its own snapshot and at
those that follow it in either reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.operators import materialize, over_earlier_and_smaller
from chartwise.schemas import CHART_KEY, TRACK_KEY


def _load_order(entries: DataFrame) -> DataFrame:
    """Snapshots numbered from 1 in feed order, with first load and the predecessor known at that time."""
    in_order = Window.partitionBy(*CHART_KEY).orderBy(F.col("feed_updated_at").asc_nulls_first())
    snaps = (
        entries.groupBy(*CHART_KEY, "feed_updated_at")
        .agg(F.min("ingested_at").alias("first_loaded_at"), F.max("ingested_at").alias("last_loaded_at"))
        .withColumn("number", F.row_number().over(in_order).cast("long"))
        .withColumn("loaded_until", F.max("last_loaded_at").over(in_order))
        .withColumn("loaded_us", F.unix_micros("first_loaded_at"))
    )
    snaps = materialize(snaps, "load-order")
    known = over_earlier_and_smaller(snaps, CHART_KEY, "number", "loaded_us", F.max, F.col("number"), F.max)
    return snaps.join(known.withColumnRenamed("found", "previous_then"), [*CHART_KEY, "number"], "left")


def _comparisons(snaps: DataFrame) -> DataFrame:
    """Per snapshot: those that may have changed and read its entries, as themselves or as their predecessor."""
    changed = snaps.where(
        F.col("feed_updated_at").isNotNull() & (F.col("loaded_until") > F.col("first_loaded_at"))
    ).withColumn("previous_now", F.when(F.col("number") > 1, F.col("number") - 1))
    roles = F.array(
        *[
            F.struct(F.col(number).alias("read"), F.lit(role).alias("role"))
            for number, role in (("number", "own"), ("previous_then", "then"), ("previous_now", "now"))
        ]
    )
    reader = F.struct(
        "role.role",
        "number",
        "feed_updated_at",
        "first_loaded_at",
        F.col("previous_then").isNull().alias("first_then"),
    )
    return (
        changed.withColumn("role", F.explode(roles))
        .where("role.read is not null")
        .select(*CHART_KEY, F.col("role.read").alias("read"), reader.alias("reader"))
        .groupBy(*CHART_KEY, F.col("read").alias("number"))
        .agg(F.collect_list("reader").alias("readers"))
    )


def _status(rank: str, previous: str, first: Column, seen_before: Column) -> Column:
    """The movement of a track with its least rank here and in the predecessor, null if in neither."""
    here, there = F.col(rank), F.col(previous)
    return (
        F.when(here.isNull() & there.isNotNull(), "dropped")
        .when(here.isNull(), None)
        .when(first, "baseline")
        .when(there.isNull() & seen_before, "re_entry")
        .when(there.isNull(), "first_observed")
        .when(here < there, "moved_up")
        .when(here > there, "moved_down")
        .otherwise("unchanged")
    )


def restated_events(entries: DataFrame) -> DataFrame:
    """Tracks whose movement at a snapshot differs between its first load and now.

    Takes staged entries; those without an ingestion time are left out.  One
    row per snapshot and track with the movement and previous rank as first
    reported (``_then``) and as they read today (``_now``), null where there is
    no event.  Repeated rows change nothing.
    """
    loaded = entries.where("ingested_at is not null").select(*TRACK_KEY, "feed_updated_at", "chart_rank", "ingested_at")
    snaps = materialize(_load_order(loaded), "snapshot-loads")
    numbers = snaps.select(*CHART_KEY, "feed_updated_at", "number").where("feed_updated_at is not null")
    snapshots = materialize(numbers.join(_comparisons(snaps), [*CHART_KEY, "number"], "left"), "snapshot-readers")

    earlier = Window.partitionBy(*TRACK_KEY).orderBy("number").rangeBetween(Window.unboundedPreceding, -1)
    read = (
        loaded.where("track_id is not null")
        .join(snapshots, [*CHART_KEY, "feed_updated_at"])
        .withColumn("seen_since", F.min("ingested_at").over(earlier))
        .select(*TRACK_KEY, "chart_rank", "ingested_at", "seen_since", F.explode("readers").alias("reader"))
    )
    role = F.col("reader.role")
    in_time = F.col("ingested_at") <= F.col("reader.first_loaded_at")

    def least_rank(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("chart_rank")))

    # Grouping by track and snapshot keeps the partitioning by track.
    compared = read.groupBy(
        *TRACK_KEY, *[F.col(f"reader.{c}").alias(c) for c in ("number", "feed_updated_at", "first_loaded_at", "first_then")]
    ).agg(
        least_rank((role == "own") & in_time).alias("rank_then"),
        least_rank((role == "then") & in_time).alias("previous_rank_then"),
        least_rank(role == "own").alias("rank_now"),
        least_rank(role == "now").alias("previous_rank_now"),
        F.min(F.when(role == "own", F.col("seen_since"))).alias("seen_since"),
    )
    seen_then = F.coalesce(F.col("seen_since") <= F.col("first_loaded_at"), F.lit(False))
    events = compared.select(
        *CHART_KEY,
        "feed_updated_at",
        "track_id",
        "first_loaded_at",
        _status("rank_then", "previous_rank_then", F.col("first_then"), seen_then).alias("status_then"),
        _status("rank_now", "previous_rank_now", F.col("number") == 1, F.col("seen_since").isNotNull()).alias("status_now"),
        "previous_rank_then",
        "previous_rank_now",
    )
    same = F.col("status_then").eqNullSafe(F.col("status_now")) & F.col("previous_rank_then").eqNullSafe(
        F.col("previous_rank_now")
    )
    return events.where(~same)
