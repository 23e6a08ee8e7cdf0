"""Conversations as paths: one key per conversation that sorts like its sequence of turns.

A turn becomes a 16-byte digest of its role and text, and a conversation the
digests of its turns in a row.  Conversations that start with the same turns
have keys that start with the same bytes, so sorting the keys puts every
prefix tree's members next to each other, in depth-first order.  Texts stay
where they are; only digests and sizes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwise.operators import materialize

#: Bytes of a turn's digest.  At 128 bits, different turns don't meet by chance.
TURN = 16


def turn_digest(role: Column, text: Column) -> Column:
    """Hexadecimal digest of a turn; a null role or text counts as empty."""
    role, text = (F.coalesce(c.cast("string"), F.lit("")) for c in (role, text))
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.substring(F.sha2(whole, 256), 1, 2 * TURN)


def conversation_paths(turns: DataFrame, size: Column) -> DataFrame:
    """``conv_id``, ``path`` and ``sizes`` (``size`` of each turn) of every conversation in ``turns``.

    Turns are ordered by ``turn``, null first; equal numbers by role and digest.
    Rows without a conversation id belong to no conversation and are left out.
    """
    step = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        turn_digest(F.col("role"), F.col("text")).alias("digest"),
        size.cast("long").alias("size"),
    )
    steps = turns.filter("conv_id is not null").select("conv_id", step.alias("step"))
    return (
        steps.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select(
            "conv_id",
            F.unhex(F.array_join(F.transform("steps", lambda s: s["digest"]), "")).alias("path"),
            F.transform("steps", lambda s: s["size"]).alias("sizes"),
        )
    )


def in_shards(paths: DataFrame) -> DataFrame:
    """``paths`` with ``shard``: consecutive ranges of the sorted conversations, written to the shared folder.

    There are as many shards as shuffle partitions.  Equal paths are ordered by
    ``conv_id``, so any number of copies spreads over several shards.
    """
    # The paths are written first, because choosing the ranges reads them once more.
    paths = materialize(paths, "conversation-paths")
    tasks = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = paths.repartitionByRange(tasks, "path", "conv_id")
    return materialize(ranges.withColumn("shard", F.spark_partition_id()), "conversation-shards")
