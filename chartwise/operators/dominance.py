"""Aggregates over the rows that come earlier in one order and are smaller in another.

A window frame follows one order only.  Here the rows of a group, numbered in
the first order, are compared block by block: at every binary level of the
number, the right half of a block asks its left half, and one window in the
second order answers.  Any two rows meet at exactly one level, so a group of k
rows costs k log k, spread over many small windows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def over_earlier_and_smaller(
    rows: DataFrame,
    group: Sequence[str],
    number: str,
    value: str,
    answer: Callable[[Column], Column],
    measure: Column,
    combine: Callable[[str], Column],
    or_equal: bool = True,
) -> DataFrame:
    """``group``, ``number`` and ``found`` of every row that has such rows.

    ``answer`` aggregates ``measure`` over the rows of the group with a lower
    ``number`` and a smaller (``or_equal``: or equal) ``value``, and ``combine``
    merges the answers of all levels: for a count these are ``F.count`` and
    ``F.sum``, for a maximum ``F.max`` twice.  ``number`` is a non-negative
    whole number, unique in its group, and ``value`` a whole number.
    """
    bits = F.length(F.bin(F.max(number).over(Window.partitionBy(*group))))
    numbered = rows.select(*group, number, value, measure.alias("_measure"), bits.alias("_bits"))
    halves = numbered.select("*", F.explode(F.sequence(F.lit(0), F.col("_bits") - 1)).alias("_level")).select("*", F.floor(F.col(number) / F.pow(F.lit(2.0), F.col("_level"))).alias("_half"))
    asks = F.col("_half") % 2 == 1
    below = (
        Window.partitionBy(*group, "_level", F.floor(F.col("_half") / 2))
        .orderBy(value)
        .rangeBetween(Window.unboundedPreceding, 0 if or_equal else -1)
    )
    answered = halves.withColumn("_found", answer(F.when(~asks, F.col("_measure"))).over(below)).where(asks)
    return answered.groupBy(*group, number).agg(combine("_found").alias("found")).where("found is not null")
