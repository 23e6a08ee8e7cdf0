"""Bounded selections of a table's largest values, without sorting the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def least_kept(rows: DataFrame, value: Column, most: int):
    """The smallest value so that at most ``most`` rows have it or a larger one; None if there is none.

    Rows of one value are kept or left out together.  Only one count per
    different value is sorted, so values should be whole numbers or rounded.
    """
    counts = rows.groupBy(value.alias("value")).agg(F.count("*").alias("n"))
    running = F.sum("n").over(Window.orderBy(F.desc("value")))
    return counts.select("value", running.alias("n")).filter(F.col("n") <= most).agg(F.min("value")).first()[0]
