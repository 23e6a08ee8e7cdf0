"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    position_col: str = "position",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1.

    Spark plans ``row_number() <= k`` over a window as a group-limited sort
    (the window group limit), so each partition keeps only ``k`` rows per
    group before the full window is evaluated.  ``order`` must be a total
    order so that positions are deterministic.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        df.withColumn(position_col, F.row_number().over(w).cast("long"))
        .where(F.col(position_col) <= k)
    )
