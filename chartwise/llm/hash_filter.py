"""A filter of fixed size for rows whose hash occurs in another table.

It lets every matching row pass, and a few others, so a join must follow.  It
keeps rows that cannot match out of that join's shuffle.  Its size does not
depend on the table's: a larger table only lets more rows pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
PART = 1 << 15


def hash_bitmap(table: DataFrame, column: str) -> np.ndarray:
    """Bitmap of the low bits of a column of 64-bit hashes: ``BITS / 8`` bytes for any table."""
    place = F.col(column).bitwiseAND(F.lit(BITS - 1))
    parts = (
        table.select(F.floor(place / PART).alias("part"), F.pmod(place, F.lit(PART)).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    bitmap = np.zeros(BITS // 8, np.uint8)
    width = PART // 8
    for p in parts.collect():
        bitmap[p["part"] * width : (p["part"] + 1) * width] = np.frombuffer(p["bits"], np.uint8)
    return bitmap


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bitmap holds each of the unsigned 64-bit hashes."""
    bits = hashes & np.uint64(BITS - 1)
    return ((bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def may_occur(table: DataFrame, column: str, tested: Column) -> Column:
    """True where ``tested`` occurs in the table's column, and for a few other hashes."""
    shared = table.sparkSession.sparkContext.broadcast(hash_bitmap(table, column))

    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        return pd.Series(marked(shared.value, hashes.to_numpy(np.int64).view(np.uint64)))

    return test(tested)
