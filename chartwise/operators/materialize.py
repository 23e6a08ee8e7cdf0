"""Write an intermediate DataFrame to the shared checkpoint folder and read it back.

This cuts the lineage (a lost executor re-reads a few Parquet files instead of
rescanning the raw table) and gives Catalyst exact file-size statistics for the
result, which its join planning then uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartwise.session import scratch_path


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (a new folder unless ``path`` is given) and return the read-back."""
    spark = df.sparkSession
    target = path or scratch_path(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
