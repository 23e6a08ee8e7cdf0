"""From raw documents to shuffled training shards.

The stages run in order, each on what the one before it kept:

1. toxic documents go;
2. of each group of near duplicates one document stays;
3. documents with benchmark passages go;
4. sources are mixed to target weights, which leaves documents out or repeats them;
5. the rest is shuffled into shards.

A stage takes the session, the documents and the folder of the other tables.
``run`` writes each stage's result to the shared folder before the next one
reads it, so a lost executor never sends the work back further than one stage.
Stages 1 to 4 return the columns of the documents they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from chartwise.llm.jobs import MIXTURE_WEIGHTS, mixture_levels
from chartwise.operators import materialize
from chartwise.session import scratch_path
from chartwise.sources.tables import read_table

TOXIC = 0.3
EPOCHS = 2
ROW = "_row_hash"


def _with_row(docs: DataFrame) -> DataFrame:
    """Name rows by what they hold, which also tells apart rows without a ``doc_id``."""
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the limit by a model learned from all labels.  Texts may be null."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    labelled = toxicity.labelled_documents(docs.select("doc_id", "text"), labels)
    scored = toxicity.score_toxicity(docs, labelled)
    return scored.filter(F.col("score") < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group: the one with the smallest ``doc_id``.

    Repeated rows become one.  Rows without a ``doc_id`` are compared with none but their equals.
    """
    groups = near_duplicates.group_near_duplicates(docs)
    others = groups.filter(~F.col("kept")).select("doc_id").distinct()
    kept = _with_row(docs.join(others, "doc_id", "left_anti"))
    return kept.dropDuplicates(["doc_id", ROW]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    rows = _with_row(docs)
    found = decontamination.find_overlaps(rows, read_table(spark, sf_dir, "benchmark"), key=ROW)
    return rows.join(found.select(ROW).distinct(), ROW, "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture uses them, at most twice.  Documents without words go."""
    rows = _with_row(docs)
    chosen = mixing.mix_sources(rows, mixture_levels(), MIXTURE_WEIGHTS, key=ROW, epochs=EPOCHS)
    copies = chosen.groupBy(ROW).agg(F.max("copies").alias("_copies"))
    repeated = rows.join(copies, ROW).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*docs.columns)


def shuffle_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ``shard`` and ``slot``, as written."""
    return sharding.write_shuffled_shards(docs, scratch_path(spark, "shards"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_to_weights),
    ("shards", shuffle_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the shards."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
