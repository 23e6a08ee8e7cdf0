"""The corpus operators applied to the tables of a folder.

Each job takes a Spark session and the folder that holds ``documents`` (and
``benchmark``, ``labels`` or ``pages`` where needed), runs one operator over the
whole table with production parameters, and returns one row per document or
page unless its description says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm import (
    decontamination,
    hidden_markov,
    main_text,
    mixing,
    near_duplicates,
    outliers,
    repeats,
    sharding,
    token_counts,
    toxicity,
)
from chartwise.session import scratch_path
from chartwise.sources.tables import read_table

#: Share of training tokens by kind of source, by language, and by source within them.
#: Sources and languages not named here have weight 1 of their level's unit.
DOMAIN_WEIGHTS = {"web": 0.55, "reference": 0.25, "forum": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def source_domain(source: Column) -> Column:
    """The kind of a numbered source: 0 to 9 web, 10 to 14 reference, all others forum."""
    number = F.regexp_extract(source, r"(\d{1,9})$", 1)
    number = F.when(number != "", number.cast("long"))
    return F.when(number < 10, "web").when(number < 15, "reference").otherwise("forum")


def mixture_levels() -> dict[str, Column]:
    return {"domain": source_domain(F.col("source")), "language": F.col("lang"), "origin": F.col("source")}


MIXTURE_WEIGHTS = (DOMAIN_WEIGHTS, LANGUAGE_WEIGHTS, {})


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards and describe what was written."""
    docs = read_table(spark, sf_dir, "documents")
    written = sharding.write_shuffled_shards(docs, scratch_path(spark, "shards"))
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return written.select(
        "doc_id",
        (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of a training mixture with target weights, and how often each is used."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing.mix_sources(docs, mixture_levels(), MIXTURE_WEIGHTS)


def quality_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    docs = read_table(spark, sf_dir, "documents")
    columns = ["doc_id", *outliers.BASE, "base_failed", "kept", "distance"]
    return outliers.quality_verdicts(docs).select(*columns)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token context.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(read_table(spark, sf_dir, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, sf_dir, "pages"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items: one row per such document."""
    found = decontamination.find_overlaps(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.count("*").alias("n_overlaps"),
        F.max("n_words").alias("longest_overlap"),
        F.max(F.col("n_equal") / F.col("n_words")).alias("equal_share"),
    )


def fold(key: str, folds: int) -> Column:
    """A fixed fold of a row: the CRC-32 of its key as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three of four folds of the labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").filter(fold("doc_id", 4) != 2)
    return toxicity.score_toxicity(docs, toxicity.labelled_documents(docs, labels)).select(
        "doc_id",
        F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to."""
    groups = near_duplicates.group_near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", "n_shingles", F.col("component").alias("component_id"), "kept")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing strings of 400 bytes that occur elsewhere leaves of every document."""
    cut = repeats.remove_repeats(read_table(spark, sf_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a language model learned from six of seven folds."""
    held_out = fold("doc_id", 7) == 2
    docs = read_table(spark, sf_dir, "documents")
    scored = hidden_markov.score_texts(docs, F.coalesce(~held_out, F.lit(True)))
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *columns)
