"""Every pipeline stage on odd documents: nulls, repeated rows, an extra column, and an empty table."""

import random

import pytest

import corpus_pipeline
from chartwise.operators import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(n, n % 2) for n in range(0, 40)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    passage = " ".join(f"item{n}" for n in range(30))
    spark.createDataFrame([(1, passage), (None, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, passage


@pytest.fixture(scope="module")
def docs(spark, folder):
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(60)) for _ in range(40)]
    # Made-up insult that every second labelled text holds.
    texts = [f"{t} you zorgon" if n % 2 else t for n, t in enumerate(texts)]
    texts += [f"so {folder[1]} it", texts[0], None, "", " \n "]
    rows = [(n, t, "en", f"source_{n % 3}", 1, "x") for n, t in enumerate(texts)]
    rows += [rows[2], (None, "without any id", None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_decide_and_keep_the_columns(spark, folder, docs):
    kept = {}
    rows = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        rows = materialize(stage(spark, rows, folder[0]), f"test-{name}")
        assert rows.columns == docs.columns
        kept[name] = [r.doc_id for r in rows.collect()]
    clean = set(range(0, 40, 2))
    assert set(kept["toxicity"]) == clean | {40, 41, 42, 43, 44, None}
    assert set(kept["near_duplicates"]) == set(kept["toxicity"]) - {41} and kept["near_duplicates"].count(2) == 1
    assert set(kept["decontamination"]) == set(kept["near_duplicates"]) - {40}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_of_nothing(spark, folder, docs, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), folder[0]).count() == 0
