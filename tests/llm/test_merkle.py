"""The dataset manifest against trees built one node after the other, on rows made up by the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from chartwise.llm import merkle

SCHEMA = "doc_id long, lang string, text string, tree string, at int, digest string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    fields = (row.doc_id, row.lang, row.text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 8])) for i in range(0, len(below), 8)])
    return levels


def proof_of(levels, at):
    proof = []
    for nodes in levels[:-1]:
        start = at // 8 * 8
        proof.append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + 8])))
        at //= 8
    return proof


def expected(rows):
    """(leaf, subroot, root, proof) of every row."""
    groups = sorted({r.lang for r in rows}, key=lambda g: (g is not None, (g or "").encode()))

    def key(r):
        return r.doc_id is not None, r.doc_id or 0, leaf_of(r)

    trees = [levels_of([leaf_of(r) for r in sorted((r for r in rows if r.lang == g), key=key)]) for g in groups]
    top = levels_of([t[-1][0] for t in trees])
    for number, tree in enumerate(trees):
        for at, leaf in enumerate(tree[0]):
            yield leaf, tree[-1][0], top[-1][0], tuple(proof_of(tree, at) + proof_of(top, number))


@pytest.fixture(scope="module")
def docs(spark):
    # Over 512 leaves in one group, so that it needs several blocks; groups of 1, 8 and 9.
    rows = [(i, "en", f"text {i}", "t", 0, "d") for i in range(1100)]
    rows += [(i, f"g{n}", "x" * i, None, None, None) for n in range(8) for i in range(n + 2)]
    rows += [(None, None, None, None, None, None), (5, "", "", "t", 1, "d"), (7, "Ü", "Ünï\n" * 5000, "t", 1, "d")]
    rows += [(3, "en", "text 3", "t", 0, "d"), (3, "en", "other text 3", "t", 0, "d")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def manifest(docs):
    return merkle.build_manifest(docs, merkle.record_digest("doc_id", "lang", "text"), keep=["doc_id", "at"])


def test_every_record_has_the_proof_of_the_plain_tree(docs, manifest):
    proved = merkle.prove_records(manifest).withColumn("folded", merkle.fold_proof(F.col("leaf"), F.col("proof")))
    rows = proved.collect()
    got = [(r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in rows]
    assert sorted(got) == sorted(expected(docs.collect()))
    assert all(r.folded == r.root for r in rows)


def test_log_is_in_the_order_of_completion(docs, manifest):
    log = manifest.log.filter("tree = '=en'").orderBy("position").collect()
    assert [r.position for r in log] == list(range(len(log)))
    open_runs, stack = {}, []
    for row in log:
        if row.level:
            children = open_runs.pop(row.level - 1)
            assert row.digest == digest("".join(children))
        open_runs.setdefault(row.level, []).append(row.digest)
        stack.append(row.level)
    assert stack.count(0) == docs.filter("lang = 'en'").count()


def test_altered_record_is_found(docs, manifest):
    row = merkle.prove_records(manifest).filter("record.doc_id = 900").first()
    node = digest("3:9002:en8:Text 900")
    for left, right in row.proof:
        node = digest(left + node + right)
    assert node != row.root


def test_small_and_empty_tables(docs):
    leaf = merkle.record_digest("doc_id", "lang", "text")
    one = merkle.prove_records(merkle.build_manifest(docs.filter("lang = ''"), leaf)).collect()
    assert [(r.leaf, r.subroot, r.proof) for r in one] == [(one[0].root, one[0].root, [])]
    assert merkle.prove_records(merkle.build_manifest(docs.limit(0), leaf)).count() == 0
