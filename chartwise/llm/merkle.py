"""Merkle manifest of a dataset: an append log of tree nodes, proofs and their check.

Every record is a leaf.  The leaves of a group, in key order, form a tree in
which eight consecutive nodes have one parent, and the roots of all groups form
a last tree in the same way.  A changed, missing or added record changes the
dataset's root, and a record can be checked against that root with its proof
alone: the nodes beside its path.

The log holds a tree's nodes in postorder, the order in which they are
complete.  Aligned blocks of leaves are built independently, because a node's
place in the log follows from its level and number: as many leaves and parents
are complete before it as its last leaf's number tells.  Proofs are cut from
the log through the same formula, one block at a time, so neither step gathers
more than a block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.operators import materialize

FANOUT = 8
#: Levels that one block builds: it starts with at most ``FANOUT ** BLOCK_LEVELS`` nodes.
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS

LOG_SCHEMA = "tree string, n_leaves long, position long, level int, at long, digest string"
SIDES = "array<struct<left: string, right: string>>"
RUN_SCHEMA = f"tree string, run long, digests array<string>, above {SIDES}, top long"


@dataclass(frozen=True)
class Manifest:
    """``log``: all nodes; ``leaves``: tree, at, leaf and record per record; ``roots``: one row per tree."""

    log: DataFrame
    leaves: DataFrame
    roots: DataFrame


def record_digest(*fields: str) -> Column:
    """SHA-256 of a record: each field as its byte count, a colon and its text, or ``-`` if null."""
    texts = [F.col(f"`{f}`").cast("string") for f in fields]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def height(n_leaves: int) -> int:
    """Levels above the leaves; a lone leaf is its own root."""
    levels = 0
    while FANOUT**levels < n_leaves:
        levels += 1
    return levels


def position(n_leaves: int, level: int, at: int) -> int:
    """The place in the log of node ``at`` of a level: it completes right after its last leaf."""
    last = min((at + 1) * FANOUT**level, n_leaves) - 1
    done, parents = last, last // FANOUT
    while parents:
        done += parents
        parents //= FANOUT
    return done + level


def complete_nodes(digests: Sequence[str], first: int, count: int, levels: int) -> Iterator[tuple[int, int, str]]:
    """(level, number, digest) of the nodes over consecutive ones of a level, as they complete.

    ``first`` is the number of the first given node, a multiple of the block
    size; ``count`` is how many nodes the whole level has.
    """
    runs: list[list[str]] = [[] for _ in range(levels)]
    for at, digest in enumerate(digests, first):
        yield 0, at, digest
        for up in range(levels):
            runs[up].append(digest)
            if (at + 1) % FANOUT ** (up + 1) and at + 1 < count:
                break
            digest = sha256("".join(runs[up]).encode()).hexdigest()
            runs[up] = []
            yield up + 1, at // FANOUT ** (up + 1), digest


def _append_block(nodes: pd.DataFrame) -> pd.DataFrame:
    """Log rows of the nodes above one block of a level, and of the block's own nodes if they are leaves."""
    nodes = nodes.sort_values("at")
    tree, n, level = nodes["tree"].iloc[0], int(nodes["n_leaves"].iloc[0]), int(nodes["level"].iloc[0])
    count = -(-n // FANOUT**level)
    levels = min(BLOCK_LEVELS, height(n) - level)
    rows = [
        (tree, n, position(n, level + up, at), level + up, at, digest)
        for up, at, digest in complete_nodes(nodes["digest"].tolist(), int(nodes["at"].iloc[0]), count, levels)
        if up or not level
    ]
    return pd.DataFrame(rows, columns=["tree", "n_leaves", "position", "level", "at", "digest"])


def _cut_proofs(level: int):
    """A function from one block of the log to the nodes beside the path of each of its runs."""

    def cut(nodes: pd.DataFrame) -> pd.DataFrame:
        tree, n = nodes["tree"].iloc[0], int(nodes["n_leaves"].iloc[0])
        log = dict(zip(nodes["position"].tolist(), nodes["digest"].tolist()))
        top = min(BLOCK_LEVELS, height(n) - level)

        def run(up: int, number: int) -> list[str]:
            end = min((number + 1) * FANOUT, -(-n // FANOUT ** (level + up)))
            return [log[position(n, level + up, at)] for at in range(number * FANOUT, end)]

        beside: dict[tuple[int, int], tuple[str, str]] = {}

        def sides(up: int, at: int) -> tuple[str, str]:
            if (up, at) not in beside:
                digests, place = run(up, at // FANOUT), at % FANOUT
                beside[up, at] = "".join(digests[:place]), "".join(digests[place + 1 :])
            return beside[up, at]

        lowest = nodes.loc[nodes["level"] == level, "at"]
        rows = []
        for number in range(int(lowest.min()) // FANOUT, int(lowest.max()) // FANOUT + 1):
            above = [sides(up, number // FANOUT ** (up - 1)) for up in range(1, top)]
            rows.append((tree, number, run(0, number), above, number // FANOUT ** (BLOCK_LEVELS - 1)))
        return pd.DataFrame(rows, columns=["tree", "run", "digests", "above", "top"])

    return cut


def number_rows(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``at``, each row's number within its group from 0, and ``n_leaves``, the group's row count.

    Rows are range-partitioned, so a group may spread over any number of tasks;
    only the counts per task and group meet.
    """
    by = [F.col(c).asc_nulls_first() for c in (group, *order)]
    # One partition per task even for little data, as the session is set up for it.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.repartitionByRange(tasks, *by).sortWithinPartitions(*by)
    placed = materialize(
        spread.select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_place")),
        "numbered",
    )
    whole = Window.partitionBy(group)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(group, "_task").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    starts = counts.select(
        group,
        "_task",
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("n_leaves"),
    )
    numbered = placed.join(materialize(starts, "numbered-starts"), [group, "_task"])
    return numbered.withColumn("at", F.col("_place") + F.col("_shift")).drop("_task", "_place", "_shift")


def _grow(leaves: DataFrame) -> DataFrame:
    """The log of the trees over numbered leaves (tree, n_leaves, at, digest)."""
    largest = leaves.agg(F.max("n_leaves")).first()[0] or 0
    nodes, level, parts = leaves.withColumn("level", F.lit(0)), 0, []
    while True:
        block = F.floor(F.col("at") / BLOCK)
        grown = nodes.groupBy("tree", block.alias("block")).applyInPandas(_append_block, LOG_SCHEMA)
        parts.append(materialize(grown, "merkle-log"))
        level += BLOCK_LEVELS
        if FANOUT**level >= largest:
            break
        nodes = parts[-1].filter((F.col("level") == level) & (F.col("n_leaves") > FANOUT**level))
    log = parts[0]
    for part in parts[1:]:
        log = log.unionByName(part)
    return log


def build_manifest(
    records: DataFrame, leaf: Column, group: str = "lang", key: str = "doc_id", keep: Sequence[str] = ("doc_id",)
) -> Manifest:
    """The manifest of ``records``: one tree per value of ``group``, leaves in the order of ``key``.

    ``leaf`` is the digest of a record, see ``record_digest``.  Of the other
    columns, ``keep`` stay with the leaf as the struct ``record``, whatever
    their names.  Null groups form a tree of their own, before all others;
    null keys come first, and records of equal keys are ordered by their
    digests.  An empty table has no nodes and no roots.
    """
    # Groups become text that sorts like the group, nulls first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = records.select(
        tree.alias("tree"),
        F.col(f"`{key}`").alias("key"),
        leaf.alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("record"),
    )
    leaves = number_rows(leaves, "tree", ["key", "digest"]).drop("key")
    log = _grow(leaves.select("tree", "n_leaves", "at", "digest"))
    tops = log.groupBy("tree").agg(F.max("level").alias("level"))
    roots = log.join(tops, ["tree", "level"]).select("tree", F.col("digest").alias("subroot"))
    return Manifest(log, leaves, materialize(roots, "merkle-roots"))


def _proofs(log: DataFrame, leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, at, ...) with ``proof``: the nodes left and right of the path at each level."""
    largest = log.agg(F.max("n_leaves")).first()[0] or 0
    above: DataFrame | None = None
    for level in reversed(range(0, max(height(largest), 1), BLOCK_LEVELS)):
        inside = log.filter(F.col("level").between(level, level + BLOCK_LEVELS - 1) & (F.col("n_leaves") > FANOUT**level))
        width = F.pow(F.lit(float(FANOUT)), level + BLOCK_LEVELS - F.col("level"))
        runs = inside.groupBy("tree", F.floor(F.col("at") / width).alias("block")).applyInPandas(
            _cut_proofs(level), RUN_SCHEMA
        )
        if above is not None:
            upper = above.select("tree", F.col("at").alias("top"), F.col("proof").alias("upper"))
            runs = runs.join(upper, ["tree", "top"], "left")
            runs = runs.withColumn("above", F.concat("above", F.coalesce("upper", F.array().cast(SIDES)))).drop("upper")
        nodes = leaves if not level else log.filter(F.col("level") == level).select("tree", "at")
        place = F.pmod("at", F.lit(FANOUT)).cast("int")
        beside = F.struct(
            F.array_join(F.slice("digests", F.lit(1), place), "").alias("left"),
            F.array_join(F.slice("digests", place + 2, F.lit(FANOUT)), "").alias("right"),
        )
        proof = F.concat(F.array(beside), "above")
        above = (
            nodes.withColumn("run", F.floor(F.col("at") / FANOUT))
            .join(materialize(runs.drop("top"), "merkle-runs"), ["tree", "run"], "left")
            .withColumn("proof", F.coalesce(proof, F.array().cast(SIDES)))
            .drop("run", "digests", "above")
        )
    return above


def dataset_root(manifest: Manifest) -> tuple[str | None, DataFrame]:
    """The root over all trees, null for an empty table, and each tree's proof below it."""
    tops = number_rows(manifest.roots.select("tree", F.col("subroot").alias("digest"), F.lit("").alias("all")), "all", ["tree"])
    leaves = tops.select(F.col("all").alias("tree"), "n_leaves", "at", "digest", F.col("tree").alias("of"))
    log = _grow(leaves.drop("of"))
    top = log.orderBy(F.desc("position")).first()
    proofs = _proofs(log, leaves.select("tree", "at", "of", F.col("digest").alias("subroot")))
    proofs = proofs.select(F.col("of").alias("tree"), "subroot", F.col("proof").alias("last"))
    return top and top["digest"], materialize(proofs, "merkle-tops")


def prove_records(manifest: Manifest) -> DataFrame:
    """One row per record: ``record``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    A proof lists, from the leaf's level to the last below the root, the
    digests left and right of the record's path, each side as one text.
    """
    root, tops = dataset_root(manifest)
    proved = _proofs(manifest.log, manifest.leaves.select("tree", "at", "record", F.col("digest").alias("leaf")))
    return proved.join(tops, "tree").select(
        "record", "leaf", "subroot", F.lit(root).alias("root"), F.concat("proof", "last").alias("proof")
    )


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
