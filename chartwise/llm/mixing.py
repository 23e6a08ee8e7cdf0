"""Mix sources to target weights by hierarchical budgets.

The levels (say domain, language, source) form a tree.  A token budget enters
at the root and is split at every node in proportion to the children's weights.
A child can take at most what its subtree holds times the number of epochs
allowed.  What it cannot take goes to its siblings, again by weight; only when
all siblings are full does the rest stay with the parent's own siblings.

Each leaf then turns its budget into whole epochs plus the first part of one
more epoch.  An epoch is the leaf's documents in a seeded order of its own.

The order within an epoch is split into cells by hash, so that the running
token count of a leaf that holds a third of all documents is not computed in
one task: cells are summed first, and only the order within a cell needs a
window over documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.llm.words import words
from chartwise.operators import materialize

CELLS = 4096
NONE = "(none)"


def count_tokens(text: Column) -> Column:
    """Words of a text; 0 for a null text."""
    return F.size(words(text)).cast("long")


def _share(nodes: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, within ``capacity``.

    In order of capacity per weight, the children that cannot use their share
    come first.  They take what they hold, and the others split the remainder.
    """
    inside = Window.partitionBy(*parent, "budget")
    ordered = inside.orderBy("_fill", name)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    onward = ordered.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onward)
    return (
        nodes.filter("weight > 0")
        .withColumn("_fill", F.col("capacity") / F.col("weight"))
        .withColumn("_level", level)
        .withColumn("_free", F.max(F.when(F.col("_level") < F.col("_fill"), F.col("_level"))).over(inside))
        .withColumn(
            "budget",
            F.when(F.col("_level") >= F.col("_fill"), F.col("capacity")).otherwise(
                F.col("weight") * F.col("_free")
            ),
        )
        .drop("_fill", "_level", "_free", "weight", "capacity")
    )


def leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[str],
    weights: Sequence[Mapping[str, float]],
    budget: float,
    epochs: int,
    default_weight: float = 1.0,
) -> DataFrame:
    """Tokens that each leaf may spend: ``levels``, ``tokens`` and ``budget``.

    ``leaves`` has one row per combination of ``levels`` with its ``tokens``.
    A value that ``weights`` does not name has the default weight; leaves below
    a node of weight 0 are left out.
    """
    levels = list(levels)
    out = leaves.select(F.lit(float(budget)).alias("budget")).limit(1)
    for depth, (name, table) in enumerate(zip(levels, weights, strict=True)):
        weight = F.lit(float(default_weight))
        for value, w in table.items():
            weight = F.when(F.col(name) == value, F.lit(float(w))).otherwise(weight)
        nodes = leaves.groupBy(*levels[: depth + 1]).agg(
            (F.sum("tokens") * F.lit(float(epochs))).alias("capacity")
        )
        parent = levels[:depth]
        nodes = nodes.join(out, parent) if parent else nodes.crossJoin(out)
        out = _share(nodes.withColumn("weight", weight), parent, name)
    return out.join(leaves, levels).select(*levels, "tokens", "budget")


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Sequence[Mapping[str, float]],
    key: str = "doc_id",
    text: str = "text",
    fraction: float = 1.0,
    epochs: int = 4,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters the mixture: key, levels, ``n_tokens`` and ``copies``.

    The budget is ``fraction`` times the corpus' tokens.  ``levels`` names the
    tree's levels from the root and gives the value of each.  Documents that do
    not enter the mixture, and documents without tokens, are absent.  Nulls in a
    level form a branch of their own named "(none)"; a null key is an ordinary
    value.  A prefix never exceeds its leaf's budget.
    """
    names = list(levels)
    sized = materialize(
        docs.select(
            F.col(key),
            *[F.coalesce(c.cast("string"), F.lit(NONE)).alias(n) for n, c in levels.items()],
            count_tokens(F.col(text)).alias("n_tokens"),
            F.xxhash64(F.col(key), F.col(text)).alias("_tie"),
        ).filter("n_tokens > 0"),
        "mixing",
    )
    leaves = materialize(sized.groupBy(*names).agg(F.sum("n_tokens").alias("tokens")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = (
        leaf_budgets(leaves, names, weights, total * fraction, epochs)
        .withColumn("_full", F.floor(F.col("budget") / F.col("tokens") + F.lit(1e-9)).cast("long"))
        .withColumn("_rest", F.col("budget") - F.col("_full") * F.col("tokens"))
        .select(*names, "_full", "_rest")
    )
    order = F.xxhash64(F.lit(seed), F.col("_full"), F.col("_tie"))
    placed = sized.join(materialize(budgets, "budgets"), names).withColumn("_order", order)
    placed = placed.withColumn("_cell", F.pmod(F.shiftright("_order", 20), F.lit(CELLS)).cast("int"))

    cells = placed.groupBy(*names, "_cell").agg(F.sum("n_tokens").alias("_in_cell"))
    earlier = Window.partitionBy(*names).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(*names, "_cell", F.coalesce(F.sum("_in_cell").over(earlier), F.lit(0)).alias("_before"))
    so_far = (
        Window.partitionBy(*names, "_cell")
        .orderBy("_order", key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    taken = F.col("_before") + F.sum("n_tokens").over(so_far) <= F.col("_rest") + F.lit(1e-6)
    return (
        placed.join(cells, [*names, "_cell"])
        .withColumn("copies", F.col("_full") + taken.cast("long"))
        .filter("copies > 0")
        .select(key, *names, "n_tokens", "copies")
    )
