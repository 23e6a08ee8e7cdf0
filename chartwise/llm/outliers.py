"""Quality rules and robust multivariate outliers.

A few plain statistics of each text are turned into a vector.  For every
language and source the minimum-covariance-determinant method estimates the
centre and the covariance of that vector from the most central part of the
documents, so that the junk to be found does not widen the estimate.  Documents
far from the centre by Mahalanobis distance are rejected.  A source with too few
documents for an estimate of its own is judged by that of its language, and a
language with too few by that of the whole corpus.

The estimate follows the usual concentration steps: start from medians, take
the ``core`` share of documents nearest to the centre, estimate centre and
covariance from these alone, and repeat.  All of it is grouped sums and
quantiles, which combine before the shuffle, so a source that holds a third of
all documents is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwise.llm.words import count_matches, let, words
from chartwise.operators import materialize

SYMBOLS = r"[#*$%&|<>]"
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Components of the vector and the smallest standard deviation each is given, which
#: keeps a statistic that is constant in most documents from rejecting the rest.
VECTOR = {"log_words": 0.5, "word_length": 0.25, "log_symbols": 0.5, "repeated": 0.08, "dup_lines": 0.08}


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window which occurs at least twice in the array.

    Each window becomes one long: its hash above, its position in the low bits.
    After sorting, equal windows are neighbours.  Their positions, sorted again,
    give the words covered: three per window, less what overlaps the next one.
    """

    def left(x: Column, n: Column) -> Column:
        return F.call_function("shiftleft", x, n)

    def right(x: Column, n: Column) -> Column:
        return F.call_function("shiftright", x, n)

    def windows(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w)))
        packed = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: left(F.xxhash64(w[i], w[i + 1], w[i + 2]), bits).bitwiseOR(i.cast("long")),
        )
        return let(F.struct(F.sort_array(packed).alias("s"), bits.alias("b")), positions)

    def positions(x: Column) -> Column:
        s, bits = x["s"], x["b"]

        def same(a: Column, b: Column) -> Column:
            return F.coalesce(right(a, bits) == right(b, bits), F.lit(False))

        twice = F.filter(
            s,
            lambda v, k: same(v, F.get(s, k - 1)) | same(v, F.get(s, k + 1)),
        )
        low = F.transform(twice, lambda v: v - left(right(v, bits), bits))
        return let(F.sort_array(low), covered)

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda v, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - v, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return let(hashes, lambda w: F.when(F.size(w) >= 4, windows(w)).otherwise(F.lit(0).cast("long")))


def text_statistics(text: Column) -> list[Column]:
    """The five base statistics of a text; all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    spaces = count_matches(text, r"[\x20\x09-\x0D]")
    both = let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("r")))
    return [
        both.alias("_words"),
        (F.char_length(text) - spaces).cast("long").alias("word_chars"),
        count_matches(text, SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ]


def _vector() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "log_words": F.log(n.cast("double")),
        "word_length": F.least(F.col("word_chars") / n, F.lit(100.0)),
        "log_symbols": F.log1p(100.0 * F.col("n_symbols") / chars),
        "repeated": F.col("n_repeat_words") / n,
        "dup_lines": F.log1p(F.col("n_dup_lines").cast("double")) / 4.0,
    }


def _distance(x: list[str], d: str = "_d2") -> Column:
    """Squared Mahalanobis distance of ``x`` from a group's centre, given its Cholesky factor."""
    y: list[Column] = []
    for i, name in enumerate(x):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * y[j]
        y.append(rest / F.col(f"l_{i}_{i}"))
    total = y[0] * y[0]
    for v in y[1:]:
        total = total + v * v
    return total.alias(d)


def _factor(groups: DataFrame, floors: list[float], widen: float) -> DataFrame:
    """Cholesky factor ``l_i_j`` of each group's covariance ``c_i_j``, with floors on the diagonal."""
    p = len(floors)
    for i in range(p):
        for j in range(i + 1):
            value = F.coalesce(F.col(f"c_{i}_{j}"), F.lit(0.0)) * widen
            if i == j:
                value = value + floors[i] ** 2
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l_{j}_{j}")
            groups = groups.withColumn(f"l_{i}_{j}", value)
    return groups


def central_estimates(
    points: DataFrame, by: list[str], x: list[str], floors: list[float], core: float = 0.75, steps: int = 3
) -> DataFrame:
    """Centre ``m_i`` and Cholesky factor ``l_i_j`` of each group by concentration steps.

    Without grouping columns all points are one group.
    """

    def with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
        return rows.join(groups, by) if by else rows.crossJoin(F.broadcast(groups))

    p = len(x)
    medians = [F.percentile_approx(c, 0.5, 1000).alias(f"m_{i}") for i, c in enumerate(x)]
    spread = [
        (F.percentile_approx(c, 0.75, 1000) - F.percentile_approx(c, 0.25, 1000)).alias(f"q_{i}")
        for i, c in enumerate(x)
    ]
    groups = points.groupBy(*by).agg(F.count("*").alias("n_group"), *medians, *spread)
    for i in range(p):
        for j in range(i + 1):  # the interquartile range of a normal variable is 1.349 standard deviations
            square = (F.col(f"q_{i}") / 1.349) ** 2 if i == j else F.lit(0.0)
            groups = groups.withColumn(f"c_{i}_{j}", square)
    keep = [*by, "n_group", *[f"m_{i}" for i in range(p)], *[f"l_{i}_{j}" for i in range(p) for j in range(i + 1)]]
    groups = materialize(_factor(groups, floors, 1.0).select(*keep), "centres")
    # The core of a normal sample has a smaller covariance than the whole sample.
    widen = 1.0 / core**0.5
    for _ in range(steps):
        near = with_groups(points, groups).select(*by, "n_group", *x, _distance(x))
        # Written out, so that its true size lets the join go without dealing out the points by group.
        edge = materialize(near.groupBy(*by).agg(F.percentile_approx("_d2", core, 1000).alias("_edge")), "edges")
        inside = with_groups(near, edge).filter("_d2 <= _edge")
        groups = inside.groupBy(*by).agg(
            F.first("n_group").alias("n_group"),
            *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(x)],
            *[F.covar_pop(x[i], x[j]).alias(f"c_{i}_{j}") for i in range(p) for j in range(i + 1)],
        )
        groups = materialize(_factor(groups, floors, widen).select(*keep), "centres")
    return groups


def nearest_estimates(
    points: DataFrame, by: list[str], x: list[str], floors: list[float], core: float, min_group: int
) -> DataFrame:
    """Estimates for each group: its own, or that of the smallest wider group with ``min_group`` points.

    Wider groups leave out the last grouping columns one by one.  The whole of
    the points is the widest and serves at any size.
    """
    found = central_estimates(points, by, x, floors, core)
    enough = F.col("n_group") >= min_group
    chosen, small = found.filter(enough), found.filter(~enough).select(*by)
    for n in range(len(by) - 1, -1, -1):
        if small.isEmpty():
            break
        wider = by[:n]
        if wider:
            inside = points.join(F.broadcast(small.select(*wider).distinct()), wider, "left_semi")
            found = central_estimates(inside, wider, x, floors, core)
            chosen = chosen.unionByName(small.join(found.filter(enough), wider))
            small = small.join(found.filter(~enough), wider, "left_semi")
        else:
            chosen = chosen.unionByName(small.crossJoin(central_estimates(points, [], x, floors, core)))
    return chosen


def quality_verdicts(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    by: tuple[str, ...] = ("lang", "source"),
    core: float = 0.75,
    max_distance: float = 25.7,
    min_group: int = 30,
) -> DataFrame:
    """Key, base statistics, ``base_failed``, squared ``distance`` and ``kept`` of every document.

    ``base_failed`` marks texts of fewer than 50 words and texts in which more
    than half of the words lie in repeated three-word windows.  The centre of a
    group is estimated from the documents that pass.  Groups with fewer than
    ``min_group`` of them are judged by the estimate of the wider group without
    the last column of ``by``, and so on up to that of all documents.  Documents
    that fail have a null distance.  Nulls in the grouping columns form groups of
    their own; a null text counts as empty.
    """
    groups = [f"_by{i}" for i in range(len(by))]
    stats = docs.select(
        F.col(key),
        *[F.coalesce(F.col(c).cast("string"), F.lit("\0")).alias(g) for c, g in zip(by, groups, strict=True)],
        *text_statistics(F.col(text)),
    )
    stats = materialize(
        stats.withColumn("n_words", F.col("_words.n")).withColumn("n_repeat_words", F.col("_words.r")).drop("_words"),
        "statistics",
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    x = list(VECTOR)
    points = stats.withColumns(_vector()).withColumn("base_failed", failed)
    centres = nearest_estimates(points.filter("not base_failed"), groups, x, list(VECTOR.values()), core, min_group)
    distance = F.when(~F.col("base_failed"), _distance(x)).alias("distance")
    judged = points.join(centres, groups, "left").select(key, *BASE, "base_failed", distance)
    far = F.coalesce(F.col("distance") > max_distance, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~far)
