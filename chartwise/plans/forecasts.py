"""How likely each charting track is to leave its chart at the next snapshot.

A logistic regression on what is known at the snapshot: place in the chart,
last move, time in the chart, distance from the best rank, and how much the
chart turned over so far.  All inputs are rounded to a few steps, so the whole
history shrinks to one table of counts whose size depends on the steps alone.
The model is fitted on those counts with Newton steps, each one sum in Spark.

The earlier part of every chart's history trains the model; all later
snapshots are scored, which gives a backtest wherever the next one is known.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.operators import materialize
from chartwise.schemas import CHART_KEY, TRACK_KEY

TRAINED_SHARE = 0.8
#: Inputs of the model, each between about -1 and 1.
FEATURES = ("place", "edge", "bottom", "entered", "falling", "rising", "tenure", "below_best", "turnover")
#: Weight of the prior that draws coefficients to zero, in rows.
RIDGE = 1.0
STEPS = 12


def _rounded(value: Column, steps: int) -> Column:
    return F.round(value * steps) / steps


def track_states(fact: DataFrame) -> DataFrame:
    """One row per charting track and snapshot: its least rank, what was known then, and whether it left next."""
    charting = fact.where("is_charting_in_snapshot").groupBy(*TRACK_KEY, "snapshot_number")
    ranks = charting.agg(F.min("chart_rank").alias("chart_rank"))
    track = Window.partitionBy(*TRACK_KEY).orderBy("snapshot_number")
    so_far = track.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    just_before = F.lag("snapshot_number").over(track) == F.col("snapshot_number") - 1
    ranks = (
        ranks.withColumn("before", F.when(just_before, F.lag("chart_rank").over(track)))
        .withColumn("next_number", F.lead("snapshot_number").over(track))
        .withColumn("appearances", F.count("*").over(so_far))
        .withColumn("best", F.min("chart_rank").over(so_far))
    )
    ranks = materialize(ranks, "track-states")

    in_order = Window.partitionBy(*CHART_KEY).orderBy("snapshot_number")
    until_now = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    compared = F.when(F.col("entered").isNotNull(), F.col("tracks"))
    snapshots = (
        ranks.groupBy(*CHART_KEY, "snapshot_number")
        .agg(
            F.max("chart_rank").alias("lowest"),
            F.count("*").alias("tracks"),
            F.count_if(F.col("before").isNull()).alias("entered"),
        )
        .withColumn("latest", F.max("snapshot_number").over(Window.partitionBy(*CHART_KEY)))
        # The first snapshot enters as a whole and says nothing about turnover.
        .withColumn("entered", F.when(F.row_number().over(in_order) > 1, F.col("entered")))
        .withColumn("churn", F.sum("entered").over(until_now) / F.sum(compared).over(until_now))
        .select(*CHART_KEY, "snapshot_number", "lowest", "latest", "churn")
    )
    known = ranks.join(materialize(snapshots, "snapshot-states"), [*CHART_KEY, "snapshot_number"])
    place = F.col("chart_rank") / F.greatest("lowest", F.lit(1))
    move = F.coalesce((F.col("chart_rank") - F.col("before")) / F.col("lowest"), F.lit(0.0))
    stays = F.coalesce(F.col("next_number") == F.col("snapshot_number") + 1, F.lit(False))
    return known.select(
        *TRACK_KEY,
        "snapshot_number",
        "chart_rank",
        "latest",
        F.when(F.col("snapshot_number") < F.col("latest"), ~stays).alias("dropped"),
        place.alias("place"),
        F.pow(place, 4).alias("edge"),
        F.pow(place, 16).alias("bottom"),
        F.col("before").isNull().cast("double").alias("entered"),
        _rounded(F.least(F.greatest(move, F.lit(0.0)) * 4, F.lit(1.0)), 4).alias("falling"),
        _rounded(F.least(F.greatest(-move, F.lit(0.0)) * 4, F.lit(1.0)), 4).alias("rising"),
        _rounded(F.least(F.log2("appearances") / 6, F.lit(1.0)), 6).alias("tenure"),
        _rounded((F.col("chart_rank") - F.col("best")) / F.greatest("lowest", F.lit(1)), 4).alias("below_best"),
        _rounded(F.coalesce(F.least(F.sqrt("churn"), F.lit(1.0)), F.lit(0.3)), 20).alias("turnover"),
    )


def _logit(weights: np.ndarray) -> Column:
    total = F.lit(float(weights[0]))
    for weight, name in zip(weights[1:], FEATURES):
        total = total + F.lit(float(weight)) * F.col(name)
    return total


def _chance(weights: np.ndarray) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_logit(weights)))


def fit_drop_model(states: DataFrame) -> np.ndarray:
    """Coefficients (intercept first) of the model of ``dropped``; all zero without rows."""
    counts = states.groupBy(*FEATURES).agg(F.count("*").alias("n"), F.count_if(F.col("dropped")).alias("drops"))
    counts = materialize(counts, "drop-counts")
    inputs = [F.lit(1.0), *map(F.col, FEATURES)]
    pairs = [(i, j) for i in range(len(inputs)) for j in range(i + 1)]
    weights = np.zeros(len(inputs))
    for _ in range(STEPS):
        scored = counts.withColumn("p", _chance(weights))
        error, spread = F.col("drops") - F.col("n") * F.col("p"), F.col("n") * F.col("p") * (1 - F.col("p"))
        sums = scored.agg(
            *[F.sum(error * x) for x in inputs], *[F.sum(spread * inputs[i] * inputs[j]) for i, j in pairs]
        ).first()
        if sums[0] is None:
            break
        slope = np.array(sums[: len(inputs)]) - RIDGE * weights
        curve = RIDGE * np.eye(len(inputs))
        for value, (i, j) in zip(sums[len(inputs) :], pairs):
            curve[i, j] += value
            if i != j:
                curve[j, i] += value
        step = np.linalg.solve(curve, slope)
        # Bounded steps keep the start from overshooting where nearly nothing drops.
        weights = weights + step * min(1.0, 4.0 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def drop_forecast(fact: DataFrame, trained_share: float = TRAINED_SHARE) -> DataFrame:
    """Chance that each charting track leaves at the next snapshot, for the later part of every chart.

    The model learns from snapshots up to ``trained_share`` of the chart's
    highest number whose successor lies there too.  Later ones are scored from
    what was known at them; ``dropped`` says what happened, null for the latest.
    Repeated rows count once, with the least rank.
    """
    states = materialize(track_states(fact), "drop-states")
    last_trained = F.col("latest") * trained_share
    weights = fit_drop_model(states.where(F.col("snapshot_number") + 1 <= last_trained))
    return states.where(F.col("snapshot_number") > last_trained).select(
        *CHART_KEY, "snapshot_number", "track_id", "chart_rank", "dropped", _chance(weights).alias("drop_probability")
    )
