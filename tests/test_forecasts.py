"""The drop forecast: its backtest on generated charts, its fit on counts, and odd rows made up by the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartwise import jobs
from chartwise.plans import forecasts

FACT = (
    "country string, chart_type string, track_id string, snapshot_number long, chart_rank long,"
    " is_charting_in_snapshot boolean, feed_updated_at timestamp"
)


def chance_of_order(score, dropped):
    """How often a dropped row scores above a kept one, ties half."""
    rank = score.rank().to_numpy()
    n = dropped.sum()
    return (rank[dropped].sum() - n * (n + 1) / 2) / (n * (len(rank) - n))


def test_backtest_beats_the_rank_alone(spark, data_root):
    scored = jobs.drop_forecast(spark, str(data_root / "sf0.01")).toPandas()
    chart = ["country", "chart_type", "snapshot_number"]
    assert scored["drop_probability"].between(0, 1).all()
    assert not scored.duplicated([*chart, "track_id"]).any()
    scored["place"] = scored["chart_rank"] / scored.groupby(chart)["chart_rank"].transform("max")
    known = scored[scored["dropped"].notna()]
    dropped = known["dropped"].astype(bool).to_numpy()
    assert chance_of_order(known["drop_probability"], dropped) >= chance_of_order(known["place"], dropped) - 0.02
    assert abs(known["drop_probability"].mean() - dropped.mean()) <= 0.05


def charted(spark, rows):
    time = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([("us", "songs", t, n, r, c, time) for t, n, r, c in rows], FACT)


def test_outcomes_and_split(spark):
    # Ten snapshots: a stays, b leaves after the ninth, repeated rows with a worse rank change nothing.
    rows = [("a", n, 1, True) for n in range(1, 11)] + [("b", n, 2, True) for n in range(1, 10)]
    rows += [("b", 9, 5, True), ("b", 10, None, False)]
    got = forecasts.drop_forecast(charted(spark, rows)).collect()
    assert sorted((r.snapshot_number, r.track_id, r.chart_rank, r.dropped) for r in got) == [
        (9, "a", 1, False), (9, "b", 2, True), (10, "a", 1, None)
    ]
    assert forecasts.drop_forecast(charted(spark, [("a", 1, 1, True)])).first().drop_probability == 0.5
    assert forecasts.drop_forecast(charted(spark, rows).limit(0)).count() == 0


def test_fit_meets_the_observed_share(spark):
    states = spark.range(1000).select(
        *[F.lit(0.0).alias(f) for f in forecasts.FEATURES[1:]],
        (F.col("id") % 2).cast("double").alias(forecasts.FEATURES[0]),
        F.when(F.col("id") % 2 == 0, F.col("id") % 10 == 0).otherwise(F.col("id") % 10 < 5).alias("dropped"),
    )
    weights = forecasts.fit_drop_model(states)
    chance = 1 / (1 + np.exp(-np.array([weights[0], weights[0] + weights[1]])))
    assert chance == pytest.approx([0.2, 0.4], abs=0.01)
