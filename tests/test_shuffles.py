"""How the chart models deal their rows over tasks; all chart rows are made up."""

import contextlib
import io

from chartwise import session
from chartwise.plans.analytics import genre_share_by_snapshot
from chartwise.plans.models import ChartModels
from tests.helpers import chart, raw_rows

PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PART_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def plan_of(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue().splitlines()


def test_parts_of_a_shuffle_are_bounded_unless_the_session_says_otherwise(spark):
    fresh = session.prepare(spark.newSession())
    assert (fresh.conf.get(PARTS), fresh.conf.get(PART_SIZE)) == ("400", "16m")
    own = spark.newSession()
    own.conf.set(PARTS, "7")
    own.conf.set(PART_SIZE, "1g")
    session.prepare(own)
    assert (own.conf.get(PARTS), own.conf.get(PART_SIZE)) == ("7", "1g")


def test_summary_brings_a_snapshot_together_before_summing_it_up(spark):
    models = ChartModels(raw_rows(spark, chart(1, ["a", "b"]) + chart(2, ["b", "c"])))
    models.materialize_fact()
    plan = plan_of(models.summary)
    shuffles = [n for n, line in enumerate(plan) if "Exchange" in line]
    assert len(shuffles) == 1
    assert not any("Aggregate" in line for line in plan[shuffles[0] :])


def test_history_events_are_compiled(spark):
    models = ChartModels(raw_rows(spark, chart(1, ["a", "b"]) + chart(2, ["b", "c"])))
    assert not any("lambda" in line for line in plan_of(models.history))


def test_history_and_measures_of_its_snapshots_share_one_shuffle(spark):
    # Snapshots too many to broadcast.
    large = session.prepare(spark.newSession())
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    models = ChartModels(raw_rows(large, chart(1, ["a", "b"]) + chart(2, ["b", "c"])))
    for result in (models.history, models.fact, models.summary, genre_share_by_snapshot(models.fact)):
        assert sum("Exchange" in line for line in plan_of(result)) == 1
