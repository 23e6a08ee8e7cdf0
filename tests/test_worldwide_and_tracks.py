"""Worldwide charts, the track dimension, feed traces and alerts: reference SQL and made-up charts."""

from collections import Counter

import pytest

from chartwise import jobs
from chartwise.plans.models import ChartModels
from chartwise.plans.track_versions import TRACK_VERSIONS_SQL, track_versions
from chartwise.plans.tracing import trace_feeds
from chartwise.plans.worldwide import WORLDWIDE_CHARTS_SQL, worldwide_charts
from chartwise.streaming.alerts import MOVEMENT_ALERTS_SQL, movement_alerts
from tests.helpers import assert_same_rows, chart, duck, raw_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_worldwide_charts_match_reference(spark, folder):
    got = jobs.worldwide_charts(spark, folder)
    columns = [c for c in got.columns if c not in ("track_name", "artist_name")]
    assert_same_rows(got.select(*columns), duck(folder), WORLDWIDE_CHARTS_SQL)


def test_worldwide_charts_keep_a_storefront_for_a_week(spark):
    # us is collected daily, gb only on the 1st: it counts up to the 7th.
    rows = chart(1, "AB", "gb") + chart(1, "BCA") + chart(7, "CB") + chart(8, "CB")
    fact = ChartModels(raw_rows(spark, rows + rows[:2])).fact
    got = worldwide_charts(fact).orderBy("chart_date", "world_rank").collect()
    assert [(r.chart_date.day, r.track_id, r.countries, r.points, r.previous_world_rank) for r in got] == [
        (1, "B", 2, 5, None), (1, "A", 2, 4, None), (1, "C", 1, 2, None),
        (7, "A", 1, 2, 2), (7, "C", 1, 2, 3), (7, "B", 2, 2, 1),
        (8, "C", 1, 2, 2), (8, "B", 1, 1, 3),
    ]


def test_track_versions_match_reference(spark, folder):
    assert_same_rows(jobs.track_versions(spark, folder), duck(folder), TRACK_VERSIONS_SQL)


def test_track_versions_fill_gaps_and_see_returns(spark):
    names = {1: "Song", 2: None, 3: "Song (Live)", 4: "", 5: "Song"}
    rows = [row | {"track_name": names[day]} for day in names for row in chart(day, "A")]
    # Another chart of the same time says less.
    rows.append(chart(3, "A")[0] | {"chart_type": "new", "track_name": "Zong"})
    got = track_versions(ChartModels(raw_rows(spark, rows)).entries).orderBy("valid_from").collect()
    assert [(r.track_name, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in got] == [
        ("Song", 1, 3, False), ("Song (Live)", 3, 4, False), ("", 4, 5, False), ("Song", 5, None, True),
    ]


def test_trace_feeds(spark):
    landed = raw_rows(spark, chart(1, "ABC") + chart(2, "ABC") + chart(3, "AB"))
    batched = raw_rows(spark, chart(1, "ABC", " US ") + chart(2, "AB"))
    broken = [row | {"feed_updated": "yesterday", "country": None} for row in chart(4, "AB")]
    raw = raw_rows(spark, chart(1, "A", "US") + chart(1, "A") + broken + broken)
    got = trace_feeds(landed, batched, raw).orderBy("feed_updated_at").collect()
    assert [(r.feed_updated_at and r.feed_updated_at.day, *r[3:]) for r in got] == [
        (None, 0, 0, 2, "raw", 0), (1, 3, 3, 1, "raw", 2), (2, 3, 2, 0, "batched", 1), (3, 2, 0, 0, "landed", 0),
    ]


def test_every_raw_snapshot_is_traced(spark, folder):
    traced = jobs.trace_feeds(spark, folder)
    assert traced.where("reached = 'landed' and lost_ranks > 0").count() == 0
    traced = traced.where("reached = 'raw' and country is not null and feed_updated_at is not null")
    known = jobs.chart_snapshots(spark, folder).where("country is not null and feed_updated_at is not null")
    assert traced.count() == known.count()


def test_movement_alerts_match_reference(spark, folder):
    assert_same_rows(jobs.movement_alerts(spark, folder), duck(folder), MOVEMENT_ALERTS_SQL)


def alert_rows(df):
    return Counter((r.feed_updated_at.day, r.alert, r.track_id, r.chart_rank, r.previous_chart_rank) for r in df.collect())


def test_movement_alerts_go_on_after_a_stop(spark, tmp_path, monkeypatch):
    arriving, state = str(tmp_path / "raw"), str(tmp_path / "state")

    def arrive(rows):
        raw_rows(spark, rows).write.mode("append").parquet(arriving)

    arrive(chart(1, "ABCDEFGHIJK"))
    assert not alert_rows(movement_alerts(spark, arriving, state))

    # K passes J and L replaces A, while the snapshot of the 1st is loaded again.
    arrive(chart(3, "BLCDEFGHIKJ") + chart(1, "ZYX", loaded=3))
    from chartwise.streaming import alerts

    write = alerts.write_batch

    def stop_before_state(df, target, batch_id):
        if target.endswith("last_snapshots"):
            raise RuntimeError("stopped")
        write(df, target, batch_id)

    monkeypatch.setattr(alerts, "write_batch", stop_before_state)
    with pytest.raises(Exception, match="stopped"):
        movement_alerts(spark, arriving, state)
    monkeypatch.setattr(alerts, "write_batch", write)

    third = [
        (3, "number_one", "B", 1, 2), (3, "top_10_in", "K", 10, 11), (3, "top_10_in", "L", 2, None),
        (3, "top_10_out", "A", None, 1), (3, "top_10_out", "J", 11, 10),
    ]
    assert alert_rows(movement_alerts(spark, arriving, state)) == Counter(third)

    # The 2nd comes late and raises nothing; the 4th is compared with the 3rd.
    arrive(chart(2, "QRS", loaded=4) + chart(4, "LBCDEFGHIK", loaded=5))
    fourth = [(4, "number_one", "L", 1, 2)]
    for _ in range(2):
        assert alert_rows(movement_alerts(spark, arriving, state)) == Counter(third + fourth)
