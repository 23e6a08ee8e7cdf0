"""The models clean and parse each raw row once, and build the marts they order once; all chart rows are made up."""

from chartwise import jobs
from chartwise.plans.models import CURRENT, FACT, SUMMARY, ChartModels
from tests.helpers import chart, raw_rows


def test_history_reads_entries_that_are_parsed_already(spark):
    models = ChartModels(raw_rows(spark, chart(1, ["a", "b"]) + chart(2, ["b", "c"])))
    assert any("/history-entries-" in file for file in models.fact.inputFiles())


def test_ordered_page_reads_the_finished_mart(spark, tmp_path):
    raw_rows(spark, chart(1, ["a", "b"]) + chart(2, ["b", "c"])).write.parquet(str(tmp_path / "raw_chart_entries.parquet"))
    page = jobs.current_top_n(spark, str(tmp_path), 1)
    assert [(r["track_id"], r["previous_chart_rank"]) for r in page.collect()] == [("b", 2)]
    assert all("/current-momentum-" in file for file in page.inputFiles())


def test_turnover_builds_the_history_once(spark, tmp_path):
    raw_rows(spark, chart(1, ["a", "b"]) + chart(2, ["b", "c"])).write.parquet(str(tmp_path / "raw_chart_entries.parquet"))
    turnover = jobs.chart_turnover(spark, str(tmp_path))
    assert [(r["snapshots"], r["distinct_tracks"], r["total_dropped"]) for r in turnover.collect()] == [(2, 3, 1)]
    assert not any("/track-chart-history-" in file for file in turnover.inputFiles())


def test_written_marts_are_what_later_steps_read(spark, tmp_path):
    models = ChartModels(raw_rows(spark, chart(1, ["a", "b"]) + chart(2, ["b", "c"])))
    models.materialize_marts(lambda table: str(tmp_path / table))
    for mart, table in ((models.fact, FACT), (models.current, CURRENT), (models.summary, SUMMARY)):
        assert mart.inputFiles() and all(f"/{table}/" in file for file in mart.inputFiles())


def test_checks_parse_no_raw_row_again(spark, tmp_path):
    raw_rows(spark, chart(1, ["a", "b"]) + chart(2, ["b", "c"])).write.parquet(str(tmp_path / "raw_chart_entries.parquet"))
    report = jobs.quality_report(spark, str(tmp_path))
    assert not any("raw_chart_entries" in file for file in report.inputFiles())
