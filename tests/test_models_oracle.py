"""Staged entries and chart snapshots against reference SQL in DuckDB."""

import pytest

from chartwise.plans.models import ChartModels
from chartwise.plans.snapshots import CHART_SNAPSHOTS_SQL
from chartwise.plans.staging import STAGED_ENTRIES_SQL
from tests.helpers import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def built(request, spark, data_root):
    d = str(data_root / request.param)
    raw = spark.read.parquet(f"{d}/raw_chart_entries.parquet")
    return ChartModels(raw), duck(d)


def test_stage_entries(built):
    models, con = built
    cols = [c for c in models.entries.columns if c != "loaded_at"]
    assert_same_rows(models.entries, con, STAGED_ENTRIES_SQL, cols)


def test_chart_snapshots(built):
    models, con = built
    assert_same_rows(models.snapshots, con, CHART_SNAPSHOTS_SQL)
