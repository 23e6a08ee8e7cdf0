"""Reference SQL (DuckDB) for the jobs whose result SQL can state.

Each statement runs over views named after the tables of a folder
(``raw_chart_entries`` and so on).  The statements live beside the code of
their jobs; this module only collects them by job name.
"""

from __future__ import annotations

from chartwise.plans.snapshots import CHART_SNAPSHOTS_SQL
from chartwise.plans.track_versions import TRACK_VERSIONS_SQL
from chartwise.streaming.alerts import MOVEMENT_ALERTS_SQL

ORACLE_SQL: dict[str, str] = {
    "chart_snapshots": CHART_SNAPSHOTS_SQL,
    "movement_alerts": MOVEMENT_ALERTS_SQL,
    "track_versions": TRACK_VERSIONS_SQL,
}
