"""chartwise: ranked-chart analytics on Spark DataFrames.

The library turns daily chart feeds (ranked lists of tracks per storefront and
chart type) into a raw append-only table, then into staged entries, chart
snapshots, a rank-history event log, a track history fact with running
measures, a current-momentum mart and a per-snapshot summary, all guarded by a
suite of data-quality checks.  Every transformation is a DataFrame -> DataFrame
function so that it scales with the number of charts and the length of their
history.
"""

__all__ = ["config", "schemas", "session"]
