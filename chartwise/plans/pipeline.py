"""End-to-end jobs: rebuild and check the chart models, and the daily refresh."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.config import REPORTING_TZ
from chartwise.operators import materialize
from chartwise.plans import loading, quality
from chartwise.plans.models import ChartModels
from chartwise.sources import feeds
from chartwise.sources.published import PublishedMarts
from chartwise.sources.tables import RawTable

log = logging.getLogger(__name__)

class ChecksFailed(RuntimeError):
    """Raised after the check report is written when any data check fails."""


def _build(raw: DataFrame, tz: str, path: Callable[[str], str]) -> tuple[ChartModels, DataFrame]:
    """All models of the raw table, with the marts and the check report written where ``path`` says."""
    models = ChartModels(raw, tz=tz)
    models.publish_views()
    models.materialize_marts(path)
    return models, materialize(quality.quality_report(models), "checks", path("quality_report"))


def build_chart_models(
    raw: DataFrame, warehouse: str, tz: str = REPORTING_TZ, strict: bool = False
) -> DataFrame:
    """Rebuild every model from the whole raw table, publish it and run the checks.

    Staged entries, snapshots and history are published as views; the fact,
    current and summary marts are written to ``<warehouse>/marts`` in full.
    The check report is written to ``<warehouse>/quality_report`` and returned;
    with ``strict`` the job then fails when any check does.
    """
    _, report = _build(
        raw, tz, lambda table: f"{warehouse}/{table}" if table == "quality_report" else f"{warehouse}/marts/{table}"
    )
    if strict:
        failed = report.where(~F.col("passed")).count()
        if failed:
            raise ChecksFailed(f"{failed} of {len(quality.CHECKS)} data checks failed; see {warehouse}/quality_report")
    return report


def refresh_chart_marts(
    landed: DataFrame, raw: RawTable, warehouse: str, tz: str = REPORTING_TZ, strict: bool = False
) -> DataFrame:
    """Landed feeds to checked marts, loading each chart at most once per local day.

    Accepted documents are flattened with ``ingested_at`` from their name stamp
    and loaded as one batch each under the guard.  The models are then rebuilt
    from the whole raw table as a new version and checked; readers of the marts
    published in ``<warehouse>/marts`` (``sources.published``) see it, all marts
    at once, only when every check passes.  A rebuild that fails (a malformed feed time) leaves them as they
    were.  ``<warehouse>/build_outcome`` says which of ``published``,
    ``checks_failed`` and ``rebuild_failed`` it was, the last with its cause;
    with ``strict`` any but the first ends the job in failure.  Returns one row
    per landed document.
    """
    verdicts = materialize(feeds.validate_landed_feeds(landed), "refresh-verdicts")
    rows = feeds.flatten_feeds(landed, ingested_at=feeds.stamp_ingested_at(), with_document=True)
    report = loading.load_entries(loading.feed_entries(rows, "document"), raw)
    # Files of one name in different folders are documents of their own.
    loaded = report.select(F.col("source_file").alias("document"), "loaded", "rows_added")
    out = verdicts.withColumn("document", feeds.document_name()).join(loaded, "document", "left").select(
        "landed_path",
        "source_file",
        "verdict",
        F.coalesce("loaded", F.lit(False)).alias("loaded"),
        F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"),
    )
    out = materialize(out, "refresh-report", f"{warehouse}/load_report")
    spark, cause = landed.sparkSession, None
    marts = PublishedMarts(spark, f"{warehouse}/marts")
    version = marts.new_version()
    try:
        models, checks = _build(raw.read(), tz, lambda table: marts.path(table, version))
        outcome = "checks_failed" if checks.where(~F.col("passed")).count() else "published"
    except Exception as exc:  # whatever stopped the rebuild is written as its cause
        log.warning("chart model rebuild failed; published marts unchanged: %s", exc)
        outcome, cause = "rebuild_failed", str(exc)
    if outcome == "published":
        marts.publish(models.fact, version)
    status = spark.createDataFrame([(outcome, cause)], "outcome string, cause string")
    status.write.mode("overwrite").parquet(f"{warehouse}/build_outcome")
    if strict and outcome != "published":
        raise RuntimeError(f"chart marts not published: {outcome}; see {warehouse}/build_outcome")
    return out
