"""The six chart models built from one raw table, each layer built once.

``ChartModels`` wires staging, snapshots, rank history, the fact and the two
marts together.  Layers are lazy DataFrames except three that are written to
the checkpoint folder: the entry columns that the history needs, so that each
raw row's chart and times are parsed once (names, genres and release dates are
cleaned only for those who read them); the snapshot dimension, which
is read by every entry and is what decides whether the entry join can be a
broadcast; and, when asked, the fact, which several marts and reports read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.config import REPORTING_TZ
from chartwise.operators import materialize
from chartwise.plans.history import ENTRY_COLUMNS, HISTORY_VIEW, history_events, rank_history, track_chart_history
from chartwise.plans.marts import current_momentum, snapshot_summary
from chartwise.plans.snapshots import SNAPSHOT_VIEW, chart_snapshots, materialized_dimension
from chartwise.plans.staging import STAGED_VIEW, clean_descriptions, stage_entries, stage_places

# Names of the marts as tables.
FACT, CURRENT, SUMMARY = "track_chart_history", "current_momentum", "snapshot_summary"


class ChartModels:
    """Staged entries, snapshots, history, fact, current mart and summary of one raw table.

    ``entries`` gives staged entries instead, for a caller that has already
    cleaned or chosen them; ``raw`` is not read then.
    """

    def __init__(
        self,
        raw: DataFrame | None,
        tz: str = REPORTING_TZ,
        loaded_at: dt.datetime | None = None,
        entries: DataFrame | None = None,
    ):
        self.raw = raw
        self.tz = tz
        self.loaded_at = loaded_at
        self._fact_override: DataFrame | None = None
        self._entries = entries
        self._history_entries = entries

    @cached_property
    def entries(self) -> DataFrame:
        return self._entries if self._entries is not None else stage_entries(self.raw, loaded_at=self.loaded_at)

    @cached_property
    def dimension(self) -> DataFrame:
        return materialized_dimension(self.entries if self._history_entries is None else self._history_entries)

    @cached_property
    def snapshots(self) -> DataFrame:
        return chart_snapshots(self.dimension)

    @cached_property
    def history_entries(self) -> DataFrame:
        if self._history_entries is None:
            places = stage_places(self.raw, loaded_at=self.loaded_at).select(*ENTRY_COLUMNS)
            self._history_entries = clean_descriptions(materialize(places, "history-entries"))
        return self._history_entries

    @cached_property
    def events(self) -> DataFrame:
        return history_events(self.history_entries, self.dimension)

    @cached_property
    def history(self) -> DataFrame:
        return rank_history(self.events)

    @property
    def fact(self) -> DataFrame:
        if self._fact_override is not None:
            return self._fact_override
        return self._lazy_fact

    @cached_property
    def _lazy_fact(self) -> DataFrame:
        return track_chart_history(self.events, self.tz)

    def fact_of(self, track_id: str) -> DataFrame:
        """The fact of one track, for which no other track's entries are shuffled."""
        entries = self.history_entries.where(F.col("track_id") == F.lit(track_id))
        return track_chart_history(history_events(entries, self.dimension), self.tz)

    def materialize_fact(self, path: str | None = None) -> DataFrame:
        """Write the fact once (to ``path`` or the checkpoint folder); later reads use it."""
        if self._fact_override is None:
            self._fact_override = materialize(self._lazy_fact, "track-chart-history", path)
            self.__dict__.pop("current", None)
            self.__dict__.pop("summary", None)
        return self._fact_override

    def materialize_marts(self, path: Callable[[str], str | None] = lambda table: None) -> None:
        """Write the fact, the current mart and the summary once each, where ``path`` says; later reads use them."""
        self.materialize_fact(path(FACT))
        self.current = materialize(self.current, "current-momentum", path(CURRENT))
        self.summary = materialize(self.summary, "snapshot-summary", path(SUMMARY))

    @cached_property
    def current(self) -> DataFrame:
        return current_momentum(self.fact)

    @cached_property
    def summary(self) -> DataFrame:
        return snapshot_summary(self.fact)

    def publish_views(self) -> None:
        """Publish staged entries, snapshots and history as temporary views."""
        self.entries.createOrReplaceTempView(STAGED_VIEW)
        self.snapshots.createOrReplaceTempView(SNAPSHOT_VIEW)
        self.history.createOrReplaceTempView(HISTORY_VIEW)

    def model(self, name: str) -> DataFrame:
        """A model by its short name: entries, snapshots, history, fact, current, summary."""
        return getattr(self, name)
