"""Display labels of the movement states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartwise.config import MOVEMENT_LABELS


def movement_label(status: str | Column, include_dropped: bool = True) -> Column:
    """Map a movement status to its label; unknown values pass through."""
    col = F.col(status) if isinstance(status, str) else status
    out = None
    for state, label in MOVEMENT_LABELS.items():
        if state == "dropped" and not include_dropped:
            continue
        out = (F.when if out is None else out.when)(col == F.lit(state), F.lit(label))
    return out.otherwise(col)
