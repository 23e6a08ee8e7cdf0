"""Primary genre of a feed item."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartwise.config import GENERIC_GENRE


def primary_genre(genres: str | Column, generic: str = GENERIC_GENRE) -> Column:
    """Name of the first genre not called `generic`, else of the first genre.

    A genre without a name counts as "not generic" and so yields null; a
    missing, null or empty list yields null.  The struct is picked first and
    its name read afterwards, which keeps that nameless case right.
    """
    g = F.col(genres) if isinstance(genres, str) else genres
    specific = F.filter(g, lambda x: ~x["name"].eqNullSafe(F.lit(generic)))
    return F.get(F.concat(specific, g), 0)["name"]
