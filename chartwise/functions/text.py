"""Text cleaning: Unicode-aware trimming, country codes, advisory spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartwise.config import ADVISORY_FIXED, ADVISORY_MISSPELLING

# Unicode white space: the ASCII controls tab to carriage return, next line
# (U+0085) and every space separator (category Z: no-break, en/em, ideographic,
# line and paragraph separators).  Spark's trim() only strips ASCII spaces.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
# The same characters listed out, for the built-in trim with a character set.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x85 \xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space; null stays null.

    Uses the built-in trim with an explicit character set, which runs in
    generated code without a regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def clean_country(c: str | Column) -> Column:
    """Trimmed, lower-cased storefront code (` US ` becomes `us`)."""
    return F.lower(clean_text(c))


def fix_advisory(c: str | Column) -> Column:
    """Correct the feed's exact misspelling of the explicit rating only."""
    col = _col(c)
    return F.when(col == F.lit(ADVISORY_MISSPELLING), F.lit(ADVISORY_FIXED)).otherwise(col)
