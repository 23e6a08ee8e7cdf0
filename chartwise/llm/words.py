"""Words and lines of a text: one definition, as Column expressions and as a pattern.

A word is a longest run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Lower-cases A to Z and leaves every other letter as it is.
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def lower_words(text: str | None) -> list[str]:
    """The words of a text with A to Z lower-cased; none for a null text."""
    return WORD.findall(text.translate(ASCII_LOWER)) if text else []


def words(text: Column) -> Column:
    """The words of a text as an array, empty for a null text or one without words."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.filter(F.split(bare, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def count_matches(text: Column, one_character: str) -> Column:
    """How many characters of a text match a pattern that matches single characters."""
    return (F.size(F.split(F.coalesce(text, F.lit("")), one_character, -1)) - 1).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]
