"""Arrow batches of texts inside tasks: bounded slices and vectorised word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII signs other than letters, digits and white space.
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def arrow_type(df: DataFrame, column: str) -> str:
    """The column's type as it is written in a schema string."""
    return df.schema[column].dataType.simpleString()


def text_slices(
    batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES, rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``rows`` texts with ``limit`` bytes together, or of one text."""
    for batch in batches:
        offsets = text_bytes(batch.column(text))[1]
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), start + rows, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins and ends; a null text is empty."""
    column = column.fill_null("") if column.null_count else column
    wide = column.cast(pa.large_string())
    _, offsets, data = wide.buffers()
    ends = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    if data is None or not len(wide):
        return np.zeros(0, np.uint8), np.zeros(len(wide) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a common hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(column: pa.Array, skip: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of each text, A to Z lower-cased, and each text's range of words.

    Text ``i`` has the words ``ends[i]`` to ``ends[i + 1]``.  Bytes marked in
    ``skip`` are read as if they were not there.
    """
    data, offsets = text_bytes(column)
    if skip is not None:
        keep = ~skip[data]
        data, offsets = data[keep], np.r_[0, np.cumsum(keep)][offsets]
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    first = np.empty(n, bool)
    first[0] = True
    first[1:] = space[:-1]
    first[offsets[:-1][offsets[:-1] < n]] = True
    first &= ~space
    starts = np.flatnonzero(first)
    ends = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), ends
    place = np.arange(n, dtype=np.int64)
    place -= np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, n]))
    place[space] = 0
    powers = np.cumprod(np.r_[_BASE, np.full(int(place.max()), _BASE)])
    values = (_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[place]
    values[space] = 0
    return mix(np.add.reduceat(values, starts)), ends
