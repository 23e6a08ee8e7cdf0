"""Find benchmark passages in documents, even with words replaced, by spaced-seed hashing.

A spaced seed is a fixed mask over consecutive words.  Only the words at its
marked places enter the hash, so a replaced word elsewhere does not disturb it,
and several masks leave different places out.  Every window of every benchmark
item and of every document is hashed under every mask; equal hashes are hits.
A hit only says where to look: the words around it are compared one by one along
the same alignment, and an overlap counts when it is long and nearly equal.

The benchmark's hashes reach the document scan as a bitmap of fixed size, which
lets nearly all other windows pass without a shuffle.  Hits then meet the exact
hashes in a join, so neither the benchmark's size nor the bitmap's density
changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm.batches import PUNCTUATION, arrow_type, mix, text_slices, word_hashes
from chartwise.llm.hash_filter import hash_bitmap, marked
from chartwise.operators import materialize

#: Marked places of each mask.  Every overlap of 13 to 19 words has a hit.  Of 20 words with four
#: replaced, 6 of the 3,060 ways to place these have none.
MASKS = ("111010011", "110010111", "101110101", "111100011", "110101011")
SPAN = 9
MIN_WORDS = 13
AROUND = 24


def window_hashes(words: np.ndarray) -> np.ndarray:
    """One row per mask, one column per window start."""
    n = len(words) - SPAN + 1
    if n <= 0:
        return np.zeros((len(MASKS), 0), np.uint64)
    out = np.empty((len(MASKS), n), np.uint64)
    for m, mask in enumerate(MASKS):
        total = np.full(n, m + 1, np.uint64)
        for place in (i for i, c in enumerate(mask) if c == "1"):
            total += words[place : place + n] * np.uint64(2 * (place + 17) ** 7 + 1)
        out[m] = mix(total)
    return out


def overlaps(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """The longest near-equal stretch of ``doc`` and ``item`` with ``doc[i + shift]`` at ``item[i]``.

    A stretch begins and ends with an equal word and has at least 4 of 5 words
    equal.  Returns its start in ``item``, its length and its number of equal words.
    """
    low, high = max(0, -shift), min(len(item), len(doc) - shift)
    if high <= low:
        return None
    equal = doc[low + shift : high + shift] == item[low:high]
    places = np.flatnonzero(equal)
    if not len(places):
        return None
    # At least 4 of 5 words are equal where the sum of 1 for equal and -4 for other words is not negative.
    gain = np.r_[0, np.cumsum(np.where(equal, 1, -4))]
    # The last place that ends a stretch: from there on no later one has as high a sum.
    highest = np.maximum.accumulate(gain[places + 1][::-1])
    last = places[len(places) - 1 - np.searchsorted(highest, gain[places])]
    best = int(np.argmax(last - places))
    start, end = int(places[best]), int(last[best]) + 1
    return low + start, end - start, int(equal[start:end].sum())


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        words, ends = word_hashes(part.column("text"), PUNCTUATION)
        for row in range(part.num_rows):
            own = words[ends[row] : ends[row + 1]]
            hashes = window_hashes(own)
            starts = np.tile(np.arange(hashes.shape[1], dtype=np.int32), len(MASKS))
            flat = hashes.reshape(-1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("item").slice(row, 1).take(pa.array(np.zeros(len(flat), np.int32))),
                    pa.array(flat),
                    pa.array(starts),
                ],
                names=["item", "hash", "item_start"],
            )


def _regions(bitmap: np.ndarray, schema: pa.Schema):
    """Scan documents: stretches of words around windows whose hash the bitmap holds."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words, ends = word_hashes(part.column("text"), PUNCTUATION)
            hashes = window_hashes(words)
            mask, at = np.nonzero(marked(bitmap, hashes))
            order = np.argsort(at, kind="stable")
            mask, at = mask[order], at[order]
            row = np.searchsorted(ends, at, side="right") - 1
            inside = at + SPAN <= ends[row + 1]
            mask, at, row = mask[inside], at[inside], row[inside]
            new = np.r_[True, (np.diff(at) > AROUND) | (np.diff(row) > 0)] if len(at) else np.zeros(0, bool)
            first = np.flatnonzero(new)
            last = np.r_[first[1:], len(at)][: len(first)]
            columns: list[list] = [[], [], [], [], []]
            for a, b in zip(first, last, strict=True):
                start = max(ends[row[a]], at[a] - AROUND)
                end = min(ends[row[a] + 1], at[b - 1] + SPAN + AROUND)
                values = (
                    row[a],
                    start - ends[row[a]],
                    words[start:end].view(np.int64),
                    hashes[mask[a:b], at[a:b]].view(np.int64),
                    (at[a:b] - start).astype(np.int32),
                )
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            keys = part.column("key").take(pa.array(np.array(columns[0], np.int64)))
            yield pa.RecordBatch.from_arrays(
                [keys, *[pa.array(c, schema.field(i + 1).type) for i, c in enumerate(columns[1:])]], schema=schema
            )

    return tasks


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        found = []
        for row, (doc, item, shift) in enumerate(
            zip(part.column("words"), part.column("item_words"), part.column("shift").to_pylist(), strict=True)
        ):
            best = overlaps(doc.values.to_numpy(), item.values.to_numpy(), shift)
            if best and best[1] >= MIN_WORDS:
                found.append((row, best[0] + shift, best[1], best[2]))
        rows, starts, lengths, equal = zip(*found, strict=True) if found else ((), (), (), ())
        at = pa.array(rows, pa.int64())
        offset = part.column("start").take(at).to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [
                part.column("key").take(at),
                part.column("item").take(at),
                pa.array(offset + np.array(starts, np.int64), pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.array(equal, pa.int64()),
            ],
            names=["key", "item", "start_word", "n_words", "n_equal"],
        )


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        words, ends = word_hashes(part.column("text"), PUNCTUATION)
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(words.view(np.int64)))
        yield pa.RecordBatch.from_arrays([part.column("item"), lists], names=["item", "item_words"])


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Overlaps of documents with benchmark items: one row per document, item and place.

    Columns: the two keys, ``start_word`` (the overlap's first word in the
    document), ``n_words`` and ``n_equal`` (how many of them are the same).  An
    overlap has at least 13 words, 4 of 5 of them equal, regardless of case and
    ASCII punctuation, and begins and ends with an equal one.  Items with equal
    text are searched once, under their smallest key.  Null and empty texts, and
    items of fewer than 13 words, overlap with nothing; documents with repeated
    or null keys are each reported.
    """
    spark = docs.sparkSession
    items = (
        benchmark.select(F.col(item_key).alias("item"), F.lower(item_text).alias("text"))
        .filter("text is not null")
        .groupBy("text")
        .agg(F.min("item").alias("item"))
    )
    items = materialize(items.select("item", "text"), "items")
    item_type = arrow_type(benchmark, item_key)
    seeds = materialize(
        items.mapInArrow(_seeds, f"item {item_type}, hash long, item_start int").distinct(), "seeds"
    )

    shared = spark.sparkContext.broadcast(hash_bitmap(seeds, "hash"))

    key_type = arrow_type(docs, key)
    rows = docs.select(F.col(key).alias("key"), F.lower(text).alias("text"))
    fields = "start long, words array<long>, hashes array<long>, starts array<int>"
    arrow = rows.limit(0).select("key").toArrow().schema
    for name, kind in (("start", pa.int64()), ("words", pa.list_(pa.int64())), ("hashes", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32()))):
        arrow = arrow.append(pa.field(name, kind))

    def scan(batches):
        return _regions(shared.value, arrow)(batches)

    regions = materialize(
        rows.mapInArrow(scan, f"key {key_type}, {fields}").withColumn("region", F.monotonically_increasing_id()),
        "regions",
    )
    hits = regions.select("region", F.explode(F.arrays_zip("hashes", "starts")).alias("hit")).select(
        "region", F.col("hit.hashes").alias("hash"), F.col("hit.starts").alias("at")
    )
    aligned = hits.join(seeds, "hash").select("region", "item", (F.col("at") - F.col("item_start")).alias("shift"))
    texts = items.mapInArrow(_item_words, f"item {item_type}, item_words array<long>")
    pairs = (
        aligned.distinct()
        .join(regions.select("region", "key", "start", "words"), "region")
        .join(texts, "item")
        .select("key", "start", "words", "item", "item_words", "shift")
    )
    found = pairs.mapInArrow(
        _verify, f"key {key_type}, item {item_type}, start_word long, n_words long, n_equal long"
    )
    return found.distinct().withColumnsRenamed({"key": key, "item": item_key})
