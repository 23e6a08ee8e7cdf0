"""Remove long byte strings that occur more than once in a corpus.

The method is the longest-previous-factor array: for every position, the length
of the longest string that starts there and also starts earlier.  It follows from
the suffix array: the nearest entries above and below with a smaller position are
the best earlier matches.  Positions with a factor of at least ``length`` start a
repeated string.  The mirrored array does the same for later matches.

A suffix array of a whole corpus fits in no task, so strings that may be equal
are brought together first.  Every window of ``length`` bytes is represented by
the gram in it with the smallest hash, its anchor.  Equal windows have equal
anchors at equal offsets.  Only anchors that occur twice matter, and where the
whole surroundings of an anchor occur twice, all of its windows do.  What is
left, the edges of repeated passages, is put into suffix order anchor by anchor.

An anchor with very many different surroundings would be too much for one task.
Its windows are compared by a hash of their bytes in a grouped count instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm.batches import arrow_type, mix, text_bytes, text_slices
from chartwise.llm.hash_filter import may_occur
from chartwise.operators import materialize

LENGTH = 400
GRAM = 200
MAX_SURROUNDINGS = 4_000
BATCH_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class WindowHashes:
    """Hashes of any stretch of a byte array in constant time each."""

    def __init__(self, data: np.ndarray):
        powers = np.cumprod(np.r_[np.uint64(1), np.full(len(data), _BASE)])
        self.inverse = np.cumprod(np.r_[np.uint64(1), np.full(len(data), _INVERSE)])
        self.sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])]

    def of(self, start, length) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.inverse[start])


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, length: int, gram: int) -> tuple[WindowHashes, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the text's hashes, first windows, run lengths, anchor places."""
    hashes = WindowHashes(data)
    grams = hashes.of(np.arange(len(data) - gram + 1), gram)
    # The hash decides, then the leftmost place, so equal windows choose alike.
    keyed = (grams & ~np.uint64((1 << 32) - 1)) | np.arange(len(grams), dtype=np.uint64)
    chosen = smallest_in_window(keyed, length - gram + 1)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    place = (chosen[first] & np.uint64((1 << 32) - 1)).astype(np.int64)
    return hashes, first, np.diff(np.r_[first, len(chosen)]), place


def _scan(length: int, gram: int):
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            data, ends = text_bytes(part.column("text"))
            ids = part.column("id").to_numpy()
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for row in np.flatnonzero(np.diff(ends) >= length):
                hashes, first, run, place = anchors(data[ends[row] : ends[row + 1]], length, gram)
                around = mix(hashes.of(first, run + length - 1) + (place - first).astype(np.uint64))
                values = (hashes.of(place, gram).view(np.int64), around.view(np.int64), np.full(len(run), ids[row]))
                for column, value in zip(columns, (*values, first, run), strict=True):
                    column.append(value)
            arrays = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.astype(t)) for a, t in zip(arrays, ("i8", "i8", "i8", "i4", "i4"), strict=True)],
                names=["anchor", "around", "id", "first", "run"],
            )

    return tasks


def longest_matches(data: np.ndarray, starts: np.ndarray, limit: int, earlier: bool = True) -> np.ndarray:
    """For each start, the length of its longest match with an earlier (or later) one.

    Lengths are told in halving steps: ``limit``, half of it, a quarter and so on,
    else 0.  Sorting by the hashes of ever longer prefixes puts starts next to each
    other in the order of what they share.  That is suffix order but for the order
    of different strings, which the method does not use.  The nearest earlier
    start on either side in that order has the longest match.
    """
    hashes = WindowHashes(data)
    steps = [limit >> k for k in range(4, -1, -1) if limit >> k]
    prefixes = [hashes.of(starts, n) for n in steps]
    ranking = np.lexsort((starts, *reversed(prefixes)))
    order = starts[ranking]
    time = order if earlier else -order
    best = np.zeros(len(order), np.int64)
    for side in (-1, 1):
        near = np.arange(len(order)) + side
        at = np.arange(len(order))
        while len(at):  # jump over starts on the wrong side in time
            at = at[(near[at] >= 0) & (near[at] < len(order))]
            at = at[time[near[at]] > time[at]]
            near[at] = near[near[at]]
        at = np.flatnonzero((near >= 0) & (near < len(order)))
        a, b = ranking[at], ranking[near[at]]
        for prefix, n in zip(prefixes, steps, strict=True):
            same = at[prefix[a] == prefix[b]]
            best[same] = np.maximum(best[same], n)
    out = np.empty(len(order), np.int64)
    out[ranking] = best
    return out


def _runs(ids: np.ndarray, firsts: np.ndarray, where: np.ndarray) -> pa.RecordBatch:
    """Marked windows of consecutive starts as runs; ``firsts`` are starts within their texts."""
    at = np.flatnonzero(where)
    new = np.r_[True, (np.diff(at) > 1) | (np.diff(firsts[at]) != 1) | (np.diff(ids[at]) != 0)] if len(at) else at
    begin = np.flatnonzero(new)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids[at[begin]], pa.int64()),
            pa.array(firsts[at[begin]].astype(np.int32)),
            pa.array(np.diff(np.r_[begin, len(at)]).astype(np.int32)),
        ],
        names=["id", "first", "run"],
    )


def _windows(part: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined surroundings, and each window's start in them, text and start in that text."""
    pieces = part.column("bytes").to_pylist()
    run = part.column("run").to_numpy().astype(np.int64)
    begin = np.r_[0, np.cumsum([len(p) for p in pieces])[:-1]].astype(np.int64)
    within = np.arange(run.sum()) - np.repeat(np.cumsum(run) - run, run)
    first = np.repeat(part.column("first").to_numpy().astype(np.int64), run) + within
    ids = np.repeat(part.column("id").to_numpy(), run)
    return np.frombuffer(b"".join(pieces), np.uint8), np.repeat(begin, run) + within, ids, first


def _suffix_order(length: int):
    """Runs of repeated windows from surroundings sorted by anchor, whole anchors at a time."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def solve(table: pa.Table) -> pa.RecordBatch:
            data, starts, ids, first = _windows(table, length)
            repeated = longest_matches(data, starts, length) >= length
            repeated |= longest_matches(data, starts, length, earlier=False) >= length
            return _runs(ids, first, repeated)

        for part in batches:
            for piece in (part.slice(i, 4096) for i in range(0, part.num_rows, 4096)):
                held.append(piece)
                if sum(p.nbytes for p in held) < BATCH_BYTES:
                    continue
                table = pa.Table.from_batches(held)
                names = table.column("anchor").to_numpy()
                last = int(np.searchsorted(names, names[-1]))
                if last:
                    yield solve(table.slice(0, last))
                    held = table.slice(last).to_batches()
        if held:
            yield solve(pa.Table.from_batches(held))

    return tasks


def _hashed_windows(length: int):
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for i in range(0, part.num_rows, 1024):
                data, starts, ids, first = _windows(pa.Table.from_batches([part.slice(i, 1024)]), length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(WindowHashes(data).of(starts, length).view(np.int64)),
                        pa.array(ids),
                        pa.array(first.astype(np.int32)),
                    ],
                    names=["window", "id", "first"],
                )

    return tasks


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the surroundings of anchors out of their texts."""
    for part in text_slices(batches, "text"):
        data, ends = text_bytes(part.column("text"))
        wanted = part.column("wanted")
        owner = np.repeat(np.arange(part.num_rows), np.diff(wanted.offsets.to_numpy()))
        each = wanted.flatten()
        columns = {f.name: each.field(f.name) for f in each.type}
        begin = ends[owner] + columns["first"].to_numpy()
        size = columns["size"].to_numpy()
        pieces = [data[a : a + n].tobytes() for a, n in zip(begin, size, strict=True)]
        for i in range(0, len(pieces), 4096):
            piece = slice(i, i + 4096)
            yield pa.RecordBatch.from_arrays(
                [
                    columns["anchor"][piece],
                    columns["many"][piece],
                    part.column("id").take(pa.array(owner[piece])),
                    columns["first"][piece],
                    columns["run"][piece],
                    pa.array(pieces[piece], pa.binary()),
                ],
                names=["anchor", "many", "id", "first", "run", "bytes"],
            )


def repeated_runs(texts: DataFrame, length: int, gram: int, max_surroundings: int) -> DataFrame:
    """Places where repeated strings start in texts (``id``, ``text``), as runs: ``id``, ``first``, ``run``."""
    found = materialize(
        texts.mapInArrow(_scan(length, gram), "anchor long, around long, id long, first int, run int"), "anchors"
    )
    twice = materialize(found.groupBy("anchor").count().filter("count > 1").select("anchor"), "twice")
    found = materialize(found.filter(may_occur(twice, "anchor", F.col("anchor"))), "found")

    surroundings = materialize(
        found.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("id", "first", "run")).alias("one")),
        "surroundings",
    )
    whole = found.join(surroundings.filter("n > 1").select("anchor", "around"), ["anchor", "around"])

    differing = surroundings.groupBy("anchor").agg(F.count("*").alias("m")).filter("m > 1")
    wanted = (
        surroundings.join(differing, "anchor")
        .select(
            F.col("one.id").alias("id"),
            F.struct(
                "anchor",
                (F.col("m") > max_surroundings).alias("many"),
                F.col("one.first").alias("first"),
                F.col("one.run").alias("run"),
                (F.col("one.run") + (length - 1)).alias("size"),
            ).alias("wanted"),
        )
        .groupBy("id")
        .agg(F.collect_list("wanted").alias("wanted"))
    )
    wanted = materialize(wanted, "wanted")
    near = texts.filter(may_occur(wanted, "id", F.col("id"))).join(wanted, "id")
    pieces = materialize(
        near.select("id", "text", "wanted").mapInArrow(
            _cut_out, "anchor long, many boolean, id long, first int, run int, bytes binary"
        ),
        "pieces",
    )
    runs = "id long, first int, run int"
    sorted_pieces = pieces.filter("not many").repartition("anchor").sortWithinPartitions("anchor", "id", "first")
    edges = sorted_pieces.mapInArrow(_suffix_order(length), runs)

    windows = pieces.filter("many").mapInArrow(_hashed_windows(length), "window long, id long, first int")
    common = windows.groupBy("window").count().filter("count > 1").select("window")
    hashed = windows.join(common, "window").select("id", "first", F.lit(1).alias("run"))
    return whole.select("id", "first", "run").unionByName(edges).unionByName(hashed)


def _remove(length: int):
    """Cut the bytes that repeated strings cover out of each text."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            data, ends = text_bytes(part.column("text"))
            spans, kept = [], []
            for row, runs in enumerate(part.column("runs").to_pylist()):
                own = data[ends[row] : ends[row + 1]]
                change = np.zeros(len(own) + 1, np.int64)
                for r in runs or ():
                    change[r["first"]] += 1
                    change[r["first"] + r["run"] + length - 1] -= 1
                covered = np.cumsum(change)[:-1] > 0
                edge = np.flatnonzero(np.diff(np.r_[False, covered, False]))
                spans.append([{"start": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()])
                kept.append(own[~covered].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(spans, kind), pa.array(kept, pa.binary())], names=["key", "removed", "kept"]
            )

    return tasks


def remove_repeats(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = LENGTH,
    gram: int = GRAM,
    max_surroundings: int = MAX_SURROUNDINGS,
) -> DataFrame:
    """Key, ``removed`` (byte ranges, the end excluded) and ``kept`` (the remaining bytes) of every row.

    A byte is removed if it lies in a string of ``length`` bytes that also starts
    somewhere else, in the same or in another text.  All copies go, the first
    included, and all are judged on the texts as given.  Null and empty texts
    have nothing to remove; a repeated row counts as another text.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("id", F.xxhash64("key", "text"))
    runs = repeated_runs(rows.select("id", "text"), length, gram, max_surroundings)
    runs = materialize(runs.groupBy("id").agg(F.collect_list(F.struct("first", "run")).alias("runs")), "runs")
    touched = may_occur(runs, "id", F.col("id"))
    spans = "array<struct<start: bigint, end: bigint>>"
    cut = (
        rows.filter(touched)
        .join(runs, "id", "left")
        .select("key", "text", "runs")
        .mapInArrow(_remove(length), f"key {arrow_type(docs, key)}, removed {spans}, kept binary")
    )
    whole = rows.filter(~touched).select(
        "key", F.array().cast(spans).alias("removed"), F.encode("text", "UTF-8").alias("kept")
    )
    return cut.unionByName(whole).withColumnRenamed("key", key)
