"""Near-duplicate texts by MinHash banding, odd sketches and exact verification.

A text is the set of its five-word shingles, and two texts are linked when these
sets have a Jaccard similarity of 0.75 or more.

1. Each text gets 128 MinHash samples.  They are cut into 32 bands of four;
   texts that agree on a band are candidates.  A linked pair misses all bands
   with a probability of at most 5e-6.  The samples are also folded into an odd
   sketch: each sample flips one bit of a bitmap, so the bits in which two
   bitmaps differ tell how many samples differ.
2. Texts with equal sets form one class, of which only one member goes on.
3. Candidates that hang together form clusters.  Within a cluster, odd sketches
   rule out dissimilar pairs, and the full sets decide about all others unless
   both texts are connected already.
4. The components of the confirmed links are the groups.

A cluster too large for one task is cut into parts.  Each part is compared with
itself and with the first one, which connects nearly everything.  Texts outside
the cluster's largest component are then compared with every part.  No link
between components can be missed, and no step makes a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwise.llm.batches import arrow_type, mix, text_slices, word_hashes
from chartwise.llm.components import connected_components
from chartwise.operators import materialize

WORDS = 5
PERCENT = 75
SAMPLES, BANDS = 128, 32
SKETCH_BITS = 1024
PART_TEXTS, PART_SHINGLES = 2_000, 2_000_000

_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_LOW = np.uint64((1 << 52) - 1)


def _most_different_bits() -> int:
    """Sketch bits in which a linked pair may differ, six standard deviations allowed for."""
    apart = 1 - PERCENT / 100
    samples = SAMPLES * apart + 6 * (SAMPLES * apart * (1 - apart)) ** 0.5
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * samples))) + 1


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 52-bit hashes, and each text's range of them.

    A text of one to four words has one shingle, all of its words.
    """
    words, ends = word_hashes(column)
    n_words = np.diff(ends)
    row = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    place = np.arange(len(words)) - np.repeat(ends[:-1], n_words)
    padded = np.r_[words, np.zeros(WORDS, np.uint64)]
    total = np.zeros(len(words), np.uint64)
    length = np.repeat(n_words, n_words)
    for i in range(WORDS):
        inside = place + i < length
        total += np.where(inside, padded[i : i + len(words)], np.uint64(i + 1)) * (_SEEDS[i] + np.uint64(2 * i))
    begins = (place == 0) | (place + WORDS <= length)
    packed = np.sort((row[begins] << np.uint64(52)) | (mix(total[begins]) >> np.uint64(12)))
    if len(packed):
        packed = packed[np.r_[True, packed[1:] != packed[:-1]]]
    edges = np.searchsorted(packed >> np.uint64(52), np.arange(len(n_words) + 1, dtype=np.uint64))
    return packed & _LOW, edges


def _digests(sets: np.ndarray, edges: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Two independent 64-bit sums over each non-empty set, equal for equal sets."""
    return [np.add.reduceat(mix(sets + np.uint64(s << 52)), edges[:-1][rows]).view(np.int64) for s in (1, 2)]


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        sets, edges = shingle_sets(part.column("text"))
        rows = np.flatnonzero(np.diff(edges))
        starts = edges[:-1][rows]
        bits = np.zeros((len(rows), SKETCH_BITS), np.uint8)
        bands = np.zeros((len(rows), BANDS), np.uint64)
        if len(rows):
            spread = mix(sets)
            each = np.arange(len(rows))
            for k, seed in enumerate(_SEEDS):
                least = np.minimum.reduceat(spread * seed, starts)
                band = k * BANDS // SAMPLES
                bands[:, band] = mix(bands[:, band] + least + np.uint64(band))
                bits[each, (mix(least + seed) % np.uint64(SKETCH_BITS)).astype(np.int64)] ^= 1
        sketches = np.packbits(bits, axis=1)
        digests = _digests(sets, edges, rows) if len(rows) else [np.zeros(0, np.int64)] * 2
        full = np.full(part.num_rows, -1)
        full[rows] = np.arange(len(rows))
        at = pa.array(full, mask=full < 0)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.reshape(-1).view(np.int64)), BANDS)
        yield pa.RecordBatch.from_arrays(
            [
                part.column("key"),
                pa.array(np.diff(edges).astype(np.int64)),
                *[pa.array(d).take(at) for d in digests],
                lists.cast(pa.list_(pa.int64())).take(at),
                pa.array([s.tobytes() for s in sketches], pa.binary()).take(at),
            ],
            names=["key", "n_shingles", "d1", "d2", "bands", "sketch"],
        )


def _member_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the full set to each member; rows of another text under the same key are left out."""
    for part in text_slices(batches, "text"):
        sets, edges = shingle_sets(part.column("text"))
        rows = np.flatnonzero(np.diff(edges))
        if not len(rows):
            continue
        own = _digests(sets, edges, rows)[0] == part.column("d1").to_numpy(zero_copy_only=False)[rows]
        lists = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(sets.view(np.int64)))
        at = pa.array(rows[own])
        names = ["key", "cluster", "part", "parts", "sketch"]
        columns = [part.column(n).take(at) for n in names]
        yield pa.RecordBatch.from_arrays([*columns, lists.take(at)], names=[*names, "shingles"])


def link_texts(sketches: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of positions whose links connect all texts that are connected among the given ones."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    group = np.arange(n)
    most = _most_different_bits()
    links = []
    for i in range(n - 1):
        others = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        if not len(others):
            continue
        apart = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        others = others[apart <= most]
        if not len(others):
            continue
        own, joined = sets[i], np.concatenate([sets[j] for j in others])
        found = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
        common = np.add.reduceat(found.astype(np.int64), np.r_[0, np.cumsum(sizes[others])[:-1]])
        for j in others[100 * common >= PERCENT * (sizes[i] + sizes[others] - common)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((i, int(j)))
    return links


def _link_group(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    keys = table.column("key")
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(keys), -1)
    shingles = table.column("shingles").combine_chunks()
    flat, at = shingles.values.to_numpy(), shingles.offsets.to_numpy()
    links = link_texts(sketches, [flat[a:b] for a, b in zip(at[:-1], at[1:], strict=True)])
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": keys.take(pa.array(pairs[:, 0])), "b": keys.take(pa.array(pairs[:, 1]))})


def _clusters(classes: DataFrame) -> DataFrame:
    """``key`` and ``cluster`` of the classes that share a band with another class."""
    banded = classes.select("key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    stars = banded.join(shared.filter("first <> last"), "band").filter("key <> first").select("key", "first")
    return connected_components(stars, "key", "first").withColumnsRenamed({"node": "key", "component": "cluster"})


def group_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    part_texts: int = PART_TEXTS,
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """Key, ``n_shingles``, ``component`` (smallest key reachable by links) and ``kept`` of every row.

    ``kept`` is true for the text whose key names the component.  Null texts and
    texts without words have no shingles and are linked with nothing.  Rows with
    a null key take no part: they have a null component and are kept.  Repeated
    rows get the same answer each; of different texts under one key, the
    component is that of the text whose own links lead to the smallest key.
    """
    key_type = arrow_type(docs, key)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {key_type}, n_shingles long, d1 long, d2 long, bands array<long>, sketch binary"
    profiles = materialize(rows.mapInArrow(_profiles, schema), "profiles")
    named = profiles.filter("n_shingles > 0 and key is not null")
    classes = materialize(
        named.groupBy("d1", "d2").agg(
            F.min("key").alias("key"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
            F.first("sketch").alias("sketch"),
        ),
        "classes",
    )
    clusters = materialize(_clusters(classes), "clusters")
    parts = clusters.join(classes.select("key", "n_shingles"), "key").groupBy("cluster").agg(
        F.greatest(
            F.ceil(F.count("*") / part_texts), F.ceil(F.sum("n_shingles") / part_shingles)
        ).cast("int").alias("parts")
    )
    members = (
        clusters.join(parts, "cluster")
        .join(classes.select("key", "d1", "sketch"), "key")
        .withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    )
    fields = f"key {key_type}, cluster {key_type}, part int, parts int, sketch binary, shingles array<long>"
    sets = materialize(rows.join(members, "key").mapInArrow(_member_sets, fields), "sets")

    last = F.col("parts") - 1
    own = F.when(F.col("part") > 0, F.array("part")).when(last > 0, F.sequence(F.lit(1), last))
    tiles = sets.withColumn("tile", F.explode(F.coalesce(own, F.array(F.lit(0)))))
    link_schema = f"a {key_type}, b {key_type}"
    links = materialize(tiles.groupBy("cluster", "tile").applyInArrow(_link_group, link_schema), "links")
    if not sets.filter("parts > 2").isEmpty():
        links = links.unionByName(_remaining_links(sets, links, part_texts, link_schema))

    groups = connected_components(links).withColumnsRenamed({"node": "class", "component": "component"})
    joined = (
        profiles.select("key", "n_shingles", "d1", "d2")
        .join(classes.select("d1", "d2", F.col("key").alias("class")), ["d1", "d2"], "left")
        .join(groups, "class", "left")
    )
    component = F.when(F.col("key").isNotNull(), F.coalesce("component", "class", "key"))
    return joined.select(
        F.col("key").alias(key),
        "n_shingles",
        component.alias("component"),
        F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"),
    )


def _remaining_links(sets: DataFrame, links: DataFrame, block_texts: int, schema: str) -> DataFrame:
    """Links of texts outside their large cluster's main component with any part of the cluster."""
    groups = connected_components(links)
    large = sets.filter("parts > 2").join(groups.withColumnRenamed("node", "key"), "key", "left")
    large = materialize(large.withColumn("component", F.coalesce("component", "key")), "large")
    sizes = large.groupBy("cluster", "component").count()
    main = sizes.groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = large.join(main, "cluster").filter("component <> main")
    numbered = Window.partitionBy("cluster", "part").orderBy("key")
    block = F.concat_ws("/", "part", F.floor(F.row_number().over(numbered) / block_texts))
    outside = materialize(outside.withColumn("block", block), "outside")
    columns = ["cluster", "tile", "block", "key", "sketch", "shingles"]
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = outside.select("cluster", "block").distinct()
    both = (
        outside.withColumn("tile", every_part)
        .select(*columns)
        .unionByName(large.withColumn("tile", F.col("part")).join(blocks, "cluster").select(*columns))
    )
    return materialize(both.groupBy("cluster", "tile", "block").applyInArrow(_link_group, schema), "links")
