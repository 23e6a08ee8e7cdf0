"""A hidden Markov language model trained by Baum-Welch over a whole corpus.

A latent state, such as a language or a register, emits each word and moves on
to the next.  The most frequent words, the symbols, have their own probability
in every state.  All other words share one further symbol per state, within
which they are told apart by their corpus counts; this keeps the model's size
fixed while the counts grow with the corpus.

Training repeats two steps.  Every partition runs the forward-backward recursion
over stretches of its texts and adds up the expected emissions and transitions.
These are summed over all partitions and give the next model.  A mixture model
fitted on a bounded sample only supplies the starting point.

A text's likelihood is the exact scaled forward recursion over all of its words.
Counts of frequent words reach the tasks as a table of bounded size.  Words
beyond it are looked up in the full table by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwise.llm.batches import arrow_type, text_slices, word_hashes
from chartwise.llm.cutoffs import least_kept
from chartwise.operators import materialize

#: Stands for the end of a text, which is a token of its own.
END = np.uint64(0x5EED5EED5EED5EED)
STRETCH = 64
LARGE_COUNT = 2_000_000


@dataclass
class Vocabulary:
    """Counts of frequent tokens, sorted by hash, with the symbol of each, and the corpus totals."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    n_symbols: int
    tokens: int
    types: int
    rest_tokens: int

    @property
    def rest_types(self) -> int:
        return self.types - self.n_symbols


@dataclass
class Model:
    """Starting, transition and emission probabilities; the last symbol stands for all other words."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # one row per symbol, one column per state


def with_ends(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each text followed by its end, and each text's range of them."""
    words, ends = word_hashes(column)
    return np.insert(words, ends[1:], END), ends + np.arange(len(ends))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        hashes, n = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], names=["token", "n"])

    for part in text_slices(batches, "text"):
        held.append(with_ends(part.column("text"))[0])
        if sum(map(len, held)) > LARGE_COUNT:
            yield flush()
    if held:
        yield flush()


def read_vocabulary(counts: DataFrame, symbols: int, common: int) -> Vocabulary:
    """At most ``common`` of the most frequent tokens, of which the first ``symbols`` become symbols."""
    total = counts.agg(F.sum("n"), F.count("*")).first()
    # Words of one count are common together or not at all.
    top = counts.filter(F.col("n") >= F.lit(least_kept(counts, F.col("n"), common))).toArrow()  # 16 bytes a token
    top = top.sort_by([("n", "descending"), ("token", "ascending")])
    hashes = top.column("token").to_numpy().view(np.uint64)
    n = top.column("n").to_numpy()
    symbol = np.minimum(np.arange(len(n)), symbols).astype(np.int32)
    order = np.argsort(hashes)
    tokens, types = int(total[0] or 0), int(total[1])
    n_symbols = min(symbols, len(n))
    return Vocabulary(
        hashes[order], n[order], np.where(symbol < n_symbols, symbol, n_symbols)[order],
        n_symbols, tokens, types, tokens - int(n[:n_symbols].sum()),
    )


def _encode(shared):
    """Symbols of each text, its sums of logarithms of counts, and its tokens beyond the common ones."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v: Vocabulary = shared.value
        for part in text_slices(batches, "text"):
            tokens, ends = with_ends(part.column("text"))
            at = np.minimum(np.searchsorted(v.hashes, tokens), max(len(v.hashes) - 1, 0))
            known = v.hashes[at] == tokens if len(v.hashes) else np.zeros(len(tokens), bool)
            symbol = np.where(known, v.symbols[at], v.n_symbols) if len(v.hashes) else np.zeros(len(tokens), np.int32)
            logs = np.where(known, np.log10(v.counts[at] + 1.0), 0.0) if len(v.hashes) else np.zeros(len(tokens))
            rare = np.r_[0, np.cumsum(~known)]
            starts = ends[:-1]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key"),
                    part.column("train"),
                    pa.array(np.diff(ends)),
                    pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                    pa.array(np.add.reduceat(logs, starts)),
                    pa.array(np.add.reduceat(np.where(symbol == v.n_symbols, logs, 0.0), starts)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(symbol.astype(np.int32))),
                    pa.ListArray.from_arrays(
                        pa.array(rare[ends].astype(np.int32)), pa.array(tokens[~known].view(np.int64))
                    ),
                ],
                names=["key", "train", "n_tokens", "n_known", "all_logs", "rest_logs", "symbols", "rare"],
            )

    return tasks


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), offsets - offsets[0]


def first_guess(sample: np.ndarray, ends: np.ndarray, frequency: np.ndarray, states: int, seed: int) -> Model:
    """A model whose states are the components of a mixture of word distributions over whole texts."""
    top = min(2048, len(frequency))
    counts = np.zeros((len(ends) - 1, top))
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    seen = sample < top
    np.add.at(counts, (owner[seen], sample[seen]), 1.0)
    random = np.random.default_rng(seed)
    share = random.dirichlet(np.full(states, 0.3), size=len(counts))
    base = frequency / frequency.sum()
    within = np.tile(base[:top], (states, 1))
    for _ in range(40):
        within = share.T @ counts + 5.0 * base[:top] + 1e-9
        within /= within.sum(axis=1, keepdims=True)
        weight = share.sum(axis=0) + 1.0
        scores = counts @ np.log(within).T + np.log(weight / weight.sum())
        share = np.exp(scores - scores.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
    emit = np.tile(base[:, None], (1, states))
    emit[:top] = within.T * base[:top].sum()
    move = np.full((states, states), 0.02 / max(states - 1, 1))
    np.fill_diagonal(move, 0.98 if states > 1 else 1.0)
    return Model(weight / weight.sum(), move, emit / emit.sum(axis=0))


def expected_counts(
    model: Model, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of stretches of at most ``STRETCH`` tokens.

    ``first`` marks the stretches that begin a text; the others begin in any state.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, first = starts[order], lengths[order], first[order]
    states, longest = len(model.start), int(lengths[0])
    active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(longest)]
    forward, seen, scales = [], [], []
    for t, n in enumerate(active):
        before = np.tile(model.start, (n, 1)) if t == 0 else forward[-1][:n] @ model.move
        emitted = model.emit[symbols[starts[:n] + t]]
        now = before * emitted
        scale = now.sum(axis=1, keepdims=True)
        forward.append(now / scale)
        seen.append(emitted)
        scales.append(scale)
    moves = np.zeros((states, states))
    emissions = np.zeros_like(model.emit)
    after = np.ones((0, states))
    for t in range(longest - 1, -1, -1):
        n = active[t]
        backward = np.ones((n, states))
        if len(after):
            weighted = after * seen[t + 1] / scales[t + 1]
            backward[: len(after)] = weighted @ model.move.T
            moves += (forward[t][: len(after)].T @ weighted) * model.move
        share = forward[t] * backward
        at = symbols[starts[:n] + t]
        for k in range(states):
            emissions[:, k] += np.bincount(at, share[:, k], minlength=len(emissions))
        if t == 0:
            begin = share[first[:n]].sum(axis=0)
        after = backward
    return begin, moves, emissions


def _expectation(shared):
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        states = len(model.start)
        total = [np.zeros(states), np.zeros((states, states)), np.zeros_like(model.emit)]
        for part in batches:
            for i in range(0, part.num_rows, 256):
                symbols, ends = _flat(part.column("symbols").slice(i, 256))
                pieces = -(-np.diff(ends) // STRETCH)
                within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = np.repeat(ends[:-1], pieces) + within * STRETCH
                lengths = np.minimum(np.repeat(ends[1:], pieces) - starts, STRETCH)
                for a in range(0, len(starts), 8192):
                    piece = slice(a, a + 8192)
                    counts = expected_counts(model, symbols, starts[piece], lengths[piece], within[piece] == 0)
                    for sums, more in zip(total, counts, strict=True):
                        sums += more
        rows = np.vstack([total[0][None], total[1], total[2]])
        at = np.flatnonzero(rows.sum(axis=1) > 0)
        names = ["row", *[f"s{k}" for k in range(states)]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(at.astype(np.int32)), *[pa.array(rows[at, k].astype(np.float32)) for k in range(states)]],
            names=names,
        )

    return tasks


def improve(model: Model, encoded: DataFrame, frequency: np.ndarray) -> Model:
    """One Baum-Welch step over all training texts."""
    states = len(model.start)
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    columns = [f"s{k}" for k in range(states)]
    partial = encoded.select("symbols").mapInArrow(
        _expectation(shared), "row int, " + ", ".join(f"{c} float" for c in columns)
    )
    summed = partial.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()  # one row per symbol
    rows = np.zeros((1 + states + len(frequency), states))
    rows[summed.column("row").to_numpy()] = np.column_stack([summed.column(c).to_numpy() for c in columns])
    start = rows[0] + 1.0
    move = rows[1 : 1 + states] + 0.1
    # Each state keeps a small share of the corpus' word distribution, so no symbol is impossible in it.
    emit = rows[1 + states :] + 50.0 * (frequency / frequency.sum())[:, None]
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def log_likelihoods(model: Model, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Natural logarithm of each text's probability by the scaled forward recursion."""
    lengths = np.diff(ends)
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = ends[:-1][order], lengths[order]
    total = np.zeros(len(order))
    state = np.tile(model.start, (len(order), 1))
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, int(sizes[0]) + 1)) if len(sizes) else []
    for t, n in enumerate(active):
        before = state[:n] if t == 0 else state[:n] @ model.move
        state = before * model.emit[symbols[starts[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def _score(shared):
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            symbols, ends = _flat(part.column("symbols"))
            values = log_likelihoods(shared.value, symbols, ends) / np.log(10)
            names = [n for n in part.schema.names if n != "symbols"]
            yield pa.RecordBatch.from_arrays([*[part.column(n) for n in names], pa.array(values)], names=[*names, "hmm"])

    return tasks


def score_texts(
    docs: DataFrame,
    training: Column,
    key: str = "doc_id",
    text: str = "text",
    states: int = 8,
    steps: int = 3,
    symbols: int = 1 << 15,
    common: int = 1 << 18,
    sample: int = 3000,
    seed: int = 5,
) -> DataFrame:
    """Log-probabilities of every text under a model learned from the rows that ``training`` marks.

    Columns: the key, ``n_tokens`` (words and the end), ``n_known`` (tokens that
    occur in the training texts), ``train_tokens``, ``base_score`` (a smoothed
    unigram model) and ``score`` (the hidden Markov model), both as logarithms to
    base 10.  A null or empty text is the end alone.  Without training texts all
    words are unknown and both models are uniform.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(training, F.lit(False)).alias("train"), F.col(text).alias("text")
    )
    counts = rows.filter("train").select("text").mapInArrow(_count, "token long, n long")
    counts = materialize(counts.groupBy("token").agg(F.sum("n").alias("n")), "token-counts")
    vocabulary = read_vocabulary(counts, symbols, common)
    key_type = arrow_type(docs, key)
    sums = f"key {key_type}, train boolean, n_tokens long, n_known long, all_logs double, rest_logs double"
    encoded = materialize(
        rows.mapInArrow(
            _encode(spark.sparkContext.broadcast(vocabulary)), f"{sums}, symbols array<int>, rare array<long>"
        ).withColumn("row", F.monotonically_increasing_id()),
        "encoded",
    )

    model = _train(encoded.filter("train"), vocabulary, states, steps, sample, seed)
    scored = encoded.select("row", "key", "n_tokens", "n_known", "all_logs", "rest_logs", "symbols").mapInArrow(
        _score(spark.sparkContext.broadcast(model)),
        f"row long, {sums.replace(', train boolean', '')}, hmm double",
    )
    looked_up = (
        encoded.select("row", F.explode("rare").alias("token"))
        .join(counts, "token")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    v = vocabulary
    more = F.coalesce("more_logs", F.lit(0.0))
    base = F.col("all_logs") + more - F.col("n_tokens") * float(np.log10(float(v.tokens) + v.types + 1))
    # Tokens outside the symbols are emitted together, then told apart by their counts.
    rest = F.col("rest_logs") + more - F.col("n_rest") * float(np.log10(float(v.rest_tokens) + v.rest_types + 1))
    n_rest = encoded.select(
        "row", F.size(F.filter("symbols", lambda s: s == v.n_symbols)).alias("n_rest")
    )
    return (
        scored.join(n_rest, "row")
        .join(looked_up, "row", "left")
        .select(
            F.col("key").alias(key),
            "n_tokens",
            (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
            F.lit(v.tokens).cast("long").alias("train_tokens"),
            base.alias("base_score"),
            (F.col("hmm") + rest).alias("score"),
        )
    )


def _train(encoded: DataFrame, v: Vocabulary, states: int, steps: int, sample: int, seed: int) -> Model:
    """Fit the model; the starting guess comes from at most ``sample`` texts of up to 5,000 tokens.

    Those are the texts with the highest hashes, told by the first 20 bits, so
    they don't depend on how the documents are stored.
    """
    frequency = np.full(v.n_symbols + 1, 0.5)
    frequency[v.symbols[v.symbols < v.n_symbols]] += v.counts[v.symbols < v.n_symbols]
    frequency[-1] += v.rest_tokens
    short = encoded.filter("n_tokens <= 5000").withColumn("hash", F.xxhash64("key", "symbols"))
    last = F.lit(least_kept(short, F.shiftright("hash", 44), sample))
    some = short.filter(F.shiftright("hash", 44) >= last).orderBy("hash").select("symbols").toArrow()
    chosen = some.column("symbols").combine_chunks()
    if not len(chosen):
        return Model(np.ones(1), np.ones((1, 1)), (frequency / frequency.sum())[:, None])
    model = first_guess(*_flat(chosen), frequency, states, seed)
    for _ in range(steps):
        model = improve(model, encoded, frequency)
    return model
