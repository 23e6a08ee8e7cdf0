"""Toxicity scores of restored text.

Insults are often disguised: digits and signs for letters (``1d10t``), letters
set apart (``i d i o t``) or repeated (``idiooot``).  Disguise is treated as a
noisy channel.  Every character of a suspicious word offers the letters it may
stand for, which makes a lattice, and the Viterbi algorithm finds the path that
a character language model together with the channel's costs finds likeliest.
Words without any sign of disguise have one path only and stay as they are.

Among letters set apart every gap is part of the lattice too: a word may go on or
end there.  Letter pairs alone cannot tell where, so that a path may also spell
words known from the labelled texts, at the cost of how rare they are.

The restored words are then scored by a logistic classifier on words and word
beginnings.  Which of these say anything is counted over all labelled documents;
the weights are fitted on a bounded sample of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm.batches import text_slices
from chartwise.llm.cutoffs import least_kept
from chartwise.llm.hash_filter import may_occur
from chartwise.operators import materialize

#: Letters that a sign or digit may stand for.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "*": "aeiou",
}
LETTERS = "abcdefghijklmnopqrstuvwxyzàâäáãçéèêëíîïñóôöúùûüß"
#: Natural logarithms of the channel: a letter shown as itself, as another sign, or once more.
KEPT, REPLACED, REPEATED = np.log(0.9), np.log(0.05), np.log(0.05)
#: Natural logarithm of the chance that a word is none of the known ones.
UNKNOWN = np.log(0.01)

TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
APART = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|])(?:[ .\-_*/](?:[^\W_]|[@$!|])){2,}(?!\S)")
EDGES = ".,;:?()[]{}<>\"'`“”«»„…%&#*$!~^=/\\-_"
SUSPICIOUS = re.compile(r"(?=.*[^\W\d_])(?:.*[0-9@$!|+€£*]|.*(.)\1\1)")

MAX_WORD = 40
CACHED = 300_000
_CODE = {c: i + 1 for i, c in enumerate(LETTERS)}


class Restorer:
    """Decodes disguised words under a character language model (log-probabilities of letter pairs).

    ``lexicon`` has the log-probabilities of known words.
    """

    def __init__(self, pairs: np.ndarray, lexicon: dict[str, float] | None = None):
        self.pairs = pairs.tolist()
        self.lexicon = lexicon or {}
        self.beginnings = {w[:n] for w in self.lexicon for n in range(1, len(w) + 1)}
        self.known: dict[str, str] = {}

    def decode(self, word: str) -> str:
        """The likeliest letters behind a word; signs that stand for no letter part it."""
        best = {"": (0.0, 0, "")}  # last letter -> log-probability, its code, text
        for shown in word:
            options = [(shown, KEPT)] if shown in _CODE else [(c, REPLACED) for c in LEET.get(shown, "")]
            if not options:
                continue
            step: dict[str, tuple[float, int, str]] = {}
            for last, (score, code, text) in best.items():
                for letter, cost in options:
                    value = score + cost + self.pairs[code][_CODE[letter]]
                    if letter not in step or value > step[letter][0]:
                        step[letter] = (value, _CODE[letter], text + letter)
                    if letter == last and score + REPEATED > step[letter][0]:
                        step[letter] = (score + REPEATED, code, text)
            best = step
        return max((s + self.pairs[c][0], t) for s, c, t in best.values())[1]

    def decode_apart(self, run: str) -> list[str]:
        """The likeliest words behind letters set apart, each gap being dropped or the end of a word.

        A path spells a known word or, letter by letter, an unknown one of at most MAX_WORD letters.
        """
        # The best path that ends a word here: its log-probability and its words, as (words before, last word).
        ended: tuple[float, tuple | None] = (0.0, None)
        # (spells a known word, its letters so far or the last letter) -> log-probability, letters, words before
        best: dict[tuple[bool, str], tuple[float, str, tuple | None]] = {}
        for shown in run:
            options = [(shown, KEPT)] if shown in _CODE else [(c, REPLACED) for c in LEET.get(shown, "")]
            if not options:
                continue
            step: dict[tuple[bool, str], tuple[float, str, tuple | None]] = {}

            def offer(known: bool, score: float, text: str, before: tuple | None, step=step) -> None:
                state = (known, text if known else text[-1])
                if state not in step or score > step[state][0]:
                    step[state] = (score, text, before)

            for letter, cost in options:
                code = _CODE[letter]
                offer(False, ended[0] + cost + UNKNOWN + self.pairs[0][code], letter, ended[1])
                if letter in self.beginnings:
                    offer(True, ended[0] + cost, letter, ended[1])
                for (known, _), (score, text, before) in best.items():
                    if text[-1] == letter:
                        offer(known, score + REPEATED, text, before)
                    if known and text + letter in self.beginnings:
                        offer(True, score + cost, text + letter, before)
                    elif not known and len(text) < MAX_WORD:
                        offer(False, score + cost + self.pairs[_CODE[text[-1]]][code], text + letter, before)
            best = step
            ended = max(
                (
                    (score + (self.lexicon.get(text, -np.inf) if known else self.pairs[_CODE[text[-1]]][0]), (before, text))
                    for (known, _), (score, text, before) in best.items()
                ),
                key=lambda path: path[0],
            )
        words, path = [], ended[1]
        while path:
            path, word = path
            words.append(word)
        return words[::-1]

    def word(self, raw: str) -> str:
        """A word in lower case without the signs around it, restored if it looks disguised."""
        found = self.known.get(raw)
        if found is None:
            low = raw.lower()
            found = low.strip(EDGES)
            if found and len(low) <= MAX_WORD and SUSPICIOUS.match(found):
                found = self.decode(found)
            if len(self.known) > CACHED:
                self.known.clear()
            self.known[raw] = found
        return found

    def words(self, text: str | None) -> set[str]:
        """The distinct restored words of a text, with those behind letters set apart."""
        text = text or ""
        out = {self.word(w) for w in set(TOKEN.findall(text))}
        for run in set(APART.findall(text)):
            out.update(self.decode_apart(run[::2].lower()))
        out.discard("")
        return out


def word_features(word: str) -> tuple[str, ...]:
    """What the classifier sees of a word: itself and its first four, five and six letters."""
    return (f"={word}", *{word[:n] for n in (4, 5, 6) if len(word) >= n})


def character_pairs(docs: DataFrame, text: str) -> np.ndarray:
    """Log-probabilities of letter pairs, counted over all documents; index 0 is a word's edge."""
    size = len(LETTERS) + 1

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = np.zeros(0x110000, np.uint8)
        for letter, code in _CODE.items():
            codes[ord(letter)] = codes[ord(letter.upper()[0])] = code
        total = np.zeros(size * size, np.int64)
        for part in text_slices(batches, "text"):
            joined = "\n".join(t for t in part.column("text").to_pylist() if t)
            seen = codes[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)].astype(np.int64)
            total += np.bincount(seen[:-1] * size + seen[1:], minlength=size * size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["pair", "n"])

    rows = docs.select(F.col(text).alias("text")).mapInArrow(tasks, "pair long, n long")
    counts = np.ones(size * size)
    for row in rows.groupBy("pair").agg(F.sum("n").alias("n")).collect():  # one row per pair of letters
        counts[row["pair"]] += row["n"]
    counts = counts.reshape(size, size)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def common_words(texts: DataFrame, most: int = 50_000) -> dict[str, float]:
    """Log-probabilities of the words that most texts have, as they are written."""
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")))
    counted = materialize(
        texts.select(words.alias("word"))
        .select(F.btrim("word", F.lit(EDGES)).alias("word"))
        .filter(F.col("word").rlike(f"^[{LETTERS}]{{1,{MAX_WORD}}}$"))
        .groupBy("word")
        .agg(F.count("*").alias("n")),
        "word-counts",
    )
    rows = counted.filter(F.col("n") >= F.lit(least_kept(counted, F.col("n"), most))).collect()
    total = sum(row["n"] for row in rows)
    return {row["word"]: float(np.log(row["n"] / total)) for row in rows}


def fit_weights(
    texts: DataFrame,
    pairs: np.ndarray,
    lexicon: dict[str, float],
    sample: int,
    features: int,
    min_docs: int,
    lift: float,
) -> tuple[dict[str, float], float]:
    """Weights of telling features and the intercept, from distinct labelled texts (``text``, ``label``)."""
    shared = texts.sparkSession.sparkContext.broadcast((pairs, lexicon))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, seen = Restorer(*shared.value), (Counter(), Counter())

        def flush():
            names = list(seen[0].keys() | seen[1].keys())
            columns = [pa.array(names, pa.string()), *[pa.array([c[n] for n in names], pa.int64()) for c in seen]]
            for c in seen:
                c.clear()
            return pa.RecordBatch.from_arrays(columns, names=["feature", "clean", "toxic"])

        for part in text_slices(batches, "text"):
            for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist(), strict=True):
                seen[label].update({f for w in tool.words(text) for f in word_features(w)})
            if len(seen[0]) + len(seen[1]) > 1_000_000:
                yield flush()
        yield flush()

    totals = texts.agg(F.sum(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).first()
    n, toxic = totals["n"] or 0, totals["toxic"] or 0
    base = (toxic + 0.5) / (n + 1.0)
    intercept = float(np.log(base / (1 - base)))
    if not 0 < toxic < n:
        return {}, intercept
    counted = texts.mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    telling = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / (n - toxic))
    likely = materialize(
        counted.filter(F.col("toxic") >= min_docs)
        .withColumn("lift", telling)
        .filter(F.col("lift") >= float(np.log(lift)))
        .select("feature", F.round(F.col("lift") * F.col("toxic"), 1).alias("weight")),
        "telling-features",
    )
    chosen = likely.filter(F.col("weight") >= F.lit(least_kept(likely, F.col("weight"), features)))
    chosen = chosen.orderBy("feature").collect()
    index = {row["feature"]: i for i, row in enumerate(chosen)}
    known = texts.sparkSession.sparkContext.broadcast(index)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, at = Restorer(*shared.value), known.value
        for part in text_slices(batches, "text"):
            found = [
                sorted({at[f] for w in tool.words(t) for f in word_features(w) if f in at})
                for t in part.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.array(found, pa.list_(pa.int32()))], names=["label", "features"]
            )

    # The texts with the highest hashes, told by the first 20 bits, are read where they lie.
    order = F.shiftright(F.xxhash64("text"), 44)
    last = F.lit(least_kept(texts, order, sample))
    rows = texts.filter(order >= last).mapInArrow(present, "label int, features array<int>").collect()
    return _logistic(rows, chosen, intercept)


def _logistic(rows, chosen, intercept: float) -> tuple[dict[str, float], float]:
    """Logistic regression with a quadratic penalty by gradient steps scaled for each feature."""
    owner = np.repeat(np.arange(len(rows)), [len(r["features"]) for r in rows])
    feature = np.array([f for r in rows for f in r["features"]], np.int64)
    label = np.array([r["label"] for r in rows], float)
    weights, bias = np.zeros(len(chosen)), intercept
    squares, bias_square = np.full(len(chosen), 1e-8), 1e-8
    for _ in range(400):
        margin = bias + np.bincount(owner, weights[feature], minlength=len(rows))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label
        slope = np.bincount(feature, error[owner], minlength=len(chosen)) + 0.3 * weights
        squares += slope**2
        bias_square += error.sum() ** 2
        weights -= 0.5 * slope / np.sqrt(squares)
        bias -= 0.5 * error.sum() / np.sqrt(bias_square)
    return {row["feature"]: float(w) for row, w in zip(chosen, weights, strict=True) if abs(w) > 1e-3}, float(bias)


def labelled_documents(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> DataFrame:
    """Every different text of the labelled documents once (``text``, ``toxic``), toxic if any copy is.

    Copies are told by hashes, so each text is fetched once; rows without a
    text, key or label are left out.
    """
    hashes = [F.xxhash64(text).alias("_first"), F.xxhash64(F.lit(1), text).alias("_second")]
    keyed = docs.filter(F.col(text).isNotNull()).select(F.col(key).alias("_key"), *hashes)
    marks = labels.filter(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias(label))
    chosen = (
        keyed.groupBy("_key", "_first", "_second")
        .agg(F.count("*").alias("rows"))
        .join(marks, "_key")
        .groupBy("_first", "_second")
        .agg(F.min(F.struct("_key", "rows")).alias("one"), F.max(label).alias(label))
        .select("one.*", "_first", "_second", label)
    )
    chosen = materialize(chosen, "labelled-keys")
    found = docs.filter(may_occur(chosen.select(F.xxhash64("_key").alias("hash")), "hash", F.xxhash64(key)))
    texts = found.select(F.col(key).alias("_key"), F.col(text).alias("text"), *hashes)
    texts = texts.join(chosen, ["_key", "_first", "_second"]).select("text", label, "rows")
    # Only a table that repeats whole rows gives a text more than once here.
    if chosen.filter("rows > 1").isEmpty():
        return texts.drop("rows")
    return texts.drop("rows").dropDuplicates(["text"])


def score_toxicity(
    docs: DataFrame,
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample: int = 40_000,
    features: int = 5_000,
    min_docs: int = 4,
    lift: float = 5.0,
) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 added; a higher one says that a reader would find it toxic.

    ``labelled`` has texts in ``text`` and 0 or 1 in ``label``; rows without a
    text or label are left out.  ``labelled_documents`` gives every text once.
    Feature counts cover all of them, while the weights
    are fitted on at most ``sample`` distinct texts and ``features`` features.
    Null and empty texts get the score of a text without any telling word, and
    without labels of both kinds every document gets the base rate.
    """
    spark = docs.sparkSession
    pairs = character_pairs(docs, text)
    texts = materialize(
        labelled.filter(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
            F.col(text).alias("text"), F.col(label).cast("int").alias("label")
        ),
        "labelled-texts",
    )
    lexicon = common_words(texts)
    weights, bias = fit_weights(texts, pairs, lexicon, sample, features, min_docs, lift)
    # Telling words are known however rare they are.
    rarest = min(lexicon.values(), default=0.0)
    lexicon = {f[1:]: rarest for f in weights if f.startswith("=")} | lexicon
    model = spark.sparkContext.broadcast((pairs, lexicon, weights, bias))

    @F.pandas_udf("double")
    def score(column: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs, lexicon, weights, bias = model.value
        tool = Restorer(pairs, lexicon)
        for part in column:
            margins = [
                bias + sum(weights.get(f, 0.0) for f in {f for w in tool.words(t) for f in word_features(w)})
                for t in part
            ]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30))))

    return docs.drop("score").withColumn("score", score(F.col(text)))
