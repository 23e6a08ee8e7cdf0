"""Exact token counts of a byte-level BPE tokenizer without encoding most of the text.

A byte-level BPE tokenizer splits a text into pre-tokens and merges the bytes of
each one by itself.  Most pre-tokens of ordinary text are vocabulary entries.
An entry counts as proven once the tokenizer has encoded it alone and returned
one token: merging is a function of the pre-token only, so it is one token
wherever it occurs.  The proof runs once per Python worker over the whole
vocabulary.  Counting then splits the text, adds one for every proven
pre-token, and has the library merge each other pre-token once.

The split pattern must classify characters as the tokenizer does, and Unicode
tables differ between versions.  Texts with a character outside the ranges for
which both agree are encoded whole by the library.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm.batches import arrow_type, text_slices

#: The split of a byte-level pre-tokenizer: contractions, letters, digits, other signs, white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Latin to Cyrillic, punctuation, currency, kana, Han and Hangul characters.
AGREED = r"\u0000-\u0557\u2010-\u2060\u20A0-\u20BF\u3040-\u3096\u30A1-\u30FA\u4E00-\u9FEF\uAC00-\uD7A3"
OUTSIDE = regex.compile(f"[^{AGREED}]")
CACHED = 400_000


class TokenCounter:
    """Counts tokens of texts with the tokenizer described by a JSON document."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        parsed = json.loads(spec)
        splitter = parsed["pre_tokenizer"]
        if parsed["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError("a byte-level tokenizer without normalizer or prefix space is needed")
        self.tokenizer = Tokenizer.from_str(spec)
        special = [regex.escape(t["content"]) for t in parsed["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        names = [self.tokenizer.decode([i]) for i in range(self.tokenizer.get_vocab_size())]
        single = {s for s in names if s and "\ufffd" not in s and SPLIT.fullmatch(s)}
        self.proven = {s: n for s, n in self._encoded(single) if n == 1}
        self.merged: dict[str, int] = {}

    def _encoded(self, texts) -> Iterator[tuple[str, int]]:
        texts = list(texts)
        for text, out in zip(texts, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            yield text, len(out)

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text, 0 for a null text."""
        whole = [i for i, t in enumerate(texts) if t and (OUTSIDE.search(t) or (self.special and self.special.search(t)))]
        counts = [0] * len(texts)
        for i in whole:
            counts[i] = len(self.tokenizer.encode(texts[i], add_special_tokens=False))
        rest = set(range(len(texts))).difference(whole)
        pieces = {i: SPLIT.findall(texts[i]) for i in rest if texts[i]}
        if len(self.merged) > CACHED:
            self.merged.clear()
        new = set().union(*pieces.values()) if pieces else set()
        self.merged.update(self._encoded(p for p in new if p not in self.proven and p not in self.merged))
        for i, parts in pieces.items():
            others = [p for p in parts if p not in self.proven]
            counts[i] = len(parts) - len(others) + sum(map(self.merged.__getitem__, others))
        return counts


@lru_cache(maxsize=2)
def counter(spec: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side already
    return TokenCounter(spec)


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``n_bytes`` and ``n_tokens`` of every row.

    ``tokenizer`` is the path of a tokenizer's JSON file, read here and sent to
    the tasks, which need no such file.  Special tokens are not added; strings
    of special tokens inside a text count as the library counts them by default.
    A null text has no bytes and no tokens.  Repeated rows are counted alike.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = counter(spec.value)
        for part in text_slices(batches, "text"):
            counts = tool.count(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["key", "n_bytes", "n_tokens"],
            )

    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text).alias("text"),
    )
    schema = f"key {arrow_type(docs, key)}, n_bytes long, n_tokens long"
    return rows.mapInArrow(tasks, schema).withColumnRenamed("key", key)
