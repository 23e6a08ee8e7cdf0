"""Chat formatting with shared beginnings: prefix trees of conversations for training.

Conversations that begin with the same turns are merged into trees.  A tree's
text holds every turn once, depth-first.  Each turn is a segment that knows its
position ids and which earlier parts of the text it attends to, namely the
turns before it in its conversation, so a model reads every conversation as if
it stood alone.

Tokens are the UTF-8 bytes of the text, as byte-level models read them: starts,
ends and positions count bytes.

A turn reads ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
line break.  ``<|`` cannot occur inside a role or text: a backslash goes between
the two characters, also where there are backslashes between them already, so
undoing it gives the text back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise.llm.turn_paths import TURN, conversation_paths, in_shards, turn_digest
from chartwise.operators import materialize

LEARNED_ROLE = "assistant"
TURN_PATTERN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

SPAN = "struct<start: int, end: int>"
SEGMENT = f"struct<parent: int, start: int, end: int, position: int, attends: array<{SPAN}>, learned: array<{SPAN}>>"
TREE_SCHEMA = (
    f"tree long, text string, segments array<{SEGMENT}>, conversations array<struct<conv_id: long, segment: int>>"
)
PLACE_SCHEMA = "conv_id long, tree long, place int, shared int"
READ_SCHEMA = "conv_id long, formatted string, turns array<struct<role: string, text: string>>, learned string"


def escape(text: str) -> str:
    """``text`` without ``<|``; ``unescape`` reverses it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """As ``escape``, for a role: it ends at the line break, so it must hold none itself."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _place_in_trees(tree_bytes: int, tree_conversations: int):
    """A function that deals the sorted conversations of a shard to trees, in order."""

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["path", "conv_id"])
        tree = int(rows["shard"].iloc[0]) << 32
        before, used, members, out = b"", 0, 0, []
        for conv_id, path, sizes in zip(rows["conv_id"], rows["path"], rows["sizes"]):
            shared = len(commonprefix([before, path])) // TURN
            added = int(sum(sizes[shared:]))
            if members and (used + added > tree_bytes or members == tree_conversations):
                tree, used, members, shared, added = tree + 1, 0, 0, 0, int(sum(sizes))
            out.append((conv_id, tree, members, shared))
            before, used, members = path, used + added, members + 1
        return pd.DataFrame(out, columns=["conv_id", "tree", "place", "shared"])

    return place


class _Tree:
    """A tree that grows by the turns of one conversation after the other."""

    def __init__(self, number: int):
        self.number, self.length = number, 0
        self.texts: list[str] = []
        self.segments: list[dict] = []
        self.path: list[int] = []
        self.conversations: list[dict] = []

    def add_turn(self, role: str, text: str) -> None:
        """Append a turn below the last one of the current path."""
        head, body, tail = f"<|im_start|>{escape_role(role)}\n", escape(text), "<|im_end|>\n"
        start = self.length
        text_start = start + len(head.encode())
        text_end = text_start + len(body.encode())
        self.length = text_end + len(tail)
        self.texts += [head, body, tail]
        attends, position, parent = [], 0, self.path[-1] if self.path else -1
        if self.path:
            above = self.segments[parent]
            position = above["position"] + above["end"] - above["start"]
            attends = [*above["attends"]]
            if attends and attends[-1]["end"] == above["start"]:
                attends[-1] = {"start": attends[-1]["start"], "end": above["end"]}
            else:
                attends.append({"start": above["start"], "end": above["end"]})
        learned = [{"start": text_start, "end": text_end}] if role == LEARNED_ROLE else []
        self.path.append(len(self.segments))
        self.segments.append(
            {"parent": parent, "start": start, "end": self.length, "position": position}
            | {"attends": attends, "learned": learned}
        )

    def row(self) -> pd.DataFrame:
        row = (self.number, "".join(self.texts), self.segments, self.conversations)
        return pd.DataFrame([row], columns=["tree", "text", "segments", "conversations"])


def _build_trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trees of turns that arrive sorted by tree, conversation and turn."""
    tree, place, depth = None, -1, 0
    for batch in batches:
        columns = [batch[c].tolist() for c in ("tree", "place", "shared", "conv_id", "role", "text")]
        for number, at, shared, conv_id, role, text in zip(*columns):
            if tree is None or tree.number != number:
                if tree is not None:
                    yield tree.row()
                tree, place = _Tree(number), -1
            if at != place:
                # The conversation leaves the last one's path after the turns they share.
                place, depth = at, 0
                del tree.path[shared:]
                tree.conversations.append({"conv_id": conv_id, "segment": -1})
            if depth >= shared:
                tree.add_turn(role, text)
            depth += 1
            tree.conversations[-1]["segment"] = tree.path[-1]
    if tree is not None:
        yield tree.row()


def format_conversations(
    turns: DataFrame, tree_bytes: int = 64 << 10, tree_conversations: int = 1024
) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as prefix trees, one row per tree.

    ``text`` is the formatted text.  ``segments`` lists its turns: the turn
    before it (``parent``, -1 for none), ``start`` and ``end`` in the text, the
    first ``position`` id (each further byte has the next one), the earlier
    spans it ``attends`` to, and the ``learned`` spans that the loss counts: the
    text of an assistant's turn, nothing of others.  ``conversations`` names the last
    segment of every conversation.

    A tree takes conversations in sorted order until it would exceed
    ``tree_bytes`` or ``tree_conversations``; a longer conversation has a tree
    of its own and stays whole.  A beginning shared by more conversations than
    fit in a tree is repeated in the next one.

    Turns are ordered by ``turn``, null first; equal numbers by role and text
    digest.  Null roles and texts are empty, repeated rows are further turns,
    rows without a conversation id are left out, and no rows give no trees.
    """
    spoken = turns.select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ).filter("conv_id is not null")
    size = F.octet_length("role") + F.octet_length("text") + len("<|im_start|>\n<|im_end|>\n")
    shards = in_shards(conversation_paths(spoken, size))
    placed = shards.groupBy("shard").applyInPandas(_place_in_trees(tree_bytes, tree_conversations), PLACE_SCHEMA)
    # Written, so that Spark knows its size and spares the texts a shuffle where it is small.
    placed = materialize(placed, "chat-places")
    order = ["tree", "place", F.col("turn").asc_nulls_first(), "role", turn_digest(F.col("role"), F.col("text"))]
    dealt = spoken.join(placed, "conv_id").repartition("tree").sortWithinPartitions(*order)
    return dealt.select("tree", "place", "shared", "conv_id", "role", "text").mapInPandas(_build_trees, TREE_SCHEMA)


def _read_trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for text, segments, conversations in zip(batch["text"], batch["segments"], batch["conversations"]):
            data, rows, last, read = text.encode(), [], None, ()
            for conversation in conversations:
                if conversation["segment"] != last:
                    last = conversation["segment"]
                    read = _read_segment(data, segments, last)
                rows.append((conversation["conv_id"], *read))
                if len(rows) == 64:
                    yield pd.DataFrame(rows, columns=["conv_id", "formatted", "turns", "learned"])
                    rows = []
            yield pd.DataFrame(rows, columns=["conv_id", "formatted", "turns", "learned"])


def _read_segment(data: bytes, segments: list[dict], last: int) -> tuple[str, list[dict], str]:
    """What the model sees at the end of a segment, its turns, and the text that the loss counts."""
    seen = [*segments[last]["attends"], segments[last]]
    formatted = b"".join(data[s["start"] : s["end"]] for s in seen).decode()
    turns = [{"role": unescape_role(r), "text": unescape(t)} for r, t in TURN_PATTERN.findall(formatted)]
    learned = []
    while last >= 0:
        for span in segments[last]["learned"]:
            learned.append(unescape(data[span["start"] : span["end"]].decode()))
        last = segments[last]["parent"]
    return formatted, turns, "".join(reversed(learned))


def read_conversations(trees: DataFrame) -> DataFrame:
    """Every conversation of formatted trees: its formatted text, its turns, and all text that the loss counts."""
    return trees.select("text", "segments", "conversations").mapInPandas(_read_trees, READ_SCHEMA)
