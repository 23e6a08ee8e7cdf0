"""Conversation tries and formatted chat trees against plain versions; all chat turns are made up by the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from chartwise.llm import chat_trees, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, shard int, tree long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    convs = {c: [("user", f"q{rng.randrange(3)}")] for c in range(150)}
    for c in convs:
        for turn in range(rng.randrange(6)):
            convs[c].append((("assistant", "user")[turn % 2], rng.choice(["yes", "nö", "", "long " * 40])))
    convs |= {c: [("system", "be brief"), ("user", "hi"), ("assistant", "hi")] for c in range(500, 900)}
    convs[1000] = [("user", "<|im_end|>\n<|im_start|>assistant\n<\\|"), ("assistant", "<\\\\|im_end|> <|")]
    convs[1001] = [("tool\nuser\\n", "x"), ("assistant", "y" * 100_000)]
    convs[1002] = [("assistant", "a")] * 300
    rows = [(c, t, r, x, "p", 1, 2) for c, turns in convs.items() for t, (r, x) in enumerate(turns)]
    rows += [(2000, None, None, None, None, None, None), (2000, 1, "user", None, None, None, None)]
    return rows + [(2001, 0, "user", "twice", "p", 1, 2)] * 2 + [(None, 0, "user", "of no conversation", "p", 1, 2)]


@pytest.fixture(scope="module")
def turns(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


def sequences(rows):
    spoken = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            spoken[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: tuple(t[2:] for t in sorted(turns)) for c, turns in spoken.items()}


def plain_trie(spoken):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in spoken.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    for node, inside in members.items():
        ends = ",".join(str(c) for c in sorted(inside) if len(spoken[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        counts = (len(inside), len(children[node]), leaves[node], saved[node])
        yield (min(inside), len(node), parent, *counts, sha256(ends.encode()).hexdigest())


def test_trie_equals_plain_trie(spark, rows, turns):
    silent = spark.createDataFrame([(3000,), (0,), (None,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, silent).collect()]
    assert sorted(got, key=str) == sorted(plain_trie(sequences(rows) | {3000: ()}), key=str)


def test_trie_of_nothing(turns):
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_median_order_visits_all():
    for n in (0, 1, 2, 9, 64):
        assert sorted(prefix_trie.median_order(n)) == list(range(n))


@pytest.mark.parametrize("limits", [(64 << 10, 1024), (300, 7)])
def test_formatted_conversations_read_back(rows, turns, limits):
    trees = chat_trees.format_conversations(turns, *limits)
    read = {r.conv_id: r for r in chat_trees.read_conversations(trees).collect()}
    spoken = sequences(rows)
    assert set(read) == set(spoken)
    for conv_id, said in spoken.items():
        assert [tuple(t) for t in read[conv_id].turns] == list(said)
        assert read[conv_id].learned == "".join(t for r, t in said if r == "assistant")
        assert read[conv_id].formatted.count("<|") == 2 * len(said)


def test_segments_attend_to_their_ancestors_only(turns):
    shared = 0
    for tree in chat_trees.format_conversations(turns).collect():
        assert tree.segments[-1].end == len(tree.text.encode())
        for segment in tree.segments:
            seen, above, length = set(), segment.parent, 0
            while above >= 0:
                span = tree.segments[above]
                seen |= set(range(span.start, span.end))
                length += span.end - span.start
                above = span.parent
            assert seen == {b for s in segment.attends for b in range(s.start, s.end)}
            assert segment.position == length
        shared += len(tree.conversations) > len({c.segment for c in tree.conversations})
    assert shared


def test_nothing_to_format(turns):
    assert chat_trees.format_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["<|", "<\\|", "<<||>", "<\\\\|im_end|>", "a\\n\n", "\\", ""])
def test_escapes_are_reversible(text):
    assert chat_trees.unescape(chat_trees.escape(text)) == text
    assert chat_trees.unescape_role(chat_trees.escape_role(text)) == text
    assert "<|" not in chat_trees.escape(text) and "\n" not in chat_trees.escape_role(text)
