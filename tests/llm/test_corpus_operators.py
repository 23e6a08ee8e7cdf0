"""Corpus operators against plain versions of what they compute, on small texts made up by the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartwise.llm import (
    components,
    cutoffs,
    decontamination,
    hidden_markov,
    main_text,
    mixing,
    near_duplicates,
    outliers,
    repeats,
    sharding,
    token_counts,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, key string, _order int"
ODD = ["", None, " \n\t ", "one", "Ünï çode\nÜnï", "a a a a a a a a", "x" * 3000]


def sentence(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def table(spark, texts, first=1):
    """Documents with two columns whose names operators might use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "en", "s" if i % 3 else None, "k", 0) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [sentence(rng, n) for n in (80, 120, 300, 60)]
    near = []
    for _ in range(12):
        words = base[1].split()
        for _ in range(rng.randrange(1, 7)):
            words[rng.randrange(len(words))] = f"n{rng.randrange(999)}"
        near.append(" ".join(words))
    passage = sentence(rng, 150)
    shared = [f"{sentence(rng, 30)} {passage} {sentence(rng, 40)}" for _ in range(4)]
    return base + [base[0], base[0].upper()] + near + shared + ODD + ["again " * 200]


def test_shards_hold_every_row_once(spark, texts, tmp_path):
    docs = table(spark, texts)
    docs = docs.union(docs.limit(3)).union(table(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long")))
    rows = sharding.write_shuffled_shards(docs, str(tmp_path / "a"), shards=4, bucket_bytes=2000).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    again = sharding.write_shuffled_shards(docs, str(tmp_path / "b"), shards=4, bucket_bytes=2000).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))
    assert sharding.write_shuffled_shards(docs.limit(0), str(tmp_path / "c")).count() == 0


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("web", "en", 100), ("web", "de", 10), ("book", "en", 1000)], "domain string, lang string, tokens long"
    )
    weights = ({"web": 0.5, "book": 0.5}, {"en": 0.5, "de": 0.5})
    got = {(r.domain, r.lang): r.budget for r in mixing.leaf_budgets(leaves, ["domain", "lang"], weights, 160, 1).collect()}
    assert got == pytest.approx({("web", "de"): 10, ("web", "en"): 70, ("book", "en"): 80})
    got = {(r.domain, r.lang): r.budget for r in mixing.leaf_budgets(leaves, ["domain", "lang"], weights, 400, 1).collect()}
    assert got == pytest.approx({("web", "de"): 10, ("web", "en"): 100, ("book", "en"): 290})


def test_mixture_keeps_within_budgets(spark, texts):
    docs = table(spark, texts)
    levels = {"lang_": F.col("lang"), "source_": F.col("source")}
    rows = mixing.mix_sources(docs, levels, ({"en": 1.0, "(none)": 3.0}, {}), fraction=0.8, epochs=3).collect()
    total = sum(len(WORD.findall(t or "")) for t in texts)
    used = sum(r.n_tokens * r.copies for r in rows)
    assert total * 0.4 < used <= total * 0.8 + 1e-6
    assert max(r.copies for r in rows) <= 3
    assert mixing.mix_sources(docs.limit(0), levels, ({}, {})).count() == 0


def plain_statistics(text):
    text = text or ""
    words, lines, seen, repeated = WORD.findall(text), 0, set(), set()
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    for i, w in enumerate(windows):
        if counts[w] > 1:
            repeated |= {i, i + 1, i + 2}
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated)


def test_quality_statistics_and_outliers(spark, texts):
    rng = random.Random(5)
    plain = [sentence(rng, rng.randrange(80, 160)) for _ in range(60)]
    junk = "".join(f"{w}%%%### " for w in plain[0].split())
    docs = table(spark, texts + plain + [junk]).withColumn("source", F.lit("s")).withColumn("lang", F.lit(None).cast("string"))
    got = {r.doc_id: r for r in outliers.quality_verdicts(docs).collect()}
    for i, text in enumerate(texts + plain + [junk], 1):
        assert tuple(got[i][c] for c in outliers.BASE) == plain_statistics(text), text
    first = len(texts) + 1
    assert sum(got[i].kept for i in range(first, first + 60)) >= 58
    assert not got[first + 60].kept and not got[first + 60].base_failed
    assert outliers.quality_verdicts(docs.limit(0)).count() == 0


def test_outliers_of_small_groups(spark):
    rng = random.Random(7)
    plain = [sentence(rng, rng.randrange(80, 160)) for _ in range(60)]
    junk = ["".join(f"{w}%%%### " for w in text.split()) for text in plain[:3]]
    # 40 texts of one source, and 20 of as many sources in the same and in another language.
    groups = [("en", "s")] * 40 + [("en" if i % 2 else "de", f"s{i}") for i in range(20)]
    rows = [(i, t, *g) for i, (t, g) in enumerate(zip(plain, groups, strict=True))]
    rows += [(100, junk[0], "en", "s1"), (101, junk[1], "de", "s0"), (102, junk[2], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in outliers.quality_verdicts(docs).collect()}
    assert len(got) == 63 and all(r.distance is not None for r in got.values())
    assert not any(got[i].kept or got[i].base_failed for i in (100, 101, 102))
    assert sum(got[i].kept for i in range(60)) >= 57
    few = outliers.quality_verdicts(docs.filter("doc_id < 10 or doc_id = 102")).collect()
    assert [r.doc_id for r in few if not r.kept] == [102]


def groups_by_brute_force(texts):
    sets = []
    for t in texts:
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i + 1, len(s), g + 1) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("part_texts", [2000, 3])
def test_near_duplicates(spark, texts, part_texts):
    docs = table(spark, texts)
    rows = near_duplicates.group_near_duplicates(docs, part_texts=part_texts).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component) for r in rows) == groups_by_brute_force(texts)
    assert all(r.kept == (r.doc_id == r.component) for r in rows)
    without = docs.limit(2).withColumn("doc_id", F.lit(None).cast("long"))
    assert [(r.component, r.kept) for r in near_duplicates.group_near_duplicates(without).collect()] == [(None, True)] * 2
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("select 99L, 98L"))
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 98: 98, 99: 98}


@pytest.mark.parametrize("max_surroundings", [4000, 1])
def test_repeats(spark, texts, max_surroundings):
    length = 60
    docs = table(spark, texts)
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    expected = {}
    for n, d in enumerate(data, 1):
        covered = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                covered[i : i + length] = True
        expected[n] = hashlib.sha256(np.frombuffer(d, np.uint8)[~covered].tobytes()).hexdigest()
    cut = repeats.remove_repeats(docs, length=length, gram=30, max_surroundings=max_surroundings).collect()
    assert {r.doc_id: hashlib.sha256(bytes(r.kept)).hexdigest() for r in cut} == expected
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_longest_matches():
    data = np.frombuffer(b"abcdefgh-abcdefgh-abcdxxxx", np.uint8)
    starts = np.arange(len(data) - 8)
    earlier = repeats.longest_matches(data, starts, 8)
    assert earlier[9] == 8 and earlier[0] == 0 and repeats.longest_matches(data, starts, 8, earlier=False)[0] == 8


def test_benchmark_passages_with_replaced_words(spark):
    rng = random.Random(8)
    items = [sentence(rng, 30, 5000) for _ in range(3)]
    changed = items[1].split()
    changed[9] = changed[20] = "other"
    docs = table(spark, [
        f"{sentence(rng, 50)} {items[0]}", f"{sentence(rng, 10)} {' '.join(changed).upper()}!", sentence(rng, 90),
        " ".join(items[2].split()[:9]) + " " + sentence(rng, 40), "", None,
    ])
    benchmark = spark.createDataFrame([*enumerate(items), (3, None), (4, items[0]), (5, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start_word, r.n_words, r.n_equal) for r in decontamination.find_overlaps(docs, benchmark).collect()}
    assert found == {(1, 0, 50, 30, 30), (2, 1, 10, 30, 28)}
    assert decontamination.find_overlaps(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_overlaps(docs.limit(0), benchmark).count() == 0


def test_short_benchmark_passages_with_replaced_words(spark):
    rng = random.Random(9)
    items, texts = [], []
    for n in range(13, 21):
        for place in range(1, n - 1):
            words = [f"i{len(items)}w{i}" for i in range(n)]
            items.append(" ".join(words))
            words[place] = "other"
            if n >= 16:
                words[1 + (place + 4) % (n - 2)] = "another"
            texts.append(f"{sentence(rng, 30)} {' '.join(words)} {sentence(rng, 30)}")
    benchmark = spark.createDataFrame([*enumerate(items, 1)], "item_id long, text string")
    found = decontamination.find_overlaps(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start_word, r.n_words, r.n_equal) for r in found} == {
        (i, i, 30, len(t.split()), len(t.split()) - 1 - (len(t.split()) >= 16)) for i, t in enumerate(items, 1)
    }


def test_disguised_words_are_restored():
    size = len(toxicity.LETTERS) + 1
    pairs = np.ones((size, size))
    for word in ("idiot", "trash", "loser", "is") * 50:
        codes = [0, *(toxicity.LETTERS.index(c) + 1 for c in word), 0]
        np.add.at(pairs, (codes[:-1], codes[1:]), 1)
    tool = toxicity.Restorer(np.log(pairs / pairs.sum(axis=1, keepdims=True)))
    # Made-up disguises of insults.
    assert tool.words("You 1d10t, tr@$h! l o s e r idiooot") >= {"you", "idiot", "trash", "loser"}
    assert tool.words(None) == tool.words(" ") == set()


def test_letters_set_apart_are_parted_into_words():
    size = len(toxicity.LETTERS) + 1
    counts = {"a": 300, "you": 200, "are": 200, "what": 90, "moron": 3, "jerk": 3, "idiot": 3, "such": 60, "an": 80}
    lexicon = {word: np.log(n / sum(counts.values())) for word, n in counts.items()}
    tool = toxicity.Restorer(np.full((size, size), -np.log(size)), lexicon)
    # Made-up disguises of insults.
    assert tool.words("you are a m o r o n") >= {"you", "are", "a", "moron"}
    assert tool.words("what a j e r k") >= {"a", "jerk"}
    assert tool.words("y o u i d i o t") >= {"you", "idiot"}
    assert tool.words("y.o.u a r e s u c h a n 1 d 1 0 t") >= {"you", "are", "such", "an", "idiot"}
    assert tool.decode_apart("zorgon") == ["zorgon"]
    assert sum(map(len, tool.decode_apart("xq" * 5000))) == 10000


def test_toxicity_separates_labelled_texts(spark, texts):
    rng = random.Random(2)
    # Made-up insults for the test.
    made = [f"{sentence(rng, 30)} {'you zorgon' if i % 4 == 0 else ''} {sentence(rng, 20)}" for i in range(120)]
    docs = table(spark, made + ODD)
    labelled = docs.filter("doc_id <= 80").withColumn("toxic", (F.col("doc_id") % 4 == 1).cast("int"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labelled).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 1) for i in range(81, 121))
    assert all(0 <= s < 0.3 for i, s in scores.items() if i > 120)
    assert toxicity.score_toxicity(docs, labelled.limit(0)).count() == len(scores)


def test_likelihoods_do_not_depend_on_the_layout(spark):
    rng = random.Random(12)
    docs = table(spark, [sentence(rng, rng.randrange(1, 60), 50) for _ in range(300)] + ODD)
    scores = []
    for parts in (1, 5):
        rows = hidden_markov.score_texts(docs.repartition(parts, "text"), F.col("doc_id") % 7 != 2, sample=100).collect()
        scores.append([r.score for r in sorted(rows, key=lambda r: r.doc_id)])
    assert scores[0] == pytest.approx(scores[1], abs=1e-3)


def test_labelled_texts_come_once(spark):
    docs = table(spark, ["a b", "a b", "c", None, "", "d"])
    docs = docs.union(docs.filter("doc_id = 3"))
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 0), (4, 1), (5, 0), (6, None), (9, 1), (None, 1)], "doc_id long, toxic int")
    got = toxicity.labelled_documents(docs, labels)
    assert sorted(map(tuple, got.collect())) == [("", 0), ("a b", 1), ("c", 0)]
    assert toxicity.labelled_documents(docs.limit(0), labels).count() == 0


def test_least_kept_value(spark):
    rows = spark.createDataFrame([(v,) for v in (5, 5, 4, 3, 3, 1)], "v int")
    assert [cutoffs.least_kept(rows, F.col("v"), n) for n in (1, 2, 4, 5, 9)] == [None, 5, 4, 3, 1]


def test_likelihood_is_exact_and_learns(spark):
    model = hidden_markov.Model(np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]]), np.array([[0.5, 0.1], [0.3, 0.2], [0.2, 0.7]]))
    text = [0, 2, 1, 2]
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        p = model.start[path[0]] * model.emit[text[0], path[0]]
        for a, b, word in zip(path, path[1:], text[1:]):
            p *= model.move[a, b] * model.emit[word, b]
        total += p
    assert np.exp(hidden_markov.log_likelihoods(model, np.array([1, *text]), np.array([0, 1, 5]))[1]) == pytest.approx(total)

    rng = random.Random(4)
    kinds = [" ".join(f"{'ab'[i % 2]}{rng.randrange(30)}" for _ in range(60)) for i in range(80)]
    docs = table(spark, kinds + ODD)
    rows = hidden_markov.score_texts(docs, F.col("doc_id") <= 60, states=2, symbols=40, common=50).collect()
    assert len(rows) == len(kinds) + len(ODD)
    fresh = [r for r in rows if 60 < r.doc_id <= 80]
    assert sum(r.score for r in fresh) > sum(r.base_score for r in fresh) + 20 * 10
    counts = Counter(w for t in kinds[:60] for w in [*t.split(), None])
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        words = [*WORD.findall((kinds + ODD)[r.doc_id - 1] or ""), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in words))
    assert hidden_markov.score_texts(docs, F.lit(False)).count() == len(rows)
    assert hidden_markov.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_token_counts_equal_the_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    more = [*texts, "don't  <|endoftext|> 漢字 ₏ x", "tab\t\n\n end "]
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_tokens, r.n_bytes) for r in token_counts.count_tokens(table(spark, more), path).collect()}
    for i, text in enumerate(more, 1):
        text = text or ""
        assert got[i] == (len(library.encode(text, add_special_tokens=False)), len(text.encode()))


def test_split_agrees_with_the_library_on_its_characters():
    from tokenizers.pre_tokenizers import ByteLevel

    split = ByteLevel(add_prefix_space=False)
    for code in range(0xFFFF):
        c = chr(code)
        if 0xD800 <= code < 0xE000 or token_counts.OUTSIDE.match(c):
            continue
        text = f"a{c}1 {c} b"
        assert [x for _, x in split.pre_tokenize_str(text)] == [m.span() for m in token_counts.SPLIT.finditer(text)], hex(code)


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav>
<div class="cookie-notice">We use cookies to make this page work for you and for us.</div>
<article><h1>Title &amp; more</h1><p>First   paragraph with <b>bold</b> text<br>and a line.<p>Second one.
<div class="ad">Buy these wonderful things today.</div><p>Last.</p></article>
<aside>Read this too, it is about something else entirely.</aside><form>Name <input></form>
<div id="comments"><p>I liked this article very much, thank you for it.</p></div><footer>&copy; 2024</footer>"""


def test_main_text(spark):
    assert main_text.main_text(PAGE) == (
        "Title & more\n\nFirst paragraph with bold text and a line.\n\nSecond one.\n\nLast."
    )
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<div")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    assert got[2] == got[3] == ("", 0) and got[1][1] == len(got[1][0])


@pytest.mark.parametrize("part", [
    "<div class=ad>{}</div>", "<aside>{}</aside>", "<form>{}</form>", "<div class='cookie notice'><p>{}</p></div>",
    "<div id=comments><article class=post><div class=content><p>{}</p></div></article></div>",
])
def test_boilerplate_inside_nested_content(part):
    other = part.format("Buy these wonderful things today, they are cheaper than they have ever been.")
    page = f"""<body class="post has-sidebar"><div class="page with-sidebar"><main id=main><article class=post>
        <div class=entry-content><p>The first paragraph of the text.</p>{other}<p>The last one.</p></div></article></main>"""
    assert main_text.main_text(page) == "The first paragraph of the text.\n\nThe last one."


@pytest.mark.parametrize("around", [
    "<article class='post has-comments'>{}</article>", "<article class='post type-post category-social'>{}</article>",
    "<div class='wrapper with-sidebar'><article>{}</article></div>", "<div class='entry share-enabled'>{}</div>",
    "<section id=search-engines>{}</section>",
])
def test_names_of_themes_and_topics_condemn_no_article(around):
    paragraphs = ["The first paragraph of a text about many things.", "The last one, which is as long as the first."]
    page = around.format("".join(f"<p>{p}</p>" for p in paragraphs) + "<div class=comments-area><p>So true!</p></div>")
    assert main_text.main_text(page) == "\n\n".join(paragraphs)


@pytest.mark.parametrize("name, kind", [
    ("site-footer", -1), ("footer-content", -1), ("comment-body", -1), ("nav-main", -1), ("ad-300x250", -1), ("menu-item", -1),
    ("post-123", 1), ("page-content", 1), ("no-comments", 0), ("comments-closed", 0), ("x", 0), ("", 0),
])
def test_names_are_read_by_what_they_are_about(name, kind):
    assert np.sign(main_text.name_weight(name)) == kind


def test_long_page_and_no_pages(spark):
    paragraphs = [f"This is paragraph number {i} of a very long page." for i in range(20_000)]
    page = "<nav>Home</nav><main>" + "".join(f"<p>{p}" for p in paragraphs) + "</main>"
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert main_text.extract_main_text(pages).first().text == "\n\n".join(paragraphs)
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(6)
    for _ in range(60):
        n = rng.randrange(1, 8)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {(i, j): rng.uniform(0, 2) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.6}

        def cost(side):
            wrong = sum(abs(s) for s, keep in zip(scores, side) if keep != (s > 0))
            return wrong + sum(w for (i, j), w in edges.items() if side[i] != side[j])

        best = min(cost(side) for side in np.ndindex(*[2] * n))
        assert cost(main_text.minimum_cut(scores, edges)) == pytest.approx(best)
