"""Passages shared with test items, against comparing all windows; texts are made up for the test."""

import random

from firescope.llm import benchmark_overlap

DOCS = "doc_id long, text string, items string, n_words long"
ITEMS = "item_id long, text string, words string"


def plain_match(words, items, window):
    hit, found = [False] * len(words), set()
    for item, own in items:
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} - {()}
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                found.add(item)
                hit[i:i + size] = [True] * size
    return hit, found


def marked(size, spans):
    return [any(a <= i < b for a, b in spans) for i in range(size)]


def test_automaton_finds_all_windows():
    pick = random.Random(3)
    for _ in range(500):
        window, letters = pick.choice([3, 5, 10]), pick.choice([1, 2, 4])

        def words(n, letters=letters):
            return [b"w%d" % pick.randrange(letters) for _ in range(n)]

        items = [(str(i), words(pick.choice([1, 3, window - 1, window, 25]))) for i in range(pick.randrange(1, 4))]
        text = words(pick.randrange(40)) + items[0][1][2:] + [b"x"] + items[-1][1]
        spans, found = benchmark_overlap.ItemAutomaton(items, window).match(text)
        assert (marked(len(text), spans), found) == plain_match(text, items, window)


def test_overlaps_over_several_bins(spark):
    pick = random.Random(4)
    long = " ".join(f"w{pick.randrange(50)}" for _ in range(150))
    items = [(1, long, None), (2, "Only FOUR words here", None), (3, None, None), (4, " ?", None),
             (None, "an item without any id", None), (1, "the same id again", None)]
    words = long.split()
    texts = [None, "", "...", long, "only four, words (here)", "é " + " ".join(words[40:60]) + "\nend",
             " ".join(words[:9]), "Read an item without any id!", "the same id again " * 2]
    docs = spark.createDataFrame([(i % 8, text, "clash", 0) for i, text in enumerate(texts)], DOCS)
    known = spark.createDataFrame(items, ITEMS)
    plain = [(i, benchmark_overlap.WORDS.findall((t or "").encode().lower())) for i, t, _ in items]
    for bin_words in (40, 200_000):
        found = benchmark_overlap.overlaps(docs, known, bin_words=bin_words).collect()
        for row, text in zip(found, texts, strict=True):
            own = benchmark_overlap.WORDS.findall((text or "").encode().lower())
            hit, held = plain_match(own, plain, benchmark_overlap.WINDOW)
            assert (row.n_words, marked(len(own), row.spans)) == (len(own), hit)
            assert row["items"] == sorted(str(x) for x in held - {None})


def test_passages_are_removed(spark):
    item = "one two three four five six seven eight nine ten eleven"
    before, after = "Words that stand before the passage and are many. ", " And some that come after it, too"
    docs = spark.createDataFrame([(1, before + item.title() + "." + after, "", 0), (2, item, "", 0), (3, None, "", 0)], DOCS)
    known = spark.createDataFrame([(1, item, "")], ITEMS)
    left = benchmark_overlap.decontaminated(docs, known)
    assert left.columns == docs.columns
    assert [(r.doc_id, r.text) for r in left.collect()] == [(1, before + "." + after), (3, None)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", 0)], DOCS), spark.createDataFrame([], ITEMS)
    row = benchmark_overlap.overlaps(docs, items).first()
    assert (row.n_words, row.spans, row["items"]) == (2, [], [])
    assert benchmark_overlap.overlaps(docs.limit(0), items).collect() == []
