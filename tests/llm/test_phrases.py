"""Phrase mining against plain counting on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from firescope.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase string, a long"


def plain_counts(rows):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        held = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda x: x.group().lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            held.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    return counts, total


def plain_collocations(rows, most, least):
    counts, total = plain_counts(rows)
    out = []
    for lang, held in counts.items():
        found = {p: a for p, a in held.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in found.items():
            longer = [b for q, b in found.items() if len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} "]
            if all(100 * b < 80 * a for b in longer):
                score, k = min((2000000 * a // (held[p[:k]] + held[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:most], 1)]
    return sorted(out)


def test_collocations_equal_plain_counting(spark):
    pick = random.Random(5)
    words = ["New", "york", "é", "日本", "the", "of", "x\x1cy", "ÀB"]
    texts = ["".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ", ", "\x0b", "\n"]) for _ in range(60))
             for _ in range(40)]
    rows = [(text, pick.choice(["en", "fr", None])) for text in texts] + [(None, "en"), ("", None), (" .\n", "de")]
    rows += rows[:3]
    docs = spark.createDataFrame([(i, text, lang, "clash", 0) for i, (text, lang) in enumerate(rows)], DOCS)
    found = sorted(map(tuple, phrases.collocations(docs, most=25, least=4).collect()))
    assert found == plain_collocations([(lang, text) for text, lang in rows], 25, 4) and len(found) > 40


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []


def test_summaries_keep_every_frequent_key():
    pick = np.random.default_rng(2)
    keys = np.concatenate([np.repeat(np.arange(40), 30), pick.integers(100, 10**6, 6000)])
    pick.shuffle(keys)
    summary = phrases.Summary(entries=len(keys) // 30 + 1, least=30)
    for part in np.array_split(keys, 50):
        values, counts = np.unique(part, return_counts=True)
        summary.add(values.astype(np.uint64) << np.uint64(32) | counts.astype(np.uint64))
    found = set(summary.frequent().tolist())
    assert set(range(40)) <= found and len(found) <= summary.entries and summary.subtracted > 0
