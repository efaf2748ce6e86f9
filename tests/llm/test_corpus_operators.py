"""Corpus operators against brute force and exact round trips on small made-up rows."""

import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

import corpus_pipeline
from firescope.llm import (html_blocks, mixing, page_text, piece_tokens, pieces, quality, simhash,
                           tokens, toxicity, urls, vectors)
from firescope.llm.common import new_folder

ODD_TEXTS = [None, "", " \n\t", "one", "a b c d e f g h i j k", "The same five words here. " * 40,
             "Line one is here\nLine one is here\nother line", "x" * 5000, "é\x0b日本語 ﬁ İ ß\n\n  two  spaces "]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, words string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i % 3 == 0 else f"s{i % 3}", None, "r", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[4:5], DOCS)  # one row twice


def split(text):
    return (text or "").encode().split()


def test_quality_measures(docs):
    for r in quality.measured(docs).select("row.*", "quality.*").collect():
        found, m = split(r.text), r.measures
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        held = Counter(windows)
        covered = {j for i, w in enumerate(windows) if held[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in (r.text or "").split("\n") if x.encode().split()]
        assert (m.n_words, m.n_repeat_words, m.n_dup_lines) == (len(found), len(covered), len(lines) - len(set(lines)))
        assert r.base_failed == (len(found) < 10 or 100 * len(covered) > 20 * len(found))
    assert quality.keep_good(docs).columns == docs.columns


def test_token_files_hold_the_documents(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, start = Tokenizer.from_file(path), 0
    files = tokens.write_tokens(docs, new_folder(spark, "test"), path, length=7)
    for r in sorted(tokens.read_tokens(files).collect(), key=lambda r: r.start):
        ids = whole.encode(ODD_TEXTS[r.key] or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_misspelled_terms_are_found():
    lexicon = toxicity.Lexicon([toxicity.Term("worthless", False, 1.0), toxicity.Term("vequ", True, 0.9)])
    assert lexicon.weight("worthless") == 1 and lexicon.weight("vequent") == 0.9
    assert 0 < lexicon.weight("wortless") < 1 and 0 < lexicon.weight("w0rthles") < lexicon.weight("wortless")
    assert lexicon.weight("worth") == lexicon.weight("veq") == lexicon.weight("") == 0


def test_terms_with_a_wrong_first_letter_are_found():
    # Made-up disguises of a term.
    scorer = toxicity.Scorer([toxicity.Term("stupid", False, 1.0)])
    assert all(scorer.features(x)[0] > 0 for x in ("5tupid", "ztupid", "$tupid", "xstupid", "tsupid"))
    assert scorer.features("cupid stand")[0] == 0


def test_texts_with_a_common_word_are_no_copies():
    # Made-up texts: different ones that share a long word, and exact copies.
    words = lambda i: [f"different{i}{x}" for x in "abcdef"] + ["stupid"]
    common = min((f"common{i}words" for i in range(3000)), key=lambda x: zlib.crc32(x.encode()))
    terms, _ = toxicity.learn_terms([(i, 1, [common, *words(i)]) for i in range(5)])
    assert "stupid".startswith(tuple(x.text for x in terms))
    assert not toxicity.learn_terms([(i, 1, [common, *words(0)]) for i in range(5)])[0]


def test_misspelled_members_of_a_word_family_are_found():
    # Made-up words and texts.
    toxic = [(i, 1, [f"vequ{end}", f"fill{i}"]) for i, end in enumerate(["ent", "ard", "ist"] * 5)]
    terms, harmless = toxicity.learn_terms(toxic + [(100 + i, 0, ["table", f"plain{i}"]) for i in range(20)])
    lexicon = toxicity.Lexicon(terms)
    assert all(lexicon.weight(x) > 0 for x in ("vequent", "vequine", "vqeuent", "veqard", "vwquist"))
    assert not harmless and not lexicon.weight("table")
    assert toxicity.Lexicon([toxicity.Term("grumblew", True, 1.0)]).weight("grunblewort") > 0


def test_toxicity_on_held_out_rows(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in toxicity.run_toxicity_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.93 * len(rows)


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "", f"s{i % 4}" if i % 2 else "s0", 0, "", "") for i in range(4000)]
    plan = mixing.planned(mixing.queued(spark.createDataFrame(rows, DOCS)).cache()).collect()
    taken, target = Counter(), {}
    for r in plan:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    assert all(abs(taken[s] - t) <= 7 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in plan))


@pytest.mark.parametrize("chunk", [40, 1000])
def test_pieces_equal_the_library(spark, docs, chunk):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=piece_tokens.model_path())
    found = piece_tokens.encoded(docs, piece_tokens.model_path(), chunk=chunk).cache()
    assert found.count() == docs.count()
    for r in found.collect():
        assert r.ids == model.encode(ODD_TEXTS[r.key] or "")
    assert all(r.text == (ODD_TEXTS[r.key] or "") for r in piece_tokens.decoded(found, piece_tokens.model_path()).collect())


def test_page_text(spark):
    html = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav class=menu><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>Big &amp; bold</h1><p>First\n part.<p>Second<br>"
            "part.</article><section id=comments><p>Nice post!</p></section><footer>&copy; x</footer>")
    rows = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<")], "page_id long, html string")
    got = {r.key: r.text for r in page_text.page_texts(rows, page_text.trained()).collect()}
    assert got[1] == "Big & bold First part. Second part." and got[2] == got[3] == ""
    assert [x.text for x in html_blocks.blocks("a<b>b</b><div>c")] == ["ab", "c"]


def test_url_rules(spark):
    given = {"http://a.example.net/en/1": "example.net/en/", "https://A.NET/x?q": "net/", "http://x.org/fr/": "org/fr/",
             "http://xorg/fr/": None, "http://a.net": None, "nothing": None, None: None, "x://example.com/de/#a": "example.com/de/"}
    rows = spark.createDataFrame([(u, 1) for u in given] * 2, "url string, host int")
    got = urls.judged(rows, urls.rule_table(spark)).select("row.url", "rule", "verdict").collect()
    assert len(got) == 2 * len(given) and all(r.rule == given[r.url] for r in got)
    assert {r.url for r in got if r.verdict == "block"} == {"https://A.NET/x?q", "x://example.com/de/#a"}


def test_top_products(spark):
    rng = np.random.default_rng(1)
    made = (rng.normal(size=(300, 6)) * rng.gamma(1, 1, (300, 1))).round(1)
    rows = [(i, x.tolist()) for i, x in enumerate(made)] + [(900, None), (901, [1.0, None]), (902, [float("nan")])]
    table = vectors.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole, got = np.floor(made * 256), {}
    for r in vectors.top_products(table, table.where("vec_id % 50 = 0")).collect():
        got[r.query_id, r.rank] = r.vec_id, r.score
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ x), i) for i, x in enumerate(whole) if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_near_duplicate_groups(spark):
    rng = np.random.default_rng(2)
    base = [" ".join(rng.choice(list("abcdefghij"), 200)) for _ in range(20)]
    texts = [None, "", "Two words", "two WORDS"] + base + [x + " z" for x in base] + [x[2:] for x in base]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    prints = [simhash.fingerprint(t) for t in texts]
    assert prints[2] == xxhash.xxh64_intdigest(b"two words", 42) and prints[0] == 0
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert {r.key: r.component for r in simhash.near_groups(rows).collect()} == dict(enumerate(group))
    assert {r.doc_id for r in simhash.first_of_group(rows).collect()} == set(group)


def test_empty_table(spark):
    none = spark.createDataFrame([], DOCS)
    assert quality.keep_good(none).count() == simhash.near_groups(none).count() == mixing.mixed(none).count() == 0
    assert piece_tokens.encoded(none, piece_tokens.model_path()).count() == 0


def test_stages_are_functions():
    assert all(callable(stage) for _, stage in corpus_pipeline.STAGES) and pieces.escaped("") == ""
