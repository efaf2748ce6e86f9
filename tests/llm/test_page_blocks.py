"""Broken and very deep pages, made up for the test."""

import time

import pytest

from firescope.llm.html_blocks import blocks
from firescope.llm.page_text import inputs
from firescope.llm.vectors import whole_vectors


def texts(html):
    return [x.text for x in blocks(html)]


def test_formulas_and_text_after_unclosed_tags_stay():
    assert texts("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> be.<p>Next") == ["Let x=2 be.", "Next"]
    for tag in ("svg", "select", "object", "canvas"):
        assert texts(f"<p>before<{tag}>after<p>end") == ["before", "after", "end"]
        assert texts(f"<p>before<{tag}>hidden</{tag}>after") == ["before", "after"]
    assert texts("<p>before<script>if (a<b) {}") == ["before"]
    assert texts("a < b and c > d <b title='x>y'>bold</b> <i") == ["a < b and c > d bold <i"]


def test_implied_ends_reach_past_many_open_tags():
    html = "<ul><li class=one>" + "<span>" * 30 + "a<li class=two>b</ul>"
    assert [x.path for x in blocks(html)] == [("<ul>", "one", "<li>"), ("<ul>", "two", "<li>")]


@pytest.mark.parametrize("html", [
    "<a" * 500_000, "<a " * 300_000, "<a \"" * 300_000 + ">", "<a ' \">" * 100_000, "<!" * 300_000, "<select>x" * 50_000,
    "<div>x" * 100_000, "<span>" * 50_000 + "</p>" * 50_000, "<p><div>" + "<span>" * 50_000 + "<h1>x" * 50_000])
def test_broken_pages_take_no_longer_than_others(html):
    start = time.process_time()
    blocks(html)
    assert time.process_time() - start < 30


def test_components_are_rounded_down(spark):
    rows = spark.createDataFrame([(1, [-1e-20, 0.5, -0.001]), (2, [1.0, None]), (3, None)], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in whole_vectors(rows).collect()] == [(1, [-1.0, 128.0, -1.0])]


def test_late_words_of_a_block_count():
    start = "<p>" + "the same opening words " * 20
    one, other = (inputs(blocks(start + end)) for end in ("alpha beta gamma.", "delta omega kappa."))
    assert (one[:, :-5] != other[:, :-5]).any()
