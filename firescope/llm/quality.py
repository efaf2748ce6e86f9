"""Quality rules: a table of thresholds compiled into one projection.

Every measure and every rule is a built-in column expression, so a scan with
this projection is all that runs: no shuffle, no user function.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firescope.llm.common import let, table, words

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from had has he in is it of on or that the this to was were which with you "
    "au aux avec ce dans de des du elle en est et il la le les ne pas par pour que qui sur un une "
    "auf das dem den der des die ein eine für ich im ist mit nicht sich sie und von war zu "
    "al como con del el es las lo los no para por se si su una y"
).split()

WINDOW = 5


class Rule(NamedTuple):
    """Reject when ``measure / per`` is outside [low, high]; texts of fewer than
    ``min_words`` words are too short for the ratio to mean anything."""

    name: str
    measure: str
    per: str | None
    low: float
    high: float
    min_words: int = 0


#: Hard limits that hold for every text.
BASE_RULES = (
    Rule("too_short", "n_words", None, 10, float("inf")),
    Rule("repeated_passages", "n_repeat_words", "n_words", 0, 0.2),
)

#: Ratios of natural prose.
RULES = (
    Rule("word_length", "word_chars", "n_words", 2.5, 12),
    Rule("symbols", "n_symbols", "n_words", 0, 0.1),
    Rule("exclamations", "n_exclamations", "n_words", 0, 0.3),
    Rule("stop_words", "n_stop_words", "n_words", 0.05, 1, min_words=30),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0, 0.5, min_words=30),
)


def _broken(rule: Rule, measures: Column) -> Column:
    value = measures[rule.measure]
    if rule.per:  # compared as products: no rounding at the thresholds, no division by zero
        per = measures[rule.per]
        outside = (value * 1000 < per * round(rule.low * 1000)) | (value * 1000 > per * round(rule.high * 1000))
    else:
        outside = (value < rule.low) | (value > rule.high)
    return outside & (measures["n_words"] >= rule.min_words)


def _covered(starts: Column) -> Column:
    """Words under windows that begin at ``starts``, each word counted once."""
    added = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(s - F.get(starts, k - 1), F.lit(WINDOW))))
    return F.aggregate(added, F.lit(0), lambda total, x: total + x)


def _repeat_words(found: Column) -> Column:
    """Words in windows that occur twice or more.  Equal windows meet by sorting
    their hashes; texts without any skip that."""
    window = lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(WINDOW)])
    windows = F.when(F.size(found) >= WINDOW, F.transform(F.sequence(F.lit(0), F.size(found) - WINDOW), window))

    def starts(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(x["h"] == F.get(ordered, k)["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    return let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            lambda ordered: let(starts(ordered), _covered))).otherwise(0))


def _measures(text: Column, found: Column, lines: Column) -> Column:
    measures = {
        "n_words": F.size(found),
        "word_chars": F.length(F.array_join(found, "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_exclamations": F.regexp_count(text, F.lit("!")),
        "n_stop_words": F.size(F.filter(found, lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeat_words(found),
    }
    return F.struct(*[F.coalesce(x, F.lit(0)).cast("long").alias(name) for name, x in measures.items()])


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``row`` (the whole input row, so no name can clash) and ``quality``:
    the measures, ``base_failed``, ``failed`` (names of the broken rules), ``kept``.

    A null text counts as empty; an empty text has all counts zero and is too
    short.  Repeated rows get equal results.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measures = let(F.struct(words(whole).alias("words"), lines.alias("lines")),
                   lambda x: _measures(whole, x["words"], x["lines"]))

    def judged(m: Column) -> Column:
        broken = lambda rules: F.array_compact(F.array(*[F.when(_broken(r, m), F.lit(r.name)) for r in rules]))
        return let(broken(BASE_RULES + RULES), lambda failed: F.struct(
            m.alias("measures"), failed.alias("failed"), (F.size(failed) == 0).alias("kept"),
            F.arrays_overlap(failed, F.array(*[F.lit(r.name) for r in BASE_RULES])).alias("base_failed")))

    return docs.select(F.struct("*").alias("row"), let(measures, judged).alias("quality"))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they were, that break no rule."""
    return measured(docs, text).where("quality.kept").select("row.*")


def run_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    return measured(table(spark, folder, "documents")).select(
        "row.doc_id", "quality.measures.*", "quality.base_failed", "quality.kept", "quality.failed")
