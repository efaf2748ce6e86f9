"""Phrases whose words occur together more often than each on its own.

First pass: every run of one to four words is hashed, and the hashes are dealt
to parts.  Each part keeps a Misra-Gries summary, merged from those of the
tasks: it holds more entries than its mass divided by the least count, so
whatever it has to subtract stays below that count and no frequent run is lost.
The hashes that may be frequent become a bit table of bounded size.

Second pass: runs that the table admits are counted exactly, as text.  Scores
and the choice of phrases are joins over these counts, which are few beside the
texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firescope.llm.common import filesystem, store, table

LONGEST = 4
LEAST = 30
#: Percent of a phrase's occurrences inside one longer phrase that make it a mere part of that.
PART_SHARE = 80
#: Bytes of text that a task counts at once; a longer text is counted whole.
CHUNK = 4 << 20
#: Bytes of text for each part, and the powers of two between which their number lies.
PART_BYTES, PART_BITS = 16 << 20, (5, 16)
#: The bit table has between 2^20 and 2^29 bits (64 MB).
TABLE_BITS = 20, 29
#: Lower-cases A-Z, makes tabs spaces, and what ends a piece a line feed.
SEPARATED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


class Sizes(NamedTuple):
    """How a corpus is divided: bits that number the parts and the table's slots,
    and entries of a part's summary."""

    part: int
    table: int
    entries: int


def sizes_for(text_bytes: int, least: int) -> Sizes:
    """A text of b bytes has at most b / 2 + 1 words, and each begins up to four runs."""
    part = int(np.clip(np.ceil(np.log2(max(text_bytes / PART_BYTES, 1))), *PART_BITS))
    bits = int(np.clip(np.ceil(np.log2(max(text_bytes / 8, 1))), *TABLE_BITS))
    return Sizes(part, bits, LONGEST * text_bytes // 2 // least // (1 << part) + 1000)


class Chunk(NamedTuple):
    """Words of some texts of one language: numbers into ``words``, the piece each
    is in, and hashes of the runs of one to four words that begin with it."""

    lang: str
    words: pa.Array
    ids: np.ndarray
    pieces: np.ndarray
    hashes: list[np.ndarray]

    def within(self, size: int) -> np.ndarray:
        """Whether the run of ``size`` words from each place stays in its piece."""
        return self.pieces[:len(self.pieces) - size + 1] == self.pieces[size - 1:]


def _chunk(lang: str, texts: list[bytes]) -> Chunk | None:
    data = np.frombuffer(b"\n".join(texts).translate(SEPARATED), np.uint8)
    inside = (data != 32) & (data != 10)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return None
    pieces = np.searchsorted(np.flatnonzero(data == 10), starts)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    found = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
    seed = xxhash.xxh32_intdigest(lang)
    word = np.array([xxhash.xxh64_intdigest(x, seed) for x in found.dictionary.to_pylist()], np.uint64)
    ids = found.indices.to_numpy()
    one = word[ids]
    hashes = [one]
    for size in range(2, LONGEST + 1):
        longer = hashes[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + one[size - 1:]
        longer ^= longer >> np.uint64(29)
        hashes.append(longer * np.uint64(0xBF58476D1CE4E5B9))
    return Chunk(lang, found.dictionary, ids, pieces, hashes)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Texts of ``batches`` (lang, text) in chunks of one language each."""
    for batch in batches:
        held: dict[str, tuple[list[bytes], int]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            texts, size = held.get(lang, ([], 0))
            texts.append(text.as_py())
            size += len(texts[-1])
            held[lang] = texts, size
            if size >= CHUNK:
                yield from filter(None, [_chunk(lang, texts)])
                del held[lang]
        for lang, (texts, _) in held.items():
            yield from filter(None, [_chunk(lang, texts)])


def _totals(packed: np.ndarray) -> np.ndarray:
    """Sorted entries (key in the upper, count in the lower 32 bits), one for each
    key; counts beyond 32 bits stay at their greatest."""
    packed = np.sort(packed)
    keys = packed >> np.uint64(32)
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    counts = np.add.reduceat(packed & np.uint64(0xFFFFFFFF), first) if len(first) else packed
    return keys[first] << np.uint64(32) | np.minimum(counts, np.uint64(0xFFFFFFFF))


class Summary:
    """Misra-Gries summary of hashed runs."""

    def __init__(self, entries: int, least: int):
        self.entries, self.least = entries, least
        self.held, self.waiting, self.size = np.empty(0, np.uint64), [], 0
        self.subtracted = 0

    def add(self, packed: np.ndarray) -> None:
        self.waiting.append(packed)
        self.size += len(packed)
        if self.size >= max(len(self.held), self.entries):
            self.merge()

    def merge(self) -> None:
        self.held = _totals(np.concatenate([self.held, *self.waiting]))
        self.waiting, self.size = [], 0
        if len(self.held) <= self.entries:
            return
        counts = self.held & np.uint64(0xFFFFFFFF)
        least = np.partition(counts, -self.entries - 1)[-self.entries - 1]
        # More than its share of the mass, as from one very common run, can make a part run out.
        if self.subtracted + int(least) < self.least:
            self.subtracted += int(least)
            self.held = self.held[counts > least] - least

    def frequent(self) -> np.ndarray:
        """Keys that may occur at least ``least`` times."""
        self.merge()
        return self.held[(self.held & np.uint64(0xFFFFFFFF)) + np.uint64(self.subtracted) >= self.least] >> np.uint64(32)


def _bit_table(texts: DataFrame, sizes: Sizes, least: int) -> list[str]:
    """Store which hashes may be frequent; returns the files."""
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            runs = np.concatenate([h[chunk.within(n)] for n, h in enumerate(chunk.hashes, 1) if len(h)])
            runs = np.sort(runs >> np.uint64(32 - sizes.part))
            first = np.flatnonzero(np.diff(runs, prepend=~runs[:1]))
            counts = np.diff(first, append=len(runs)).astype(np.uint32)
            parts = (runs[first] >> np.uint64(32)).astype(np.int32)
            keys = runs[first].astype(np.uint32)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(parts)) + 1, [len(parts)]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts[cuts[:-1]])]
                + [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (keys, counts)],
                names=["part", "keys", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, part = Summary(sizes.entries, least), None
        for batch in batches:
            for part, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                summary.add(np.frombuffer(keys, np.uint32).astype(np.uint64) << np.uint64(32)
                            | np.frombuffer(counts, np.uint32))
        own = sizes.table - sizes.part
        bits = np.zeros(1 << own, bool)
        bits[(summary.frequent() >> np.uint64(32 - own)).astype(np.int64)] = True
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "bits": [np.packbits(bits).tobytes()]})

    parts = texts.mapInArrow(summarize, "part int, keys binary, counts binary").groupBy("part").applyInArrow(
        merge, "part int, bits binary")
    return store(parts.repartition(1), "frequent-runs").inputFiles()  # 64 MB at most


@lru_cache(maxsize=1)
def _read_bits(files: tuple[str, ...], bits: int) -> np.ndarray:
    out = np.zeros(1 << (bits - 3), np.uint8)
    for file in files:
        system, path = filesystem(file)
        with system.open_input_file(path) as source:
            for part, found in zip(*(c.to_pylist() for c in pq.read_table(source).select(["part", "bits"]).columns)):
                out[part * len(found):(part + 1) * len(found)] = np.frombuffer(found, np.uint8)
    return out


def _counted(chunk: Chunk, bits: np.ndarray, shift: int) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Length, text and count of each run in ``chunk`` that the bit table admits."""
    def admitted(hashes: np.ndarray) -> np.ndarray:
        slot = (hashes >> np.uint64(shift)).astype(np.int64)
        return (bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)

    # Runs by number, -1 where not admitted: a longer one is frequent only if those it begins and ends with are.
    known = admitted(chunk.hashes[0])
    number = np.where(known, chunk.ids, -1).astype(np.int64)
    counts = np.bincount(number[known], minlength=len(chunk.words))
    held = np.flatnonzero(counts)
    yield 1, chunk.words.take(pa.array(held)), counts[held]
    texts = chunk.words
    for size in range(2, LONGEST + 1):
        if len(number) < 2:
            return
        places = np.flatnonzero((number[:-1] >= 0) & (number[1:] >= 0) & chunk.within(size))
        places = places[admitted(chunk.hashes[size - 1][places])]
        last = chunk.ids[places + size - 1].astype(np.int64)
        runs, own, counts = np.unique(number[places] * len(chunk.words) + last, return_inverse=True, return_counts=True)
        texts = pc.binary_join_element_wise(
            texts.take(pa.array(runs // len(chunk.words))), chunk.words.take(pa.array(runs % len(chunk.words))),
            pa.scalar(b" ", pa.large_binary()))
        yield size, texts, counts
        number = np.full(len(number) - 1, -1)
        number[places] = own


def phrase_counts(docs: DataFrame, least: int = LEAST, lang: str = "lang", text: str = "text") -> DataFrame:
    """Exact counts of all runs of one to four words with ``least`` occurrences:
    lang, size, phrase, a.  The row of size 0 counts all words of its language."""
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    sizes = sizes_for(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, least)
    files = tuple(_bit_table(texts, sizes, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = _read_bits(files, sizes.table)
        for chunk in _chunks(batches):
            whole = 0, pa.array([b""], pa.large_binary()), np.array([len(chunk.ids)])
            for size, phrases, counts in (whole, *_counted(chunk, bits, 64 - sizes.table)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk.lang] * len(counts), pa.string()), pa.array(np.full(len(counts), size, np.int32)),
                     phrases.cast(pa.large_string()).cast(pa.string()), pa.array(counts.astype(np.int64))],
                    names=["lang", "size", "phrase", "a"])

    found = texts.mapInArrow(count, "lang string, size int, phrase string, a long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("a").alias("a")).where(
        (F.col("a") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, most: int = 2000, least: int = LEAST, lang: str = "lang",
                 text: str = "text") -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are split at spaces and tabs, with A-Z lower-cased, and phrases never
    cross ``. , ; : ! ?`` or a line end.  A phrase of two to four words with ``a``
    occurrences is cut where that speaks most against it: score is the least of
    ``2000000 * a / (l + r)``, rounded down, over its cuts into parts with ``l``
    and ``r`` occurrences; ties go to the shorter first part.  A phrase that
    mostly occurs inside one longer phrase is left out.  ``n`` counts the words of
    the language.  Equal scores are ordered by ``a``, then by phrase.

    Null texts are empty; rows without a language are ``und``; repeated rows
    count each time; without frequent phrases there is no row.
    """
    counts = store(phrase_counts(docs, least, lang, text), "phrase-counts")
    phrases = counts.where("size >= 2")
    exact = "decimal(38,0)"
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumn(
        "begin", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(begin) + 2)"))
    known = counts.where("size between 1 and 3")
    cut = (cuts.join(known.select("lang", F.col("phrase").alias("begin"), F.col("a").alias("l")), ["lang", "begin"])
           .join(known.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
           .withColumn("score", F.expr(f"cast(2000000 as {exact}) * a div (cast(l as {exact}) + r)")))
    scored = cut.groupBy("lang", "phrase", "size", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # Each phrase of three or four words holds up to five shorter ones.
    words = F.split("phrase", " ")
    inner = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), "
                   "i -> array_join(slice(words, i, n), ' '))))")
    parts = phrases.where("size >= 3").withColumn("words", words).select(
        "lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = scored.join(parts, ["lang", "phrase"], "left").where(
        f"longer is null or cast(100 as {exact}) * longer < cast({PART_SHARE} as {exact}) * a")
    # The best of each slice first, as one language may hold most phrases.
    order = F.desc("score"), F.desc("a"), "phrase"
    best = own.select("lang", "phrase", "a", "cut.*").withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "slice"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
            F.col("rank") <= most)
    totals = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language in the documents."""
    return collocations(table(spark, folder, "documents"))
