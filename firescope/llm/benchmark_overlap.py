"""Find and remove passages of test sets in training documents.

The words of the test items form a generalised suffix automaton: read along a
document, it always knows the longest run of words, ending at the current one,
that some item holds.  A run of at least ``window`` words is a leaked passage;
an item shorter than that counts only as a whole.

Most documents hold no such passage.  Every window covers one of each
``stride`` places, so the automaton only reads around places whose few words
occur in an item.

The automaton takes some 700 bytes a word, so the items are stored in bins of
at most ``BIN_WORDS`` words, longer items cut into overlapping pieces.  A task
reads the bins from shared storage and holds one automaton at a time, however
many items there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firescope.llm.common import filesystem, store, table

WINDOW = 10
BIN_WORDS = 200_000
#: Above these limits a document is dropped rather than cut, see ``decontaminated``.
MOST_SHARE = 0.5
#: ASCII letters and digits and everything beyond ASCII, in UTF-8.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")

Span = tuple[int, int]
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class ItemAutomaton:
    """Suffix automaton of several word sequences, each with the ids of its items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Windows by the state that stands for them: their length and the items that have them.
        self.held: dict[int, dict[int, set[str | None]]] = {}
        for item, words in items:
            size = min(window, len(words))
            state = 0
            for at, word in enumerate(words, 1):
                state = self._shortened(self.next[state][word], size)
                if at >= size:
                    self.held.setdefault(state, {}).setdefault(size, set()).add(item)
        self.up = self._nearest_held()
        least = min((size for sizes in self.held.values() for size in sizes), default=1)
        self.gram = (least + 1) // 2
        self.stride = least - self.gram + 1
        self.grams = {gram for _, words in items for gram in zip(*(words[i:] for i in range(self.gram)))}

    def _add(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, source: int, word: bytes) -> int:
        """The state of the sequences that reach ``source`` and go on with ``word``,
        parted from longer ones if it stands for those too."""
        target = self.next[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        shorter = self._add(self.length[source] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = shorter
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = shorter
            source = self.link[source]
        return shorter

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _shortened(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of the longest sequence of ``state``."""
        while self.link[state] >= 0 and self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _nearest_held(self) -> list[int]:
        """For each state the first of itself and its suffixes that stands for a window; 0 if none does."""
        up = [0] * len(self.link)
        for state in sorted(range(1, len(up)), key=self.length.__getitem__):
            up[state] = state if state in self.held else up[self.link[state]]
        return up

    def _regions(self, words: list[bytes]) -> Iterator[Span]:
        """Where windows can be: around each place whose next words occur in an item."""
        def probes() -> Iterator[tuple[bytes, ...]]:
            return zip(*(words[i::self.stride] for i in range(self.gram)))

        if self.grams.isdisjoint(probes()):
            return
        start = end = 0
        for place, gram in enumerate(probes()):
            if gram in self.grams:
                at = place * self.stride
                if at + self.gram - self.window > end:
                    yield start, end
                    start = at + self.gram - self.window
                end = at + self.window
        yield start, end

    def match(self, words: list[bytes]) -> tuple[list[Span], set[str | None]]:
        """Passages of ``words`` covered by windows, as disjoint ranges of words, and the items that have them."""
        spans: list[Span] = []
        items: set[str | None] = set()
        for start, end in self._regions(words):
            state = run = 0
            for at in range(max(start, 0), min(end, len(words))):
                word = words[at]
                while state and word not in self.next[state]:
                    state = self.link[state]
                    run = self.length[state]
                if word not in self.next[state]:
                    continue
                state = self._shortened(self.next[state][word], self.window)
                run = min(run + 1, self.length[state])
                found = self.up[state]
                while found:
                    for size, holders in self.held[found].items():
                        if size <= run:
                            items |= holders
                            spans.append((at + 1 - size, at + 1))
                    found = self.up[self.link[found]]
        return joined(spans), items


def joined(spans: list[Span]) -> list[Span]:
    """Overlapping and touching ranges as one."""
    out: list[Span] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


@lru_cache(maxsize=1)
def _automaton(path: str, row_group: int, row: int, window: int) -> ItemAutomaton:
    """The automaton of a stored bin; a task keeps the last one it used."""
    system, name = filesystem(path)
    with system.open_input_file(name) as source:
        items = pq.ParquetFile(source).read_row_group(row_group)["items"][row].as_py()
    return ItemAutomaton([(x["item"], x["words"].split(b" ")) for x in items], window)


def stored_bins(items: DataFrame, window: int = WINDOW, key: str = "item_id", text: str = "text",
                bin_words: int = BIN_WORDS) -> list[tuple[str, int, int]]:
    """Store the items in bins; returns the place of each: file, row group and row."""
    rows = items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    kind = "items array<struct<item string, words binary>>"

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def full(held: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([held], pa.list_(pa.struct(
                [("item", pa.string()), ("words", pa.binary())])))], names=["items"])

        held, count = [], 0
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = WORDS.findall((text or "").encode().lower())
                step = bin_words - window
                for at in range(0, max(len(words) - window, 0) + 1, step):
                    piece = words[at:at + step + window - 1]
                    if count + len(piece) > bin_words:
                        yield full(held)
                        held, count = [], 0
                    if piece:
                        held.append({"item": item, "words": b" ".join(piece)})
                        count += len(piece)
        if held:
            yield full(held)

    # Some six bytes a word.
    bins = store(rows.repartition(int(size // (6 * bin_words)) + 1).mapInArrow(fill, kind), "test-items")
    places = []
    for path in sorted(bins.inputFiles()):
        system, name = filesystem(path)
        with system.open_input_file(name) as source:
            about = pq.ParquetFile(source).metadata
            places += [(path, group, row) for group in range(about.num_row_groups)
                       for row in range(about.row_group(group).num_rows)]
    return places


def _matched(texts: list[bytes], places: list[tuple[str, int, int]],
             window: int) -> tuple[list[int], list[list[Span]], list[set[str | None]]]:
    """Number of words, passages and items of each text, bin after bin."""
    sizes = [len(WORDS.findall(x)) for x in texts] if not places else [0] * len(texts)
    spans: list[list[Span]] = [[] for _ in texts]
    items: list[set[str | None]] = [set() for _ in texts]
    for place in places:
        automaton = _automaton(*place, window)
        for row, text in enumerate(texts):
            words = WORDS.findall(text)
            sizes[row] = len(words)
            more, held = automaton.match(words)
            spans[row] += more
            items[row] |= held
    return sizes, [joined(x) for x in spans], items


def overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text",
             bin_words: int = BIN_WORDS) -> DataFrame:
    """What each document shares with the test items: key, n_words, spans (start
    and end of each passage, in words) and items (ids as strings, in ascending
    order, each once).

    Words are runs of letters and digits, upper-case A-Z taken as lower-case.
    Every row gets one, repeated keys too.  A null or empty text has no words; an
    item without words occurs nowhere; an item without an id marks words but is
    not listed.
    """
    places = stored_bins(items, window, bin_words=bin_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(x or b"").lower() for x in batch.column(1).to_pylist()]
            sizes, spans, items = _matched(texts, places, window)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in x] for x in spans], SPANS),
                pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))],
                names=["key", "n_words", "spans", "items"])

    kept = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return kept.mapInArrow(run, f"key {kept.schema['key'].dataType.simpleString()}, n_words long, "
                                "spans array<struct<start long, end long>>, items array<string>")


def without_spans(text: str, spans: list[Span]) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    raw = text.encode()
    places = [x.span() for x in WORDS.finditer(raw.lower())]
    out, done = [], 0
    for start, end in spans:
        out.append(raw[done:places[start][0]])
        done = places[end - 1][1]
    return b"".join([*out, raw[done:]]).decode()


def decontaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, most_share: float = MOST_SHARE,
                   text: str = "text", bin_words: int = BIN_WORDS) -> DataFrame:
    """``docs`` without passages of the test items, columns as they were.

    A document loses each passage; one of which they cover more than
    ``most_share`` of the words is dropped.  Null and empty texts stay.
    """
    places, names = stored_bins(items, window, bin_words=bin_words), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = names.index(text)
            texts = batch.column(at).to_pylist()
            sizes, spans, _ = _matched([(x or "").encode().lower() for x in texts], places, window)
            keep = [sum(b - a for a, b in cut) <= most_share * size for cut, size in zip(spans, sizes)]
            texts = [without_spans(x, cut) if cut else x for x, cut in zip(texts, spans)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).filter(
                pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def run_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark items, and in which."""
    found = overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select(
        F.col("key").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
