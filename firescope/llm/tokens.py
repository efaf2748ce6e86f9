"""Token files: equal-length sequences of token ids in Arrow IPC files.

Documents are encoded, ended by an end id and laid end to end in ascending key
order.  Each file holds record batches of fixed-size lists, ``ids`` and ``mask``
(false where the last sequence of a file is padded), so any sequence can be read
in place from a memory-mapped file.  ``docs`` lists the documents that begin in
a sequence, which makes the files readable as documents again.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firescope.llm.common import new_folder, store, table

LENGTH = 2048
BATCH_SEQUENCES = 512
FILE_TOKENS = 1 << 25
END_ID = 1
#: Texts encoded together.
TEXTS = 256
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 1_500_000

DOCS = pa.list_(pa.struct([("key", pa.int64()), ("offset", pa.int32())]))


class _Known(dict):
    """Ids by word; notes the words asked for in vain."""

    def __init__(self) -> None:
        self.new: set[bytes] = set()

    def __missing__(self, word: bytes) -> None:
        self.new.add(word)


class WordEncoder:
    """Encodes texts word by word, each different word once.

    In this kind of vocabulary white space separates tokens and is dropped, case
    is ignored, and a run of letters never joins the punctuation after it.  So
    the ids of a text are those of its words, and of a word like ``there,`` those
    of its two parts.  Texts that spell a special token keep their case.
    """

    PARTS = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?]*)")

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # For units that are split and in lower case already.
        self.plain = Tokenizer.from_file(tokenizer_file)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.known = _Known()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; null counts as empty."""
        data = [(text or "").encode() for text in texts]
        parts = [(x if b"<|" in x else x.lower()).split() for x in data]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        find = self.known.__getitem__
        found = [list(map(find, x)) for x in parts]
        if self.known.new:
            self._learn(self.known.new)
            self.known.new.clear()
            found = [list(map(find, x)) if None in ids else ids for x, ids in zip(parts, found)]
        return [b"".join(ids) for ids in found]

    def _learn(self, new: set[bytes]) -> None:
        split, whole = {}, []
        for word in new:
            match = self.PARTS.fullmatch(word.decode())
            if match:
                split[word] = [x.encode() for x in match.groups() if x]
            else:
                whole.append(word)
        # Letters alone and marks alone are one unit each, whose last id ends a word.
        units = list({x for parts in split.values() for x in parts}.difference(self.known.keys()))
        if units:
            ids = np.array(self.plain.encode_batch_fast(
                [b" ".join(units).decode()], add_special_tokens=False)[0].ids, self.dtype)
            cuts = (np.flatnonzero(self.ends[ids]) + 1) * self.dtype.itemsize
            data = ids.tobytes()
            self.known.update(zip(units, [data[i:j] for i, j in zip([0, *cuts.tolist()], cuts.tolist())], strict=True))
        self.known.update((word, b"".join([self.known[x] for x in parts])) for word, parts in split.items())
        encoded = self.tokenizer.encode_batch_fast([word.decode() for word in whole], add_special_tokens=False)
        self.known.update((word, np.array(x.ids, self.dtype).tobytes()) for word, x in zip(whole, encoded))


@lru_cache(1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One for each worker process, with the words it has met so far."""
    return WordEncoder(tokenizer_file)


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _schema(dtype: np.dtype, length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length)),
                      ("docs", DOCS)])


def write_files(docs: Iterable[tuple[int | None, bytes]], folder: str, dtype: np.dtype,
                length: int = LENGTH) -> Iterator[tuple[str, int]]:
    """Write encoded documents to files of about ``FILE_TOKENS`` tokens; yields
    each finished file and its number of tokens.

    Names are new for each attempt, so a repeated task never meets half a file.
    """
    system, root = _filesystem(folder)
    system.create_dir(root, recursive=True)
    schema, full = _schema(dtype, length), length * BATCH_SEQUENCES
    name = writer = None
    held, starts, size, written = [], [], 0, 0

    def flush(last: bool) -> None:
        """Write whole batches, and at the end of a file the rest, padded."""
        nonlocal held, starts, size, written
        ids = np.frombuffer(b"".join(held), dtype)
        while len(ids) >= full or (last and len(ids)):
            part, ids = ids[:full], ids[full:]
            rows = -(-len(part) // length)
            padded = np.zeros(rows * length, dtype)
            padded[:len(part)] = part
            here = [x for x in starts if x[1] < len(part)]
            starts = [(k, at - len(part)) for k, at in starts[len(here):]]
            bounds = np.searchsorted([at // length for _, at in here], np.arange(rows + 1))
            begun = pa.StructArray.from_arrays(
                [pa.array([k for k, _ in here], pa.int64()), pa.array([at % length for _, at in here], pa.int32())],
                fields=list(DOCS.value_type))
            writer.write_batch(pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(rows * length) < len(part)), length),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), begun)], schema=schema))
            written += len(part)
        held, size = [ids.tobytes()], len(ids)

    for key, ids in docs:
        if writer is None:
            name = f"{folder}/{uuid.uuid4().hex}.arrow"
            writer = pa.ipc.new_file(system.open_output_stream(_filesystem(name)[1]), schema)
        starts.append((key, size))
        held.append(ids)
        size += len(ids) // dtype.itemsize
        if size >= full:
            flush(False)
        if written >= FILE_TOKENS:
            flush(True)
            writer.close()
            yield name, written
            writer, held, starts, size, written = None, [], [], 0, 0
    if writer is not None:
        flush(True)
        writer.close()
        yield name, written


def read_documents(name: str) -> Iterator[tuple[int | None, int, int, int]]:
    """(key, first token in the file, number of tokens, CRC-32 of the ids as
    little-endian 32-bit numbers) of each document in a file."""
    system, path = _filesystem(name)
    with system.open_input_file(path) as source:
        reader = pa.ipc.open_file(source)
        key, begun, crc, at = None, None, 0, 0
        for number in range(reader.num_record_batches):
            batch = reader.get_batch(number)
            length = batch.schema.field("ids").type.list_size
            ids = batch.column("ids").flatten().to_numpy()[:batch.column("mask").flatten().true_count]
            ids = ids.astype("<u4")
            docs = batch.column("docs")
            rows = np.repeat(np.arange(len(docs)), np.asarray(docs.value_lengths()))
            found = docs.flatten()
            offsets = rows * length + found.field("offset").to_numpy()
            done = 0
            for next_key, start in zip(found.field("key").to_pylist(), offsets.tolist()):
                if begun is not None:
                    yield key, begun, at + start - begun, zlib.crc32(ids[done:start], crc)
                key, begun, crc, done = next_key, at + start, 0, start
            crc = zlib.crc32(ids[done:], crc)
            at += len(ids)
        if begun is not None:
            yield key, begun, at - begun, crc


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                 end_id: int = END_ID, length: int = LENGTH) -> DataFrame:
    """Encode ``docs`` into files under ``folder`` (a new one, in storage that all
    executors share) and return the files in order: file, n_tokens, start.

    Null and empty texts hold the end id only; null keys come first; rows with
    equal keys stay next to each other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        end = np.array([end_id], encoder.dtype).tobytes()
        first: list[int | None] = []

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                for at in range(0, len(batch), TEXTS):
                    part = batch.slice(at, TEXTS)
                    keys = part.column(0).to_pylist()
                    first.extend(keys[:1])
                    for one, ids in zip(keys, encoder.encode(part.column(1).to_pylist())):
                        yield one, ids + end

        for place, (name, tokens) in enumerate(write_files(encoded(), folder, encoder.dtype, length)):
            yield pa.RecordBatch.from_pylist(
                [{"first": first[0], "place": place, "file": name, "n_tokens": tokens}], schema=found)

    found = pa.schema([("first", pa.int64()), ("place", pa.int32()), ("file", pa.string()), ("n_tokens", pa.int64())])
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    files = store(rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        run, "first long, place int, file string, n_tokens long"), "token-files")
    # One short row for each file of some 30 million tokens.
    before = Window.orderBy(F.col("first").asc_nulls_first(), "place").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_tokens(files: DataFrame) -> DataFrame:
    """The documents in token files: key, start (tokens of all documents before
    it), n_tokens and ids_crc32."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = list(read_documents(row["file"]))
                keys, starts, sizes, crcs = zip(*rows) if rows else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(np.array(starts, np.int64) + row["start"]),
                     pa.array(sizes, pa.int64()), pa.array(crcs, pa.int64())],
                    names=["key", "start", "n_tokens", "ids_crc32"])

    return files.repartition("file").mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe what the files hold."""
    files = write_tokens(table(spark, folder, "documents"), new_folder(spark, "tokens"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(files).withColumnRenamed("key", "doc_id")
