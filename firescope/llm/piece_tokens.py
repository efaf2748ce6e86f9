"""SentencePiece encoding and decoding of documents of any length.

Most documents are encoded where they are.  Giant ones are cut into chunks that
tasks work on side by side: each chunk yields a transfer matrix between the
states at its two cuts, the matrices of a document combine associatively into
the state at every cut, and each chunk is then traced on its own.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firescope.llm.common import store, table
from firescope.llm.pieces import Chunk, Pieces, escaped, states_on_path

CHUNK = 1 << 16


@lru_cache(1)
def vocabulary(model_file: str) -> Pieces:
    """One for each worker process, with the words it has met so far."""
    return Pieces(model_file)


def _rows(pieces: Pieces, keys: pa.Array, coded: list[bytes], names: list[str]) -> pa.RecordBatch:
    sizes = np.array([len(x) // 2 for x in coded], np.int64)
    ids = pa.array(np.frombuffer(b"".join(coded), "<u2").astype(np.int32))
    return pa.RecordBatch.from_arrays([
        keys, pa.ListArray.from_arrays(pa.array(np.append(0, sizes.cumsum()).astype(np.int32)), ids), pa.array(sizes),
        pa.array([zlib.crc32(pieces.decode(x).encode()) for x in coded], pa.int64())], names=names)


def encoded(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """(key, ids, n_tokens, decoded_crc32) for every row; the last is the CRC-32 of
    the text that the ids decode to, as UTF-8.

    Null and empty texts have no ids.  Repeated rows are encoded each.  The
    character that stands for a space in the vocabulary decodes to a space.
    """
    kept = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = kept.schema["key"].dataType.simpleString()
    names = ["key", "ids", "n_tokens", "decoded_crc32"]
    result = f"key {kind}, ids array<int>, n_tokens long, decoded_crc32 long"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_file)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield _rows(pieces, part.column(0), [pieces.encode(x or "") for x in part.column(1).to_pylist()], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = vocabulary(model_file).longest
        for batch in batches:
            for one, value in zip(batch.column(0), batch.column(1).to_pylist()):
                value, name = escaped(value), uuid.uuid4().hex
                for number, start in enumerate(range(0, len(value), chunk)):
                    begin = max(0, start - margin)
                    stop = min(start + chunk, len(value))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([name]), pa.array([one.as_py()], batch.column(0).type), pa.array([number], pa.int32()),
                        pa.array([value[begin:stop + margin]]), pa.array([start - begin], pa.int32()),
                        pa.array([stop - begin], pa.int32())], names=["doc", "key", "number", "part", "start", "stop"])

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_file)
        for batch in batches:
            for x in batch.to_pylist():
                found = Chunk(pieces, x["part"], x["start"], x["stop"]).matrix()
                yield pa.RecordBatch.from_arrays([
                    pa.array([x["doc"]]), pa.array([x["number"]], pa.int32()),
                    pa.array([json.dumps(list(found.items()))])], names=["doc", "number", "matrix"])

    def solve(found: pa.Table) -> pa.Table:
        found = found.sort_by("number")
        state = lambda x: (x[0], x[1])
        matrices = [{state(x): list(map(state, goals)) for x, goals in json.loads(m)}
                    for m in found["matrix"].to_pylist()]
        states = [json.dumps(x) for x in states_on_path(matrices)]
        return pa.table({"in_doc": found["doc"], "at": found["number"], "entry": states[:-1], "goal": states[1:]})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_file)
        for batch in batches:
            for n, x in enumerate(batch.to_pylist()):
                path = Chunk(pieces, x["part"], x["start"], x["stop"]).path(
                    tuple(json.loads(x["entry"])), tuple(json.loads(x["goal"])))
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(n, 1) for c in range(3)), pa.array([path])],
                    names=["doc", "key", "number", "path"])

    def join(found: pa.Table) -> pa.Table:
        found = found.sort_by("number")
        return pa.Table.from_batches([_rows(
            vocabulary(model_file), found["key"].combine_chunks()[:1], [b"".join(found["path"].to_pylist())], names)])

    giant = F.coalesce(F.length("text") >= chunk, F.lit(False))
    chunks = store(kept.where(giant).mapInArrow(
        cut, f"doc string, key {kind}, number int, part string, start int, stop int"), "chunks").repartition("doc", "number")
    states = chunks.mapInArrow(transfer, "doc string, number int, matrix string").groupBy("doc").applyInArrow(
        solve, "in_doc string, at int, entry string, goal string")
    traced = chunks.join(states, (F.col("doc") == F.col("in_doc")) & (F.col("number") == F.col("at"))).select(
        "doc", "key", "number", "part", "start", "stop", "entry", "goal").mapInArrow(
        trace, f"doc string, key {kind}, number int, path binary")
    return kept.where(~giant).mapInArrow(encode, result).unionByName(traced.groupBy("doc").applyInArrow(join, result))


def decoded(tokens: DataFrame, model_file: str) -> DataFrame:
    """(key, text) from (key, ids)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_file)
        for batch in batches:
            texts = [pieces.decode(np.array(x or (), "<u2").tobytes()) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["key", "text"])

    kind = tokens.schema["key"].dataType.simpleString()
    return tokens.select("key", "ids").mapInArrow(decode, f"key {kind}, text string")


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents."""
    return encoded(table(spark, folder, "documents"), model_path()).withColumnRenamed("key", "doc_id")
