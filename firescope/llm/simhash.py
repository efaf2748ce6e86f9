"""Near-duplicate documents by SimHash fingerprints and pivot distances.

Fingerprints within ``max_bits`` of each other link their documents; connected
documents form a group.  Copies share a fingerprint, so only distinct ones are
compared.  Of six blocks of bits, three differing bits leave three blocks equal;
each choice of three blocks is a key under which near fingerprints must meet.
Under a key, a table of Hamming distances to fixed reference fingerprints
discards pairs: by the triangle inequality, near fingerprints differ by at most
``max_bits`` in every column.  The survivors are verified bit by bit.

Large groups of near copies meet under the same keys.  Their pairs are compared
in tiles of bounded size spread over tasks, and a tile returns a spanning forest
of its links, never all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firescope.llm.common import store, table
from firescope.operators.components import connected_components

SHINGLE = 3
SEED = 42
MAX_BITS = 3
PIVOTS = 32
TILE = 2048
#: Shingles hashed before their bits are summed; bounds memory for long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash over word shingles, repeats included; 0 without words."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    count = max(1, len(parts) - shingle + 1)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, count, BLOCK):
        stop = min(start + BLOCK, count)
        hashes = np.fromiter((digest(b" ".join(parts[i:i + shingle]), SEED) for i in range(start, stop)),
                             np.uint64, stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(key, fp) for every row; ``fp`` holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x, shingle) for x in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["key", "fp"])

    kept = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return kept.mapInArrow(run, f"key {kept.schema['key'].dataType.simpleString()}, fp long")


def pivot_distances(fps: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Hamming distance of each fingerprint to each reference fingerprint."""
    references = np.random.default_rng(7).integers(0, 2**64, pivots, np.uint64)
    return np.bitwise_count(fps[:, None] ^ references[None, :]).astype(np.int8)


def tile_links(fps: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Spanning forest (index pairs) of the links among one tile's fingerprints."""
    distances = pivot_distances(fps)
    group = np.arange(len(fps))
    links = []
    for i in range(len(fps) - 1):
        near = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
        for column in range(distances.shape[1]):  # maximum coordinate difference, column by column
            if not len(near):
                break
            near = near[np.abs(distances[near, column] - distances[i, column]) <= max_bits]
        for j in near[np.bitwise_count(fps[near] ^ fps[i]) <= max_bits]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def near_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (u, v) that connect all distinct ``fp`` within ``max_bits``."""
    blocks = 2 * max_bits
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), max_bits):
        mask = sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keyed = fps.select("fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("mask", "bits"))
    # Keys of one fingerprint have nothing to compare; large keys are cut into tiles.
    crowds = keyed.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    met = keyed.join(crowds, ["mask", "bits"]).withColumn("tiles", tiles).withColumn(
        "own", F.pmod(F.xxhash64("fp"), "tiles").cast("int")).select(
        "mask", "bits", "fp", "own", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")).select(
        "mask", "bits", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "fp")
    group = ["mask", "bits", "a", "b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_keys, rest = None, np.empty(0, np.uint64)
        for batch in batches:
            keys = np.column_stack([batch.column(i).to_numpy().astype(np.int64) for i in range(4)])
            fp = batch.column(4).to_numpy().view(np.uint64)
            if rest_keys is not None:
                keys, fp = np.vstack([rest_keys, keys]), np.concatenate([rest, fp])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            last = cuts[-1] if len(cuts) else 0  # the last group may go on in the next batch
            yield forest(fp, np.concatenate([[0], cuts]).astype(int) if last else np.zeros(1, int))
            rest_keys, rest = keys[last:], fp[last:]
        if len(rest):
            yield forest(rest, np.array([0, len(rest)]))

    def forest(fp: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        u, v = [], []
        for start, stop in zip(cuts[:-1], cuts[1:]):
            found = fp[start:stop]
            for i, j in tile_links(found, max_bits):
                u.append(found[i])
                v.append(found[j])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (u, v)], names=["u", "v"])

    links = met.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "u long, v long")
    return links.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                max_bits: int = MAX_BITS) -> DataFrame:
    """(key, fp, component): ``component`` is the smallest key reachable over
    links, the document's own included.

    A null text counts as empty; all texts without words share fingerprint 0 and
    so one group.  Repeated rows and copies share a fingerprint.  A null key
    stays null and never names a group.
    """
    found = store(fingerprints(docs, key, text, shingle), "fingerprints")
    distinct = store(found.groupBy("fp").agg(F.min("key").alias("least")), "distinct-fingerprints")
    links = store(near_links(distinct.select("fp"), max_bits), "near-links")
    ends = links.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    groups = connected_components(ends, links)
    named = distinct.join(groups, distinct["fp"] == groups["id"], "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("group"))
    # Most groups are one fingerprint; only linked ones need the minimum of several.
    names = named.groupBy("group").agg(F.min("least").alias("component"))
    return found.join(named.join(names, "group").select("fp", "component"), "fp").select("key", "fp", "component")


def first_of_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                   max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group, columns as they were: one with the
    smallest key.  Rows without a key can't name a group and all stay."""
    first = near_groups(docs, key, text, shingle, max_bits).where("key = component").select("key").distinct()
    return docs.join(first, docs[key] == first["key"], "left_semi").dropDuplicates([key]).unionByName(
        docs.where(F.col(key).isNull()))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_groups(table(spark, folder, "documents")).select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
