"""Exact top-k search by inner product over vectors grouped by length.

A query can only reach a score through |query| * |vector| * cosine.  Once a
query has k results, its k-th score gives each bucket of similarly long vectors
a local threshold for the cosine.  Above 1 the bucket is skipped; a high one
limits the vector's value at the query's largest coordinate (coordinate
pruning); a low one only bounds the length (length pruning).  Products are then
computed for the survivors alone.

Queries and vectors meet in blocks of bounded size, spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firescope.llm.common import store, table, whole_components

BLOCK = 2048
BUCKET = 256
COORDINATE_FROM = 0.4
#: Below this bound all partial sums of integer products are exact in doubles.
EXACT = 2.0**53
NONE = -np.inf


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, short ones padded with zeros."""
    flat = column.combine_chunks()
    sizes = np.asarray(flat.value_lengths())
    out = np.zeros((len(flat), width))
    out[np.arange(width) < sizes[:, None]] = flat.flatten().to_numpy(zero_copy_only=False)
    return out


def _bucket_scores(queries: np.ndarray, long: np.ndarray, floor: np.ndarray, bucket: np.ndarray,
                   lengths: np.ndarray) -> np.ndarray:
    """Products of queries and one bucket; ``-inf`` where the floor is out of reach."""
    scores = np.full((len(queries), len(bucket)), NONE)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = floor / (long * lengths.max())
    cosine = np.where(np.isnan(cosine), NONE, cosine)  # a zero vector scores 0 against a floor of 0
    by_length = np.flatnonzero(cosine < COORDINATE_FROM)
    if len(by_length):
        near = lengths >= (floor[by_length] / np.maximum(long[by_length], 1e-300)).min() * (1 - 1e-9)
        scores[np.ix_(by_length, near)] = queries[by_length] @ bucket[near].T
    by_coordinate = np.flatnonzero((cosine >= COORDINATE_FROM) & (cosine <= 1 + 1e-9))
    if len(by_coordinate):
        focus = np.abs(queries[by_coordinate]).argmax(axis=1)
        value = queries[by_coordinate, focus] / long[by_coordinate]
        least = np.minimum(cosine[by_coordinate], 1)
        spread = np.sqrt(np.maximum(1 - value**2, 0) * (1 - least**2)) + 1e-9
        unit = bucket / np.maximum(lengths, 1e-300)[:, None]
        # Unit vectors at least that close to the query lie in this range at its focus.
        away = unit[:, focus].T
        low = np.where(value < 0, -1.0, value * least - spread)
        high = np.where(value < 0, value * least + spread, 1.0)
        i, j = np.nonzero((away >= low[:, None]) & (away <= high[:, None]))
        scores[by_coordinate[i], j] = np.einsum("ij,ij->i", queries[by_coordinate[i]], bucket[j])
    return scores


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids (both queries x k) of the best vectors of one block;
    ``-inf`` marks missing places.  A vector never answers its own id."""
    lengths, long = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    order = np.argsort(-lengths, kind="stable")
    best = np.full((len(queries), k), NONE)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for start in range(0, len(order), BUCKET):
        part = order[start:start + BUCKET]
        scores = _bucket_scores(queries, long, best[:, -1], vectors[part], lengths[part])
        scores[query_ids[:, None] == ids[part][None, :]] = NONE
        rows = np.flatnonzero((scores >= best[:, -1:]).any(axis=1))
        all_scores = np.hstack([best[rows], scores[rows]])
        all_ids = np.hstack([best_ids[rows], np.broadcast_to(ids[part], (len(rows), len(part)))])
        first = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        best[rows] = np.take_along_axis(all_scores, first, 1)
        best_ids[rows] = np.take_along_axis(all_ids, first, 1)
    return best, best_ids


def _slow_best(query_ids, queries, ids, vectors, k):
    """The same for numbers too large for exact double sums, with whole numbers
    of any size; scores beyond the range of a long are cut to it."""
    whole = [[int(x) for x in row] for row in vectors]
    for query_id, query in zip(query_ids, queries):
        query = [int(x) for x in query]
        found = sorted((-sum(a * b for a, b in zip(query, row)), i) for i, row in zip(ids, whole) if i != query_id)
        for score, i in found[:k]:
            yield query_id, i, max(-2**63, min(2**63 - 1, -score))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own.

    Both inputs have ``vec_id`` (long) and ``vector`` (array of whole doubles, no
    nulls).  Returns query_id, rank (from 1), vec_id, score; ties go to the
    smaller vec_id.  Shorter arrays count as padded with zeros; a repeated
    query id is answered once; an empty side gives no rows.
    """
    # Vectors of one length class share a block, so that few buckets serve a query.
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    classed = vectors.withColumn("class", F.floor(F.log2(length + 1) * 2))
    sizes = classed.groupBy("class").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    left = classed.join(F.broadcast(sizes), "class").select(  # classes are fewer than 2 * 2100
        "class", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), "vec_id", "vector")
    queries = store(queries.dropDuplicates(["vec_id"]), "queries")
    blocks = max(1, -(-queries.count() // BLOCK))
    left = left.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    places = sizes.select(F.col("class").alias("for_class"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("for_part"))
    right = queries.withColumn("from_block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).crossJoin(
        F.broadcast(places))

    def run(found: pa.Table, asked: pa.Table) -> pa.Table:
        rows = [(), (), ()]
        if len(found) and len(asked):
            width = max(max(np.asarray(t["vector"].combine_chunks().value_lengths()).max() for t in (found, asked)), 1)
            a, b = _matrix(asked["vector"], width), _matrix(found["vector"], width)
            query_ids, ids = asked["vec_id"].to_numpy(), found["vec_id"].to_numpy()
            if np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < EXACT:
                scores, best = best_in_block(query_ids, a, ids, b, k)
                i, j = np.nonzero(scores > NONE)
                rows = query_ids[i], best[i, j], scores[i, j].astype(np.int64)
            else:
                rows = list(zip(*_slow_best(query_ids.tolist(), a, ids.tolist(), b, k))) or rows
        return pa.table([pa.array(x, pa.int64()) for x in rows], names=["query_id", "vec_id", "score"])

    found = left.groupBy("class", "part", "query_block").cogroup(
        right.groupBy("for_class", "for_part", "from_block")
    ).applyInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x).  Vectors that are null
    or hold a null, NaN or infinite component are left out."""
    found = rows.select("vec_id", whole_components(F.col("embedding"), scale).alias("vector"))
    return found.where("vec_id is not null and vector is not null")


def run_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five best products of every fiftieth vector with all others."""
    vectors = whole_vectors(table(spark, folder, "embeddings"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
