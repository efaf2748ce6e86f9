"""Hard negatives for contrastive training.

An anchor's positives are its best matches of the same label.  For each positive
the negatives wanted are the best matches of other labels that score within a
share of the positive's score.  These score windows overlap.  The positives'
upper limits cut an anchor's scores into slots that do not: each task keeps the
best few candidates of every slot, and the best few below a limit are then found
among the best of its slot and of those beneath.

Every vector meets every anchor.  Anchors are taken in rounds of bounded size
and sent to all tasks, so the vectors themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firescope.llm.common import store, whole_components

#: Anchors sent to all tasks at once.
ROUND = 16_384
#: Rows and columns of one product of matrices.
TILE = 1024
#: Below this bound all partial sums of integer products are exact in doubles.
EXACT = 2.0**53
LONG = 2**63 - 1


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, cut or padded with zeros to ``width``."""
    sizes = np.asarray(column.value_lengths())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    places = np.arange(width) < sizes[:, None]
    within = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[places] = flat[within < width]
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows, exact; beyond the range of a long
    they are cut to it."""
    if np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, -LONG, LONG).astype(np.int64)


class Best:
    """The ``k`` best (score, vec_id) of each group, ties to the smaller id."""

    def __init__(self, groups: int, k: int):
        self.k = k
        # Score and id of the last place of each full group.
        self.least, self.last_id = np.full(groups, -LONG), np.full(groups, LONG)
        self.group, self.score, self.id = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        near = (score > self.least[group]) | ((score == self.least[group]) & (ids < self.last_id[group]))
        if not near.any():
            return
        group, score, ids = (np.concatenate([old, new[near]]) for old, new in
                             ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        group = group[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = order[place < self.k]
        self.group, self.score, self.id = group[place < self.k], score[kept], ids[kept]
        last = place[place < self.k] == self.k - 1
        self.least[self.group[last]], self.last_id[self.group[last]] = self.score[last], self.id[last]


def _search(vectors: DataFrame, anchors: DataFrame, k: int, limits: bool) -> DataFrame:
    """The ``k`` best vectors of each anchor and slot within each task, then over all.

    Without ``limits`` there is one slot, of the other vectors with the anchor's
    label.  With them it is one slot from each limit, the highest first, down to
    the next, of vectors with other labels.
    """
    spark = vectors.sparkSession
    rounds = max(1, -(-anchors.count() // ROUND))
    numbered = anchors.withColumn("round", F.pmod(F.xxhash64("vec_id"), F.lit(rounds)))

    def run_round(number: int) -> DataFrame:
        # Some ROUND rows; a round with as many more is all but impossible.
        asked = numbered.where(F.col("round") == number).drop("round").toArrow()
        shared = spark.sparkContext.broadcast(asked)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked = shared.value
            if not len(asked):
                return
            anchor_ids, labels = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
            width = int(np.asarray(asked["vector"].combine_chunks().value_lengths()).max())
            wanted = matrix(asked["vector"].combine_chunks(), width)
            if limits:
                upper = np.stack(asked["upper"].to_pylist())
                lowest = asked["lowest"].to_numpy()
            slots = upper.shape[1] if limits else 1
            best = Best(len(asked) * slots, k)
            for batch in batches:
                ids, kinds = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
                found = matrix(batch.column("vector"), width)
                for left in range(0, len(asked), TILE):
                    rows = slice(left, left + TILE)
                    for right in range(0, len(ids), TILE):
                        columns = slice(right, right + TILE)
                        scores = products(wanted[rows], found[columns])
                        same = labels[rows, None] == kinds[None, columns]
                        if limits:
                            fit = ~same & (scores >= lowest[rows, None]) & (scores <= upper[rows, :1])
                        else:
                            fit = same & (anchor_ids[rows, None] != ids[None, columns])
                            fit &= scores >= best.least[rows, None]
                        i, j = np.nonzero(fit)
                        score = scores[i, j]
                        slot = (upper[rows][i] >= score[:, None]).sum(axis=1) - 1 if limits else 0
                        best.add((i + left) * slots + slot, score, ids[columns][j])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor_ids[best.group // slots]), pa.array((best.group % slots).astype(np.int32)),
                 pa.array(best.id), pa.array(best.score)], names=["anchor_id", "slot", "vec_id", "score"])

        best = store(vectors.mapInArrow(run, "anchor_id long, slot int, vec_id long, score long"), "best-products")
        shared.destroy()
        return best

    found = reduce(DataFrame.unionByName, [run_round(number) for number in range(rounds)])
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   lower: int = 30, upper: int = 90) -> DataFrame:
    """The best negatives of each anchor and positive that score from ``lower`` to
    ``upper`` percent of the positive.

    Both inputs have ``vec_id`` (long), ``label`` (int) and ``vector`` (array of
    whole doubles), no nulls; an anchor id that repeats counts once.  Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; ties go to the smaller id.  Anchors without positives and positives without negatives have
    no rows; a positive that scores below 0 has none, as its limits cross.
    Shorter vectors count as padded with zeros.
    """
    anchors = anchors.dropDuplicates(["vec_id"])
    matched = _search(vectors, anchors, positives, False).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # floor(score * percent / 100) and its counterpart for the lower limit, without overflow.
    score = F.col("positive_score").cast("decimal(20,0)")
    windows = matched.where("positive_score >= 0").select(
        "*", F.floor(score * upper / 100).cast("long").alias("most"), F.ceil(score * lower / 100).cast("long").alias("least"))
    limits = windows.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list("most"), False).alias("upper"), F.min("least").alias("lowest"))
    # Anchors with fewer positives get empty slots, so that all have as many.
    filled = F.concat("upper", F.array_repeat(F.lit(-LONG), F.lit(positives) - F.size("upper")))
    asked = anchors.join(limits.withColumn("upper", filled), anchors["vec_id"] == limits["anchor_id"]).drop("anchor_id")
    slots = _search(vectors, asked, negatives, True).select(
        "anchor_id", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    # A window takes its own slot and those beneath: at most positives * negatives rows.
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("negative_score"), "negative_id"))
    return (windows.join(slots, "anchor_id").where("negative_score between least and most")
            .withColumn("rank", place).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def labelled_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) with components floor(scale * x).  Rows with a null
    id or label, or a null, NaN or infinite component, are left out."""
    found = rows.select("vec_id", "label", whole_components(F.col("embedding"), scale).alias("vector"))
    return found.where("vec_id is not null and label is not null and vector is not null")
