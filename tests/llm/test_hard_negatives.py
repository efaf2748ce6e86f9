"""Hard negatives against sorting all products, on made-up vectors."""

import random

import numpy as np

from firescope.llm import hard_negatives
from firescope.llm.hard_negatives import labelled_vectors

ROWS = "vec_id long, embedding array<float>, label int, score long"


def plain_negatives(rows, anchors):
    out = set()
    for anchor, label, own in anchors:
        scored = sorted((-int(np.dot(own, v)), i, kind) for i, kind, v in rows)
        positives = [(-s, i) for s, i, kind in scored if kind == label and i != anchor][:5]
        for score, positive in positives:
            fit = [(-s, i) for s, i, kind in scored if kind != label and 30 * score <= -100 * s <= 90 * score]
            out |= {(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(fit[:10], 1)}
    return out


def test_negatives_equal_sorting_all(spark, monkeypatch):
    pick = random.Random(8)
    rows = [(i, [pick.choice([-0.5, 0.0, 0.1, 0.7, 1.3]) for _ in range(3)], pick.randrange(3), 0) for i in range(300)]
    rows += [(i, [0.7, 0.7, 0.1], 1, 0) for i in range(300, 400)]  # equal vectors
    odd = [(900, None, 1, 0), (901, [None, 1.0, 1.0], 1, 0), (902, [float("nan"), 1.0, 1.0], 1, 0), (None, [1.0] * 3, 1, 0),
           (903, [float("inf"), 1.0, 1.0], 0, 0), (904, [1.0] * 3, None, 0)]
    vectors = labelled_vectors(spark.createDataFrame(rows + odd, ROWS)).repartition(3)
    plain = [(i, kind, np.floor(256 * np.array(v, np.float32).astype(float))) for i, v, kind, _ in rows]
    monkeypatch.setattr(hard_negatives, "ROUND", 10)  # several rounds
    found = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_negatives(plain, plain[::10])


def test_large_components_are_exact():
    a, b = np.array([[3e15, 1.0]]), np.array([[3.0, 1.0], [2e15, 5.0]])
    assert hard_negatives.products(a, b).tolist() == [[9 * 10**15 + 1, 2**63 - 1]]


def test_no_vectors(spark):
    none = labelled_vectors(spark.createDataFrame([], ROWS))
    assert hard_negatives.hard_negatives(none, none).collect() == []
