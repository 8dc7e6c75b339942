"""Packed products against plain ones, and mined negatives against a search through all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedkeeper.llm import hard_negatives
from feedkeeper.llm.hard_negatives import mine_hard_negatives, packed_scores


@pytest.mark.parametrize("size", [0, 1, 200, 40_000, 1 << 23])
@pytest.mark.parametrize("width", [1, 64])
def test_packed_scores_are_exact(size, width):
    rng = np.random.default_rng(3)
    a, v = rng.integers(-size, size + 1, (9, width)), rng.integers(-size, size + 1, (23, width))
    assert (packed_scores(a, v) == a @ v.T).all()


def searched(rows, positives, negatives):
    """Every anchor's negatives by sorting all vectors."""
    out = []
    for anchor, label, v in rows:
        if anchor % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows)
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:positives]:
            fits = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score]
            out += [(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def test_mined_negatives_equal_a_full_search(spark, monkeypatch):
    for name, size in [("VECTORS_A_BLOCK", 60), ("ANCHORS_A_BLOCK", 9), ("ANCHORS_AT_ONCE", 4)]:
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(5)
    # Few distinct values, so that many scores tie.
    rows = [(i, int(rng.integers(3)), rng.integers(-1, 3, 4).tolist()) for i in range(300)]
    odd = [(1000, None, [0.5]), (1010, 1, None), (1020, 1, [None, 0.5]), (1030, 1, [float("nan")]), (1040, 2, [float("inf")]), (None, 1, [0.5]), (1050, 1, [1e30])]
    table = [(i, label, [x / 256 for x in v], "x") for i, label, v in rows] + [(*r, "y") for r in odd]
    vectors = spark.createDataFrame([*table, table[0], table[11]], "vec_id long, label int, embedding array<double>, id string")
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == searched(rows, 3, 4)
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).collect() == []
    assert mine_hard_negatives(vectors, F.lit(False)).collect() == []
