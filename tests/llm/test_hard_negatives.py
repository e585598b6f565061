"""Hard negatives compared with scoring all pairs, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from entitygraph.llm import hard_negatives

COLUMNS = "vec_id long, embedding array<double>, label int, id string, block int"


def brute_force(rows, anchors, positives=5, negatives=3, low=50, high=95):
    usable = {
        (i, label): np.floor(np.array(vector) * 256).astype(int)
        for i, vector, label in rows
        if i is not None and label is not None and vector is not None and None not in vector and np.isfinite(vector).all()
    }
    found = set()
    for (anchor, label), vector in usable.items():
        if anchor not in anchors:
            continue
        scored = sorted((-int(v @ vector), i, other) for (i, other), v in usable.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and low * -score <= 100 * -s[0] <= high * -score]
            for rank, (negative_score, negative, _) in enumerate(inside[:negatives], 1):
                found.add((anchor, positive, rank, negative, -score, -negative_score))
    return found


def mine(spark, rows, anchors):
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], COLUMNS)
    return hard_negatives.mine_negatives(
        spark, table, F.col("vec_id"), F.col("embedding"), F.col("label"), F.col("vec_id").isin(anchors)
    )


@pytest.mark.parametrize("block_rows", [65_536, 40])
def test_negatives_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "PAIRS", 500)
    numbers = np.random.default_rng(2)
    vectors = numbers.normal(size=(300, 20)) * numbers.uniform(0.01, 1, 20)
    vectors[100:140] = vectors[100]
    vectors[141] = 0
    # A label with half of the rows, some with few, and one with a single row.
    labels = [0 if i % 2 else 1 + i % 5 for i in range(299)] + [77]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += rows[:20]
    bad = [None, [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19]
    rows += [(400 + i, v, 0) for i, v in enumerate(bad)] + [(500, rows[0][1], None), (None, rows[0][1], 0)]
    anchors = [*range(0, 300, 9), 101, 141, 299, 400, 500]
    found = mine(spark, rows, anchors).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force(rows, anchors)


def test_no_rows(spark):
    assert mine(spark, [], [1]).collect() == []
    assert mine(spark, [(1, [1.0], 1)], [1]).collect() == []
    assert mine(spark, [(1, [], 1), (2, [], 1), (3, [], 2)], [1]).collect() == [(1, 2, 1, 3, 0, 0)]
