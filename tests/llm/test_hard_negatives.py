"""Hard negatives against a comparison of all rows, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.llm import hard_negatives
from turnstile.llm.hard_negatives import hard_negatives as mined

SCHEMA = "vec_id long, embedding array<float>, label int, note string"


def compared(rows, anchors, positives=5, negatives=10):
    """Anchor, positive, rank, negative and both scores, by comparing each anchor with every row."""
    rows = [(i, np.floor(256 * np.array(v, np.float32).astype(float)), label) for i, v, label, _ in rows
            if label is not None and v is not None and None not in v and np.isfinite(v).all()]
    out = set()
    for anchor, q, mine in rows:
        if anchor not in anchors:
            continue
        scores = sorted((-int(q @ v), i, label) for i, v, label in rows if i != anchor)
        for ps, positive, _ in [s for s in scores if s[2] == mine][:positives]:
            fit = [s for s in scores if s[2] != mine and 30 * -ps <= 100 * -s[0] <= 90 * -ps]
            out |= {(anchor, positive, n + 1, i, -ps, -s) for n, (s, i, _) in enumerate(fit[:negatives])}
    return out


@pytest.mark.parametrize("dims", [2, 24])
def test_equal_to_comparing_all_rows(spark, monkeypatch, dims):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "BLOCK", 20)
    rng = np.random.default_rng(dims)
    centres = rng.standard_normal((9, dims))
    v = (centres[rng.integers(0, 9, 1500)] + 0.2 * rng.standard_normal((1500, dims))) / dims ** 0.5
    rows = [(i, [float(x) for x in np.float32(np.round(x, 2))], int(i % 4), "made up") for i, x in enumerate(v)]
    rows += [(5000 + i, rows[3][1], 1, None) for i in range(200)]  # copies tie
    rows += [(9000, None, 1, ""), (9100, [1.0] * dims, None, ""), (9200, [float("nan")] * dims, 2, ""), (9300, [None] * dims, 2, "")]
    rows += [(9400, [0.0] * dims, 2, "")]
    found = mined(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    expected = compared(rows, {r[0] for r in rows if r[0] % 20 == 0})
    assert len(expected) > 1000 and {tuple(r) for r in found.collect()} == expected


def test_boxes_out_of_reach_are_passed_over(spark):
    """Most leaves of clustered vectors are never scored."""
    import pandas as pd

    rng = np.random.default_rng(1)
    v = np.floor(256 * np.sort(rng.random((4096, 2)), axis=0))
    leaves = list(hard_negatives._tiles(v, np.arange(len(v))))
    assert sorted(np.concatenate(leaves)) == list(range(len(v))) and max(map(len, leaves)) <= hard_negatives.LEAF
    tree = hard_negatives.Tree(pd.DataFrame({"leaf": range(len(leaves)), "ids": leaves, "labels": [x * 0 for x in leaves], "rows": [v[x].tobytes() for x in leaves]}))
    scored, score = [], tree._score
    tree._score = lambda leaf, *rest: (scored.append(leaf), score(leaf, *rest))
    one = np.array([0])
    _, ids, scores = tree.search(v[-1:], one, one - 1, one, one - np.inf, one + np.inf, True, 5)
    assert len(set(scored)) == len(scored) < len(leaves) / 4
    assert list(scores) == sorted(v @ v[-1], reverse=True)[:5]


def test_no_rows_and_no_anchors(spark):
    one = spark.createDataFrame([(1, [1.0], 1, "")], SCHEMA)
    for rows in (one, one.limit(0)):
        assert mined(rows, F.col("vec_id") % 2 == 0).collect() == []
        assert mined(rows, F.col("vec_id") % 2 == 1).collect() == []
