"""Hard negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodstream.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def all_pairs(rows, every, positives=5, negatives=10, lowest=30, highest=90):
    usable = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label, _ in rows
              if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for i, v, label in usable:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable if j != i and len(w) == len(v))
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(-s, k) for s, k, other in scored if other != label and lowest * -p <= 100 * -s <= highest * -p]
            found |= {(i, j, rank, k, -p, s) for rank, (s, k) in enumerate(inside[:negatives], 1)}
    return found


def mined(table, every, **limits):
    found = mine_hard_negatives(table, F.col("id") % every == 0, **limits)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return set(map(tuple, found.collect()))


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(4, 12))
    vectors = [(centres[k % 4] + draw.normal(size=12)).round(1).tolist() for k in range(300)]
    odd = [(300, None, 1, "x"), (301, [1.0] * 12, None, "x"), (302, [None] + [1.0] * 11, 1, "x"), (303, [float("nan")] * 12, 1, "x"),
           (304, [float("inf")] * 12, 1, "x"), (None, [1.0] * 12, 1, "x"), (305, [2.0] * 3, 1, "x"), (310, [2.0] * 3, 1, "x"), (311, [1.0] * 3, 2, "x"), (320, [], 1, "x")]
    # Equal vectors give ties.
    return [(k, v, k % 4, "x") for k, v in enumerate(vectors)] + [(400 + k, vectors[k], (k + 1) % 4, "x") for k in range(40)] + odd


def test_equals_all_pairs(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    expected = all_pairs(rows, 10)
    assert len(expected) > 500 and mined(table, 10) == expected
    assert mined(table, 10, positives=2, negatives=3, lowest=50, highest=70) == all_pairs(rows, 10, 2, 3, 50, 70)
    # Small blocks and groups of anchors, so that results are put together from many.
    assert mined(table, 10, block_rows=16, anchors_together=5) == expected


def test_repeated_ids_count_once(spark):
    rows = [(0, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "x"), (2, [0.5, 0.5], 2, "x"), (2, [0.5, 0.5], 3, "x")]
    assert mined(spark.createDataFrame(rows, SCHEMA), 10) == {(0, 1, 1, 2, 65536, 32768)}


def test_empty_table(spark):
    assert mined(spark.createDataFrame([], SCHEMA), 10) == set()
