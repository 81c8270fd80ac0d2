"""Hard negatives against scores of all pairs, on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, id string"


def all_pairs(rows, positives=5, negatives=5):
    points = []
    for vec_id, vector, label, *_ in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        points.append((vec_id, label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    found = set()
    for a, label, v in points:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, k) for i, k, w in points if i != a)
        for p, i, k in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p]
            found |= {(a, i, rank, j, -p, -n) for rank, (n, j, _) in enumerate(fits[:negatives], 1)}
    return found


def mined(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in hn.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.fixture(scope="module")
def clusters():
    """Vectors around a few centres, with copies, ties, zero vectors, short ones and rows that can't take part."""
    pick = random.Random(5)
    centres = [[pick.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(400):
        spread = 0 if i % 9 == 0 else 0.3
        vector = [x + pick.gauss(0, spread) for x in centres[i % 6]]
        rows.append([i, vector, i % 4, "r", None])
    rows[20][1], rows[21][1], rows[22][1] = [0.0] * 8, [0.0] * 8, []
    rows[30][1], rows[31][1] = rows[30][1][:3], rows[31][1][:5]
    rows[40][1], rows[41][1], rows[42][2], rows[50][1] = None, [None] * 8, None, [float("nan")] * 8
    rows[43][1] = [float("inf"), *rows[43][1][1:]]
    rows.append([None, rows[0][1], 1, None, None])
    return [tuple(r) for r in rows]


def test_finds_what_all_pairs_give(spark, clusters):
    want = all_pairs(clusters)
    assert len(want) > 300
    assert mined(spark, clusters) == want


def test_bounds_hold_for_every_row_of_a_tile(spark, clusters):
    a = np.array([r[1] for r in clusters if r[1] and len(r[1]) == 8 and all(x is not None and math.isfinite(x) for x in r[1])])
    numbers = np.floor(256 * a)
    directions = numbers[:5] / np.linalg.norm(numbers[:5], axis=1)[:, None]
    rows = object.__new__(hn.Rows)
    rows.__dict__ = {"ids": np.arange(len(a)), "labels": np.arange(len(a)) % 3, "numbers": numbers,
                     "length": np.linalg.norm(numbers, axis=1), "angles": hn.angles_to(numbers, directions)}
    exact = hn.scores(numbers, numbers)
    for start in range(0, len(a), 7):
        tile = rows.take(slice(start, start + 7))
        low, high = hn.score_bounds(rows, tile)
        assert (low <= exact[:, start : start + 7].min(1)).all() and (high >= exact[:, start : start + 7].max(1)).all()


def test_long_vectors_are_scored_exactly():
    rows = np.array([[2.0**30, 1, 3], [2.0**30, 1, 2], [-(2.0**30), 5, 0]])
    exact = [[sum(int(x) * int(y) for x, y in zip(a, b)) for b in rows] for a in rows]
    assert hn.scores(rows, rows).tolist() == exact


@pytest.mark.parametrize("score", [-101, -100, -1, 0, 1, 99, 100, 12345, 2**62 - 1])
def test_lowest_score(score):
    assert hn.lowest_score(np.array([score]), 80)[0] == -(-80 * score // 100)


def test_odd_tables(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(0, [1.0], 1, None, None)]) == set()
    # A row that repeats another one counts once more, as a positive or as a negative.
    rows = [(0, [1.0, 1.0], 1, None, None), (1, [1.0, 1.0], 1, None, None), (2, [1.0, 0.9], 2, None, None)]
    assert {r[:4] for r in mined(spark, [*rows, rows[0]])} == {(0, 1, 1, 2)}
