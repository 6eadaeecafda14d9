"""Jobs on vectors, against plain Python versions."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from roadweave.llm import centroids, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, tile int"


def random_vectors(n, length, seed):
    """Vectors around a few centres, with repeated ones, and odd rows that take no part."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(length)] for _ in range(6)]
    rows = []
    for i in range(n):
        c = rng.randrange(6)
        rows.append((i, [x + rng.gauss(0, 0.4) for x in centres[c]], (c + rng.randrange(2)) % 5, "x", 1))
    rows += [(n + i, rows[i][1], rows[i][2], None, None) for i in range(0, 40, 2)]
    odd = [None, [], [0.5] * (length - 1), [None, *[0.5] * (length - 1)], [float("nan")] * length, [float("inf")] * length, [1e30] * length]
    return rows, [(10_000 + i, v, 1, None, 1) for i, v in enumerate(odd)] + [(20_000, [0.5] * length, None, None, 1)]


def whole(vector, scale):
    return [int(x * scale // 1) for x in vector]


def brute_negatives(rows, anchors):
    out = set()
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    for a, va, la in rows:
        if a not in anchors:
            continue
        scored = sorted((-dot(va, v), i, lab) for i, v, lab in rows if i != a)
        for ps, p, _ in [s for s in scored if s[2] == la][:5]:
            hard = [(i, -s) for s, i, lab in scored if lab != la and 80 * -ps <= 100 * -s <= 100 * -ps][:5]
            out |= {(a, p, k + 1, i, -ps, s) for k, (i, s) in enumerate(hard)}
    return out


@pytest.mark.parametrize("tile, tree", [(8192, 1024), (90, 7)])
def test_hard_negatives(spark, monkeypatch, tile, tree):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    monkeypatch.setattr(hard_negatives, "TREE", tree)
    rows, odd = random_vectors(400, 9, seed=tile)
    frame = spark.createDataFrame(rows + odd + rows[:5], SCHEMA).repartition(3)
    found = hard_negatives.mine_negatives(frame, F.col("vec_id") % 3 == 0).collect()
    exact = {r.vec_id: r for r in frame.select("vec_id", F.col("embedding").cast("array<double>").alias("e"), "label").filter("vec_id < 10000").collect()}
    expected = brute_negatives([(i, whole(r.e, 256), r.label) for i, r in exact.items()], {i for i in exact if i % 3 == 0})
    assert len(expected) > 500
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_bounds_of_a_tree_hold_and_save_work():
    import numpy as np

    rng = np.random.default_rng(1)
    anchors = rng.integers(-300, 300, (40, 16)) // 8 + rng.integers(-300, 300, (1, 16))
    rows = rng.integers(-300, 300, (500, 16)).astype(float)
    exact = rows @ anchors.T
    low, high = exact.max(0) * 0.8, exact.max(0)
    scored = 0
    for k, near, scores in hard_negatives.Tree(anchors).overlapping(rows, np.sqrt((rows**2).sum(1)), low, high):
        scored += len(near)
        assert (scores == exact[near, k]).all()
        assert set(np.flatnonzero((exact[:, k] >= low[k]) & (exact[:, k] <= high[k]))) <= set(near)
    assert scored < exact.size / 2


def brute_clusters(rows, k, rounds):
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    centres = [v for _, v in sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]
    nearest = lambda v: min(range(len(centres)), key=lambda c: (far(v, centres[c]), c))
    for _ in range(rounds):
        own = [nearest(v) for _, v in rows]
        for c in range(len(centres)):
            if held := [v for o, (_, v) in zip(own, rows) if o == c]:
                centres[c] = [sum(x) // len(held) for x in zip(*held)]
    return sorted((i, nearest(v), far(v, centres[nearest(v)])) for i, v in rows), centres


@pytest.mark.parametrize("n, k, rounds", [(400, 8, 10), (300, 3, 2), (2, 8, 10)])
def test_clusters(spark, n, k, rounds):
    rows, odd = random_vectors(n, 10, seed=n) if n > 40 else ([(i, [float(i)] * 10, 1, None, 1) for i in range(n)], [])
    frame = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    found, centres = centroids.cluster_vectors(frame, k, rounds, length=10)
    usable = [(r.vec_id, whole(r.e, 1024)) for r in frame.filter("vec_id < 10000 or vec_id = 20000").select("vec_id", F.col("embedding").cast("array<double>").alias("e")).collect()]
    expected, expected_centres = brute_clusters(usable, k, rounds)
    assert sorted(map(tuple, found.collect())) == expected
    assert centres.tolist() == expected_centres


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert centroids.cluster_vectors(empty)[0].collect() == []
    assert hard_negatives.mine_negatives(empty, F.col("vec_id") % 3 == 0).collect() == []
