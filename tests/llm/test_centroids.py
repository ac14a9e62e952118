"""Clustering against plain rounds in Python integers (all vectors are made up for the tests)."""

import hashlib
import math
import random

import numpy as np

from salescast.llm.centroids import VantageTree, clustered_embeddings


def plain_rounds(rows, clusters=40, rounds=5):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in first]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            mine = [v for (_, v), (_, m) in zip(kept, near) if m == n]
            if mine:
                centroids[n] = [sum(column) // len(mine) for column in zip(*mine)]
    return kept, assign(), centroids


def test_clusters_match_plain_rounds(spark, tmp_path):
    rng = random.Random(13)
    middles = [[rng.gauss(0, 0.2) for _ in range(64)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(middles)]) for i in range(350)]
    rows += [(400 + i, rows[0][1]) for i in range(40)] + [rows[1]]  # ties and a repeated row
    odd = [(900, None), (901, []), (902, [0.1] * 63), (903, [float("nan")] + [0.1] * 63), (904, [None] + [0.1] * 63),
           (905, [float("inf")] + [0.1] * 63), (906, [0.0] * 64)]
    schema = "vec_id long, embedding array<double>, cluster string, distance string"
    for name, given in {"usual": rows + odd, "few": rows[:7] + odd[:6], "none": odd[:6]}.items():
        spark.createDataFrame([(*r, "x", "y") for r in given], schema).repartition(3).write.parquet(str(tmp_path / name / "embeddings.parquet"))
        found = sorted(map(tuple, clustered_embeddings(spark, str(tmp_path / name)).collect()))
        kept, near, centroids = plain_rounds(given)
        digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
        inertia = [sum(d for d, m in near if m == n) for n in range(len(centroids))]
        assert found == sorted((i, n, d, inertia[n], sum(inertia), digests[n]) for (i, _), (d, n) in zip(kept, near))


def test_tree_finds_the_first_of_equal_centroids():
    rng = np.random.default_rng(14)
    for size in (1, 4, 5, 40, 200):
        points = rng.integers(-2, 3, (size, 3))  # many equal distances
        vectors = rng.integers(-3, 4, (500, 3))
        squared = ((vectors[:, None] - points) ** 2).sum(axis=2)
        number, distance = VantageTree(points).nearest(vectors)
        assert (number == squared.argmin(axis=1)).all() and (distance == squared.min(axis=1)).all()
