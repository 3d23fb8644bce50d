import hashlib
import math

import numpy as np

from stayline.llm.centroid_clusters import centroid_clusters, hilbert_keys


def expected(vectors, clusters, rounds, seed=2):
    """Cluster, squared distance and centroid per id, every vector held against every centroid."""
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in ids[:clusters]]
    for final in [False] * rounds + [True]:
        found = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in vectors.items()}
        for n in range(0 if final else len(centroids)):
            if own := [vectors[i] for i, (_, cluster) in found.items() if cluster == n]:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (cluster, distance, centroids[cluster]) for i, (distance, cluster) in found.items()}


def test_curve_visits_every_cell_by_steps_to_a_neighbour():
    for axes, bits in ((2, 4), (3, 3), (8, 1)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij"), -1).reshape(-1, axes)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = {i: (centres[i % 6] + rng.normal(size=8) * (0.02 if i % 2 else 0.5)).tolist() for i in range(700)}
    rows |= {1000 + i: rows[3] for i in range(300)} | {2000: [0.0] * 8, 2001: [-0.001] * 8, 2002: [1000.0] * 8}
    odd = [(3000, None), (3001, [1.0] * 7), (3002, [1.0] * 7 + [None]), (3003, [math.nan] * 8), (3004, [math.inf] + [0.0] * 7), (3005, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*rows.items(), *odd]], "vec_id long, embedding array<double>, distance string")
    found = centroid_clusters(table.repartition(5), clusters=9, rounds=4, size=8).collect()
    want = expected({i: [math.floor(256 * x) for x in v] for i, v in rows.items()}, 9, 4)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid"]) for r in found} == want and len(found) == len(rows)
    assert {r["inertia"] for r in found} == {sum(d for _, d, _ in want.values())}
    for r in found:
        assert r["cluster_inertia"] == sum(d for c, d, _ in want.values() if c == r["cluster"])


def test_fewer_vectors_than_clusters_and_none(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5]), (None, [0.0, 1.0])], "vec_id long, embedding array<float>")
    found = {r["vec_id"]: (r["cluster"], r["distance"]) for r in centroid_clusters(table, size=2).collect()}
    assert found[1] == found[2] and {d for _, d in found.values()} == {0}
    assert centroid_clusters(table.limit(0), size=2).count() == 0
