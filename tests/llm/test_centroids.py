"""Clusters of vectors against the same steps on one array, and odd rows."""

import hashlib

import numpy as np
import pytest

from webtrail.llm import centroids

SCHEMA = "vec_id long, vector array<long>, cluster string"


@pytest.mark.parametrize("dimensions", [5, 40])
def test_clusters_equal_the_steps_on_one_array(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    x = rng.integers(-900, 900, (300, dimensions))
    x[100:200] = x[0]  # a third of all vectors are equal
    odd = [(900, None, None), (901, [1] * (dimensions + 1), None), (902, [None] * dimensions, None)]
    df = spark.createDataFrame([(n, v.tolist(), "clash") for n, v in enumerate(x)] + odd, SCHEMA)
    first = sorted(range(300), key=lambda n: hashlib.sha256(f"7:{n}".encode()).hexdigest())[:6]
    means = x[first]
    for _ in range(4):
        own = ((x[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
        means = np.array([x[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else means[k] for k in range(6)])
    distance = ((x[:, None] - means) ** 2).sum(axis=2)
    own, least = distance.argmin(axis=1), distance.min(axis=1)
    rows = {r.vec_id: r for r in centroids.cluster(df, dimensions, 6, 4, seed=7).collect()}
    assert len(rows) == 300
    for n in range(300):
        assert (rows[n].cluster, rows[n].distance, rows[n].centroid) == (own[n], least[n], means[own[n]].tolist())
        assert (rows[n].cluster_inertia, rows[n].inertia) == (least[own == own[n]].sum(), least.sum())


def test_few_equal_and_huge_vectors(spark):
    df = spark.createDataFrame([(1, [0, 0], ""), (1, [0, 0], ""), (None, [1 << 62, -(1 << 62)], "")], SCHEMA)
    rows = centroids.cluster(df, 2).collect()
    assert len(rows) == 3 and all(r.distance == 0 for r in rows)
    assert {r.cluster for r in rows if r.vec_id} != {r.cluster for r in rows if r.vec_id is None}
    assert centroids.cluster(df.limit(0), 2).count() == 0
