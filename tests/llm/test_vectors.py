import hashlib
import math

import numpy as np
import pytest

from tablewright.llm.centroids import cluster_report, cluster_vectors
from tablewright.llm.whitening import whiten_vectors, whitening_report

SCHEMA = "vec_id long, embedding array<float>, x string, ids long"


@pytest.fixture(scope="module")
def vectors(spark):
    """Builds an embeddings table with clashing extra columns."""
    return lambda rows: spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA).repartition(3)


def odd_rows(dims):
    """Rows without a usable vector, made up for the tests."""
    one = [0.5] * (dims - 1)
    return [(900, None), (901, []), (902, one), (903, one + [None]), (904, one + [math.nan]), (905, one + [math.inf]), (906, one + [-3e38])]


def eigen(x):
    gap = x - x.mean(axis=0)
    values, turn = np.linalg.eigh(gap.T @ gap / len(x))
    return gap, values[::-1], turn[:, ::-1]


def test_whitening_matches_a_full_eigendecomposition(vectors):
    rng = np.random.default_rng(1)
    x = np.float32(rng.normal(size=(400, 40)) * np.geomspace(3, 0.05, 40) + 7)
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    white = whiten_vectors(vectors(rows + odd_rows(40)), components=5, scale=64)
    whole = np.floor(x.astype(float) * 64)
    gap, values, turn = eigen(whole)
    found = {r.id: r for r in white.rows.collect()}
    assert sorted(found) == list(range(400)) and white.n == 400 and white.identity_error < 1e-9
    ours, theirs = np.array([found[k].whitened for k in range(400)]), gap @ turn[:, :5] / np.sqrt(values[:5])
    assert np.allclose(ours * np.sign((ours * theirs).sum(axis=0)), theirs, atol=1e-9)
    assert np.allclose(white.explained, values[:5] / values.sum(), rtol=1e-9)
    exact = 400 * whole.astype(int) - whole.astype(int).sum(axis=0)
    assert [int(found[k].deviation) for k in range(400)] == (exact * exact).sum(axis=1).tolist()


def test_whitening_of_few_or_equal_vectors(vectors):
    assert whiten_vectors(vectors([])).rows.count() == 0
    equal = whiten_vectors(vectors([(1, [1.0, 2.0]), (None, [1.0, 2.0]), (1, [1.0, 2.0])])).rows.collect()
    assert [(r.deviation, r.whitened) for r in equal] == [(0, [])] * 3
    flat = whiten_vectors(vectors([(1, [1.0, 2.0, 5.0]), (2, [3.0, 2.0, 5.0]), (2, [3.0, 2.0, 5.0])])).rows.collect()
    assert sorted(round(abs(r.whitened[0]), 9) for r in flat) == [0.707106781, 0.707106781, 1.414213562]
    huge = whiten_vectors(vectors([(k, [1e6 * k, 1.0]) for k in (-1, 1)] * 40)).rows.first()
    assert huge.deviation == (80 * 64 * 10 ** 6) ** 2


def brute_clusters(rows, k, rounds, scale):
    x = np.floor(np.array([v for _, v in rows], dtype=np.float32).astype(float) * scale).astype(int)
    order = sorted(range(len(rows)), key=lambda r: hashlib.sha256(f"3:{rows[r][0]}".encode()).hexdigest())
    centroids = x[order[:k]]
    for step in range(rounds + 1):
        distance = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        near = distance.argmin(axis=1)
        if step < rounds:
            centroids = np.array([x[near == j].sum(axis=0) // (near == j).sum() if (near == j).any() else c for j, c in enumerate(centroids)])
    return near, distance.min(axis=1), centroids


@pytest.mark.parametrize("spread", [1, 90_000])  # the second leaves the range of exact doubles
def test_clusters_match_brute_force(vectors, spread):
    rng = np.random.default_rng(2)
    x = np.float32((rng.integers(0, 5, size=(300, 1)) + rng.normal(size=(300, 6)) / 3) / 6 * spread)
    rows = [(k, v.tolist()) for k, v in enumerate(np.vstack([x, x[:40]]))]
    near, distance, centroids = brute_clusters(rows, 7, 4, 1024)
    found = cluster_vectors(vectors(rows + odd_rows(6)), k=7, rounds=4, dims=6)
    assert {r.id: (r.cluster, r.distance) for r in found.members.collect()} == {
        k: (int(near[k]), int(distance[k])) for k in range(len(rows))}
    assert (found.centroids == centroids).all() and found.inertia == [int(distance[near == j].sum()) for j in range(7)]


def test_clusters_of_few_vectors(vectors):
    assert cluster_vectors(vectors(odd_rows(2)), dims=2).members.count() == 0
    found = cluster_vectors(vectors([(None, [1.0, 0.0]), (4, [0.0, 0.0]), (4, [0.0, 0.0])]), dims=2)
    # three centroids, two of them equal: the smaller number gets both copies
    assert sorted((r.id or 0, r.cluster, r.distance) for r in found.members.collect()) == [(0, 2, 0), (4, 0, 0), (4, 0, 0)]


def test_reports_over_the_embeddings_table(spark, data_root):
    white = whitening_report(spark, f"{data_root}/sf0.001")
    assert white.dtypes[:7] == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"),
                                ("explained", "double"), ("identity_error", "double")]
    rows = white.collect()
    assert len(rows) == 500 * 32 and {r.component for r in rows} == set(range(1, 33)) and max(r.identity_error for r in rows) < 1e-4
    report = cluster_report(spark, f"{data_root}/sf0.001")
    assert report.dtypes == [("vec_id", "bigint"), ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"),
                             ("inertia", "bigint"), ("centroid_sha256", "string")]
    rows = report.collect()
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)} and len({r.centroid_sha256 for r in rows}) == len({r.cluster for r in rows})
    for cluster in {r.cluster for r in rows}:
        assert {r.cluster_inertia for r in rows if r.cluster == cluster} == {sum(r.distance for r in rows if r.cluster == cluster)}
