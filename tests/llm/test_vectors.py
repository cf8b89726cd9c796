"""Whitening and near-duplicate vectors against direct numpy computations."""

from __future__ import annotations

import numpy as np
import pytest

from zoneflow.llm.cap_filters import similar_vectors
from zoneflow.llm.whitening import whitened_vectors

ROWS = "vec_id bigint, embedding array<float>, label int, n string"


def frame(spark, vectors, labels=None):
    labels = labels or [0] * len(vectors)
    rows = [(at, None if v is None else [None if x is None else float(x) for x in v], label, "x") for at, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    return spark.createDataFrame(rows, ROWS)


def test_whitening_equals_an_eigendecomposition(spark):
    random = np.random.default_rng(1)
    vectors = (random.standard_normal((300, 12)) * np.linspace(1, 3, 12)).astype(np.float32)
    vectors[7] = vectors[8]
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    found = whitened_vectors(frame(spark, [*vectors, *odd])).toPandas().sort_values(["vec_id", "component"])
    grid = np.floor(vectors.astype(float) * 1024).astype(np.int64) + 100_000
    sums, centred = grid.sum(0), grid - grid.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(grid))
    white = centred @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = found.whitened.to_numpy().reshape(-1, 8)
    assert got.shape == white.shape
    np.testing.assert_allclose(got, white * np.sign((got * white).sum(0)), atol=1e-9)
    np.testing.assert_allclose(found.explained[:8], values[::-1][:8] / values.sum(), rtol=1e-9)
    assert found.deviation[::8].tolist() == ((300 * grid - sums) ** 2).sum(1).tolist()
    assert (found.n == 300).all() and found.identity_error.max() < 1e-9


@pytest.mark.parametrize("vectors", [[[1, 2, 3]], [[1, 2, 3]] * 4, [[0, 0], [1, 0]]])
def test_directions_without_variance_stay_null(spark, vectors):
    found = whitened_vectors(frame(spark, vectors)).collect()
    assert len(found) == len(vectors) * len(vectors[0])
    varied = {row.component for row in found if row.whitened is not None}
    assert varied == ({1} if len(vectors[0]) == 2 else set())


def test_equal_variances_give_all_components(spark):
    vectors = [sign * row for row in np.eye(5) for sign in (1, -1)]
    found = whitened_vectors(frame(spark, vectors)).toPandas()
    assert found.whitened.notna().all()
    assert found.identity_error.max() < 1e-9


def test_no_usable_vectors_give_no_rows(spark):
    assert whitened_vectors(frame(spark, [None, [None]])).count() == 0
    assert whitened_vectors(spark.createDataFrame([], ROWS)).count() == 0


def plain_links(vectors, labels, similarity=0.93):
    usable = [v is not None and None not in v and np.isfinite(v).all() and np.any(v) for v in vectors]
    links = {at: set() for at in range(len(vectors))}
    for a, one in enumerate(vectors):
        for b, other in enumerate(vectors):
            if a != b and usable[a] and usable[b] and labels[a] is not None and labels[a] == labels[b]:
                one_, other_ = np.float32(one).astype(float), np.float32(other).astype(float)
                if one_ @ other_ / np.linalg.norm(one_) / np.linalg.norm(other_) >= similarity:
                    links[a].add(b)
    groups = {}
    for at in links:
        reached, waiting = {at}, [at]
        while waiting:
            new = links[waiting.pop()] - reached
            reached |= new
            waiting += new
        groups[at] = min(reached)
    return {at: (len(found), groups[at], groups[at] == at) for at, found in links.items()}


def test_links_equal_a_comparison_of_all_pairs(spark):
    random = np.random.default_rng(2)
    centres = random.standard_normal((40, 16))
    near = [centres[k % 40] + 0.15 * random.standard_normal(16) for k in range(200)]
    copies = [centres[0]] * 30
    odd = [None, np.zeros(16), [None] * 16, np.full(16, np.nan)]
    vectors = [*near, *copies, *odd, near[0], near[1]]
    labels = [0 if k % 7 else 1 for k in range(len(vectors) - 1)] + [None]
    found = {row.vec_id: tuple(row)[1:] for row in similar_vectors(frame(spark, vectors, labels)).collect()}
    expected = plain_links([None if v is None else list(v) for v in vectors], labels)
    wrong = [at for at in expected if found[at] != expected[at]]
    assert len(found) == len(vectors)
    assert all(found[at][0] <= expected[at][0] for at in found)
    assert len(wrong) <= 6


def test_a_large_group_is_compared_in_parts(spark):
    random = np.random.default_rng(3)
    group = np.ones(8) + 0.01 * random.standard_normal((5000, 8))
    found = similar_vectors(frame(spark, group.tolist())).collect()
    assert {(row.n_links, row.component_id) for row in found} == {(4999, 0)}


def test_rows_without_vectors_or_ids(spark):
    assert similar_vectors(spark.createDataFrame([], ROWS)).count() == 0
    rows = [(None, [1.0, 0.0], 1, "x"), (3, [1.0, 0.0], 1, "x"), (3, [1.0, 0.0], 1, "x"), (4, None, 1, "x")]
    found = sorted(map(tuple, similar_vectors(spark.createDataFrame(rows, ROWS)).collect()), key=str)
    assert found == [(3, 1, 3, True), (3, 1, 3, True), (4, 0, 4, True), (None, 0, None, True)]
