"""Hard negatives and whitening against plain computations on small vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm.bidiagonal import principal_directions
from loanlens.llm.hard_negatives import hard_negatives
from loanlens.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _rows(seed: int, count: int, dims: int) -> list[tuple]:
    """Random vectors, some equal, with a column whose name clashes with one of the operators' own."""
    draw = np.random.default_rng(seed)
    vectors = draw.normal(size=(count, dims)).round(1)
    vectors[count // 2 :: 5] = vectors[0]
    return [(i, [float(c) for c in v], int(draw.integers(3)), "x") for i, v in enumerate(vectors)]


ODD_ROWS = [
    (900, None, 1, "x"), (901, [1.0, None, 0.0, 0.0, 0.0], 1, "x"), (902, [float("nan")] * 5, 1, "x"), (903, [float("inf")] * 5, 0, "x"),
]


def _expected(rows: list[tuple]) -> set[tuple]:
    ids, labels = [r[0] for r in rows], [r[2] for r in rows]
    x = np.floor(256 * np.array([np.float32(r[1]) for r in rows], float)).astype(int)
    out = set()
    for a, own in enumerate(ids):
        if own % 10:
            continue
        order = sorted((b for b in range(len(ids)) if b != a), key=lambda b: (-int(x[a] @ x[b]), ids[b]))
        for p in [b for b in order if labels[b] == labels[a]][:5]:
            above = int(x[a] @ x[p])
            fits = [b for b in order if labels[b] != labels[a] and 50 * above <= 100 * int(x[a] @ x[b]) <= 95 * above]
            out |= {(own, ids[p], k + 1, ids[b], above, int(x[a] @ x[b])) for k, b in enumerate(fits[:3])}
    return out


@pytest.mark.parametrize("dims", [5, 40])
def test_hard_negatives_equal_a_full_comparison(spark, dims):
    rows = _rows(dims, 300, dims)
    unlabelled = [(904, rows[0][1], None, "x"), (None, rows[0][1], 1, "x")]
    frame = spark.createDataFrame(rows + ODD_ROWS + unlabelled, SCHEMA).repartition(5)
    got = [tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 50
    assert set(got) == _expected(rows)


def test_hard_negatives_of_very_large_entries_are_exact(spark):
    rows = [(0, [1e5, 1.0], 0, ""), (1, [1e5, 3.0], 0, ""), (2, [8e4, 2.0], 1, ""), (3, [8e4, 2.0], 1, "")]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    above, below = 25_600_000**2 + 256 * 768, 25_600_000 * 20_480_000 + 256 * 512
    assert [tuple(r) for r in sorted(got)] == [(0, 1, 1, 2, above, below), (0, 1, 2, 3, above, below)]


def test_whitening_of_nothing_and_of_equal_vectors(spark):
    assert whitened_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    same = spark.createDataFrame([(1, [0.5, 1.0], 0, ""), (2, [0.5, 1.0], 0, ""), (None, [0.5], 0, "")], SCHEMA).where("vec_id > 0")
    got = whitened_vectors(same).collect()
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened) for r in sorted(got)] == [(i, c, 1, 0, None) for i in (1, 2) for c in (1, 2)]


def test_whitening_equals_an_eigendecomposition_of_the_distinct_vectors(spark):
    rows = _rows(7, 400, 9)
    got = whitened_vectors(spark.createDataFrame(rows + ODD_ROWS, SCHEMA).repartition(7), components=3).toPandas()
    x = np.floor(256 * np.array([np.float32(r[1]) for r in rows], float))
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(axis=0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = got.sort_values(["vec_id", "component"])
    white = got.whitened.to_numpy().reshape(-1, 3)
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(got.explained.to_numpy()[:3], values[::-1][:3] / values.sum())
    assert set(got.n) == {len(fit)} and got.identity_error.max() < 1e-9
    deviations = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in got.deviation[::3]] == deviations.astype(int).tolist()


@pytest.mark.parametrize(
    "matrix",
    [
        np.diag([3.0, 3.0, 3.0, 1.0]),
        np.diag([5.0, 0.0, 2.0]),
        np.linalg.qr(np.random.default_rng(1).normal(size=(40, 12)), mode="r"),
        np.triu(np.random.default_rng(2).normal(size=(30, 30))) * np.logspace(0, -8, 30),
        np.array([[2.0]]),
    ],
)
def test_directions_are_orthogonal_and_exact(matrix):
    squares, directions = principal_directions(matrix, 3)
    wanted = np.linalg.svd(matrix, compute_uv=False)[:3] ** 2
    assert np.allclose(squares, wanted, rtol=1e-12, atol=0 if wanted.all() else 1e-25)
    used = directions[:, squares > 1e-20]
    assert np.allclose(used.T @ used, np.eye(used.shape[1]), atol=1e-10)
    assert np.allclose(matrix.T @ (matrix @ directions), directions * squares, atol=1e-12 * max(squares))
