"""Split, preprocessing, training, bundle and attribution properties."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from loanlens.functions.treeshap import compile_leaves, ensemble_output, tree_interactions, tree_shap
from loanlens.operators import explain as X
from loanlens.operators import prep as PR
from loanlens.operators import quality as Q
from loanlens.operators.training import TreeNodes
from loanlens.plans import modelling as MO


@pytest.fixture(scope="module")
def book(spark, medium_dir):
    return MO.prepare_book(spark, medium_dir)


def test_quota_rule_examples(spark):
    df = spark.createDataFrame([(i, 1 if i < 300 else 0) for i in range(1000)], "record_id long, defaulted int")
    counts = {(r.defaulted, r.split): r["count"] for r in PR.stratified_split(df).groupBy("defaulted", "split").count().collect()}
    assert counts[(0, "test")] == 140 and counts[(1, "test")] == 60
    df = spark.createDataFrame([(i, 1 if i < 19 else 0) for i in range(50)], "record_id long, defaulted int")
    counts = {(r.defaulted, r.split): r["count"] for r in PR.stratified_split(df).groupBy("defaulted", "split").count().collect()}
    assert counts[(0, "test")] == 6 and counts[(1, "test")] == 4


def test_split_balance_gap(book):
    rep = {r.part: r for r in PR.split_balance_report(book.rows).collect()}
    assert rep["full"].rows == rep["train"].rows + rep["test"].rows
    assert abs(rep["train"].default_rate - rep["test"].default_rate) < 0.02


def test_one_hot_law(book):
    oh = PR.one_hot_rows(book.rows, book.prep).toPandas()
    ones = oh["indicators"].apply(lambda v: sum(v))
    assert (ones <= 13).all() and (ones == 13).sum() > 0.9 * len(oh)
    names = oh["slot_names"].iloc[0]
    purpose = [n for n in names if n.startswith("purpose=")]
    assert purpose.index("purpose=A410") < purpose.index("purpose=A42") if "purpose=A42" in purpose else True


def test_feature_matrix_gates_pass(book):
    assert all(r.passed for r in Q.feature_matrix_audit(book.design).collect())


def _newton_logistic(x, y, C=1.0, iters=50):
    """Minimise sum(log-loss) + ||w||^2 / (2C), intercept unpenalised."""
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(d + 1)
    pen = np.ones(d + 1) / C
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + pen * w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + np.diag(pen)
        w -= np.linalg.solve(hess, grad)
    return w


def _tiny_tree():
    # x0 <= 0.5 ? (x1 <= 0.5 ? 1 : 3) : (x0 <= 0.8 ? (x2 <= 0.1 ? 5 : 6) : 10)
    return TreeNodes(
        left=[1, 3, 5, -1, -1, 7, -1, -1, -1],
        right=[2, 4, 6, -1, -1, 8, -1, -1, -1],
        feature=[0, 1, 0, -1, -1, 2, -1, -1, -1],
        threshold=[0.5, 0.5, 0.8, 0, 0, 0.1, 0, 0, 0],
        cover=[100, 60, 40, 20, 40, 30, 10, 12, 18],
        value=[0, 0, 0, 1.0, 3.0, 0, 10.0, 5.0, 6.0],
        gain=[0.0] * 9,
    )


def _expect(tree, x, subset, node=0):
    if tree.left[node] < 0:
        return tree.value[node]
    f = tree.feature[node]
    if f in subset:
        nxt = tree.left[node] if x[f] <= tree.threshold[node] else tree.right[node]
        return _expect(tree, x, subset, nxt)
    lc, rc = tree.left[node], tree.right[node]
    total = tree.cover[node]
    return (tree.cover[lc] * _expect(tree, x, subset, lc) + tree.cover[rc] * _expect(tree, x, subset, rc)) / total


def _brute_shapley(tree, x, n):
    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for k in range(n):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                phi[i] += w * (_expect(tree, x, set(s) | {i}) - _expect(tree, x, set(s)))
    return phi


def test_tree_shap_matches_brute_force():
    tree = _tiny_tree()
    groups, base = compile_leaves([tree])
    rng = np.random.default_rng(0)
    x = rng.random((25, 4))
    phi = tree_shap(x, groups, 4)
    for r in range(len(x)):
        assert np.allclose(phi[r], _brute_shapley(tree, x[r], 4), atol=1e-12)
    assert np.allclose(base + phi.sum(axis=1), ensemble_output(x, [tree]))
    assert np.all(phi[:, 3] == 0)
    assert base == pytest.approx(_expect(tree, x[0], set()))


def test_tree_interactions_match_brute_force():
    tree = _tiny_tree()
    groups, _ = compile_leaves([tree])
    x = np.random.default_rng(2).random((20, 4))
    got = tree_interactions(x, groups, 4)
    for row, values in zip(x, got):
        for i, j in itertools.combinations(range(4), 2):
            others = [k for k in range(4) if k not in (i, j)]
            want = 0.0
            for size in range(3):
                for s in map(set, itertools.combinations(others, size)):
                    both = _expect(tree, row, s | {i, j}) - _expect(tree, row, s | {i}) - _expect(tree, row, s | {j}) + _expect(tree, row, s)
                    want += math.factorial(size) * math.factorial(2 - size) / math.factorial(3) * both
            assert values[i, j] == pytest.approx(want, abs=1e-12)


def test_fewer_fits_run_at_once_on_a_large_book():
    assert [MO.fits_at_once(rows) for rows in (0, 600_000, 2_000_000, 50_000_000)] == [8, 8, 4, 3]
