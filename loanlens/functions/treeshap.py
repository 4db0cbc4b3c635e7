"""Path-dependent tree Shapley values, vectorised with NumPy.

For one leaf with value v and the distinct features U on its root path, the
expected output given a coalition S is v x prod(o_j, j in S) x prod(z_j, j not
in S), where o_j says whether the row follows the path at every node splitting
on j, and z_j is the product of the path's cover fractions at those nodes (a
missing feature follows both children weighted by training cover). The Shapley
value of feature i in this product game is

    v (o_i - z_i) sum_s w(s, d) e_s,   w(s, d) = s! (d - s - 1)! / d!,

with e_s the t^s coefficient of prod over j in U minus {i} of (z_j + o_j t).
A tree's values are the sums over its leaves (Lundberg et al., 2020).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass
class LeafPaths:
    """All leaves of an ensemble with the same number d of distinct path features."""

    d: int
    value: np.ndarray  # [L]
    feature: np.ndarray  # [L, d] feature index of each slot
    z: np.ndarray  # [L, d] product of cover fractions per slot
    node_feature: np.ndarray  # [L, P] feature of each path node
    node_slot: np.ndarray  # [L, P] slot of each path node (-1 padding)
    node_threshold: np.ndarray  # [L, P]
    node_left: np.ndarray  # [L, P] path goes left at that node


def _paths(tree, scale: float):
    """(value, [(feature, threshold, goes_left, fraction)]) per leaf."""
    out = []
    stack = [(0, [])]
    while stack:
        node, path = stack.pop()
        if tree.left[node] < 0:
            out.append((tree.value[node] * scale, path))
            continue
        parent = tree.cover[node]
        for child, is_left in ((tree.left[node], True), (tree.right[node], False)):
            frac = tree.cover[child] / parent if parent > 0 else 0.5
            stack.append((child, path + [(tree.feature[node], tree.threshold[node], is_left, frac)]))
    return out


def compile_leaves(trees, scale: float = 1.0) -> tuple[list[LeafPaths], float]:
    """Group every leaf by its number of distinct features; also the base value
    (cover-weighted mean output)."""
    groups: dict[int, list] = {}
    base = 0.0
    for t in trees:
        for v, path in _paths(t, scale):
            slots: dict[int, int] = {}
            for f, _, _, _ in path:
                slots.setdefault(f, len(slots))
            z = [1.0] * len(slots)
            for f, _, _, frac in path:
                z[slots[f]] *= frac
            base += v * math.prod(z)
            groups.setdefault(len(slots), []).append((v, slots, z, path))
    out = []
    for d, leaves in sorted(groups.items()):
        p = max(len(x[3]) for x in leaves) or 1
        n = len(leaves)
        lp = LeafPaths(
            d=d,
            value=np.array([x[0] for x in leaves], dtype=float),
            feature=np.zeros((n, max(d, 1)), dtype=int),
            z=np.ones((n, max(d, 1))),
            node_feature=np.zeros((n, p), dtype=int),
            node_slot=-np.ones((n, p), dtype=int),
            node_threshold=np.zeros((n, p)),
            node_left=np.zeros((n, p), dtype=bool),
        )
        for li, (v, slots, z, path) in enumerate(leaves):
            for f, s in slots.items():
                lp.feature[li, s] = f
                lp.z[li, s] = z[s]
            for k, (f, thr, is_left, _) in enumerate(path):
                lp.node_feature[li, k] = f
                lp.node_slot[li, k] = slots[f]
                lp.node_threshold[li, k] = thr
                lp.node_left[li, k] = is_left
        out.append(lp)
    return out, base


def shapley_weights(d: int) -> np.ndarray:
    return np.array([math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)])


def _follows(x: np.ndarray, g: LeafPaths) -> np.ndarray:
    """[rows, L, d]: 1 where the row follows the leaf's path at every node of the slot's feature, else 0."""
    o = np.ones((x.shape[0], g.value.shape[0], g.d))
    for k in range(g.node_slot.shape[1]):
        slot = g.node_slot[:, k]
        leaves = np.nonzero(slot >= 0)[0]
        if not len(leaves):
            continue
        goes_left = x[:, g.node_feature[leaves, k]] <= g.node_threshold[leaves, k]
        o[:, leaves, slot[leaves]] *= (goes_left == g.node_left[leaves, k]).astype(float)
    return o


def _coalitions(g: LeafPaths, o: np.ndarray, left_out: tuple[int, ...]) -> np.ndarray:
    """[rows, L, d + 1 - len(left_out)]: coefficients of prod (z_j + o_j t) over the slots that are not left out."""
    poly = np.zeros((*o.shape[:2], g.d + 1 - len(left_out)))
    poly[:, :, 0] = 1.0
    for j in range(g.d):
        if j in left_out:
            continue
        shifted = np.zeros_like(poly)
        shifted[:, :, 1:] = poly[:, :, :-1]
        poly = poly * g.z[None, :, j, None] + shifted * o[:, :, j, None]
    return poly


def tree_shap(x: np.ndarray, groups: list[LeafPaths], n_features: int) -> np.ndarray:
    """Shapley values [rows, n_features] of the ensemble for the rows of x."""
    phi = np.zeros((x.shape[0], n_features))
    for g in groups:
        if g.d == 0:
            continue
        o, w = _follows(x, g), shapley_weights(g.d)
        for i in range(g.d):
            contrib = g.value[None, :] * (o[:, :, i] - g.z[None, :, i]) * (_coalitions(g, o, (i,)) @ w)
            onehot = np.zeros((len(g.value), n_features))
            onehot[np.arange(len(g.value)), g.feature[:, i]] = 1.0
            phi += contrib @ onehot
    return phi


def tree_interactions(x: np.ndarray, groups: list[LeafPaths], n_features: int) -> np.ndarray:
    """Shapley interaction values [rows, n_features, n_features] of the ensemble, upper triangle only.

    The value of a pair is what its features do together beyond what each does alone, averaged over all
    coalitions of the others: in a leaf, v (o_i - z_i) (o_j - z_j) sum_s w(s, d - 1) e_s without i and j.
    """
    out = np.zeros((x.shape[0], n_features * n_features))
    for g in groups:
        if g.d < 2:
            continue
        o, w = _follows(x, g), shapley_weights(g.d - 1)
        for i in range(g.d):
            for j in range(i):
                contrib = g.value * (o[:, :, i] - g.z[:, i]) * (o[:, :, j] - g.z[:, j]) * (_coalitions(g, o, (i, j)) @ w)
                first, second = np.sort(g.feature[:, [i, j]], axis=1).T
                pair = first * n_features + second
                order = np.argsort(pair, kind="stable")
                pairs, starts = np.unique(pair[order], return_index=True)
                out[:, pairs] += np.add.reduceat(contrib[:, order], starts, axis=1)
    return out.reshape(-1, n_features, n_features)


def ensemble_output(x: np.ndarray, trees, scale: float = 1.0) -> np.ndarray:
    """Direct prediction (sum of leaf values x scale), for checking attributions."""
    out = np.zeros(x.shape[0])
    for t in trees:
        for r in range(x.shape[0]):
            node = 0
            while t.left[node] >= 0:
                node = t.left[node] if x[r, t.feature[node]] <= t.threshold[node] else t.right[node]
            out[r] += t.value[node] * scale
    return out
