"""Largest singular values of a triangular matrix and their right directions.

Householder reflections make the matrix bidiagonal, dqds sweeps find its singular values, and twisted
factorisations give the directions. The matrix has one row and column for each dimension of the data.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Squared singular values closer than this, relative to the larger, may share directions, which are then made orthogonal.
CLOSE = 1e-3


def bidiagonalised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right rotation ``v`` with ``matrix @ v`` bidiagonal up to a left rotation."""
    b = matrix.astype(float).copy()
    n = len(b)
    v = np.eye(n)
    for k in range(n):
        u = _reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        if k < n - 2:
            w = _reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection sends ``x`` to its first axis; zero where ``x`` is zero."""
    u = x.copy()
    length = np.linalg.norm(x)
    u[0] += length if u[0] >= 0 else -length
    size = np.linalg.norm(u)
    return u / size if size else u


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of all singular values of a bidiagonal matrix, largest first, by dqds with deflation."""
    found: list[float] = []
    todo = [(list(diagonal**2), list(above**2), 0.0)]
    while todo:
        q, e, shifted = todo.pop()
        while len(q) > 1:
            tiny = EPS * EPS * (shifted + max(q))
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= max(tiny, EPS * EPS * (shifted + min(q[i], q[i + 1])))), None)
            if cut is not None:
                todo.append((q[: cut + 1], e[:cut], shifted))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            q, e, shift = _sweep(q, e)
            shifted += shift
        found.append(shifted + q[0])
    return np.sort(np.array(found))[::-1]


def _sweep(q: list[float], e: list[float]) -> tuple[list[float], list[float], float]:
    """One sweep with the largest shift, of a few tried, that keeps every entry positive."""
    # The smaller eigenvalue of the last two rows, less what ties them to the others, and a safe lower bound.
    a, b, c = q[-2] + (e[-3] if len(e) > 2 else 0.0), q[-1], e[-1]
    half = (a + b + c) / 2
    last = a * b / (half + max(half * half - a * b, 0.0) ** 0.5) if half else 0.0
    for shift in (last * (1 - 4 * EPS), last * 0.98, last * 0.75, last * 0.25):
        done = _shifted(q, e, shift)
        if done:
            return *done, shift
    return *_shifted(q, e, 0.0), 0.0


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    new_q, new_e, d = [], [], q[0] - shift
    for next_q, link in zip(q[1:], e, strict=True):
        if d < 0:
            return None
        new_q.append(d + link)
        factor = next_q / (d + link) if d + link else 0.0
        new_e.append(link * factor)
        d = d * factor - shift
    return None if d < 0 else ([*new_q, d], new_e)


def twisted_directions(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """One unit column for each of ``squares``: the right singular directions of a bidiagonal matrix."""
    least = EPS * max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0), np.finfo(float).tiny / EPS)
    pivots = np.where(np.abs(diagonal) < least, least, diagonal)
    columns: list[np.ndarray] = []
    for place, square in enumerate(squares):
        near = [c for c, other in zip(columns, squares[:place], strict=True) if other - square <= CLOSE * other]
        columns.append(_direction(pivots**2, above / pivots[:-1], square, near))
    return np.array(columns).T


def _direction(d: np.ndarray, low: np.ndarray, square: float, near: list[np.ndarray]) -> np.ndarray:
    """Solve from the twist where the factorisation is closest to singular; among close values, where the
    direction differs most from those found before."""
    n, tiny = len(d), np.finfo(float).tiny / EPS
    down, up = np.zeros(n), np.zeros(n)
    from_top, from_end = np.zeros(n - 1), np.zeros(n - 1)
    down[0], up[-1] = -square, d[-1] - square
    for i in range(n - 1):
        from_top[i] = d[i] * low[i] / ((down[i] + d[i]) or tiny)
        down[i + 1] = from_top[i] * low[i] * down[i] - square
    for i in range(n - 2, -1, -1):
        part = d[i] / ((d[i] * low[i] ** 2 + up[i + 1]) or tiny)
        from_end[i] = low[i] * part
        up[i] = up[i + 1] * part - square
    best, most = np.zeros(n), -1.0
    for twist in np.argsort(np.abs(down + up + square), kind="stable"):
        z = np.zeros(n)
        z[twist] = 1.0
        for i in range(twist - 1, -1, -1):
            z[i] = -from_top[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -from_end[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in near:
                z = z - (other @ z) * other
        left = np.linalg.norm(z)
        if left > most:
            best, most = z / (left or 1.0), left
        if most > 0.5:
            break
    return best


def principal_directions(triangle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values and their right directions as columns.

    The largest entry of each direction is positive.
    """
    diagonal, above, rotation = bidiagonalised(triangle)
    sizes = np.abs(diagonal)
    # Blocks that nothing links are solved alone; equal values of two blocks then have directions of their own.
    cuts = np.flatnonzero(np.abs(above) <= EPS * (sizes[:-1] + sizes[1:])) + 1
    found: list[tuple[float, np.ndarray]] = []
    for rows in np.split(np.arange(len(diagonal)), cuts):
        links = above[rows[:-1]]
        squares = squared_singular_values(diagonal[rows], links)[:count]
        directions = rotation[:, rows] @ twisted_directions(diagonal[rows], links, squares)
        found += zip(squares, directions.T, strict=True)
    found = sorted(found, key=lambda pair: -pair[0])[:count]
    directions = np.array([direction for _, direction in found]).T
    signs = np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(found))])
    return np.array([square for square, _ in found]), directions * signs
