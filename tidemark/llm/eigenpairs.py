"""Leading eigenpairs of a symmetric matrix by contour integration, counted independently so that none is missed."""

from __future__ import annotations

import numpy as np

#: Quadrature nodes on half a circle, and filter passes before the search space grows.
NODES, PASSES = 12, 12
#: Eigenpairs that one contour encloses, unless equal eigenvalues force more.
PER_CONTOUR = 24
#: Eigenvalues below this part of the trace count as zero.
FLOOR = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    a, n = np.array(matrix, float), len(matrix)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        size = np.linalg.norm(v)
        if size == 0 or not np.any(v[1:]):
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy()


class Inertia:
    """How many eigenvalues lie above a shift: the positive pivots of the shifted matrix (Sylvester's law)."""

    def __init__(self, matrix: np.ndarray):
        self.diagonal, off = tridiagonal(matrix)
        self.squares = np.r_[0.0, off**2]
        self.tiny = np.finfo(float).tiny / np.finfo(float).eps

    def above(self, shift: float) -> int:
        count, pivot = 0, 1.0
        for value, square in zip(self.diagonal.tolist(), self.squares.tolist(), strict=True):
            pivot = value - shift - square / pivot
            if abs(pivot) < self.tiny:
                pivot = -self.tiny
            count += pivot > 0
        return count

    def edge(self, wanted: int, low: float, high: float) -> float:
        """A shift between ``low`` and ``high`` with ``wanted`` eigenvalues above it, or a few more where they are equal."""
        while high - low > 1e-9 * abs(high):
            middle = (low + high) / 2
            count = self.above(middle)
            if count == wanted:
                return middle
            low, high = (middle, high) if count > wanted else (low, middle)
        return low


def enclosed(matrix: np.ndarray, low: float, high: float, count: int, seed: int = 11) -> np.ndarray:
    """Orthonormal eigenvectors of the ``count`` eigenvalues between ``low`` and ``high``.

    Solves with complex shifts around the interval, weighted as in a contour integral, project a random space onto those
    eigenvectors; Rayleigh and Ritz's method then picks them out.  More vectors are tried until the inertia's count is met.
    """
    n, size = len(matrix), max(count + 4, 3 * count // 2)
    centre, radius, scale = (low + high) / 2, (high - low) / 2, np.linalg.norm(matrix)
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = radius * np.exp(0.5j * np.pi * (1 - points))
    while True:
        size = min(n, size)
        space = np.random.default_rng(seed).standard_normal((n, size))
        for _ in range(PASSES):
            space = sum(w / 2 * (t * np.linalg.solve((centre + t) * np.eye(n) - matrix, space)).real for t, w in zip(turns, weights, strict=True))
            basis = np.linalg.qr(space)[0]
            values, mixes = np.linalg.eigh(basis.T @ matrix @ basis)
            space = basis @ mixes
            inside = (values > low) & (values < high)
            found = space[:, inside]
            if inside.sum() == count and np.linalg.norm(matrix @ found - found * values[inside], axis=0).max() <= 1e-14 * n**0.5 * scale:
                return found
        if size == n:
            if inside.sum() == count:
                return found
            raise ArithmeticError(f"{inside.sum()} of {count} eigenvalues found between {low} and {high}")
        size *= 2


def leading(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues in falling order and their unit eigenvectors as columns; fewer if the rest are zero."""
    total = float(np.trace(matrix))
    if not total > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    inertia, floor = Inertia(matrix), FLOOR * total
    wanted = min(wanted, inertia.above(floor))
    top = 1.01 * max(float(np.abs(matrix).sum(0).max()), floor)
    while inertia.above(top / 2) == 0:
        top /= 2
    found, above, high = [], 0, top
    while above < wanted:
        low = inertia.edge(min(above + PER_CONTOUR, wanted), floor, high)
        count = inertia.above(low) - above
        found.append(enclosed(matrix, low, high, count))
        above, high = above + count, low
    basis = np.linalg.qr(np.hstack(found))[0]
    values, mixes = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:wanted]
    return values[order], basis @ mixes[:, order]
