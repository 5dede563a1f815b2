"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections make the matrix tridiagonal, Sturm counts locate each
eigenvalue by bisection, and inverse iteration finds its vector. Vectors of
eigenvalues that lie close together are made orthogonal at every step.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, subdiagonal and the orthogonal Q with ``a = Q T Q'``."""
    a, n = a.astype(float).copy(), len(a)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length <= np.finfo(float).tiny:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each limit."""
    least = max(np.finfo(float).tiny, EPS * EPS * float((beside ** 2).max(initial=0)))
    pivot = diagonal[0] - limits
    count = (pivot < 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = np.where(abs(pivot) < least, -least, pivot)
        pivot = d - limits - b * b / pivot
        count += pivot < 0
    return count


def largest_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, to the last bits of the matrix's norm."""
    n = len(diagonal)
    reach = np.zeros(n)
    reach[:-1] += abs(beside)
    reach[1:] += abs(beside)
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    high += EPS * abs(high) * 4 + np.finfo(float).tiny
    below = n - 1 - np.arange(k)  # eigenvalues smaller than the wanted one
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, beside, middle) > below
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def leading(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    k = min(k, len(a))
    diagonal, beside, q = tridiagonal(a)
    values = largest_values(diagonal, beside, k)
    t = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    norm = abs(t).sum(axis=1).max() or 1.0
    vectors, rng, shift = np.zeros((len(a), k)), np.random.default_rng(0), np.inf
    for i, value in enumerate(values):
        close = vectors[:, :i][:, values[:i] - value < 1e-3 * norm]
        shift = min(value, shift - 8 * EPS * norm)  # equal eigenvalues get shifts of their own
        x = rng.normal(size=len(a))
        for _ in range(4):
            x = np.linalg.solve(t - (shift + EPS * norm) * np.eye(len(a)), x / np.linalg.norm(x))
            for _ in range(2):
                x -= close @ (close.T @ x)
        vectors[:, i] = x / np.linalg.norm(x)
    return values, q @ vectors
