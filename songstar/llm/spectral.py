"""Leading eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of ``a - shift * I`` has the eigenvectors of ``a``, with eigenvalue 1
for those above the shift and -1 for those below. So it gives the projector
onto the upper ones, and with it a basis in which the matrix falls into two
blocks, which are split in turn. The polar factor comes from the
QR-based dynamically weighted Halley iteration (QDWH), which takes about six steps
however near the shift is to an eigenvalue.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix; NaN if it is singular."""
    n, one = len(a), np.eye(len(a))
    x = a / np.linalg.norm(a)
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x))  # no singular value is smaller
    except np.linalg.LinAlgError:
        return np.full_like(a, np.nan)
    low = min(max(low, EPS / n), 1.0)
    for _ in range(30):
        # The weights of the step that brings all of [low, 1] closest to 1.
        root = np.cbrt(4 * (1 - low**2) / low**4)
        h = np.sqrt(1 + root)
        p = h + 0.5 * np.sqrt(8 - 4 * root + 8 * (2 - low**2) / (low**2 * h))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, one]))[0]
        step = q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        moved, x = np.linalg.norm(step - x), (step + step.T) / 2
        low = min(low * (p + q * low**2) / (1 + r * low**2), 1.0)
        if 1 - low < 10 * EPS and moved < np.cbrt(EPS):
            break
    return x


def leading_eigenvectors(a: np.ndarray, most: int, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues (fewer if the matrix is smaller), falling, and their unit eigenvectors as columns."""
    n = len(a)
    scale = scale or np.linalg.norm(a)
    mean = np.trace(a) / n if n else 0.0
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(max(n, 1))
    if n <= 1 or spread <= 4 * EPS * scale:  # all eigenvalues are equal
        return np.full(min(n, most), mean), np.eye(n)[:, :most]
    # The mean always lies between the eigenvalues; the others help if it hits one of them.
    for shift in (np.median(np.diag(a)), mean, *(mean + t * spread for t in (0.01, -0.01, 0.1, -0.1, 0.3, -0.3))):
        projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        size = np.trace(projector)
        above = int(round(size)) if np.isfinite(size) else 0
        if 0 < above < n and np.linalg.norm(projector @ projector - projector) < 1e-8:
            break
    else:
        raise ArithmeticError("no shift separates the eigenvalues")
    basis = np.linalg.qr(projector @ np.random.default_rng(0).normal(size=(n, above)))[0]
    basis = np.linalg.qr(projector @ basis, mode="complete")[0]
    blocks = basis.T @ a @ basis
    upper, lower = blocks[:above, :above], blocks[above:, above:]
    values, vectors = leading_eigenvectors((upper + upper.T) / 2, most, scale)
    vectors = basis[:, :above] @ vectors
    if above < most:
        more, others = leading_eigenvectors((lower + lower.T) / 2, most - above, scale)
        values, vectors = np.append(values, more), np.hstack([vectors, basis[:, above:] @ others])
    return values, vectors
