"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The orthogonal polar factor of ``A - s I`` has eigenvalue +1 where ``A`` exceeds ``s``
and -1 below it, so it gives the projector on either side of ``s``. Both sides are
solved in turn as smaller matrices, until a block is one value wide or all its values
are equal. The polar factor comes from dynamically weighted Halley steps, each one QR
decomposition; no matrix is inverted.
"""

from __future__ import annotations

from math import sqrt

import numpy as np

ROUNDING = np.finfo(np.float64).eps
MOST_STEPS = 12


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor nearest to a square matrix without null space."""
    size = len(matrix)
    x = matrix / max(np.linalg.norm(matrix), np.finfo(np.float64).tiny)
    low = ROUNDING / size  # below every singular value of x that rounding can tell from 0
    for _ in range(MOST_STEPS):
        square = low * low
        root = (4 * (1 - square) / square**2) ** (1 / 3)
        a = sqrt(1 + root) + sqrt(8 - 4 * root + 8 * (2 - square) / (square * sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([sqrt(c) * x, np.eye(size)]))[0]
        step = b / c * x + (a - b / c) / sqrt(c) * q[:size] @ q[size:].T
        low = min(1.0, low * (a + b * square) / (1 + c * square))
        moved, x = np.linalg.norm(step - x), step
        if moved < 1e-14 * size and 1 - low < 1e-14:
            break
    return x


def _sides(block: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the parts of ``block`` above and below a value between
    its smallest and its largest."""
    size, diagonal = len(block), np.diag(block)
    spread = np.linalg.norm(block - diagonal.mean() * np.eye(size)) / sqrt(size)
    places = [np.median(diagonal), diagonal.mean()]
    places += [diagonal.mean() + spread * x for x in rng.uniform(-0.9, 0.9, 200)]
    for place in places:
        sign = polar_factor(block - place * np.eye(size))
        above = (sign + np.eye(size)) / 2
        rank = round(np.trace(above))
        # A value of the matrix at the very place of the cut has no side.
        if not 0 < rank < size or np.linalg.norm(sign @ sign - np.eye(size)) > 1e-11 * size:
            continue
        below = np.eye(size) - above
        basis = rng.standard_normal((size, size))
        for _ in range(2):
            basis = np.linalg.qr(np.hstack([above @ basis[:, :rank], below @ basis[:, rank:]]))[0]
        return basis[:, :rank], basis[:, rank:]
    raise ArithmeticError("no place found that parts the eigenvalues")


def eigen_decomposition(matrix: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and their unit eigenvectors
    as columns. Equal eigenvalues get any orthonormal basis of their space."""
    rng = np.random.default_rng(seed)
    matrix = (matrix + matrix.T) / 2
    noise = 4 * ROUNDING * np.linalg.norm(matrix)
    values, vectors = [], []
    open_blocks = [np.eye(len(matrix))] if len(matrix) else []
    while open_blocks:
        basis = open_blocks.pop()
        block = basis.T @ matrix @ basis
        block = (block + block.T) / 2
        size = len(block)
        if size == 1 or np.linalg.norm(block - np.trace(block) / size * np.eye(size)) <= noise * sqrt(size):
            values += np.diag(block).tolist()
            vectors.append(basis)
        else:
            open_blocks += [basis @ side for side in _sides(block, rng)]
    if not values:
        return np.zeros(0), np.zeros((0, 0))
    order = np.argsort(values)[::-1]
    return np.array(values)[order], np.hstack(vectors)[:, order]
