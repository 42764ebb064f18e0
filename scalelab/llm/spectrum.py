"""Leading eigenpairs of a symmetric matrix by contour integration (FEAST).

Intervals that hold the wanted eigenvalues are found by counting: factoring the
shifted matrix tells how many eigenvalues lie above the shift.  Integrating the
resolvent around an interval projects a random subspace onto the eigenvectors
inside, which Rayleigh-Ritz then takes apart.  The count is also the proof that
none is missing.
"""

from __future__ import annotations

import itertools

import numpy as np

#: Points of the quadrature on the upper half of the contour.
NODES = 8
#: Eigenvalues below this share of the largest possible one count as zero.
SMALLEST = 1e-12
#: Pivots on the diagonal are taken unless an entry beside it is this much larger.
PIVOT_RATIO = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix.

    Pivots are single entries or, where the diagonal is too small, blocks of two,
    which have one positive and one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        i, j = np.unravel_index(np.argmax(np.abs(rest)), rest.shape)
        d = int(np.argmax(np.abs(np.diag(rest))))
        if rest[i, j] == 0:  # what is left is all zero: no eigenvalue above
            break
        pivot = [d] if abs(rest[d, d]) >= PIVOT_RATIO * abs(rest[i, j]) else [i, j]
        above += 1 if len(pivot) == 2 else int(rest[d, d] > 0)
        others = np.setdiff1d(np.arange(len(rest)), pivot)
        beside = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - beside @ np.linalg.solve(rest[np.ix_(pivot, pivot)], beside.T)
    return above


def interval_of_leading(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """(low, high, count): an interval of the ``count`` largest eigenvalues, ``wanted`` or, with ties, more."""
    high = float(np.abs(matrix).sum(axis=1).max()) * 1.01
    low, above = SMALLEST * high, high
    count = eigenvalues_above(matrix, low)
    while count > wanted and above - low > 1e-9 * high:
        middle = (low + above) / 2
        found = eigenvalues_above(matrix, middle)
        if found >= wanted:
            low, count = middle, found
        else:
            above = middle
    return low, high, count


def split_interval(
    matrix: np.ndarray, low: float, high: float, count: int, beyond: int = 0
) -> list[tuple[float, float, int]]:
    """The interval in parts whose ends differ by a factor of 2 at most, with their counts; empty parts left out.

    ``beyond`` eigenvalues lie above the interval.
    """
    if not count:
        return []
    if high <= 2 * low:
        return [(low, high, count)]
    middle = (low * high) ** 0.5
    upper = eigenvalues_above(matrix, middle) - beyond
    return split_interval(matrix, middle, high, upper, beyond) + split_interval(
        matrix, low, middle, count - upper, beyond + upper
    )


def eigenspace(matrix: np.ndarray, low: float, high: float, count: int, tolerance: float) -> np.ndarray:
    """Orthonormal eigenvectors, as columns, of the ``count`` eigenvalues between ``low`` and ``high``."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    steps = radius * np.exp(1j * np.pi * (np.arange(NODES) + 0.5) / NODES)
    rng = np.random.default_rng(0)
    basis = rng.standard_normal((size, min(size, 2 * count + 8)))
    for attempt in itertools.count(1):
        projected = sum((step * np.linalg.solve((centre + step) * np.eye(size) - matrix, basis)).real for step in steps)
        basis, _ = np.linalg.qr(projected)
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
        error = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        inside = (values > low) & (values <= high) & (error < tolerance)
        if inside.sum() == count or basis.shape[1] == size:
            return basis[:, inside]
        if attempt % 10 == 0:  # many eigenvalues just outside: a larger subspace tells them apart
            more = rng.standard_normal((size, min(size, 2 * basis.shape[1]) - basis.shape[1]))
            basis = np.concatenate([basis, more], axis=1)


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    Fewer if fewer eigenvalues are above zero.  Equal eigenvalues get any
    orthonormal vectors of their common space.
    """
    size = len(matrix)
    if not size or not np.abs(matrix).max() > 0:
        return np.zeros(0), np.zeros((0, size))
    low, high, count = interval_of_leading(matrix, wanted)
    parts = [eigenspace(matrix, *part, 1e-14 * size * high) for part in split_interval(matrix, low, high, count)]
    basis, _ = np.linalg.qr(np.concatenate(parts, axis=1))
    if basis.shape[1] != count:
        raise ArithmeticError(f"found {basis.shape[1]} of the {count} eigenvalues above {low}")
    values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:wanted], (basis @ mix).T[::-1][:wanted]
