"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of ``A - shift * I`` has eigenvalue 1 where the eigenvalues of ``A`` exceed the shift and -1
elsewhere, so it gives the projector onto either invariant subspace. Each subspace is then split recursively.
"""

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_POLAR_STEPS = 20
_MAX_SHIFTS = 30


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's orthogonal polar factor by QR-based dynamically weighted Halley (QDWH) iteration.

    Each step moves the singular values in ``[lower_bound, 1]`` towards 1. Six steps suffice in double precision.
    """
    size = len(matrix)
    current = matrix / np.linalg.norm(matrix)
    lower_bound = _EPSILON
    for _ in range(_MAX_POLAR_STEPS):
        a, b, c = _halley_weights(lower_bound)
        q = np.linalg.qr(np.vstack([np.sqrt(c) * current, np.eye(size)])).Q
        previous = current
        current = b / c * current + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        lower_bound = min(
            lower_bound * (a + b * lower_bound**2) / (1 + c * lower_bound**2), 1.0
        )
        if 1 - lower_bound <= 10 * _EPSILON and np.linalg.norm(
            current - previous
        ) <= np.cbrt(_EPSILON):
            break
    return current


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Return the weights of the rational step that maps singular values in ``[lower_bound, 1]`` closest to 1."""
    gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
    root = np.sqrt(1 + gamma)
    a = (
        root
        + np.sqrt(8 - 4 * gamma + 8 * (2 - lower_bound**2) / (lower_bound**2 * root))
        / 2
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    The upper subspace is always split first, and subspaces below the top ``k`` eigenvalues are skipped.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    matrix = matrix / scale
    tolerance = 10 * _EPSILON * np.linalg.norm(matrix)
    rng = np.random.default_rng(0)
    eigenvalues = []
    eigenvectors = []
    pending = [(matrix, np.eye(len(matrix)))]
    while pending and len(eigenvalues) < max(k, 1):
        block, basis = pending.pop()
        block = (block + block.T) / 2
        if np.linalg.norm(block - np.diag(block.diagonal())) <= tolerance:
            eigenvalues.extend(block.diagonal())
            eigenvectors.append(basis)
        else:
            pending += [
                (subspace.T @ block @ subspace, basis @ subspace)
                for subspace in _split_invariant_subspaces(block, tolerance, rng)
            ]
    order = np.argsort(np.negative(eigenvalues), kind="stable")[:k]
    return np.array(eigenvalues)[order] * scale, np.hstack(eigenvectors)[:, order]


def _split_invariant_subspaces(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of a lower and an upper invariant subspace, both non-empty.

    The median of the diagonal usually bisects the spectrum. A shift equal to an eigenvalue gives no
    projector, so retries use random shifts around the mean eigenvalue.
    """
    identity = np.eye(len(block))
    mean_eigenvalue = block.diagonal().mean()
    centred = block - mean_eigenvalue * identity
    shift = np.median(centred.diagonal())
    spread = np.linalg.norm(centred) / len(block)
    for attempt in range(1, _MAX_SHIFTS + 1):
        sign = polar_factor(centred - shift * identity)
        projector = (sign + sign.T) / 4 + identity / 2
        rank = round(projector.trace())
        if 0 < rank < len(block):
            basis = rng.standard_normal(block.shape)
            for _ in range(2):
                basis = np.linalg.qr(projector @ basis[:, :rank], mode="complete").Q
            lower, upper = basis[:, rank:], basis[:, :rank]
            if np.linalg.norm(lower.T @ centred @ upper) <= attempt * tolerance:
                return lower, upper
        shift = spread * rng.uniform(-1, 1)
    raise ArithmeticError("no shift divides the spectrum")
