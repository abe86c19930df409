"""Compute the top eigenpairs of a covariance matrix without a full decomposition (Golub and Van Loan, chapter 8)."""

import numpy as np

EPSILON = np.finfo(float).eps

# In a unit-norm matrix, eigenvalues within this gap form a cluster whose vectors need explicit reorthogonalization.
CLUSTER_GAP = 1e-3

# Enough steps to narrow the interval [-1, 1] to well below the rounding error of the matrix.
BISECTION_STEPS = 80
INVERSE_ITERATIONS = 5


def compute_top_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues of a symmetric matrix, descending, and their unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary orthonormal basis of
    their eigenspace.
    """
    norm = np.abs(matrix).sum(axis=0).max() or 1.0
    diagonal, off_diagonal, reflectors = tridiagonalise(matrix / norm)
    eigenvalues = bisect_eigenvalues(diagonal, off_diagonal, k)
    eigenvectors = inverse_iteration(diagonal, off_diagonal, eigenvalues)
    for reflector in reversed(reflectors):
        tail = eigenvectors[-len(reflector) :]
        tail -= 2 * np.outer(reflector, reflector @ tail)
    return eigenvalues * norm, eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(k)]
    )


def tridiagonalise(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reduce a symmetric matrix to tridiagonal form and return its diagonal, off-diagonal and Householder vectors."""
    work, reflectors = matrix.copy(), []
    for step in range(1, len(work) - 1):
        reflector = work[step:, step - 1].copy()
        submatrix = work[step:, step:]
        work[step, step - 1] = -np.copysign(np.linalg.norm(reflector), reflector[0])
        reflector[0] -= work[step, step - 1]
        reflector /= np.linalg.norm(reflector) or 1.0
        update = submatrix @ reflector
        update -= (reflector @ update) * reflector
        submatrix -= 2 * (np.outer(reflector, update) + np.outer(update, reflector))
        reflectors.append(reflector)
    return work.diagonal(), work.diagonal(-1), reflectors


def compute_sturm_counts(
    diagonal: np.ndarray, off_diagonal: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Count the eigenvalues below each shift by counting the negative pivots of the shifted matrix."""
    pivots = np.ones(len(shifts))
    counts = np.zeros(len(shifts), int)
    for diagonal_entry, off_diagonal_squared in zip(
        diagonal, np.append(0, off_diagonal**2)
    ):
        pivots = diagonal_entry - shifts - off_diagonal_squared / pivots
        pivots[np.abs(pivots) < EPSILON**4] = -(EPSILON**4)
        counts += pivots < 0
    return counts


def bisect_eigenvalues(
    diagonal: np.ndarray, off_diagonal: np.ndarray, k: int
) -> np.ndarray:
    """Find the ``k`` largest eigenvalues, in descending order, of a tridiagonal matrix with norm at most 1."""
    n_smaller = len(diagonal) - 1 - np.arange(k)
    low, high = np.full(k, -2.0), np.full(k, 2.0)
    for _ in range(BISECTION_STEPS):
        midpoint = (low + high) / 2
        is_above = compute_sturm_counts(diagonal, off_diagonal, midpoint) > n_smaller
        low = np.where(is_above, low, midpoint)
        high = np.where(is_above, midpoint, high)
    return (low + high) / 2


def inverse_iteration(
    diagonal: np.ndarray, off_diagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Return the eigenvectors of a tridiagonal matrix as columns, given its eigenvalues in descending order."""
    eigenvectors = np.random.default_rng(0).normal(
        size=(len(eigenvalues), len(diagonal))
    )
    cluster_start = 0
    for i, (eigenvalue, vector) in enumerate(zip(eigenvalues, eigenvectors)):
        if i and eigenvalues[i - 1] - eigenvalue > CLUSTER_GAP:
            cluster_start = i
        cluster = eigenvectors[cluster_start:i]
        for _ in range(INVERSE_ITERATIONS):
            # Perturb the shift so the eigenvectors of a repeated eigenvalue are amplified equally and none dominates.
            vector[:] = _solve_tridiagonal(
                diagonal - (eigenvalue + 10 * EPSILON), off_diagonal, vector
            )
            # The second Gram-Schmidt pass removes the rounding error left by the first.
            for _ in range(2):
                vector -= cluster @ vector @ cluster
                vector /= np.linalg.norm(vector)
    return eigenvectors.T


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a nearly singular tridiagonal system by Gaussian elimination with partial pivoting."""
    superdiagonal = np.append(off_diagonal, [0.0, 0.0])
    # Each row holds its pivot, the two entries to the right of the pivot, and its right-hand side.
    row = np.array([diagonal[0], superdiagonal[0], 0.0, rhs[0]])
    reduced_rows = []
    for next_row in zip(off_diagonal, diagonal[1:], superdiagonal[1:], rhs[1:]):
        pivot, other_row = (
            (row, np.array(next_row))
            if abs(row[0]) >= abs(next_row[0])
            else (np.array(next_row), row)
        )
        other_row -= other_row[0] / (pivot[0] or EPSILON) * pivot
        row = np.array([other_row[1], other_row[2], 0.0, other_row[3]])
        reduced_rows.append(pivot)
    solution = [0.0, 0.0]
    for pivot, upper1, upper2, rhs_value in reversed([*reduced_rows, row]):
        solution.append(
            (rhs_value - upper1 * solution[-1] - upper2 * solution[-2])
            / (pivot or EPSILON)
        )
    return np.array(solution[:1:-1])
