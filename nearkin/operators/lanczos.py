"""Iterative computation of the top singular vectors of a matrix.

Implements block Lanczos iteration with thick restarts (Golub and Underwood, 1977; Wu and Simon, 2000) on A^T A. The
solver is matrix-free: it only needs block products, and its memory use depends only on the column and component counts.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import Any

import numpy as np

from nearkin.settings import BLOCK_BYTES, MAX_PASSES, NOISE_TOLERANCE

# Residual tolerances, relative to a component's own squared singular value and to the largest one, respectively.
TOLERANCE, PRECISION = 1e-8, 1e-13
# Once the residuals are within this factor of the tolerance, convergence is checked after every pass.
NEAR_CONVERGENCE_FACTOR = 1_000
# Minimum number of components used to size blocks and bases.
MIN_COMPONENTS = 50

# Runs one pass: multiplies each matrix's A^T A by its block of vectors.
Multiply = Callable[[Mapping[Hashable, np.ndarray]], Mapping[Hashable, np.ndarray]]
# The state update from one pass, as plain values that any process can deserialize.
Step = dict[str, Any]


def block_bytes(width: int, k: int, passes: int | None = None) -> int:
    """Return the maximum block size in bytes for a matrix of this width. The basis needs at most five times that."""
    n_components = max(k, MIN_COMPONENTS)
    return 8 * width * min(width, n_components * 3 // 2 if passes else n_components)


def top_singular_vectors(
    multiply: Multiply,
    widths: Mapping[Hashable, int],
    k: int,
    passes: int | None = None,
    *,
    max_passes: int = MAX_PASSES.default,
    max_bytes: int = BLOCK_BYTES.default,
) -> dict[Hashable, tuple[np.ndarray, np.ndarray]]:
    """Return up to `k` largest squared singular values per matrix, with their right singular vectors as columns.

    All matrices are processed in the same passes. Each stops once it converges or after the given number of `passes`.
    Raises if convergence takes more than `max_passes`, or if the blocks of a pass would exceed `max_bytes`.
    """
    solvers = {
        key: LanczosIteration(width, k, is_short=bool(passes))
        for key, width in widths.items()
    }
    for passes_left in reversed(range(passes or max_passes)):
        blocks = {
            key: solver.block
            for key, solver in solvers.items()
            if not solver.has_converged
        }
        if not blocks:
            break
        require_block_within_limit(
            sum(block.nbytes for block in blocks.values()), max_bytes
        )
        for key, product in multiply(blocks).items():
            solvers[key].absorb(product, is_last=passes_left == 0)
    if not passes:
        require_convergence(
            [key for key, solver in solvers.items() if not solver.has_converged],
            max_passes,
        )
    return {key: solver.leading(k) for key, solver in solvers.items()}


def require_convergence(unconverged_keys: Sequence[Hashable], max_passes: int) -> None:
    """Raise RuntimeError if any matrix in an exact fit failed to converge within the pass limit."""
    if unconverged_keys:
        raise RuntimeError(
            f"the factors of {unconverged_keys} have not converged in {max_passes} passes, as their singular values lie close "
            f"together; raise {MAX_PASSES.key}, or ask for an approximate fit with a fixed number of passes"
        )


def require_block_within_limit(required_bytes: int, max_bytes: int) -> None:
    """Raise ValueError if the blocks to broadcast exceed the size limit."""
    if required_bytes > max_bytes:
        raise ValueError(
            f"a pass would broadcast {required_bytes} bytes, and {BLOCK_BYTES.key} allows {max_bytes}; "
            "raise it, or use fewer terms or components"
        )


class LanczosIteration:
    """Solver state: an orthonormal basis, the projection of A^T A onto it, and the next `block` to append."""

    def __init__(self, width: int, k: int, is_short: bool):
        self._k, self._size = k, max(k, MIN_COMPONENTS)
        self._basis = np.empty((width, min(width, 5 * self._size)), order="F")
        # Narrow blocks converge faster per byte transferred; wide blocks converge faster per pass.
        self._start(self._size * 3 // 2 if is_short else self._size * 3 // 5)

    def _start(self, block_size: int) -> None:
        width, capacity = self._basis.shape
        self.block = _orthonormalize(
            np.random.default_rng(0).standard_normal((width, min(width, block_size))),
            0.0,
        )
        self.has_converged = False
        self._n_drawn, self._filled, self._coupled, self._next_test = (
            block_size,
            0,
            0,
            self._k,
        )
        self._projected = np.zeros((capacity, capacity))

    def absorb(self, product: np.ndarray, is_last: bool) -> None:
        """Append the current block to the basis and orthogonalize its product to get the next block."""
        start = self._filled
        end = self._filled + self.block.shape[1]
        self._basis[:, start:end] = self.block
        basis = self._basis[:, :end]
        recent_basis = self._basis[:, self._coupled : end]
        coefficients = recent_basis.T @ product
        self._projected[start:end, self._coupled : end] = coefficients.T
        self._filled, self._coupled = end, start

        residual = product - recent_basis @ coefficients
        new_vectors = _orthonormalize(residual, PRECISION * self._projected.max())
        self.block = _orthonormalize(new_vectors - basis @ (basis.T @ new_vectors), 0.5)
        is_full = end + self.block.shape[1] > self._basis.shape[1]
        if is_last or is_full or end >= self._next_test or self.block.size == 0:
            self._test(self.block.T @ residual)
            if self.has_converged and self._may_lack_repeats():
                self._start(self._k)
            elif is_full:
                self._shrink(2 * self._size)

    def last_step(self) -> Step:
        """Return the next `block` and the latest state changes. An `is_whole` step supersedes all earlier steps."""
        is_snapshot = self._coupled == 0
        return {
            "block": self.block,
            "is_whole": is_snapshot,
            "basis": self._basis[:, : self._filled] if is_snapshot else None,
            "projected": self._projected[self._coupled : self._filled],
            "counters": (self._n_drawn, self._filled, self._coupled, self._next_test),
        }

    def repeat(self, step: Step) -> None:
        """Replay a step from another instance to restore its state. Steps must be applied in order."""
        self.block = step["block"]
        self._n_drawn, self._filled, self._coupled, self._next_test = step["counters"]
        if step["is_whole"]:
            self._basis[:, : self._filled], self._projected[:] = step["basis"], 0.0
        self._basis[:, self._filled : self._filled + self.block.shape[1]] = self.block
        self._projected[self._coupled : self._filled] = step["projected"]

    def _test(self, coupling: np.ndarray) -> None:
        """Solve the projected eigenproblem. If far from convergence, defer the next check until the basis doubles."""
        end, k = self._filled, self._k
        negated_eigenvalues, self._rotation = np.linalg.eigh(
            -self._projected[:end, :end]
        )
        self._squares = -negated_eigenvalues
        residuals = np.linalg.norm(
            coupling @ self._rotation[self._coupled :, :k], axis=0
        )
        tolerances = TOLERANCE * self._squares[:k] + PRECISION * self._squares[0]
        self.has_converged = self.block.size == 0 or (
            end >= k and bool(np.all(residuals <= tolerances))
        )
        self._next_test = (
            0 if np.all(residuals <= NEAR_CONVERGENCE_FACTOR * tolerances) else 2 * end
        )

    def leading(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the current estimates of the top `count` squared singular values and their vectors."""
        return (
            self._squares[:count],
            self._basis[:, : len(self._rotation)] @ self._rotation[:, :count],
        )

    def _shrink(self, count: int) -> None:
        self._squares, self._basis[:, :count] = self.leading(count)
        self._projected[:] = 0.0
        self._projected[:count, :count] = np.diag(self._squares)
        self._rotation, self._filled, self._coupled = np.eye(count), count, 0

    def _may_lack_repeats(self) -> bool:
        """Check if repeated singular values may be missing. The initial block size caps the multiplicity found."""
        eigenvalues = self._squares[: self._k]
        upper = eigenvalues[: max(0, len(eigenvalues) - self._n_drawn + 1)]
        lower = eigenvalues[self._n_drawn - 1 :]
        return self._n_drawn < self._k and bool(
            np.any(
                (lower > upper * (1 - NOISE_TOLERANCE))
                & (lower > NOISE_TOLERANCE**2 * eigenvalues[0])
            )
        )


def _orthonormalize(vectors: np.ndarray, tolerance: float) -> np.ndarray:
    """Return an orthonormal basis of the columns, dropping directions whose singular value is at most `tolerance`."""
    eigenvalues, eigenvectors = np.linalg.eigh(vectors.T @ vectors)
    # The Gram matrix fast path cannot resolve singular values that are tiny relative to the largest.
    if np.all(eigenvalues > max(1e-10 * eigenvalues.max(initial=0.0), tolerance**2)):
        return vectors @ (eigenvectors / np.sqrt(eigenvalues))
    left_vectors, singular_values, _ = np.linalg.svd(vectors, full_matrices=False)
    return left_vectors[:, singular_values > tolerance]
