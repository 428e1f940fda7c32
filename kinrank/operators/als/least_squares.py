"""Regularised least squares solvers that update one side's factors while the other side's are held fixed."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from kinrank.operators.als.model import AlsSettings

# Solve systems in batches of about this many values, so that each batch fits in the CPU cache.
VALUES_PER_BATCH = 65_536

# With a warm start from the previous iteration, this many steps approximate the solution well (Takacs et al., 2011).
CONJUGATE_GRADIENT_STEPS = 3


class LeastSquares(NamedTuple):
    """Solver for the per-id normal equations ``(gram + ridge * I + Y'WY) x = Y't``.

    The rows of ``Y`` are the other side's vectors for the id's ratings. ``gram`` is the Gram matrix of all the other
    side's vectors for implicit feedback, and zero otherwise. It is stored as eigenvalues (``scales``) and eigenvectors
    (``axes``), since the first two terms are diagonal in that basis. Given a warm start, the solve methods refine it
    with conjugate gradient steps instead of solving exactly.
    """

    settings: AlsSettings
    scales: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, settings: AlsSettings, gram: np.ndarray) -> LeastSquares:
        """Create a solver from the Gram matrix shared by all ids."""
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        return cls(settings, np.maximum(eigenvalues, 0), eigenvectors)

    def solve_each(
        self,
        counts: np.ndarray,
        ratings: np.ndarray,
        indices: np.ndarray,
        vectors: np.ndarray,
        x0: np.ndarray | None,
    ) -> np.ndarray:
        """Solve for one vector per id, optionally warm-starting from ``x0``.

        ``counts`` gives the number of consecutive ratings per id; ``indices`` maps each rating to a row of ``vectors``.
        An id with fewer ratings than factors, as most users have, only needs a ``count`` by ``count`` system.
        """
        offsets = np.cumsum(counts) - counts
        rank = self.settings.rank
        weight, target, penalty_counts = self._terms(ratings)
        ridge = self._ridge(np.add.reduceat(penalty_counts, offsets))
        fixed_factors = vectors @ self.axes
        solution = np.empty((len(counts), rank)) if x0 is None else x0 @ self.axes
        for count in np.unique(counts):
            rows = np.flatnonzero(counts == count)
            batch_size = max(1, VALUES_PER_BATCH // (count * rank))
            for batch in np.split(rows, range(batch_size, len(rows), batch_size)):
                rating_idx = offsets[batch, None] + np.arange(count)
                y = fixed_factors[indices[rating_idx]]
                w = weight[rating_idx, None]
                t = target[rating_idx, None]
                diagonal = self.scales + ridge[batch, None, None]
                if x0 is not None:
                    matvec = partial(_multiply_by_weighted_gram, y, w)
                    solution[batch] = _run_conjugate_gradient(
                        solution[batch, None], matvec, diagonal, t.mT @ y
                    )[:, 0]
                elif count < rank:
                    scaled_yt = (y * (1 / diagonal)).mT
                    solution[batch] = (
                        scaled_yt
                        @ np.linalg.solve(w * (y @ scaled_yt) + np.eye(count), t)
                    )[..., 0]
                else:
                    solution[batch] = np.linalg.solve(
                        y.mT @ (w * y) + diagonal * np.eye(rank), y.mT @ t
                    )[..., 0]
        return solution @ self.axes.T

    def partial_sums(self, ratings: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Aggregate a subset of one id's ratings into a flat array: matrix, right-hand side and penalty count."""
        weight, target, penalty_counts = self._terms(ratings)
        return np.concatenate(
            [
                (vectors.T * weight @ vectors).ravel(),
                target @ vectors,
                [penalty_counts.sum()],
            ]
        )

    def brief_sums(self, ratings: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return compact ``partial_sums``: with fewer ratings than factors, ``sqrt(W) Y`` replaces ``Y'WY``."""
        if len(ratings) >= self.settings.rank:
            return self.partial_sums(ratings, vectors)
        weight, target, penalty_counts = self._terms(ratings)
        return np.concatenate(
            [
                (vectors * np.sqrt(weight)[:, None]).ravel(),
                target @ vectors,
                [penalty_counts.sum()],
            ]
        )

    def in_full(self, compact: np.ndarray) -> np.ndarray:
        """Expand the output of ``brief_sums`` into the equivalent ``partial_sums``."""
        rank = self.settings.rank
        root = compact[: -rank - 1].reshape(-1, rank)
        return (
            compact
            if len(root) == rank
            else np.concatenate([(root.T @ root).ravel(), compact[-rank - 1 :]])
        )

    def solve_summed(self, sums: np.ndarray, x0: np.ndarray | None) -> np.ndarray:
        """Solve for one id's vector from the total of its ``partial_sums``. The result matches ``solve_each``."""
        rank = self.settings.rank
        matrix, rhs, penalty_count = np.split(sums, [rank * rank, -1])
        matrix, rhs = (
            self.axes.T @ matrix.reshape(rank, rank) @ self.axes,
            rhs @ self.axes,
        )
        diagonal = self.scales + self._ridge(penalty_count)
        if x0 is None:
            return self.axes @ np.linalg.solve(matrix + np.diag(diagonal), rhs)
        return self.axes @ _run_conjugate_gradient(
            x0 @ self.axes, lambda x: x @ matrix, diagonal, rhs
        )

    def _terms(self, ratings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each rating's matrix weight, right-hand side weight and contribution to the penalty count."""
        if not self.settings.implicit:
            return np.ones(len(ratings)), ratings, np.ones(len(ratings))
        extra_confidence = self.settings.confidence * np.abs(ratings)
        preference = (ratings > 0).astype(np.float64)
        return extra_confidence, (1 + extra_confidence) * preference, preference

    def _ridge(self, penalty_count: np.ndarray) -> np.ndarray:
        """Return the ridge penalty, clamping the count to at least 1 to keep the system non-singular.

        Clamping does not affect the result: an id with a count of zero has a zero solution under any penalty.
        """
        return self.settings.regularisation * np.maximum(penalty_count, 1)


def _multiply_by_weighted_gram(
    y: np.ndarray, w: np.ndarray, x: np.ndarray
) -> np.ndarray:
    """Compute ``x Y'WY`` without forming ``Y'WY``."""
    return (w * (y @ x.mT)).mT @ y


def _run_conjugate_gradient(
    x: np.ndarray, matvec: Callable, diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Run conjugate gradient steps on each row of ``diagonal * x + matvec(x) = rhs``, preconditioned by ``diagonal``."""

    def safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
        return (dividend / np.where(divisor > 0, divisor, np.inf))[..., None]

    residual = rhs - diagonal * x - matvec(x)
    direction = 0.0
    rho = 0.0
    for _ in range(CONJUGATE_GRADIENT_STEPS):
        preconditioned = residual / diagonal
        rho, prev_rho = np.vecdot(residual, preconditioned), rho
        direction = preconditioned + safe_divide(rho, prev_rho) * direction
        product = diagonal * direction + matvec(direction)
        step_size = safe_divide(rho, np.vecdot(direction, product))
        x = x + step_size * direction
        residual = residual - step_size * product
    return x
