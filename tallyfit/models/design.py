"""Least-squares solver that scales linearly in the levels of the highest-cardinality category.

That category's levels partition the rows into groups. The other terms are fitted to deviations from
the group means (a Schur complement), and the level coefficients are recovered from those means.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyfit.operators.moments import Moments, Term

# A term is aliased if earlier terms leave at most this fraction of its variance unexplained.
ALIAS_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class Design:
    """The estimated columns of a fit: the ``levels`` of one ``category`` and the other ``terms``.

    Group 0 is the baseline (rows with none of the levels), and every other group is one level.
    ``counts`` and ``centres`` hold the group sizes and per-group term means. ``whitening`` times
    its transpose is the inverse of the terms' within-group scatter matrix.
    """

    terms: tuple[Term, ...]
    whitening: np.ndarray
    category: str | None
    levels: list[str]
    counts: np.ndarray
    centres: np.ndarray

    @property
    def all_terms(self) -> list[Term]:
        return [*self.terms, *(Term(self.category, level) for level in self.levels)]

    def spreads(self) -> tuple[float, dict[Term, float]]:
        """Return the intercept and coefficient variances, per unit of residual variance."""
        whitened = self.centres @ self.whitening
        inv_counts = 1 / self.counts
        level_variances = (
            inv_counts[1:]
            + inv_counts[0]
            + np.sum((whitened[1:] - whitened[0]) ** 2, axis=1)
        )
        variances = np.append(np.sum(self.whitening**2, axis=1), level_variances)
        return inv_counts[0] + whitened[0] @ whitened[0], dict(
            zip(self.all_terms, variances)
        )


class LeastSquaresSolution(NamedTuple):
    """Solver result. ``unexplained`` is the fraction of label variance unexplained (1 - R^2)."""

    design: Design
    intercept: float
    estimates: dict[Term, float]
    unexplained: float


def solve_least_squares(
    moments: Moments, label: str, terms: Sequence[Term]
) -> LeastSquaresSolution:
    """Regress the label on an intercept and ``terms``, dropping any collinear with earlier ones."""
    cardinalities = Counter(term.variable for term in terms if term.level is not None)
    category = max(cardinalities, key=cardinalities.get, default=None)
    other_terms = [term for term in terms if term.variable != category]
    dense, levels = moments.select([*other_terms, Term(label)]), moments.levels(
        category
    )
    norms = dense.deviation * math.sqrt(moments.n)

    # Group sizes, and group means minus the overall mean, scaled by the centred column norms.
    counts = np.array([moments.n or 1.0])
    mean_diffs = np.zeros((1, len(norms)))
    if category:
        joint = moments.select(
            [*dense.terms, *(Term(category, level) for level in levels)]
        )
        counts = joint.mean[len(norms) :] * moments.n
        sums = joint.scatter_with(range(len(norms)))[len(norms) :]
        mean_diffs = sums / counts[:, None] / np.where(norms > 0, norms, np.inf)
        preceding = slice(
            next(i for i, term in enumerate(terms) if term.variable == category)
        )
        baseline_mask = _find_aliased_levels(
            dense.correlation[preceding, preceding], counts, mean_diffs[:, preceding]
        )
        levels = [
            level
            for level, is_baseline in zip(levels, baseline_mask)
            if not is_baseline
        ]
        mean_diffs = np.vstack(
            [
                np.average(mean_diffs[baseline_mask], 0, counts[baseline_mask]),
                mean_diffs[~baseline_mask],
            ]
        )
        counts = np.append(counts[baseline_mask].sum(), counts[~baseline_mask])

    within_scatter = dense.correlation - mean_diffs.T * counts @ mean_diffs
    independent, cholesky = _independent_columns(within_scatter[:-1, :-1])
    inv_cholesky = np.linalg.inv(cholesky)
    projection = inv_cholesky @ within_scatter[independent, -1]
    whitening = inv_cholesky.T / norms[independent, None]
    slopes = whitening @ projection * norms[-1]

    offsets = (
        mean_diffs[:, -1] * norms[-1]
        - mean_diffs[:, independent] * norms[independent] @ slopes
    )
    centres = (dense.mean + mean_diffs * norms)[:, independent]
    design = Design(
        tuple(other_terms[i] for i in independent),
        whitening,
        category,
        levels,
        counts,
        centres,
    )
    return LeastSquaresSolution(
        design,
        intercept=float(dense.mean[-1] - dense.mean[independent] @ slopes + offsets[0]),
        estimates=dict(
            zip(design.all_terms, np.append(slopes, offsets[1:] - offsets[0]).tolist())
        ),
        unexplained=float(within_scatter[-1, -1] - projection @ projection),
    )


def _find_aliased_levels(
    correlation: np.ndarray, counts: np.ndarray, mean_diffs: np.ndarray
) -> np.ndarray:
    """Return a mask of the baseline and the levels aliased by the terms preceding the category.

    Each linear combination of those terms that is constant within every level aliases one level:
    the last one where its value differs from the baseline.
    """
    columns, _ = _independent_columns(correlation)
    mean_diffs = mean_diffs[:, columns]
    within_scatter = (
        correlation[np.ix_(columns, columns)] - mean_diffs.T * counts @ mean_diffs
    )
    varying, _ = _independent_columns(within_scatter)
    null_basis = np.delete(np.eye(len(columns)), varying, axis=1)
    null_basis[varying] = -np.linalg.solve(
        within_scatter[np.ix_(varying, varying)], within_scatter[varying] @ null_basis
    )
    contrast_scale = np.sqrt(counts * counts[0] / (counts + counts[0]))
    contrasts = (mean_diffs - mean_diffs[0]) @ null_basis * contrast_scale[:, None]

    baseline_mask = np.arange(len(counts)) == 0
    for _ in null_basis.T:
        nonzero_levels = np.flatnonzero(
            np.sum(contrasts**2, axis=1) > 100 * ALIAS_TOLERANCE
        )
        if len(nonzero_levels):
            baseline_mask[nonzero_levels[-1]], pivot = (
                True,
                contrasts[nonzero_levels[-1]],
            )
            contrasts = contrasts - np.outer(contrasts @ pivot, pivot) / (pivot @ pivot)
    return baseline_mask


def _independent_columns(correlation: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Return the linearly independent columns, chosen left to right, and their Cholesky factor."""
    cholesky = np.zeros_like(correlation)
    independent = []
    for column in range(len(correlation)):
        factored = cholesky[column:, : len(independent)]
        residual = correlation[column:, column] - factored @ factored[0]
        if residual[0] > ALIAS_TOLERANCE:
            cholesky[column:, len(independent)] = residual / math.sqrt(residual[0])
            independent.append(column)
    return independent, cholesky[independent, : len(independent)]
