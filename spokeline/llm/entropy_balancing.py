"""Entropy balancing (Hainmueller, 2012): find sampling rates that meet token targets with minimal reweighting.

Minimising the Kullback-Leibler divergence from the corpus's original token distribution gives each document
the rate ``min(cap, exp(sum of the multipliers of its constraints))``. The Lagrange multipliers minimise a convex
dual. For each Newton step, Spark sums the dual's value, gradient and Hessian over *cells*: groups of documents
with the same constraints, whose token counts are pre-aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeline.llm.texts import map_partitions

_TOLERANCE = 1e-6
_MAX_EVALUATIONS = 200
_MAX_STEP_SIZE = 2.0
# A multiplier of this magnitude pins its cells' rates to the cap or to zero, regardless of the other multipliers.
_MULTIPLIER_BOUND = 200.0
# The dual has no curvature beyond the cap; adding a small amount keeps the Hessian invertible there.
_CAPPED_CURVATURE = 1e-4


class Constraints(NamedTuple):
    """Token targets. The first ``n_exact`` partition the corpus and are met exactly.

    The rest are soft constraints, since they may conflict with the exact ones: a soft constraint with
    multiplier ``m`` is missed by ``slack * m`` times its target.
    """

    keys: np.ndarray
    tokens: np.ndarray
    targets: np.ndarray
    n_exact: int
    cap: float
    slack: float = 0.1


class _DualEvaluation(NamedTuple):
    """The dual evaluated at one point. The sparse Hessian is stored as its diagonal and soft-constraint columns."""

    value: float
    gradient: np.ndarray
    diagonal: np.ndarray
    soft_columns: np.ndarray


def compute_sampling_rates(cells: DataFrame, constraints: Constraints) -> DataFrame:
    """Compute the sampling ``rate`` of each ``cell`` from its ``tokens`` and the keys in its ``constraints``.

    Every cell must have the same number of keys, with the exact constraint's key first.
    """
    multipliers = solve_multipliers(cells, constraints)

    def compute_partition_rates(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            log_rate = multipliers[_get_constraint_indices(batch, constraints)].sum(
                axis=1
            )
            yield [
                batch["cell"],
                np.minimum(np.exp(log_rate), constraints.cap).round(9),
            ]

    return map_partitions(cells, compute_partition_rates, "cell bigint, rate double")


def solve_multipliers(cells: DataFrame, constraints: Constraints) -> np.ndarray:
    """Solve for each constraint's multiplier using Newton's method with a backtracking line search."""
    _, tokens, targets, n_exact, cap, _ = constraints
    is_exact = np.arange(len(targets)) < n_exact
    is_saturated = is_exact & (targets >= cap * tokens * (1 - _TOLERANCE / 2))
    is_free = (targets > 0) & ~is_saturated
    multipliers = np.where(
        targets > 0, _MULTIPLIER_BOUND * is_saturated, -_MULTIPLIER_BOUND
    )
    multipliers[is_free & is_exact] = np.log(
        targets[is_free & is_exact] / tokens[is_free & is_exact]
    )
    if not (is_free & is_exact).any():
        return multipliers

    dual = _evaluate_dual(cells, constraints, multipliers)
    step = None
    for _ in range(_MAX_EVALUATIONS):
        if (np.abs(dual.gradient) <= _TOLERANCE * targets)[is_free].all():
            return multipliers
        step = _newton_step(dual, is_free, n_exact) if step is None else step / 2
        candidate = _evaluate_dual(cells, constraints, multipliers + step)
        if candidate.value <= dual.value + 1e-12 * targets.sum():
            multipliers = multipliers + step
            dual = candidate
            step = None
    raise RuntimeError("Entropy balancing did not converge")


def _get_constraint_indices(
    batch: pa.RecordBatch, constraints: Constraints
) -> np.ndarray:
    """Return a matrix of constraint indices with one row per cell."""
    sort_order = np.argsort(constraints.keys)
    positions = np.searchsorted(
        constraints.keys, batch["constraints"].flatten().to_numpy(), sorter=sort_order
    )
    return sort_order[positions].reshape(len(batch), -1)


def _evaluate_dual(
    cells: DataFrame, constraints: Constraints, multipliers: np.ndarray
) -> _DualEvaluation:
    _, _, targets, n_exact, cap, slack = constraints

    def compute_partition_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            indices = _get_constraint_indices(batch, constraints)
            log_rate = multipliers[indices].sum(axis=1)
            excess = np.maximum(log_rate - np.log(cap), 0)
            sampled_tokens = batch["tokens"].to_numpy() * np.exp(log_rate - excess)
            curvature = np.where(excess > 0, _CAPPED_CURVATURE, 1) * sampled_tokens
            for row in indices.T:
                for column in indices.T:
                    yield [
                        row,
                        column,
                        sampled_tokens * (1 + excess),
                        sampled_tokens,
                        curvature,
                    ]

    terms = map_partitions(
        cells,
        compute_partition_terms,
        "i int, j int, integral double, taken double, curvature double",
    )
    sums = terms.groupBy("i", "j").sum("integral", "taken", "curvature").toArrow()
    i, j, integral, sampled_tokens, curvature = (
        column.to_numpy() for column in sums.columns
    )
    n_constraints = len(targets)
    is_diagonal = i == j
    is_soft = j >= n_exact
    penalty = slack * targets * (np.arange(n_constraints) >= n_exact)
    soft_columns = np.zeros((n_constraints, n_constraints - n_exact))
    soft_columns[i[is_soft], j[is_soft] - n_exact] = curvature[is_soft]
    soft_columns[n_exact:] += np.diag(penalty[n_exact:])
    return _DualEvaluation(
        integral[is_diagonal & ~is_soft].sum()
        - multipliers @ targets
        + multipliers**2 @ penalty / 2,
        np.bincount(i[is_diagonal], sampled_tokens[is_diagonal], n_constraints)
        - targets
        + penalty * multipliers,
        np.bincount(i[is_diagonal], curvature[is_diagonal], n_constraints),
        soft_columns,
    )


def _newton_step(
    dual: _DualEvaluation, is_free: np.ndarray, n_exact: int
) -> np.ndarray:
    """Compute a Newton step. Exact constraints share no cells, so eliminate them via the Schur complement."""
    exact_idx = np.flatnonzero(is_free[:n_exact])
    soft_idx = n_exact + np.flatnonzero(is_free[n_exact:])
    columns = dual.soft_columns[:, soft_idx - n_exact]
    gradient = dual.gradient
    scaled = columns[exact_idx] / dual.diagonal[exact_idx, None]
    step = np.zeros(len(is_free))
    step[soft_idx] = np.linalg.solve(
        columns[soft_idx] - scaled.T @ columns[exact_idx],
        scaled.T @ gradient[exact_idx] - gradient[soft_idx],
    )
    step[exact_idx] = (
        -gradient[exact_idx] / dual.diagonal[exact_idx] - scaled @ step[soft_idx]
    )
    return step / max(1, np.abs(step).max() / _MAX_STEP_SIZE)
