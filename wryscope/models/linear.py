"""Logistic regression and the linear support vector classifier, trained in shared passes.

Both minimise half the squared coefficient norm plus a weighted sum of row losses, with an unpenalised
intercept. Executors compute the summed loss and gradient, one pass per L-BFGS step.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from wryscope.models.passes import Block, Fit, BatchableAggregator, BlockAggregator

log = logging.getLogger(__name__)

MAX_PASSES = 5_000
LBFGS_HISTORY_SIZE = 10

# Values gathered per chunk of a sparse matrix product, sized to fit in the CPU cache.
_GATHER_CHUNK_SIZE = 32_000

# Maps signed margins (positive means correctly classified) to per-row losses and their derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the logistic regression loss and its derivative."""
    losses = np.maximum(-margins, 0) + np.log1p(np.exp(-np.abs(margins)))
    return losses, np.expm1(-losses)


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the support vector classifier's squared hinge loss and its derivative."""
    hinge = np.maximum(1 - margins, 0)
    return hinge * hinge, -2 * hinge


# The typical per-row second derivative of each loss for a fitted model. This only affects convergence speed.
_TYPICAL_CURVATURE = {log_loss: 0.15, squared_hinge: 1.2}


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear model. ``terms`` holds the term coefficients; ``dense`` the intercept, then the style coefficients.

    Scores are probabilities if ``logistic`` and signed margins otherwise.
    """

    terms: np.ndarray
    dense: np.ndarray
    logistic: bool = False

    @property
    def threshold(self) -> float:
        return 0.5 if self.logistic else 0.0

    def scores(self, block: Block) -> np.ndarray:
        term_scores = np.bincount(
            block.rows, self.terms[block.terms] * block.weights, len(block)
        )
        margins = term_scores + sum(
            coefficient * feature
            for coefficient, feature in zip(self.dense, block.dense)
        )
        return np.exp(-np.logaddexp(0, -margins)) if self.logistic else margins


def fit_linear(
    loss: Loss,
    class_costs: np.ndarray,
    n_terms: int,
    tolerance: float,
    standardize: bool = False,
) -> Fit:
    """Fit a linear model, weighting each row's loss by ``class_costs[label]``.

    Training stops once the expected decrease is at most ``tolerance`` times the objective. ``standardize``
    is equivalent to scaling the style measures to unit variance on the training rows.
    """
    curvature = _TYPICAL_CURVATURE[loss] * class_costs.mean()
    penalties, whitening, projections, scales = _build_preconditioner(
        (yield partial(_second_moments, n_terms=n_terms)), curvature, standardize
    )

    def build_model(point: np.ndarray) -> LinearModel:
        terms = point[:n_terms] * scales
        return LinearModel(
            terms,
            whitening.T @ (point[n_terms:] - np.einsum("it,t", projections, terms)),
        )

    def objective(
        point: np.ndarray,
    ) -> Generator[BlockAggregator, np.ndarray, tuple[float, np.ndarray]]:
        model = build_model(point)
        total = yield _GradientAndLoss(model, loss, class_costs)
        dense_gradient = whitening @ (total[n_terms:-1] + penalties * model.dense)
        term_gradient = (
            total[:n_terms]
            + model.terms
            - np.einsum("it,i", projections, dense_gradient)
        ) * scales
        penalty = _dot(model.terms, model.terms) + _dot(
            penalties * model.dense, model.dense
        )
        return total[-1] + penalty / 2, np.concatenate([term_gradient, dense_gradient])

    solution = yield from _minimize(objective, n_terms + len(whitening), tolerance)
    return replace(build_model(solution), logistic=loss is log_loss)


def _build_preconditioner(
    moments: np.ndarray, curvature: float, standardize: bool
) -> tuple[np.ndarray, ...]:
    """Compute the dense feature penalties and the preconditioner, so a fit does not need to retain its moments."""
    n_terms = moments.shape[1] - (len(moments) - 1)
    squares = moments[0, :n_terms]
    products = moments[1:, :n_terms]
    gram = moments[1:, n_terms:]
    means = gram[0] / gram[0, 0]
    mean_squares = gram.diagonal() / gram[0, 0]
    variances = mean_squares - means**2
    penalties = np.where(
        standardize & (variances > 1e-12 * mean_squares), variances, 1.0
    )
    penalties[0] = 0.0

    # Precondition so that curvature is similar in all directions: whiten the dense features, then orthogonalise
    # each term against them and rescale it. The optimum is unchanged, but rare terms and the nearly collinear
    # length measures converge in tens of passes instead of many hundreds.
    whitening = np.linalg.inv(
        np.linalg.cholesky(
            curvature * gram + np.diag(penalties + 1e-12 * curvature * gram.diagonal())
        )
    )
    projections = np.einsum("ij,jt", whitening, curvature * products)
    scales = 1 / np.sqrt(
        1 + np.maximum(curvature * squares - (projections**2).sum(axis=0), 0)
    )
    return penalties, whitening, projections, scales


def _sum_by_term(block: Block, factors: np.ndarray, n_terms: int) -> np.ndarray:
    return np.bincount(block.terms, factors * block.weights, n_terms)


def _weighted_feature_sums(
    block: Block, weights: np.ndarray, n_terms: int
) -> np.ndarray:
    """Sum each feature over the rows using the per-row ``weights``. Terms come first, then dense features."""
    return np.concatenate(
        [
            _sum_by_term(block, weights[block.rows], n_terms),
            np.einsum("ir,r", block.dense, weights),
        ]
    )


def _second_moments(block: Block, n_terms: int) -> np.ndarray:
    """Return a row of per-term sums of squares, then each dense feature's dot products with all features."""
    squares = _sum_by_term(block, block.weights, n_terms + len(block.dense))
    return np.array(
        [
            squares,
            *(
                _weighted_feature_sums(block, feature, n_terms)
                for feature in block.dense
            ),
        ]
    )


@dataclass(frozen=True, eq=False)
class _GradientAndLoss(BatchableAggregator):
    """An aggregator that returns the gradient of a model's total loss, with the loss appended."""

    model: LinearModel
    loss: Loss
    class_costs: np.ndarray

    def __call__(self, block: Block) -> np.ndarray:
        margin_gradients, total_loss = self._at(self.model.scores(block), block.labels)
        return np.append(
            _weighted_feature_sums(block, margin_gradients, len(self.model.terms)),
            total_loss,
        )

    def _at(self, margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
        signs = 2.0 * labels - 1
        costs = self.class_costs[labels]
        losses, derivatives = self.loss(signs * margins)
        return derivatives * signs * costs, _dot(losses, costs)

    @staticmethod
    def stacked(
        aggregators: Sequence[_GradientAndLoss],
    ) -> Callable[[Block, Sequence[np.ndarray]], np.ndarray]:
        terms = np.stack([aggregator.model.terms for aggregator in aggregators], axis=1)
        dense = np.stack([aggregator.model.dense for aggregator in aggregators])

        def aggregate(block: Block, row_indices: Sequence[np.ndarray]) -> np.ndarray:
            by_row = np.zeros((len(block), len(row_indices)))
            sums = np.zeros((len(terms) + len(block.dense) + 1, len(row_indices)))
            _sparse_product(block.rows, block.terms, block.weights, terms, by_row)
            by_fit = dense @ block.dense
            by_fit += by_row.T
            for i, (aggregator, rows, values) in enumerate(
                zip(aggregators, row_indices, by_fit, strict=True)
            ):
                margin_gradients, sums[-1, i] = aggregator._at(
                    values[rows], block.labels[rows]
                )
                values[:], values[rows] = 0, margin_gradients
            by_row[:] = by_fit.T
            order = np.argsort(
                block.terms.astype(np.min_scalar_type(len(terms))), kind="stable"
            )
            _sparse_product(
                block.terms[order],
                block.rows[order],
                block.weights[order],
                by_row,
                sums,
            )
            sums[len(terms) : -1] = block.dense @ by_row
            return sums.T

        return aggregate


def _sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    result: np.ndarray,
) -> None:
    """Multiply a sparse COO matrix, sorted by row, by ``dense``, writing into the zero-initialised ``result``."""
    lengths = np.bincount(rows)
    starts = np.cumsum(lengths) - lengths
    for length in np.flatnonzero(np.bincount(lengths)[1:]) + 1:
        row_group = np.flatnonzero(lengths == length)
        entries = starts[row_group, None] + np.arange(length)
        factors, indices, step = (
            values[entries][:, None],
            columns[entries],
            1 + _GATHER_CHUNK_SIZE // (length * dense.shape[1]),
        )
        for chunk in (
            slice(start, start + step) for start in range(0, len(row_group), step)
        ):
            gathered = dense.take(indices[chunk], axis=0)
            result[row_group[chunk]] = (
                factors[chunk] * gathered if length == 1 else factors[chunk] @ gathered
            )[:, 0]


def _minimize(
    objective: Callable, size: int, tolerance: float
) -> Generator[BlockAggregator, np.ndarray, np.ndarray]:
    """Minimise ``objective`` from the origin using L-BFGS with a backtracking (Armijo) line search."""
    point = np.zeros(size)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    value, gradient = yield from objective(point)
    step = -gradient
    for _ in range(MAX_PASSES):
        expected_decrease = -_dot(gradient, step)
        if expected_decrease <= tolerance * value:
            return point + step
        new_value, new_gradient = yield from objective(point + step)
        if new_value > value - 1e-4 * expected_decrease:
            step = step * np.clip(
                expected_decrease / (2 * (new_value - value + expected_decrease)),
                0.1,
                0.5,
            )
            continue
        gradient_delta = new_gradient - gradient
        if (curvature := _dot(step, gradient_delta)) > 0:
            history.append(
                (step.astype(np.float32), gradient_delta.astype(np.float32), curvature)
            )
        point = point + step
        value = new_value
        gradient = new_gradient
        step = _quasi_newton_step(gradient, history)
    log.warning("A linear model had not converged after %d passes.", MAX_PASSES)
    return point


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion. It only proposes a search direction, so single precision is enough."""
    direction = -gradient.astype(np.float32)
    alphas = []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        direction *= curvature / _dot(gradient_delta, gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += (alphas.pop() - _dot(gradient_delta, direction) / curvature) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product. Unlike ``@``, this avoids BLAS threads, whose count would change the summation order."""
    return float(np.einsum("i,i", left, right))
