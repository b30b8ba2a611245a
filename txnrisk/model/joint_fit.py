"""Fit multiple logistic models on overlapping subsets of one table, sharing every scan.

MLlib fits one model at a time, in dozens of passes each, so cross-validation would read the rows a thousand
times. Here one Spark job aggregates the loss, gradient and Hessian of all models at once, and each model then takes
a proximal Newton step (Lee, Sun and Saunders, 2014). All models converge within about eight scans, to the
same minimum as `training.fit_logistic`.

Each row has one type, so the Hessian's type block is diagonal. Memory and time are linear in the number of types.
"""

from collections import defaultdict
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from txnrisk.functions.features import balance_errors, is_fraud
from txnrisk.functions.figures import row_count
from txnrisk.model.encoding import encode_type_index, fit_type_labels
from txnrisk.model.logistic import LogisticModel
from txnrisk.model.training import LabelCounts, Recipe
from txnrisk.runtime import cached, distribute_package
from txnrisk.schemas import FEATURES, LABEL_COLUMN

# Maximum number of models that share a scan. Larger sets are fitted in batches.
FITS_PER_SCAN = 64

# Convergence tolerance on the largest change in a standardized weight. The remaining error is about its square.
_STEP_TOLERANCE = 2e-3

# A fit that has not converged after this many scans has no minimum, e.g. separable classes without regularization.
_MAX_SCANS = 100

# Iterations for solving each Newton step (which reads no data) and for estimating the Hessian's largest eigenvalue.
_INNER_ITERATIONS, _POWER_ITERATIONS = 500, 30

# Tasks process this many rows at a time, which keeps the intermediate matrices in the CPU cache.
_CHUNK_ROWS = 512

# Weight vector layout: the feature weights and intercept, which all rows share, followed by one weight per type.
_INTERCEPT_INDEX = len(FEATURES)
_NUM_SHARED_WEIGHTS = len(FEATURES) + 1
_ALL_TYPES = -1


@dataclass(frozen=True)
class Fit:
    """A model to fit with the config `recipe` on rows whose `part` is in `parts`. A good warm `start` saves scans."""

    recipe: Recipe
    parts: Container[int]
    start: LogisticModel | None = None

    def size(self, counts: Mapping[int, LabelCounts]) -> LabelCounts:
        """Return the label counts of this fit's training set, given the counts for every part."""
        return sum(
            (part_counts for part, part_counts in counts.items() if part in self.parts),
            LabelCounts(),
        )


def count_labels_by_part(labelled: DataFrame) -> dict[int, LabelCounts]:
    """Count the rows and frauds for each value of the `part` column, in ascending order of `part`."""
    part_counts = labelled.groupBy("part").agg(row_count(), count_if(is_fraud()))
    return {
        part: LabelCounts(*counts) for part, *counts in sorted(part_counts.collect())
    }


def fit_jointly(
    labelled: DataFrame, counts: Mapping[int, LabelCounts], specs: Sequence[Fit]
) -> list[LogisticModel]:
    """Fit one model per spec to convergence. `counts` must cover every `part` value, and each fit needs both classes.

    All models share one type vocabulary. A type absent from a fit's rows gets zero weight, as if it were unknown.
    """
    if not specs:
        return []
    for spec in specs:
        spec.size(counts).require_both_labels()
    distribute_package(labelled.sparkSession)
    labels = fit_type_labels(labelled)
    fitted_weights = []
    with cached(
        labelled.withColumns(balance_errors()).select(
            encode_type_index(labels), "part", LABEL_COLUMN, *FEATURES
        )
    ) as rows:
        for offset in range(0, len(specs), FITS_PER_SCAN):
            batch = specs[offset : offset + FITS_PER_SCAN]
            initial_weights = np.array(
                [_to_weight_vector(spec.start, labels) for spec in batch]
            )
            fitted_weights += _minimize(
                _LogLossObjective(rows, counts, batch),
                [spec.recipe for spec in batch],
                initial_weights,
            ).tolist()
    return [
        LogisticModel(
            labels,
            (*w[:_INTERCEPT_INDEX], *w[_NUM_SHARED_WEIGHTS:]),
            w[_INTERCEPT_INDEX],
        )
        for w in fitted_weights
    ]


def _to_weight_vector(
    model: LogisticModel | None, labels: Sequence[str]
) -> list[float]:
    if model is None:
        return [0.0] * (_NUM_SHARED_WEIGHTS + len(labels))
    type_weights = model.type_weights
    return [
        *model.feature_weights.values(),
        model.intercept,
        *(type_weights.get(label, 0.0) for label in labels),
    ]


@dataclass(frozen=True)
class _LossEvaluation:
    """The loss, gradient and Hessian of every fit. The Hessian is stored as a shared-weight block and a row per type."""

    loss: np.ndarray
    gradient: np.ndarray
    shared_block: np.ndarray
    type_rows: np.ndarray

    @property
    def diagonal(self) -> np.ndarray:
        """The Hessian's diagonal. An indicator equals its square, so a type's entry equals its intercept cross term."""
        return np.hstack(
            [
                np.diagonal(self.shared_block, axis1=1, axis2=2),
                self.type_rows[..., _INTERCEPT_INDEX],
            ]
        )

    def hessian_times(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the Hessian-vector product for each fit."""
        shared = vectors[:, :_NUM_SHARED_WEIGHTS]
        types = vectors[:, _NUM_SHARED_WEIGHTS:]
        shared_product = np.matvec(self.shared_block, shared) + np.vecmat(
            types, self.type_rows
        )
        return np.hstack(
            [
                shared_product,
                np.matvec(self.type_rows, shared)
                + self.type_rows[..., _INTERCEPT_INDEX] * types,
            ]
        )


class _LogLossObjective:
    """The mean log loss of every fit. Weights are a matrix with one row per fit."""

    def __init__(
        self, rows: DataFrame, counts: Mapping[int, LabelCounts], specs: Sequence[Fit]
    ) -> None:
        sizes = [spec.size(counts) for spec in specs]
        self.sizes = np.array([size.rows for size in sizes])
        self._rows, self._parts = rows, sorted(counts)

        # Normalized sample weights, indexed by part, label and fit.
        self._shares = np.zeros((len(counts), 2, len(specs)))
        for index, (spec, size) in enumerate(zip(specs, sizes)):
            part_mask = [part in spec.parts for part in self._parts]
            self._shares[part_mask, :, index] = np.divide(
                size.class_weights(spec.recipe.fraud_share), size.rows
            )

    def measure(self, weights: np.ndarray) -> _LossEvaluation:
        """Evaluate the loss, gradient and Hessian at `weights` in a single scan."""
        aggregate_partition = partial(
            _compute_partial_sums,
            weights=weights,
            parts=np.array(self._parts),
            shares=self._shares,
        )
        by_type = self._rows.mapInArrow(
            aggregate_partition, "type_index bigint, sums array<double>"
        ).groupBy("type_index")
        totals = by_type.agg(Summarizer.sum(array_to_vector(col("sums")))).collect()
        sums = {
            type_index: total.toArray().reshape(len(weights), -1)
            for type_index, total in totals
        }

        loss, gradient, shared_block = np.split(
            sums.pop(_ALL_TYPES), [1, 1 + _NUM_SHARED_WEIGHTS], axis=1
        )
        type_derivatives = np.zeros(
            (
                len(weights),
                weights.shape[1] - _NUM_SHARED_WEIGHTS,
                1 + _NUM_SHARED_WEIGHTS,
            )
        )
        for type_index, type_sums in sums.items():
            type_derivatives[:, type_index] = type_sums
        gradient = np.hstack([gradient, type_derivatives[..., 0]])
        return _LossEvaluation(
            loss[:, 0],
            gradient,
            shared_block.reshape(-1, _NUM_SHARED_WEIGHTS, _NUM_SHARED_WEIGHTS),
            type_derivatives[..., 1:].copy(),
        )


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
    weights: np.ndarray,
    parts: np.ndarray,
    shares: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sums, concatenated across fits: one row for the shared weights and a shorter one per type."""
    totals = defaultdict(float)
    for batch in batches:
        types, part, label, *features = (column.to_numpy() for column in batch.columns)
        design_matrix = np.column_stack([*features, np.ones(len(label))])
        order = np.argsort(types, kind="stable")
        split_points = np.union1d(
            np.flatnonzero(np.diff(types[order])) + 1,
            np.arange(_CHUNK_ROWS, len(order), _CHUNK_ROWS),
        )
        for indices in np.split(order, split_points):
            x = design_matrix[indices]
            y = label[indices, None]
            sample_weight = shares[
                np.searchsorted(parts, part[indices]), label[indices]
            ]
            type_index = int(types[indices[0]])
            is_known = _NUM_SHARED_WEIGHTS + type_index < weights.shape[1]
            margin = x @ weights[:, :_NUM_SHARED_WEIGHTS].T + (
                weights[:, _NUM_SHARED_WEIGHTS + type_index] if is_known else 0
            )
            softplus = np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin)))
            probability = np.exp(margin - softplus)

            loss = (sample_weight * (softplus - y * margin)).sum(axis=0)
            gradient = (sample_weight * (probability - y)).T @ x
            hessian = (sample_weight * probability * (1 - probability)).T @ (
                x[:, :, None] * x[:, None, :]
            ).reshape(len(x), -1)
            totals[_ALL_TYPES] += np.column_stack([loss, gradient, hessian]).ravel()
            if is_known:
                totals[type_index] += np.column_stack(
                    [gradient[:, _INTERCEPT_INDEX], hessian[:, -_NUM_SHARED_WEIGHTS:]]
                ).ravel()
    if totals:
        yield pa.record_batch(
            {"type_index": list(totals), "sums": list(totals.values())}
        )


class _Standardization:
    """The linear map from weights on standardized (zero-mean, unit-variance) features to the original scale."""

    def __init__(
        self, evaluation_at_zero: _LossEvaluation, row_counts: np.ndarray
    ) -> None:
        # With zero weights all probabilities are 1/2, so the Hessian is a quarter of the second moments.
        means = 4 * np.hstack(
            [
                evaluation_at_zero.shared_block[:, _INTERCEPT_INDEX],
                evaluation_at_zero.type_rows[..., _INTERCEPT_INDEX],
            ]
        )
        second_moments = 4 * evaluation_at_zero.diagonal
        variances = (second_moments - means**2) * (row_counts / (row_counts - 1))[
            :, None
        ]
        has_variance = variances > 1e-12 * second_moments
        self._scales = np.where(
            has_variance, 1 / np.sqrt(np.where(has_variance, variances, 1)), 0
        )
        self._means = np.where(has_variance, means, 0)
        self._scales[:, _INTERCEPT_INDEX], self._means[:, _INTERCEPT_INDEX] = 1, 0

    def original(self, standardized: np.ndarray) -> np.ndarray:
        """Convert standardized weights to the original scale."""
        weights = standardized * self._scales
        weights[:, _INTERCEPT_INDEX] -= np.vecdot(weights, self._means)
        return weights

    def standardized(self, weights: np.ndarray) -> np.ndarray:
        """Convert weights to the standardized scale (the inverse of `original`). Constant features get zero weight."""
        standardized = weights / np.where(self._scales > 0, self._scales, np.inf)
        standardized[:, _INTERCEPT_INDEX] += np.vecdot(weights, self._means)
        return standardized

    def slope(self, gradient: np.ndarray) -> np.ndarray:
        """Convert a gradient with respect to the original weights to one with respect to the standardized weights."""
        return (gradient - self._means * gradient[:, [_INTERCEPT_INDEX]]) * self._scales


def _minimize(
    objective: _LogLossObjective, configs: Sequence[Recipe], initial_weights: np.ndarray
) -> np.ndarray:
    """Return the optimal weights on the original feature scale. The optimization runs on standardized weights."""
    is_penalized = np.arange(initial_weights.shape[1]) != _INTERCEPT_INDEX
    l1_penalty = np.outer(
        [config.strength * config.l1_share for config in configs], is_penalized
    )
    l2_penalty = np.outer(
        [config.strength * (1 - config.l1_share) for config in configs], is_penalized
    )

    best_weights = np.zeros(initial_weights.shape)
    evaluation = objective.measure(best_weights)
    scaling = _Standardization(evaluation, objective.sizes)
    best_loss = evaluation.loss
    # If a candidate increases the loss, backtrack: initially to a step from zero, later to half of the rejected step.
    fallback = _newton_step(best_weights, evaluation, scaling, l1_penalty, l2_penalty)
    candidate = np.where(
        initial_weights.any(axis=1, keepdims=True),
        scaling.standardized(initial_weights),
        fallback,
    )
    for _ in range(_MAX_SCANS):
        evaluation = objective.measure(scaling.original(candidate))
        penalized_loss = evaluation.loss + (
            l1_penalty * np.abs(candidate) + l2_penalty * candidate**2 / 2
        ).sum(axis=1)
        improved = (penalized_loss <= best_loss)[:, None]
        best_weights = np.where(improved, candidate, best_weights)
        best_loss = np.minimum(penalized_loss, best_loss)

        candidate = np.where(
            improved,
            _newton_step(candidate, evaluation, scaling, l1_penalty, l2_penalty),
            fallback,
        )
        fallback = (candidate + best_weights) / 2
        if np.abs(candidate - best_weights).max() < _STEP_TOLERANCE:
            return scaling.original(candidate)
    raise ArithmeticError(
        f"the weights still move after {_MAX_SCANS} scans; a stronger penalty would settle them"
    )


def _newton_step(
    start: np.ndarray,
    evaluation: _LossEvaluation,
    scaling: _Standardization,
    l1_penalty: np.ndarray,
    l2_penalty: np.ndarray,
) -> np.ndarray:
    """Minimize the penalized quadratic approximation of the loss at `start` by accelerated soft thresholding (FISTA)."""

    def apply_hessian(vectors: np.ndarray) -> np.ndarray:
        return scaling.slope(evaluation.hessian_times(scaling.original(vectors)))

    gradient = scaling.slope(evaluation.gradient)
    step_size = 0.9 / _max_eigenvalues(apply_hessian, start.shape)
    current = lookahead = start
    for iteration in range(_INNER_ITERATIONS):
        updated = lookahead - step_size * (gradient + apply_hessian(lookahead - start))
        proximal = (
            np.sign(updated)
            * np.maximum(np.abs(updated) - step_size * l1_penalty, 0)
            / (1 + step_size * l2_penalty)
        )
        current, lookahead = proximal, proximal + iteration / (iteration + 3) * (
            proximal - current
        )
    return current


def _max_eigenvalues(
    matvec: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    vectors = np.random.default_rng(0).normal(size=shape)
    for _ in range(_POWER_ITERATIONS):
        norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        vectors = matvec(vectors / norms)
    return norms
