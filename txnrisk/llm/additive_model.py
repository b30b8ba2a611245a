"""A generalised additive model with pairwise interactions (GA2M) for binary classification.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions" (2013). Shallow
trees are boosted on one feature at a time in round-robin order, and each is added to that feature's lookup table. The
feature pairs that best explain the residuals are then fitted in the same way, with one table per pair.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np

# L2 regularisation added to a leaf's Hessian sum, which shrinks the values of leaves with few rows.
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for feature binning, interaction selection and boosting."""

    bins: int = 256
    pair_bins: int = 32
    pairs: int = 6
    cycles: int = 100
    depth: int = 2
    learning_rate: float = 0.1


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds, with one axis for each of its one or two features and bin edges in `cuts`."""

    features: Sequence[int]
    cuts: Sequence[np.ndarray]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: Sequence[int], edges_by_feature: Sequence[np.ndarray]
    ) -> "Term":
        """Create a term with an all-zero lookup table."""
        bin_edges = [edges_by_feature[feature] for feature in features]
        return cls(
            features, bin_edges, np.zeros([len(edges) + 1 for edges in bin_edges])
        )

    def cells(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, inputs[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds for class 1 are the intercept plus one table entry per term."""

    intercept: float
    terms: Sequence[Term]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of features."""
        margins = np.full(len(inputs), self.intercept)
        for term in self.terms:
            margins += term.table.take(term.cells(inputs))
        return sigmoid(margins)

    def to_json(self) -> str:
        """Serialize the model to JSON for reuse on other corpora."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        """Deserialize a model from the output of `to_json`."""
        data = json.loads(text)
        terms = [
            Term(t["features"], list(map(np.array, t["cuts"])), np.array(t["table"]))
            for t in data["terms"]
        ]
        return cls(data["intercept"], terms)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities, clipping to avoid overflow."""
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


def fit_additive_model(
    inputs: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model on finite features and 0/1 labels. With no training rows, the model always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), intercept)
    features = range(inputs.shape[1])
    main_edges, pair_edges = (
        [_compute_bin_edges(column, bins) for column in inputs.T]
        for bins in (params.bins, params.pair_bins)
    )

    def build_histogram(term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the log-loss residuals and Hessians per cell, stacked along the first axis."""
        probs = sigmoid(margins)
        sums = [
            np.bincount(cells, weights, term.table.size)
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *term.table.shape))

    def boost(
        terms: Sequence[Term], fit_tree: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        term_cells = [(term, term.cells(inputs)) for term in terms]
        for term, cells in term_cells * params.cycles:
            tree = params.learning_rate * fit_tree(build_histogram(term, cells))
            term.table[...] += tree
            margins[...] += tree.take(cells)

    main_effects = [Term.blank([feature], main_edges) for feature in features]
    boost(main_effects, lambda sums: _grow_tree(sums, params.depth))

    splittable_features = [feature for feature in features if len(pair_edges[feature])]
    candidates = [
        Term.blank(pair, pair_edges) for pair in combinations(splittable_features, 2)
    ]
    candidates.sort(
        key=lambda pair: -_gain(
            _compute_quadrant_sums(build_histogram(pair, pair.cells(inputs)))
        )
        .sum(axis=(0, 1))
        .max()
    )
    interactions = candidates[: params.pairs]
    boost(interactions, _grow_interaction_tree)
    return AdditiveModel(intercept, [*main_effects, *interactions])


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Compute roughly equal-frequency bin edges, midway between values. A very common value gets its own bin."""
    distinct, counts = np.unique(values, return_counts=True)
    bin_ids = (np.cumsum(counts) - counts / 2) * bins // max(1, len(values))
    split_indices = np.flatnonzero(np.diff(bin_ids))
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _LEAF_L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _grow_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Greedily fit a tree to one feature's histogram and return the leaf value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    left = sums.cumsum(axis=1)[:, :-1]
    gains = _gain(left) + _gain(total - left) - _gain(total)
    if depth == 0 or not (gains > 0).any():
        return np.full(sums.shape[1], _leaf_value(total))
    return np.concatenate(
        [
            _grow_tree(child, depth - 1)
            for child in np.split(sums, [gains.argmax() + 1], axis=1)
        ]
    )


def _compute_quadrant_sums(sums: np.ndarray) -> np.ndarray:
    """Sum the quadrants of every 2D histogram split, indexed by [statistic, row side, column side, row split, column split]."""
    prefix_sums = sums.cumsum(axis=1).cumsum(axis=2)
    top_left = prefix_sums[:, :-1, :-1]
    top = prefix_sums[:, :-1, -1:]
    left = prefix_sums[:, -1:, :-1]
    total = prefix_sums[:, -1:, -1:]
    return np.moveaxis(
        np.array(
            [
                [top_left, top - top_left],
                [left - top_left, total - top - left + top_left],
            ]
        ),
        2,
        0,
    )


def _grow_interaction_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return the leaf value for each cell."""
    quadrants = _compute_quadrant_sums(sums)
    gains = _gain(quadrants).sum(axis=(0, 1))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    side_indices = [
        (np.arange(size) > split).astype(int)
        for size, split in zip(sums.shape[1:], (row, column))
    ]
    return _leaf_value(quadrants[..., row, column])[np.ix_(*side_indices)]
