"""A slow, simple reference solver for the training objective, used to validate fitted models."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Row

from txnrisk.schemas import MODEL_INPUTS


class ReferenceLogisticRegression:
    """Elastic-net logistic regression for `isFraud`, fitted by proximal gradient descent."""

    def __init__(
        self,
        rows: Sequence[Row],
        strength: float = 0.1,
        l1_share: float = 0.8,
        fraud_share: float | None = None,
    ) -> None:
        self.types = sorted({row.type for row in rows} - {None})
        labels = np.array([row.isFraud for row in rows])
        fraud_share = fraud_share or labels.mean()
        row_weights = np.where(
            labels, fraud_share / labels.sum(), (1 - fraud_share) / (1 - labels).sum()
        )

        features = self._inputs(rows)
        self._means = row_weights @ features
        self.deviations = np.sqrt(
            row_weights @ (features - self._means) ** 2 * len(rows) / (len(rows) - 1)
        )
        design = self._design(rows)
        penalty_mask = np.append(np.ones(features.shape[1]), 0)
        lasso = strength * l1_share * penalty_mask
        ridge = strength * (1 - l1_share) * penalty_mask

        self._weights = np.zeros(design.shape[1])
        step_size = (
            4 / np.linalg.eigvalsh(design.T @ (row_weights[:, None] * design))[-1]
        )
        for _ in range(3000):
            coefs = (
                self._weights
                - step_size
                * (row_weights * (_sigmoid(design @ self._weights) - labels))
                @ design
            )
            self._weights = (
                np.sign(coefs)
                * np.maximum(np.abs(coefs) - step_size * lasso, 0)
                / (1 + step_size * ridge)
            )
        self.objective = (
            row_weights @ self.losses(rows)
            + lasso @ np.abs(self._weights)
            + ridge @ self._weights**2 / 2
        )

    def probabilities(self, rows: Sequence[Row]) -> np.ndarray:
        return _sigmoid(self._design(rows) @ self._weights)

    def losses(self, rows: Sequence[Row]) -> np.ndarray:
        signs = np.array([1 - 2 * row.isFraud for row in rows])
        return np.logaddexp(0, signs * (self._design(rows) @ self._weights))

    def _inputs(self, rows: Sequence[Row]) -> np.ndarray:
        return np.array(
            [
                [
                    *(row[name] for name in MODEL_INPUTS),
                    row.newbalanceOrig + row.amount - row.oldbalanceOrg,
                    row.oldbalanceDest + row.amount - row.newbalanceDest,
                    *(row.type == label for label in self.types),
                ]
                for row in rows
            ]
        )

    def _design(self, rows: Sequence[Row]) -> np.ndarray:
        standardized = (self._inputs(rows) - self._means) / np.where(
            self.deviations > 1e-9, self.deviations, np.inf
        )
        return np.column_stack([standardized, np.ones(len(rows))])


def roc_auc(labels: Sequence[float], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of (fraud, legitimate) pairs ranked correctly, counting ties as half."""
    is_fraud = np.array(labels) == 1
    scores = np.array(scores)
    return float((np.sign(scores[is_fraud, None] - scores[~is_fraud]).mean() + 1) / 2)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
