"""Fitted logistic regression weights, small enough to embed as literals in a query plan."""

import math
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import (
    OneHotEncoderModel,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)

from txnrisk.schemas import FEATURES

TYPE_PREFIX = "type="

# MLlib rejects empty labels, but an empty string is a valid type, so types are prefixed before indexing.
TYPE_TERM_SQL = f"SELECT *, concat('{TYPE_PREFIX}', type) AS type_term FROM __THIS__"


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression over the numeric `FEATURES` and one indicator per type in `type_labels`.

    `coefficients` holds the weights in that order, on the features' original scale.
    """

    type_labels: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    model_id: int = 1
    saved_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def __post_init__(self) -> None:
        if None in self.type_labels or len(set(self.type_labels)) != len(
            self.type_labels
        ):
            raise ValueError(f"model {self.model_id} has null or repeated type labels")
        if len(self.coefficients) != len(self.terms):
            raise ValueError(
                f"model {self.model_id} needs {len(self.terms)} weights, not {len(self.coefficients)}"
            )
        if not all(
            weight is not None and math.isfinite(weight)
            for weight in (*self.coefficients, self.intercept)
        ):
            raise ValueError(f"model {self.model_id} has weights that are not finite")

    @classmethod
    def from_mllib(cls, pipeline_model: PipelineModel) -> "LogisticModel":
        """Extract the weights from a fitted MLlib pipeline.

        Expects an optional `TYPE_TERM_SQL` stage, then an indexer, one-hot encoder, assembler and logistic regression.
        """
        stages, prefix = pipeline_model.stages, ""
        if (
            isinstance(stages[0], SQLTransformer)
            and stages[0].getStatement() == TYPE_TERM_SQL
        ):
            stages, prefix = stages[1:], TYPE_PREFIX
        expected_types = [
            StringIndexerModel,
            OneHotEncoderModel,
            VectorAssembler,
            LogisticRegressionModel,
        ]
        if [type(stage) for stage in stages] != expected_types:
            raise ValueError(
                f"expected the stages {[stage_type.__name__ for stage_type in expected_types]}"
            )
        indexer, encoder, assembler, regression = stages
        if assembler.getInputCols() != [*FEATURES, encoder.getOutputCol()]:
            raise ValueError(
                f"expected the features {FEATURES} followed by the encoded type"
            )

        labels = tuple(label.removeprefix(prefix) for label in indexer.labels)
        weights = regression.coefficients.toArray().tolist()
        # The encoder may have dropped the last category, which is equivalent to a zero weight.
        weights += [0.0] * (len(FEATURES) + len(labels) - len(weights))
        return cls(labels, tuple(weights), regression.intercept)

    @property
    def terms(self) -> tuple[str, ...]:
        """The name of each coefficient."""
        return (*FEATURES, *(TYPE_PREFIX + label for label in self.type_labels))

    @property
    def feature_weights(self) -> dict[str, float]:
        """The weight of each numeric feature."""
        return dict(zip(FEATURES, self.coefficients))

    @property
    def type_weights(self) -> dict[str, float]:
        """The weight of each known type. Unseen types have an implicit weight of zero."""
        return dict(zip(self.type_labels, self.coefficients[len(FEATURES) :]))
