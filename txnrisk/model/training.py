"""Fit the elastic-net logistic regression with MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, expr, when

from txnrisk.functions.constants import create_literal_df
from txnrisk.functions.features import (
    balance_errors,
    is_fraud,
    is_labelled,
    numeric_label,
)
from txnrisk.functions.figures import row_count
from txnrisk.model.encoding import count_types, encode_type_index, type_indexing_stages
from txnrisk.model.logistic import LogisticModel
from txnrisk.model.scoring import score
from txnrisk.schemas import DOUBLE, FEATURES, LABEL_COLUMN, STRING, schema_of

_WEIGHTS_REPORT_SCHEMA = schema_of(
    term=STRING, weight=DOUBLE, feature_stddev=DOUBLE, objective=DOUBLE
)


@dataclass(frozen=True)
class Recipe:
    """Hyperparameters for minimising mean log loss plus `penalty`. MLlib fits run for at most `max_iterations`.

    If `fraud_share` is set, rows are weighted so that fraud accounts for that fraction of the total weight.
    """

    strength: float = 0.1
    l1_share: float = 0.8
    max_iterations: int = 20
    fraud_share: float | None = None

    def penalty(self, standardized_weights: Sequence[float]) -> float:
        """Compute the elastic-net penalty for weights already multiplied by their features' standard deviations."""
        lasso = sum(abs(weight) for weight in standardized_weights)
        ridge = sum(weight * weight for weight in standardized_weights) / 2
        return self.strength * (self.l1_share * lasso + (1 - self.l1_share) * ridge)


DEFAULT_TRAINING_CONFIG = Recipe()


@dataclass(frozen=True)
class LabelCounts:
    """Total and fraud row counts for a labelled dataset."""

    rows: int = 0
    frauds: int = 0

    @classmethod
    def of(cls, labelled: DataFrame) -> "LabelCounts":
        """Count total and fraud rows. Every input row must be labelled 0 or 1."""
        return cls(*labelled.agg(row_count(), count_if(is_fraud())).first())

    def __add__(self, other: "LabelCounts") -> "LabelCounts":
        return LabelCounts(self.rows + other.rows, self.frauds + other.frauds)

    @property
    def has_both_labels(self) -> bool:
        """Whether both classes are present, as required to fit a model."""
        return 0 < self.frauds < self.rows

    def require_both_labels(self) -> None:
        """Raise `ValueError` unless both classes are present."""
        if not self.has_both_labels:
            raise ValueError(
                f"training needs both labels, but {self.frauds} of {self.rows} usable rows are frauds"
            )

    def class_weights(self, fraud_share: float | None) -> tuple[float, float]:
        """Return the weights for labels 0 and 1, normalised to a mean row weight of 1.

        If `fraud_share` is set, fraud accounts for that fraction of the total weight.
        """
        if fraud_share is None:
            return 1.0, 1.0
        return (1 - fraud_share) * self.rows / (
            self.rows - self.frauds
        ), fraud_share * self.rows / self.frauds

    def row_weight(self, fraud_share: float | None) -> Column:
        """Return a column with each row's class weight."""
        legitimate_weight, fraud_weight = self.class_weights(fraud_share)
        return when(is_fraud(), fraud_weight).otherwise(legitimate_weight)


def log_loss() -> Column:
    """Return the log loss (natural log) of a scored, labelled row, computed from the margin to avoid overflow."""
    return expr(
        f"greatest(if({LABEL_COLUMN} = 1, -margin, margin), 0) + log1p(exp(-abs(margin)))"
    )


def fit_pipeline(
    payments: DataFrame, recipe: Recipe = DEFAULT_TRAINING_CONFIG
) -> PipelineModel:
    """Fit the type encoding and weights on the labelled, scorable rows. Both classes must be present."""
    labelled = payments.filter(is_labelled())
    type_counts = count_types(labelled, count_if(is_fraud()).alias("frauds"))
    label_counts = sum(
        (LabelCounts(row.transactions, row.frauds) for row in type_counts),
        LabelCounts(),
    )
    label_counts.require_both_labels()

    stages = [
        *type_indexing_stages(
            [row.type for row in type_counts if row.type is not None]
        ),
        OneHotEncoder(inputCol="type_index", outputCol="type_indicators"),
        VectorAssembler(inputCols=[*FEATURES, "type_indicators"], outputCol="features"),
        LogisticRegression(
            regParam=recipe.strength,
            elasticNetParam=recipe.l1_share,
            maxIter=recipe.max_iterations,
            weightCol="weight",
        ),
    ]
    derived = {
        **balance_errors(),
        "label": numeric_label(),
        "weight": label_counts.row_weight(recipe.fraud_share),
    }
    return Pipeline(stages=stages).fit(
        labelled.withColumns(derived).select("type", *FEATURES, "label", "weight")
    )


def fit_logistic(
    payments: DataFrame, recipe: Recipe = DEFAULT_TRAINING_CONFIG
) -> LogisticModel:
    """Run `fit_pipeline` and extract the weights used for scoring."""
    return LogisticModel.from_mllib(fit_pipeline(payments, recipe))


def describe_fit(
    payments: DataFrame, model: LogisticModel, recipe: Recipe = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Summarise an unweighted fit with one row per term: weight, feature standard deviation and final objective."""
    scored = score(payments.filter(is_labelled()), model)
    n_rows, mean_loss, *stddevs = scored.agg(
        row_count(), avg(log_loss()), *map(F.stddev, FEATURES)
    ).first()
    type_counts = dict(
        scored.groupBy(encode_type_index(model.type_labels)).count().collect()
    )
    for index in range(len(model.type_labels)):
        type_count = type_counts.get(index, 0)
        stddevs.append(
            math.sqrt(type_count * (n_rows - type_count) / (n_rows * (n_rows - 1)))
        )

    objective = mean_loss + recipe.penalty(
        [w * stddev for w, stddev in zip(model.coefficients, stddevs)]
    )
    terms = [
        *zip(model.terms, model.coefficients, stddevs),
        ("intercept", model.intercept, None),
    ]
    report = [
        dict(zip(_WEIGHTS_REPORT_SCHEMA.names, (*term, objective))) for term in terms
    ]
    return create_literal_df(payments.sparkSession, report, _WEIGHTS_REPORT_SCHEMA)
