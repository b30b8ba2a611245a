"""A random forest challenger trained on the logistic model's features, to measure the gain from a non-linear model."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, greatest, least, lit, log, when

from txnrisk.functions.features import (
    balance_errors,
    is_fraud,
    is_labelled,
    numeric_label,
)
from txnrisk.model.encoding import fit_type_labels, type_indexing_stages
from txnrisk.model.evaluation import compute_ranking_metrics
from txnrisk.model.scoring import score, score_with_pipeline
from txnrisk.model.training import fit_logistic
from txnrisk.operators.sampling import DEFAULT_SEED
from txnrisk.runtime import run_concurrently, materialize
from txnrisk.schemas import FEATURES, LABEL_COLUMN

# Clip probabilities: when all trees agree they give exactly 0 or 1, and one such error makes the log loss infinite.
_PROBABILITY_EPSILON = 1e-4


@dataclass(frozen=True)
class ModelComparison:
    """The fitted random forest, with both models' predicted probabilities and metrics on the holdout set."""

    challenger: PipelineModel
    predictions: DataFrame
    quality: DataFrame


def fit_forest(
    labelled: DataFrame, trees: int = 30, depth: int = 7, seed: int = DEFAULT_SEED
) -> PipelineModel:
    """Fit the type encoding and random forest as one pipeline. All trees are trained together, one scan per level."""
    type_labels = fit_type_labels(labelled)
    stages = [
        *type_indexing_stages(type_labels),
        VectorAssembler(inputCols=[*FEATURES, "type_index"], outputCol="features"),
        RandomForestClassifier(
            numTrees=trees,
            maxDepth=depth,
            maxBins=max(64, len(type_labels) + 1),
            minInstancesPerNode=5,
            seed=seed,
        ),
    ]
    training = labelled.withColumns(balance_errors()).select(
        "type", *FEATURES, numeric_label()
    )
    return Pipeline(stages=stages).fit(training)


def score_with_forest(payments: DataFrame, forest: PipelineModel) -> DataFrame:
    """Return the scorable rows with `challenger_probability` added."""
    probability = greatest(
        least("fraud_probability", lit(1 - _PROBABILITY_EPSILON)),
        lit(_PROBABILITY_EPSILON),
    )
    return score_with_pipeline(payments, forest).select(
        *payments.columns, probability.alias("challenger_probability")
    )


def fit_and_compare_models(
    payments: DataFrame, id_column: str, held_out: Column
) -> ModelComparison:
    """Fit the forest and logistic model on labelled rows that are not `held_out`, and compare them on the holdout."""
    labelled = payments.filter(is_labelled())
    training = labelled.filter(~held_out)
    fit_tasks = [partial(fit_logistic, training), partial(fit_forest, training)]
    logistic, forest = run_concurrently(payments.sparkSession, fit_tasks)

    scored = score(score_with_forest(labelled.filter(held_out), forest), logistic)
    scored = materialize(
        scored.selectExpr(
            id_column,
            LABEL_COLUMN,
            "challenger_probability",
            "fraud_probability AS logistic_probability",
        ),
        "contest",
    )
    predictions = scored.select(
        id_column, numeric_label(), "challenger_probability", "logistic_probability"
    )
    return ModelComparison(forest, predictions, _evaluate_models(scored))


def _evaluate_models(scored: DataFrame) -> DataFrame:
    probability_map_sql = (
        "map('challenger', challenger_probability, 'logistic', logistic_probability)"
    )
    unpivoted = scored.selectExpr(
        LABEL_COLUMN, f"explode({probability_map_sql}) AS (model, probability)"
    )
    likelihood = when(is_fraud(), col("probability")).otherwise(1 - col("probability"))
    log_losses = unpivoted.groupBy("model").agg(
        avg(-log(greatest(likelihood, lit(1e-15)))).alias("log_loss")
    )
    return compute_ranking_metrics(unpivoted, "model", "probability").join(
        log_losses, "model"
    )
