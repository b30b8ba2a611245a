"""Batch and streaming scoring with native column expressions, without joins or Python workers."""

import math
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, when
from pyspark.sql.types import ArrayType

from txnrisk.functions.constants import constant, lookup_index
from txnrisk.functions.features import balance_errors, is_scorable
from txnrisk.model.logistic import LogisticModel
from txnrisk.schemas import BIGINT, DOUBLE, EVENT_SCHEMA, FEATURES, schema_of
from txnrisk.sources.events import decode_events

# A payment is predicted to be fraud if its probability exceeds this. Exactly 0.5 is not fraud.
DECISION_THRESHOLD = 0.5

_WEIGHTS_SCHEMA = schema_of(
    model_id=BIGINT,
    intercept=DOUBLE,
    of_feature=schema_of(**dict.fromkeys(FEATURES, DOUBLE)),
    of_type=ArrayType(DOUBLE),
)

# Each feature's contribution to the log odds. `_weights` holds the model and `_type_place` indexes its type weights.
_CONTRIBUTION_EXPRS = {
    **{feature: f"{feature} * _weights.of_feature.{feature}" for feature in FEATURES},
    "type": "coalesce(get(_weights.of_type, _type_place), 0D)",
}
CONTRIBUTION_FEATURES = tuple(_CONTRIBUTION_EXPRS)
_TEMP_COLUMNS = ("_weights", "_type_place")


def score(payments: DataFrame, model: LogisticModel) -> DataFrame:
    """Add the balance errors, `model_id`, `margin` (the log odds), `fraud_probability` and `prediction`.

    The last three are null for a row that is not scorable.
    """
    return score_with_selected_model(payments, [model], lit(0))


def score_with_all_models(
    payments: DataFrame, models: Sequence[LogisticModel]
) -> DataFrame:
    """Score with every model in a single scan, returning one row per payment and model. See `score`."""
    return _apply_weights(payments, models, explode).drop(*_TEMP_COLUMNS)


def score_with_selected_model(
    payments: DataFrame, models: Sequence[LogisticModel], model_index: Column
) -> DataFrame:
    """Score each row with the model at `model_index`. A null index gives null scores. See `score`."""
    return _apply_weights(
        payments, models, lambda weights: get(weights, model_index)
    ).drop(*_TEMP_COLUMNS)


def score_as_of(events: DataFrame, models: Sequence[LogisticModel]) -> DataFrame:
    """Score each event with the latest model saved at or before its `timestamp`, breaking ties by highest id."""
    versions = sorted(models, key=lambda model: (model.saved_at, model.model_id))
    valid_from = [math.ceil(model.saved_at.timestamp()) for model in versions]

    def build_bisect_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high + 1) // 2
        return f"if(timestamp >= {valid_from[mid]}, {build_bisect_sql(mid, high)}, {build_bisect_sql(low, mid - 1)})"

    return score_with_selected_model(
        events,
        versions,
        F.expr(f"nullif({build_bisect_sql(-1, len(versions) - 1)}, -1)"),
    )


def score_with_pipeline(
    payments: DataFrame, pipeline_model: PipelineModel
) -> DataFrame:
    """Return scorable rows with `prediction` and `fraud_probability` from any MLlib classifier over the features."""
    predictions = pipeline_model.transform(
        payments.filter(is_scorable()).withColumns(balance_errors())
    )
    fraud_probability = vector_to_array(col("probability"))[1]
    return predictions.select(
        *payments.columns, "prediction", fraud_probability.alias("fraud_probability")
    )


def decode_scorable_events(
    messages: DataFrame, fields: Sequence[str] = tuple(EVENT_SCHEMA.names)
) -> DataFrame:
    """Decode the messages and keep only scorable events."""
    return decode_events(messages, fields).filter(is_scorable())


def with_contributions(payments: DataFrame, model: LogisticModel) -> DataFrame:
    """Score payments and add a `contributions` struct with the log-odds term for each of `CONTRIBUTION_FEATURES`."""
    fields_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in _CONTRIBUTION_EXPRS.items()
    )
    scored = _apply_weights(payments, [model], lambda weights: weights[0])
    return scored.withColumn("contributions", F.expr(f"struct({fields_sql})")).drop(
        *_TEMP_COLUMNS
    )


def _weights_literal(models: Sequence[LogisticModel], labels: Sequence[str]) -> Column:
    weights = [
        {
            "model_id": model.model_id,
            "intercept": model.intercept,
            "of_feature": model.feature_weights,
            "of_type": list(map(model.type_weights.get, labels)),
        }
        for model in models
    ]
    return constant(weights, ArrayType(_WEIGHTS_SCHEMA))


def _apply_weights(
    payments: DataFrame,
    models: Sequence[LogisticModel],
    selector: Callable[[Column], Column],
) -> DataFrame:
    """Score payments with the weights that `selector` picks from the array of all model weights."""
    labels = sorted({label for model in models for label in model.type_labels})
    margin = when(
        is_scorable(),
        F.expr(" + ".join(["_weights.intercept", *_CONTRIBUTION_EXPRS.values()])),
    )
    return (
        payments.withColumns(
            {
                **balance_errors(),
                "_type_place": lookup_index(labels, "string", col("type")),
            }
        )
        .withColumn("_weights", selector(_weights_literal(models, labels)))
        .withColumns({"model_id": F.expr("_weights.model_id"), "margin": margin})
        .withColumn("fraud_probability", F.expr("1 / (1 + exp(-margin))"))
        .withColumn(
            "prediction",
            F.expr(f"double(nanvl(fraud_probability, 0) > {DECISION_THRESHOLD}D)"),
        )
    )
