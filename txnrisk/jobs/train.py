"""Job 2: make a train/test split, fit and save the model, and preview predictions on the test set."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.features import is_labelled, numeric_label
from txnrisk.functions.identifiers import seeded_hash
from txnrisk.model import store
from txnrisk.model.logistic import LogisticModel
from txnrisk.model.scoring import score
from txnrisk.model.training import DEFAULT_TRAINING_CONFIG, Recipe, fit_pipeline
from txnrisk.operators.ranking import top_n
from txnrisk.operators.sampling import DEFAULT_SEED, split_train_test
from txnrisk.runtime import materialize
from txnrisk.schemas import PAYMENT_KEY
from txnrisk.sources import files
from txnrisk.sources.tables import read_payments

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10

# Save the model as the only row of a model table, as a new version in that table, or as an MLlib folder.
SAVE_FORMATS = ("table", "version", "mllib")


@dataclass(frozen=True)
class TrainingResult:
    """The saved model, all valid rows with `split`, `label` and scores, and a sample of held-out predictions."""

    model: LogisticModel
    predictions: DataFrame
    preview: DataFrame


def train(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    *,
    input_format: str = "csv",
    split_key: Sequence[str] = PAYMENT_KEY,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
    seed: int = DEFAULT_SEED,
    save_as: str = "table",
) -> TrainingResult:
    """Fit on 80% of the training set at `input_path`, and save the result as the current model at `model_path`.

    Rows are split by a hash of `split_key`. Type encoding and weights are learned from the 'train' rows only.
    Any existing model is overwritten unless `save_as` is 'version'.
    """
    if save_as not in SAVE_FORMATS:
        raise ValueError(f"a model is saved as one of {SAVE_FORMATS}, not {save_as!r}")
    files.require_disjoint_paths(spark, input_path, model_path)
    payments = read_payments(spark, input_path, input_format)
    if input_format == "csv":
        # Materialize because fitting scans the rows several times and CSV parsing dominates the cost.
        payments = materialize(payments, "training")
    payments = split_train_test(payments.filter(is_labelled()), split_key, seed=seed)
    _save_model(
        spark,
        fit_pipeline(payments.filter("split = 'train'"), recipe),
        model_path,
        save_as,
    )

    model = store.load_model(spark, model_path)
    predictions = score(payments.withColumn("label", numeric_label()), model)
    # Training sets are often ordered by class, so sample the preview by hash instead of taking the first rows.
    preview = top_n(
        predictions.filter("split = 'test'"),
        [seeded_hash(split_key, seed, "preview")],
        PREVIEW_ROWS,
    )
    preview = preview.select("label", "prediction", "fraud_probability")
    for row in preview.collect():
        log.info("held out: label %.0f, prediction %.0f, probability %.4f", *row)
    return TrainingResult(model, predictions, preview)


def _save_model(
    spark: SparkSession, pipeline_model: PipelineModel, path: str, save_as: str
) -> None:
    model = LogisticModel.from_mllib(pipeline_model)
    if save_as == "mllib":
        log.info(
            "MLlib can load the model from %s",
            store.save_mllib_model(spark, pipeline_model, path),
        )
    elif save_as == "version" and files.exists(spark, path):
        store.add_model_version(
            spark,
            replace(model, model_id=store.load_model(spark, path).model_id + 1),
            path,
        )
    else:
        store.save_model(spark, model, path)
