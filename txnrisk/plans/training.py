"""Train and tune the fraud model, and compare it with a challenger."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk.functions.features import is_labelled, numeric_label
from txnrisk.jobs.train import TrainingResult, train
from txnrisk.ledger.balancing import TRAINING_FRAUD_SHARE
from txnrisk.model.challenger import fit_and_compare_models
from txnrisk.model.scoring import score, score_with_pipeline
from txnrisk.model.store import save_mllib_model, save_model
from txnrisk.model.training import (
    DEFAULT_TRAINING_CONFIG,
    describe_fit,
    fit_logistic,
    fit_pipeline,
)
from txnrisk.model.validation import backtest_by_week, cross_validate
from txnrisk.reports.alerts import get_top_alerts
from txnrisk.runtime import run_concurrently, scratch_path
from txnrisk.sources.data_folder import DataFolder

log = logging.getLogger(__name__)


def _train(spark: SparkSession, data_dir: str) -> TrainingResult:
    training_path = DataFolder(spark, data_dir).path("training_transactions")
    return train(
        spark,
        training_path,
        scratch_path(spark, "model"),
        input_format="parquet",
        split_key=["row_id"],
    )


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training set, fit and save the model, and return each row's split and score from the saved model."""
    return _train(spark, data_dir).predictions.select(
        "row_id", "split", "label", "fraud_probability", "prediction"
    )


def holdout_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return the label, prediction and probability for ten holdout rows."""
    return _train(spark, data_dir).preview


def logistic_fit_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on the full training set and return its weights and objective value."""
    training_df = DataFolder(spark, data_dir).training
    return describe_fit(training_df, fit_logistic(training_df))


def mllib_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model in MLlib format, then reload it and score the ledger as an external application would."""
    data = DataFolder(spark, data_dir)
    path = save_mllib_model(
        spark, fit_pipeline(data.training), scratch_path(spark, "model")
    )
    return score_with_pipeline(data.ledger, PipelineModel.load(path)).select(
        "row_id", "prediction", "fraud_probability"
    )


def top_fraud_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training set, score the ledger, and return the top 20 alerts by fraud probability."""
    data = DataFolder(spark, data_dir)
    top_alerts = get_top_alerts(
        score(data.ledger, fit_logistic(data.training)), ["row_id"]
    )
    return top_alerts.select(
        "row_id", "position", "type", "amount", "isFraud", "fraud_probability"
    )


def class_weighted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on all labelled ledger rows, using class weights instead of undersampling. Return its scores."""
    labelled_df = DataFolder(spark, data_dir).ledger.filter(is_labelled())
    model = fit_logistic(
        labelled_df, replace(DEFAULT_TRAINING_CONFIG, fraud_share=TRAINING_FRAUD_SHARE)
    )
    save_model(spark, model, scratch_path(spark, "model"))
    return score(labelled_df, model).select(
        "row_id", numeric_label(), "fraud_probability", "prediction"
    )


def cross_validate_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regularization penalties by five-fold cross-validation, and save a model refitted with the best one."""
    cv_result = cross_validate(DataFolder(spark, data_dir).training, "row_id")
    save_model(spark, cv_result.best_model, scratch_path(spark, "model"))
    return cv_result.report


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week's log loss using a model fitted on all preceding weeks."""
    return backtest_by_week(DataFolder(spark, data_dir).training)


def tree_ensemble_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a random forest, and return its scores and the logistic model's on a 20% holdout set."""
    comparison = fit_and_compare_models(
        DataFolder(spark, data_dir).training, "row_id", held_out=col("row_id") % 5 == 0
    )
    save_challenger = partial(
        save_mllib_model,
        spark,
        comparison.challenger,
        scratch_path(spark, "challenger"),
    )
    _, model_metrics = run_concurrently(
        spark, [save_challenger, comparison.quality.collect]
    )
    for metrics in model_metrics:
        log.info(
            "%s model, held out: log loss %s, ROC area %s",
            metrics.model,
            metrics.log_loss,
            metrics.roc_auc,
        )
    return comparison.predictions
