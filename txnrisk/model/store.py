"""Model store backed by a folder table with one row per version. The highest `model_id` is the current model.

A save writes the new model alongside the old one before switching over, so readers never see a partial model.
"""

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc, unix_micros

from txnrisk.functions.constants import create_literal_df
from txnrisk.model.logistic import LogisticModel
from txnrisk.schemas import SAVED_MODEL_SCHEMA, STRING, schema_of, types_of
from txnrisk.sources import files
from txnrisk.sources.folder_table import FolderTable

# For a model in MLlib format, the row stores its subfolder instead of its weights.
_STORED = schema_of(**types_of(SAVED_MODEL_SCHEMA), mllib_folder=STRING)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def save_model(spark: SparkSession, model: LogisticModel, path: str) -> None:
    """Save the type encoding and weights together, overwriting all existing models at `path`."""
    files.claim_output_path(spark, path, "model")
    FolderTable(spark, path, _STORED).replace(_as_row(spark, model))


def save_mllib_model(spark: SparkSession, fitted: PipelineModel, path: str) -> str:
    """Like `save_model`, but in native MLlib format. Returns a subfolder path that any Spark application can load."""
    files.claim_output_path(spark, path, "model")
    folder = f"_mllib/{uuid.uuid4().hex}"
    fitted.save(f"{path}/{folder}")
    FolderTable(spark, path, _STORED).replace(
        create_literal_df(spark, [{"mllib_folder": folder}], _STORED)
    )
    return f"{path}/{folder}"


def add_model_version(spark: SparkSession, model: LogisticModel, path: str) -> None:
    """Append a model version. This writes a single new file, so it is safe for concurrent readers."""
    if (
        _is_mllib_folder(spark, path)
        or _read_latest_rows(spark, path, 1)[0].mllib_folder
    ):
        raise ValueError(f"{path} holds an MLlib model, which has no versions")
    FolderTable(spark, path, _STORED).append(_as_row(spark, model))


def load_model(spark: SparkSession, path: str) -> LogisticModel:
    """Load the current model at `path`, whether saved by this library or directly by an MLlib `PipelineModel`."""
    return load_model_versions(spark, path, newest=1)[0]


def load_model_versions(
    spark: SparkSession, path: str, newest: int | None = None
) -> list[LogisticModel]:
    """Load versions in ascending `model_id` order, ending with the current model.

    If `newest` is set, load only that many of the latest versions.
    """
    if _is_mllib_folder(spark, path):
        return [LogisticModel.from_mllib(PipelineModel.load(path))]
    return [
        _row_to_model(row, path)
        for row in reversed(_read_latest_rows(spark, path, newest))
    ]


def _is_mllib_folder(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/stages")


def _as_row(spark: SparkSession, model: LogisticModel) -> DataFrame:
    return create_literal_df(
        spark, [{**vars(model), "saved_at": model.saved_at.isoformat()}], _STORED
    )


def _read_latest_rows(spark: SparkSession, path: str, count: int | None) -> list[Row]:
    models = (
        FolderTable(spark, path, _STORED)
        .read()
        .filter("intercept IS NOT NULL OR mllib_folder IS NOT NULL")
    )
    ordered = models.withColumn("saved_at", unix_micros("saved_at")).orderBy(
        desc("model_id")
    )
    rows = ordered.collect() if count is None else ordered.take(count)
    if not rows:
        raise ValueError(f"there is no model at {path}")
    return rows


def _row_to_model(row: Row, path: str) -> LogisticModel:
    if row.mllib_folder:
        return LogisticModel.from_mllib(
            PipelineModel.load(f"{path}/{row.mllib_folder}")
        )
    saved_at = _EPOCH + timedelta(microseconds=row.saved_at)
    return LogisticModel(
        tuple(row.type_labels),
        tuple(row.coefficients),
        row.intercept,
        row.model_id,
        saved_at,
    )
