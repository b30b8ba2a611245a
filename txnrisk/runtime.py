"""Spark session helpers: scratch space on shared storage, and reuse of intermediate results."""

import io
import re
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources import files

Result = TypeVar("Result")

_PROCESS_DIR_NAME = f"txnrisk-{uuid.uuid4().hex}"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnrisk-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under `spark.checkpoint.dir`. What is written there lasts until the application ends."""
    scratch_dir = f"{_get_checkpoint_dir(spark)}/{_PROCESS_DIR_NAME}"
    files.create_temporary_folder(spark, scratch_dir)
    return f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without having it installed."""
    package_dir = Path(__file__).parent
    zip_name = f"{_PROCESS_DIR_NAME}.zip"
    if not package_dir.is_dir() or any(
        path.endswith(zip_name) for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{scratch_path(spark, 'library')}/{zip_name}"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def write_and_read(
    df: DataFrame, path: str, output_kind: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` as Parquet and read it back. Fully overwrites existing output of the same kind at `path`."""
    with files.replacing(df.sparkSession, path, output_kind):
        df.write.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite", partitionBy=partition_by
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch table and read it back. The result has truncated lineage and survives executor loss."""
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the `with` block. Lost partitions are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_conf_with_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session config entries whose keys start with `prefix`, with the prefix stripped."""
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group, and return their results."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
