"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from txnrisk.functions.constants import create_literal_df

# Name prefix of the empty marker file that records which kind of output a folder contains.
_KIND_MARKER = "_holds-"

# Per-core micro-batch size limit, so a crash while processing a backlog causes little reprocessing.
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """List the names in a folder that match a glob pattern. Return an empty list if the folder does not exist."""
    file_system, glob_path = _resolve_hadoop_path(spark, f"{path}/{pattern}")
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(glob_path) or []
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fail if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file. Return empty bytes if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return b""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def strip_scheme_and_host(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path without the URI scheme or host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def get_file_sizes(spark: SparkSession, *paths: str) -> dict[str, int]:
    """Return the size in bytes of every data file under `paths`, keyed by its `_metadata.file_path` URI."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if not existing_paths:
        return {}
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_paths)
    )
    return dict(files_df.select("_metadata.file_path", "length").collect())


def claim_output_path(spark: SparkSession, path: str, kind: str) -> None:
    """Mark `path` as output of type `kind`. Raise if it contains anything else, so a mistyped path cannot destroy data."""
    marker = _KIND_MARKER + kind
    names = children(spark, path)
    if marker in names:
        return
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    # A failed write leaves only Spark's staging folder behind.
    if file_system.isFile(hadoop_path) or set(names) - {"_temporary"}:
        raise FileExistsError(
            f"{path} holds something other than an earlier {kind}, so it will not be replaced"
        )
    write_bytes(spark, f"{path}/{marker}", b"")


@contextmanager
def replacing(spark: SparkSession, path: str, kind: str) -> Iterator[None]:
    """Call `claim_output_path` before an overwrite, then restore the marker file that the overwrite deletes."""
    claim_output_path(spark, path, kind)
    yield
    write_bytes(spark, f"{path}/{_KIND_MARKER}{kind}", b"")


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any path equals or is nested in another, since overwriting one would destroy the other."""
    resolved = [_resolve_hadoop_path(spark, path) for path in paths]
    folders = [
        f"{file_system.makeQualified(hadoop_path).toString().rstrip('/')}/"
        for file_system, hadoop_path in resolved
    ]
    for outer, inner in permutations(folders, 2):
        if inner.startswith(outer):
            raise ValueError(f"the locations {outer} and {inner} overlap")


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is removed when the application ends. One that already exists is left alone."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path) and file_system.mkdirs(hadoop_path):
        file_system.deleteOnExit(hadoop_path)


def read_parquet_recursive(
    spark: SparkSession, schema: StructType, *paths: str
) -> DataFrame:
    """Recursively read all Parquet files under `paths`, treating missing paths as empty."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if not existing_paths:
        return create_literal_df(spark, [], schema).limit(0)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(*existing_paths)
    )


def create_recursive_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a recursive stream reader for existing and new files of any age, with bounded micro-batches."""
    # By default Spark skips files that are a week older than the newest one it has seen.
    reader = spark.readStream.option("recursiveFileLookup", True).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def stream_parquet_recursive(
    spark: SparkSession,
    schema: StructType,
    path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files under `path`."""
    return (
        create_recursive_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(path)
    )
