"""Versioned Parquet tables whose appends and rewrites tolerate failed or retried runs."""

import re
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from txnrisk.operators.dedup import keep_last
from txnrisk.schemas import BIGINT, schema_of, types_of
from txnrisk.sources import files

# Small files are compacted each time a stream has appended this many batches.
COMPACTION_THRESHOLD = 256
SMALL_FILE_BYTES = 16 * 1024 * 1024

_VERSION_PREFIX = "version="
_FIRST_BATCH = "base"
_MANIFEST = "_carried"


@dataclass(frozen=True)
class FolderTable:
    """A single-writer Parquet table stored under `path/version=<n>/batch=<name>`.

    Appends go into the current version. Any other change creates a new version, with a manifest of the files retained
    from earlier ones, which becomes current only once fully written. Old versions are never deleted, so concurrent
    readers are safe. Unversioned Parquet files at `path` are treated as version 0.

    `shelved_by` is a SQL expression that assigns each row an integer bucket ID, used for partition pruning.
    """

    spark: SparkSession
    path: str
    schema: StructType
    shelved_by: str | None = None
    fold_after: int = COMPACTION_THRESHOLD

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return files.exists(self.spark, self.path)

    def read(
        self, without_batch: str | None = None, shelves: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally only the bucket IDs in `shelves`. A missing table reads as empty.

        A batch that may be replayed passes its name as `without_batch` to see the same snapshot as its first attempt.
        """
        return files.read_parquet_recursive(
            self.spark, self.schema, *self._current_paths(without_batch, shelves)
        )

    def read_batch(self, batch_name: str) -> DataFrame:
        """Read the rows appended to the current version under `batch_name`."""
        return files.read_parquet_recursive(
            self.spark, self.schema, self._folder(self._current_version(), batch_name)
        )

    def read_files(self, file_uris: Iterable[str]) -> DataFrame:
        """Read a subset of the table's `data_files`."""
        return files.read_parquet_recursive(
            self.spark, self.schema, *map(unquote, file_uris)
        )

    def data_files(self, without_batch: str | None = None) -> dict[str, int]:
        """Return the size of each active data file by URI. All others may be expired once no reader needs them."""
        return files.get_file_sizes(self.spark, *self._current_paths(without_batch))

    def append(self, df: DataFrame, batch_name: str | None = None) -> str:
        """Append rows and return the batch name. Reusing the latest batch name overwrites that batch."""
        if (
            batch_name
            and len(self._batches(self._current_version())) >= self.fold_after
        ):
            self._fold(without_batch=batch_name)
        batch_name = batch_name or uuid.uuid4().hex
        self._write(df, self._folder(self._current_version(), batch_name))
        return batch_name

    def replace(self, df: DataFrame, keeping: Iterable[str] = ()) -> None:
        """Replace all but the `data_files` in `keeping` with `df`, which may be derived from the table itself."""
        version = max(self._versions(), default=0) + 1
        root = files.strip_scheme_and_host(self.spark, self.path)
        manifest = "".join(
            f"{unquote(urlsplit(file).path).removeprefix(root)}\n"
            for file in sorted(keeping)
        )
        files.write_bytes(
            self.spark,
            f"{self._version_folder(version)}/{_MANIFEST}",
            manifest.encode(),
        )
        self._write(df, self._folder(version, _FIRST_BATCH))

    def _fold(self, without_batch: str) -> None:
        """Compact each bucket's small files into a new table version."""
        file_sizes = self.data_files(without_batch)
        small_files = [
            file for file, size in file_sizes.items() if size < SMALL_FILE_BYTES
        ]
        files_per_bucket = Counter(map(_parse_bucket_id, small_files))
        files_to_compact = [
            file for file in small_files if files_per_bucket[_parse_bucket_id(file)] > 1
        ]
        self.replace(
            self.read_files(files_to_compact).hint("rebalance"),
            keeping=file_sizes.keys() - files_to_compact,
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        df = df.selectExpr(*self.schema.names)
        if self.shelved_by:
            df = df.withColumn("shelf", expr(self.shelved_by)).hint(
                "rebalance", "shelf"
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(
            folder, mode="overwrite", partitionBy="shelf" if self.shelved_by else None
        )

    def _version_folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version}"

    def _folder(self, version: int, batch_name: str) -> str:
        return f"{self._version_folder(version)}/batch={batch_name}"

    def _versions(self) -> list[int]:
        names = files.children(self.spark, self.path, f"{_VERSION_PREFIX}*")
        return [int(name.removeprefix(_VERSION_PREFIX)) for name in names]

    def _batches(self, version: int) -> list[str]:
        names = files.children(self.spark, self._version_folder(version), "batch=*")
        return [name.removeprefix("batch=") for name in names]

    def _current_version(self) -> int:
        versions_desc = sorted(self._versions(), reverse=True)
        committed = (
            v
            for v in versions_desc
            if files.exists(self.spark, f"{self._folder(v, _FIRST_BATCH)}/_SUCCESS")
        )
        return next(committed, 0)

    def _current_paths(
        self, without_batch: str | None, shelves: Collection[int] | None = None
    ) -> list[str]:
        if not self._versions():
            return [self.path]
        version = self._current_version()
        batch_paths = [
            self._folder(version, name)
            for name in self._batches(version)
            if name != without_batch
        ]
        if shelves is None:
            return batch_paths + self._carried(version)
        bucket_glob = f"shelf={{{','.join(map(str, shelves))}}}"
        batch_paths = [
            f"{folder}/{name}"
            for folder in batch_paths
            for name in files.children(self.spark, folder, bucket_glob)
        ]
        return batch_paths + [
            file for file in self._carried(version) if _parse_bucket_id(file) in shelves
        ]

    def _carried(self, version: int) -> list[str]:
        if version == 0:
            names = files.children(self.spark, self.path)
            return [
                f"{self.path}/{name}"
                for name in names
                if not name.startswith((_VERSION_PREFIX, "_", "."))
            ]
        manifest = files.read_bytes(
            self.spark, f"{self._version_folder(version)}/{_MANIFEST}"
        )
        return [self.path + file for file in manifest.decode().splitlines()]


def _parse_bucket_id(file: str) -> int | None:
    bucket_match = re.search(r"/shelf=(-?\d+)/[^/]+$", file)
    return int(bucket_match[1]) if bucket_match else None


class KeyedTable:
    """A merge-on-read table with one row per key, updated by a single stream.

    Each micro-batch appends only its changed rows, and reads return the latest row for each key.
    The changelog is compacted every `fold_every` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key_columns: Sequence[str],
        fold_every: int = 200,
    ) -> None:
        self._changes = FolderTable(
            spark, path, schema_of(**types_of(schema), batch_id=BIGINT)
        )
        self._keys = key_columns
        self._fold_every = fold_every

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the latest row for each key. A batch that may be replayed passes its ID to exclude its own writes."""
        return self._newest(before_batch).drop("batch_id")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, replacing any existing rows with the same keys."""
        if batch_id and batch_id % self._fold_every == 0:
            self._changes.replace(self._newest(before_batch=batch_id))
        self._changes.append(
            df.withColumn("batch_id", lit(batch_id).cast(BIGINT)), str(batch_id)
        )

    def _newest(self, before_batch: int | None) -> DataFrame:
        changes = self._changes.read(
            without_batch=None if before_batch is None else str(before_batch)
        )
        return keep_last(changes, self._keys, ["batch_id"])
