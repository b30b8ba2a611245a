"""The standard layout of a corpus folder: one Parquet file or folder per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class CorpusFolder:
    """Reader for corpus tables, each stored as `<root>/<table>.parquet`."""

    spark: SparkSession
    root: str

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Documents, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Binary (0/1) `quality` and `toxic` labels for a subset of documents, keyed by `doc_id`."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items (`item_id`, `text`) that must be excluded from training data."""
        return self._read("benchmark")

    @property
    def conversations(self) -> DataFrame:
        """Conversations, with one row per turn and columns `conv_id`, `turn`, `role` and `text`."""
        return self._read("conversations")
